"""Corpus operators applied to the tables of a data folder, with production parameters.

Each function takes ``(spark, data_dir)`` and returns one row per document or page, or one row per
finding, over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exonframe.llm import (
    language_id,
    nearest_vectors,
    personal_data,
    phrase_collocations,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    sharding,
    simhash,
    token_records,
)
from exonframe.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.score_quality(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of SentencePiece codes, with digests of the codes and of the decoded text."""
    model = sentence_pieces.model_file(tokenizer_dir)
    coded = sentence_pieces.encode_and_decode(_table(spark, data_dir, "documents"), model)
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_records(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token records to the shared folder and reads them back.

    Per document: where its ids start among those of all documents, how many they are, and their CRC-32.
    """
    folder = work_dir(spark, "token-records")
    tokenizer = token_records.tokenizer_file(tokenizer_dir)
    files = token_records.write_records(_table(spark, data_dir, "documents"), tokenizer, folder, end_id=2)
    records = token_records.read_records(spark, folder, files)
    return records.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Deals all documents to shards of equal bytes; copies of a text stand together."""
    text = F.coalesce("text", F.lit(""))
    sized = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    dealt = sharding.shard_by_size(sized, "text_hash", "size", shards, ["doc_id"])
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being labelled good; the network learns from four of five folds."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    net = quality_classifier.fit_on_sample(documents, labels.where(_fold(5) != 0), "quality")
    scored = quality_classifier.score(documents, net)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; the context trees learn from three of four folds."""
    documents = _table(spark, data_dir, "documents")
    trees = language_id.fit_on_sample(documents.where(_fold(4) != 2))
    found = language_id.identify(documents, trees)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts and digest of the pattern matches, and all spans."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        matches = F.filter("pattern_spans", lambda s: s["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS),
        F.sha2(listed("pattern_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, found among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language's documents."""
    return phrase_collocations.collocations(_table(spark, data_dir, "documents"))
