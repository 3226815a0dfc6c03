"""Cleans a corpus and encodes it for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage before it kept. `run`
writes every stage's result as Parquet and reads it again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exonframe.llm import decontamination, personal_data, quality_rules, sentence_pieces, simhash
from exonframe.session import work_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a quality rule rejects go."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicates, one document stays."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark question go."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data in the texts is replaced by its kind."""
    return personal_data.redact(docs, length_column="n_chars")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts become SentencePiece codes; the text column holds what they decode to."""
    others = [c for c in docs.columns if c != "text"]
    coded = sentence_pieces.encode_and_decode(docs, sentence_pieces.model_file(), keep=others)
    return coded.withColumnRenamed("decoded", "text").select(*docs.columns, "piece_ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of `data_dir`."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
