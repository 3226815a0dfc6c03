"""Jobs that sample and split valid genes and cut them into frames.

Splitting happens per gene *before* framing, so overlapping frames of one gene
never land on both sides. Counts that only need per-gene totals (bases,
exon-labelled bases) are computed from lengths and masks without exploding
frames.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exonframe.functions.strings import count_chars
from exonframe.operators import frames as FR
from exonframe.operators import sampling
from exonframe.operators.shared_frames import frames_by_content
from exonframe.plans import labelling, loading

RADIUS = 10


def sample_genes(spark: SparkSession, data_dir: str, fraction: float = 0.5) -> DataFrame:
    """Valid genes kept by the salted-hash draw at ``fraction`` (the full experiment draws 0.001)."""
    return sampling.sample_genes(loading.load_valid_genes(spark, data_dir), fraction)


def split_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.split_genes(loading.load_valid_genes(spark, data_dir)).select("record_key", "gene_id", "split")


def gene_frames(
    spark: SparkSession, data_dir: str, r: int = RADIUS, code: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Frames of all valid genes, their symbols coded by ``code`` if it is given."""
    FR.check_radius(r)
    return FR.frames(labelling.valid_masked(spark, data_dir), r, code=code)


def train_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid genes of the training split (no masks: for counts that need sequences only)."""
    return sampling.train_genes(loading.load_valid_genes(spark, data_dir))


def split_frames(masked: DataFrame, which: str, r: int = RADIUS, as_text: bool = False) -> DataFrame:
    """Frames of the 'train' or 'test' genes of ``masked`` (valid genes with masks)."""
    part = sampling.train_genes(masked) if which == "train" else sampling.test_genes(masked)
    return FR.frames(part, r, as_text=as_text)


def train_frames(spark: SparkSession, data_dir: str, r: int = RADIUS, as_text: bool = False) -> DataFrame:
    return split_frames(labelling.valid_masked(spark, data_dir), "train", r, as_text)


def test_frames(spark: SparkSession, data_dir: str, r: int = RADIUS, as_text: bool = False) -> DataFrame:
    return split_frames(labelling.valid_masked(spark, data_dir), "test", r, as_text)


def gene_counts_of(genes: DataFrame) -> DataFrame:
    """Records, distinct records (gene_id, exon_ids, exons, sequence) and distinct ids.

    Distinct records are counted on a SHA-256 digest of their canonical JSON,
    so the distinct aggregation shuffles 64 characters per record, not whole
    sequences.
    """
    digest = F.sha2(F.to_json(F.struct("gene_id", "exon_ids", "exons", "sequence")), 256)
    return genes.agg(
        F.count("*").alias("n_genes"),
        F.count_distinct(digest).alias("n_distinct"),
        F.count_distinct("gene_id").alias("n_gene_ids"),
    )


def gene_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return gene_counts_of(loading.load_valid_genes(spark, data_dir))


def frame_counts_of(train_genes: DataFrame, r: int) -> DataFrame:
    """Frames and distinct labelled frames of labelled genes; equal frames are counted where they meet."""
    contents = frames_by_content(train_genes, r, []).groupBy("part", "frame_text", "label").agg(F.count("*").alias("n"))
    return contents.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_frames"), F.count("*").alias("n_distinct")).select(
        "n_frames", "n_distinct", F.lit(2 * r + 1).cast("int").alias("frame_size")
    )


def frame_counts(spark: SparkSession, data_dir: str, r: int = RADIUS) -> DataFrame:
    return frame_counts_of(sampling.train_genes(labelling.valid_masked(spark, data_dir)), r)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    masked = sampling.split_genes(labelling.valid_masked(spark, data_dir))
    per_gene = masked.select(
        "split", "gene_id", F.length("sequence").alias("b"), count_chars("mask", "+").alias("e")
    )
    out = per_gene.groupBy("split").agg(
        F.count("*").alias("n_genes"),
        F.count_distinct("gene_id").alias("n_gene_ids"),
        F.sum("b").cast("long").alias("n_frames"),
        F.sum("e").cast("long").alias("n_exon_frames"),
    )
    return out.select("*", F.when(F.col("n_frames") > 0, F.col("n_exon_frames") / F.col("n_frames")).alias("exon_share"))


def conflicting_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training frame contents seen with both labels."""
    f = frames_by_content(sampling.train_genes(labelling.valid_masked(spark, data_dir)), RADIUS, [])
    per_text = f.groupBy("part", F.col("frame_text").alias("features_text")).agg(
        F.count_if(F.col("label") == "+").alias("n_exon"), F.count_if(F.col("label") == "-").alias("n_intron")
    )
    return per_text.filter((F.col("n_exon") > 0) & (F.col("n_intron") > 0)).drop("part")


def approx_distinct_frames(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact frame count and a HyperLogLog++ estimate of distinct (features, label) pairs.

    HLL registers merge by maximum, so the estimate does not depend on how
    frames are partitioned; at ``rsd`` 0.01 a 5 % error is five standard errors.
    """
    f = FR.frames(labelling.valid_masked(spark, data_dir), RADIUS, keys=["record_key"], as_text=True)
    return f.agg(
        F.count("*").cast("long").alias("n_frames"),
        F.approx_count_distinct(F.concat("frame_text", F.lit("\u0000"), "label"), rsd).cast("double").alias("n_distinct_estimate"),
    )


def position_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often training frames with each label hold each symbol at each position."""
    return FR.position_token_counts(sampling.train_genes(labelling.valid_masked(spark, data_dir)), RADIUS)


def test_frames_seen_in_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test gene: frames whose symbols also occur in a training frame, and in one with the same label.

    Frames are counted per content before they are compared, so a frequent content is one row for all training genes and
    one row for each test gene.
    """
    genes = sampling.split_genes(labelling.valid_masked(spark, data_dir))
    asked_by = F.when(F.col("split") == "test", F.struct("record_key", "gene_id"))
    counts = frames_by_content(genes, RADIUS, ["record_key", "gene_id", "split"]).groupBy("part", "frame_text", asked_by.alias("gene")).agg(
        F.count_if(F.col("label") == "+").alias("exon"), F.count_if(F.col("label") == "-").alias("intron")
    )
    content, trained = Window.partitionBy("part", "frame_text"), F.col("gene").isNull()
    both = counts.select(
        "gene", "exon", "intron",
        F.bool_or(trained & (F.col("exon") > 0)).over(content).alias("as_exon"),
        F.bool_or(trained & (F.col("intron") > 0)).over(content).alias("as_intron"),
    ).where("gene is not null")
    n = F.col("exon") + F.col("intron")
    same = F.when(F.col("as_exon"), F.col("exon")).otherwise(0) + F.when(F.col("as_intron"), F.col("intron")).otherwise(0)
    return both.groupBy("gene.record_key", "gene.gene_id").agg(
        F.sum(n).alias("n_frames"),
        F.sum(F.when(F.col("as_exon") | F.col("as_intron"), n).otherwise(0)).alias("n_seen"),
        F.sum(same).alias("n_seen_same_label"),
    )


def exon_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return test_frames(spark, data_dir, as_text=True).filter(F.col("label") == "+").select("record_key", "pos", "gene_id")
