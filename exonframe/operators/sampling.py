"""Reproducible sampling and train/test splitting of whole genes.

Both draws are filters on a salted MD5 of the gene id, so they are
deterministic, independent of partitioning and task retries, keep all records
of one gene id together, and push down as plain projections. The two draws
use different salts; with one salt every sampled gene would land in test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exonframe.functions.strings import hash_unit

SAMPLE_SALT = "sample:42:"
SPLIT_SALT = "split:42:"
# Genes whose split hash is below this bound (hex 33333333, a fifth of 2^32) are test genes.
TEST_BOUND = 858993459
HASH_RANGE = 4294967296


def sample_hash(gene_id: Column | str = "gene_id") -> Column:
    return hash_unit(SAMPLE_SALT, gene_id)


def split_hash(gene_id: Column | str = "gene_id") -> Column:
    return hash_unit(SPLIT_SALT, gene_id)


def sample_genes(genes: DataFrame, fraction: float) -> DataFrame:
    """Bernoulli sample of whole genes without replacement; a larger fraction keeps a superset."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction!r}")
    return genes.filter(sample_hash() < F.lit(fraction * HASH_RANGE))


def split_label() -> Column:
    return F.when(split_hash() < F.lit(TEST_BOUND), F.lit("test")).otherwise(F.lit("train"))


def split_genes(genes: DataFrame) -> DataFrame:
    """Add ``split``: 'test' for about a fifth of gene ids, 'train' for the rest."""
    return genes.withColumn("split", split_label())


def train_genes(genes: DataFrame) -> DataFrame:
    return genes.filter(split_hash() >= F.lit(TEST_BOUND))


def test_genes(genes: DataFrame) -> DataFrame:
    return genes.filter(split_hash() < F.lit(TEST_BOUND))
