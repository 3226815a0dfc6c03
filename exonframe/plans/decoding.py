"""Predicting whole exons by the most probable labelling of each gene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exonframe.operators import decoding, sampling
from exonframe.plans import labelling, loading
from exonframe.session import stored


def decode_exon_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exons of every test gene's best path, under label and base frequencies of the training genes.

    The predicted exons are written to the shared folder and read back from there.
    """
    model = decoding.learn(sampling.train_genes(labelling.valid_masked(spark, data_dir)))
    return stored(decoding.decode(sampling.test_genes(loading.load_valid_genes(spark, data_dir)), model), "decoded-exons")
