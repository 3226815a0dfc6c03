"""Reading the export tables from a directory of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ["file_name", "line_pos", "text"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; a directory of part files works the same way."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def version(spark: SparkSession, data_dir: str, *names: str) -> tuple:
    """A value that changes when a file of the named tables is added, removed or rewritten.

    Reads file names, sizes and times only; one row per table reaches the driver.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return tuple(
        tuple(
            read_table(spark, data_dir, name).select(file.alias("file")).distinct()
            .agg(F.count("*"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
        )
        for name in names
    )


def gene_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the gene export files, pruned to the columns record assembly reads."""
    return read_table(spark, data_dir, "gene_lines").select(*LINE_COLUMNS)


def exon_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exon_lines").select(*LINE_COLUMNS)


def fasta_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fasta_files")


def vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vocabularies")


def exon_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where exons and their genes lie on the chromosome, without what only names the row."""
    return read_table(spark, data_dir, "exon_positions").select(
        "gene_id", "strand", "gene_start", "gene_end", "exon_start", "exon_end"
    )
