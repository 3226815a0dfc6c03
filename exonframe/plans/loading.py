"""The loading job: export lines -> records -> genes and exons -> valid genes.

Every function takes the session and the directory holding the export tables
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exonframe.operators import genes as G
from exonframe.sources import lines as L
from exonframe.sources import records as R
from exonframe.sources import tables


def gene_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fasta_records(tables.gene_lines(spark, data_dir)).withColumn("kind", F.lit("genes"))


def exon_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fasta_records(tables.exon_lines(spark, data_dir)).withColumn("kind", F.lit("exons"))


def scan_fasta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of both exports: ``(kind, record_key, file_name, header, sequence)``."""
    return L.scan_fasta_records(tables.gene_lines(spark, data_dir), tables.exon_lines(spark, data_dir))


def scan_gene_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_genes(gene_records(spark, data_dir))


def scan_exon_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_exons(exon_records(spark, data_dir))


def quarantine_fasta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.quarantine(scan_fasta_records(spark, data_dir))


def load_genes_with_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.attach_exons(scan_gene_file(spark, data_dir), scan_exon_file(spark, data_dir))


def load_valid_genes(spark: SparkSession, data_dir: str, check: Column | None = None) -> DataFrame:
    """Genes passing ``check`` (default: ids match or all exons contained).

    A caller's check sees the exons in order.
    """
    if check is None:
        return _checked_then_ordered(spark, data_dir, G.default_check())
    return G.valid_genes(load_genes_with_exons(spark, data_dir), check)


def _checked_then_ordered(spark: SparkSession, data_dir: str, check: Column) -> DataFrame:
    """For checks that hold in any order of exons: only the genes that pass have theirs ordered."""
    return _valid_in_order(scan_gene_file(spark, data_dir), scan_exon_file(spark, data_dir), check)


def _valid_in_order(genes: DataFrame, exons: DataFrame, check: Column) -> DataFrame:
    return G.with_ordered_exons(G.valid_genes(G.attach_exons(genes, exons, ordered=False), check))


def export_folder_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both text exports of a delivered folder: ``(kind, record_key, file_name, header, sequence)``.

    ``genes.txt`` and ``exons.txt`` may each be a text file, its compressed form ``.txt.gz``, or a folder of such
    files. A missing export is an error.
    """
    genes, exons = (
        L.text_records(spark, f"{folder}/{kind}.txt{{,.gz}}").withColumn("kind", F.lit(kind)) for kind in ("genes", "exons")
    )
    return genes.unionByName(exons)


def load_export_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid genes of a delivered folder of text exports: ``(gene_id, exon_ids, exons, sequence)``.

    Malformed records are left out. With ``out_dir`` they are written to its ``quarantine`` table.
    """
    records = export_folder_records(spark, folder)
    if out_dir:
        R.quarantine(records).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    genes, exons = R.parse_genes(records.where("kind = 'genes'")), R.parse_exons(records.where("kind = 'exons'"))
    return _valid_in_order(genes, exons, G.default_check()).select("gene_id", "exon_ids", "exons", "sequence")


def load_valid_genes_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checked_then_ordered(spark, data_dir, G.strict_check())


def gene_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.validation_report(load_genes_with_exons(spark, data_dir))


def write_loading_outputs(spark: SparkSession, data_dir: str, out_dir: str, check: Column | None = None) -> None:
    """Run the loading job and write ``valid_genes`` and ``quarantine`` as Parquet tables."""
    load_valid_genes(spark, data_dir, check).write.mode("overwrite").parquet(f"{out_dir}/valid_genes")
    quarantine_fasta_records(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
