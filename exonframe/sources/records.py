"""Parse FASTA-style records into genes and exons, and set malformed ones aside.

A record is well formed when its sequence is not empty and its header holds
exactly one '|'. Gene headers are ``gene_id|exon_id;exon_id;...`` and exon
headers ``gene_id|exon_id``. Malformed records never fail the run: they go to
the quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exonframe.functions.strings import is_blank


def header_fields(header: Column | str = "header") -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return F.size(F.split(h, r"\|", -1))


def well_formed() -> Column:
    return (F.col("sequence") != "") & (header_fields() == 2)


def parse_genes(records: DataFrame) -> DataFrame:
    """Gene rows ``(record_key, file_name, gene_id, exon_ids, sequence)``.

    ``exon_ids`` keeps, in order and with repeats, every ';'-separated part of
    the header after '|' that is not blank; kept parts are not trimmed.
    """
    ids = F.split(F.substring_index("header", "|", -1), ";", -1)
    return records.filter(well_formed()).select(
        "record_key",
        "file_name",
        F.substring_index("header", "|", 1).alias("gene_id"),
        F.filter(ids, lambda x: ~is_blank(x)).alias("exon_ids"),
        "sequence",
    )


def parse_exons(records: DataFrame) -> DataFrame:
    """Exon rows ``(record_key, file_name, exon_id, gene_id, sequence)``, ids as written."""
    return records.filter(well_formed()).select(
        "record_key",
        "file_name",
        F.substring_index("header", "|", -1).alias("exon_id"),
        F.substring_index("header", "|", 1).alias("gene_id"),
        "sequence",
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Malformed records with ``reason`` ('no_sequence' or 'header_fields') and ``n_fields``."""
    n_fields = header_fields()
    return records.filter(~well_formed()).select(
        "kind",
        "record_key",
        "file_name",
        "header",
        F.when(F.col("sequence") == "", F.lit("no_sequence")).otherwise(F.lit("header_fields")).alias("reason"),
        n_fields.cast("int").alias("n_fields"),
    )
