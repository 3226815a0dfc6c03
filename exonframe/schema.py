"""Declared schemas of the tables this library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

EXON = T.StructType([
    T.StructField("exon_id", T.StringType()),
    T.StructField("gene_id", T.StringType()),
    T.StructField("sequence", T.StringType()),
])

EXON_ARRAY = T.ArrayType(EXON, containsNull=False)

GENE_COLUMNS = ["record_key", "file_name", "gene_id", "exon_ids", "exons", "sequence"]
