"""Consistency audits of the gene and exon exports.

These are the questions a curator asks before trusting a delivery: where does
each exon sit in its gene, which exons name no gene, which declared ids have
no record, which records are repeated. All are joins and aggregations on the
gene and exon id columns; gene sequences only travel where a containment test
needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exonframe.functions.strings import regex_literal


def exon_alignment(genes: DataFrame, exons: DataFrame) -> DataFrame:
    """Per (gene record, exon record) with equal gene id: where the exon first
    occurs, whether it occurs, and how many (overlapping) starts it has.

    Exons are grouped per gene id before the join, so each gene sequence is
    shuffled once, and the per-exon searches run inside the gene's row.
    """
    grouped = exons.groupBy("gene_id").agg(
        F.collect_list(F.struct(F.col("record_key").alias("k"), "exon_id", "sequence")).alias("ex")
    )
    pairs = genes.select("record_key", "gene_id", "sequence").join(grouped, "gene_id")
    seq = F.col("sequence")

    def locate(e):
        # Splitting before each start (zero-width look-ahead) yields one piece per start
        # after position 0, plus a leading piece when the gene does not begin with the exon.
        lookahead = F.concat(F.lit("(?="), regex_literal(e["sequence"]), F.lit(")"))
        offset = F.instr(seq, e["sequence"]) - 1
        n_occ = F.when(offset < 0, F.lit(0)).otherwise(
            F.size(F.split(seq, lookahead, -1)) - 1 + F.when(F.startswith(seq, e["sequence"]), 1).otherwise(0)
        )
        return F.struct(
            e["k"].alias("exon_record_key"),
            e["exon_id"].alias("exon_id"),
            F.length(e["sequence"]).cast("int").alias("exon_length"),
            offset.cast("int").alias("offset"),
            n_occ.cast("int").alias("n_occurrences"),
        )

    located = pairs.select("record_key", "gene_id", F.inline(F.transform("ex", locate)))
    return located.select(
        "record_key", "exon_record_key", "gene_id", "exon_id", "exon_length", "offset",
        (F.col("offset") >= 0).alias("found"), "n_occurrences",
    )


def orphan_exons(genes: DataFrame, exons: DataFrame) -> DataFrame:
    """Exon records whose gene id names no gene record (an anti-join on ids only)."""
    ids = genes.select("gene_id").distinct()
    return exons.join(ids, "gene_id", "left_anti").select(
        "record_key", "exon_id", "gene_id", F.length("sequence").cast("int").alias("exon_length")
    )


def declared_exons_missing(genes: DataFrame, exons: DataFrame) -> DataFrame:
    """Declared (gene record, exon id) pairs with no exon record under that gene."""
    declared = genes.select("record_key", "gene_id", F.explode(F.array_distinct("exon_ids")).alias("exon_id"))
    filed = exons.select("gene_id", "exon_id").distinct()
    return declared.join(filed, ["gene_id", "exon_id"], "left_anti").select("record_key", "gene_id", "exon_id")


def duplicate_gene_records(genes: DataFrame) -> DataFrame:
    """Gene ids on two or more records, and whether those records are identical.

    Records are compared through a digest of (exon_ids, sequence), so the
    aggregation carries a 64-character digest per record instead of whole sequences.
    """
    digest = F.sha2(F.concat_ws("\u0001", F.to_json("exon_ids"), F.col("sequence")), 256)
    per_id = genes.groupBy("gene_id").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct(digest).alias("n_variants"),
        F.array_sort(F.collect_set("file_name")).alias("file_names"),
    )
    return per_id.filter(F.col("n_records") >= 2).select(
        "gene_id", "n_records", "n_files", "n_variants", (F.col("n_variants") == 1).alias("identical"), "file_names"
    )


def duplicate_exon_records(exons: DataFrame) -> DataFrame:
    """(gene id, exon id) pairs filed two or more times, with their distinct sequences."""
    per_pair = exons.groupBy("gene_id", "exon_id").agg(
        F.count("*").alias("n_records"),
        F.count_distinct(F.sha2("sequence", 256)).alias("n_sequences"),
    )
    return per_pair.filter(F.col("n_records") >= 2)


def exon_ids_shared(exons: DataFrame) -> DataFrame:
    """Exon ids filed under two or more gene ids."""
    per_id = exons.groupBy("exon_id").agg(
        F.count_distinct("gene_id").alias("n_genes"),
        F.array_sort(F.collect_set("gene_id")).alias("gene_ids"),
        F.count("*").alias("n_records"),
    )
    return per_id.filter(F.col("n_genes") >= 2).select("exon_id", "n_genes", "gene_ids", "n_records")
