"""Attach exons to genes, order them and check each gene's consistency.

Exons are grouped per gene id *before* the join, so each gene sequence is
shuffled once rather than once per exon. The join is an equi-join on
``gene_id``; Spark picks broadcast or sort-merge at run time (AQE) from the
measured size of the grouped exon side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exonframe.schema import EXON_ARRAY, GENE_COLUMNS


def exon_struct() -> Column:
    return F.struct("exon_id", "gene_id", "sequence")


def group_exons(exons: DataFrame) -> DataFrame:
    """``(gene_id, exons)``: every exon row filed under the id, repeats kept."""
    return exons.groupBy("gene_id").agg(F.collect_list(exon_struct()).alias("exons"))


def order_exons(exons: Column | str = "exons", sequence: Column | str = "sequence") -> Column:
    """Sort exons by first occurrence in the gene (-1 if absent), then longest first,
    then ``exon_id``, then sequence, which makes the order total up to equal rows."""
    ex = F.col(exons) if isinstance(exons, str) else exons
    seq = F.col(sequence) if isinstance(sequence, str) else sequence
    keyed = F.transform(
        ex,
        lambda e: F.struct(
            (F.instr(seq, e["sequence"]) - 1).alias("offset"),
            (-F.length(e["sequence"])).alias("neg_len"),
            e["exon_id"].alias("exon_id"),
            e["sequence"].alias("sequence"),
            e["gene_id"].alias("gene_id"),
        ),
    )
    return F.transform(
        F.array_sort(keyed),
        lambda k: F.struct(k["exon_id"].alias("exon_id"), k["gene_id"].alias("gene_id"), k["sequence"].alias("sequence")),
    )


def with_ordered_exons(genes: DataFrame) -> DataFrame:
    return genes.withColumn("exons", order_exons(F.col("exons"))).select(*GENE_COLUMNS)


def attach_exons(genes: DataFrame, exons: DataFrame, ordered: bool = True) -> DataFrame:
    """Left-join grouped exons onto genes; genes without exons get an empty array.

    Ordering searches the gene for every exon. A caller that drops genes first
    passes ``ordered=False`` and applies :func:`with_ordered_exons` to the rest.

    Every gene record, repeated ids included, gets all exons of its id; exon
    rows naming no gene are dropped by the join.
    """
    grouped = group_exons(exons)
    joined = genes.join(grouped, "gene_id", "left")
    attached = joined.withColumn("exons", F.coalesce(F.col("exons"), F.array().cast(EXON_ARRAY))).select(*GENE_COLUMNS)
    return with_ordered_exons(attached) if ordered else attached


def ids_match() -> Column:
    """The found exon ids equal the declared ones as sets (exact, no trimming)."""
    found = F.array_sort(F.array_distinct(F.transform("exons", lambda e: e["exon_id"])))
    declared = F.array_sort(F.array_distinct("exon_ids"))
    return found == declared


def contained() -> Column:
    """Every found exon occurs in the gene sequence (exact, case-sensitive); true when none."""
    return F.forall("exons", lambda e: F.instr(F.col("sequence"), e["sequence"]) > 0)


def default_check() -> Column:
    """A gene fails only if its id sets differ *and* some exon is absent."""
    return ids_match() | contained()


def strict_check() -> Column:
    return ids_match() & contained()


def valid_genes(genes_with_exons: DataFrame, check: Column | None = None) -> DataFrame:
    """Keep genes for which ``check`` holds; the default is :func:`default_check`.

    ``check`` may be any boolean Column over the gene columns, including a
    caller's own UDF.
    """
    return genes_with_exons.filter(default_check() if check is None else check)


def validation_report(genes_with_exons: DataFrame) -> DataFrame:
    """Per gene: declared and found exon counts and the outcome of each check."""
    absent = F.size(F.filter("exons", lambda e: F.instr(F.col("sequence"), e["sequence"]) == 0))
    return genes_with_exons.select(
        "record_key",
        "gene_id",
        F.size(F.array_distinct("exon_ids")).cast("int").alias("n_declared"),
        F.size("exons").cast("int").alias("n_found"),
        F.size(F.array_distinct(F.transform("exons", lambda e: e["exon_id"]))).cast("int").alias("n_found_distinct"),
        absent.cast("int").alias("n_absent"),
        ids_match().alias("ids_match"),
    ).select(
        "*",
        (F.col("n_absent") == 0).alias("contained"),
    ).select(
        "record_key", "gene_id", "n_declared", "n_found", "n_found_distinct", "n_absent", "ids_match", "contained",
        (F.col("ids_match") | F.col("contained")).alias("valid"),
    )
