"""Jobs over labelled valid genes: masks, exon segments, per-base statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exonframe.functions.strings import count_chars
from exonframe.operators import audit, labels
from exonframe.operators import frames as FR
from exonframe.plans import loading
from exonframe.sources import tables
from exonframe.sources.records import well_formed


def _zero_if_null(name: str):
    return F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)


def valid_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid genes with their label mask computed once."""
    return labels.with_mask(loading.load_valid_genes(spark, data_dir))


def label_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_masked(spark, data_dir).select("record_key", "gene_id", "mask")


def exonic_base_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.exonic_base_counts(valid_masked(spark, data_dir))


def exon_mask_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.exon_mask_contribution(loading.load_valid_genes(spark, data_dir))


def mask_vs_interval_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.mask_vs_interval_union(valid_masked(spark, data_dir))


def label_mask_vs_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid gene, the labels against the exon coordinates: bases that only one of the two calls exonic."""
    return labels.mask_vs_coordinates(valid_masked(spark, data_dir), tables.exon_positions(spark, data_dir))


def mask_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.mask_segments(valid_masked(spark, data_dir))


def base_composition_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol counts among exon and intron bases (frames at radius 0), aggregated map-side."""
    bases = FR.frames(valid_masked(spark, data_dir), 0, keys=["record_key"], rebalance=False, as_text=True)
    counts = bases.groupBy("label", F.col("frame_text").alias("symbol")).agg(F.count("*").alias("n"))
    per_label = Window.partitionBy("label")
    return counts.select("label", "symbol", "n", (F.col("n") / F.sum("n").over(per_label)).alias("share"))


def sequence_composition_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    g = loading.scan_gene_file(spark, data_dir)
    counted = g.select(
        "record_key",
        "gene_id",
        F.length("sequence").cast("long").alias("n_bases"),
        count_chars("sequence", "Aa").alias("n_a"),
        count_chars("sequence", "Cc").alias("n_c"),
        count_chars("sequence", "Gg").alias("n_g"),
        count_chars("sequence", "Tt").alias("n_t"),
        count_chars("sequence", "Nn").alias("n_n"),
        count_chars("sequence", "abcdefghijklmnopqrstuvwxyz").alias("n_lower"),
    )
    acgt = F.col("n_a") + F.col("n_c") + F.col("n_g") + F.col("n_t")
    return counted.select(
        "record_key", "gene_id", "n_bases", "n_a", "n_c", "n_g", "n_t", "n_n",
        (F.col("n_bases") - acgt - F.col("n_n")).alias("n_other"),
        "n_lower",
        F.when(acgt > 0, (F.col("n_c") + F.col("n_g")) / acgt).alias("gc_share"),
    )


def chromosome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene export file: genes, valid genes, bases and exonic bases."""
    files = tables.fasta_files(spark, data_dir).filter(F.col("kind") == "genes").select("file_name", "chromosome")
    n_genes = loading.scan_gene_file(spark, data_dir).groupBy("file_name").agg(F.count("*").alias("n_genes"))
    valid = valid_masked(spark, data_dir).select(
        "file_name", F.length("sequence").alias("b"), count_chars("mask", "+").alias("e")
    )
    per_file = valid.groupBy("file_name").agg(
        F.count("*").alias("n_valid_genes"), F.sum("b").alias("n_bases"), F.sum("e").alias("n_exon_bases")
    )
    out = files.join(n_genes, "file_name", "left").join(per_file, "file_name", "left")
    z = _zero_if_null
    return out.select("file_name", "chromosome", z("n_genes"), z("n_valid_genes"), z("n_bases"), z("n_exon_bases")).select(
        "*", F.when(F.col("n_bases") > 0, F.col("n_exon_bases") / F.col("n_bases")).alias("exon_share")
    )


def frame_label_balance_by_gene_length(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = exonic_base_counts(spark, data_dir).filter(F.col("n_bases") > 0)
    band = F.pow(F.lit(10), F.length(F.col("n_bases").cast("string")) - 1).cast("long")
    per_band = counts.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_genes"), F.sum("n_bases").alias("n_bases"), F.sum("n_exon_bases").alias("n_exon_bases")
    )
    everything = Window.partitionBy()
    return per_band.select(
        "band", "n_genes", "n_bases", "n_exon_bases",
        (F.col("n_exon_bases") / F.col("n_bases")).alias("exon_share"),
        (F.col("n_bases") / F.sum("n_bases").over(everything)).alias("frame_share"),
    )


def gene_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate length quantiles (rank error at most N / accuracy) and the exact N."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    lengths = loading.scan_gene_file(spark, data_dir).select(F.length("sequence").alias("len"))
    agg = lengths.agg(F.percentile_approx("len", qs, accuracy).alias("v"), F.count("*").alias("n_genes"))
    return agg.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("length"))).alias("i", "z"),
        "n_genes",
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.length").cast("long").alias("length"), "n_genes")


def exon_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.exon_alignment(loading.scan_gene_file(spark, data_dir), loading.scan_exon_file(spark, data_dir))


def orphan_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.orphan_exons(loading.scan_gene_file(spark, data_dir), loading.scan_exon_file(spark, data_dir))


def declared_exons_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.declared_exons_missing(loading.scan_gene_file(spark, data_dir), loading.scan_exon_file(spark, data_dir))


def duplicate_gene_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_gene_records(loading.scan_gene_file(spark, data_dir))


def duplicate_exon_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_exon_records(loading.scan_exon_file(spark, data_dir))


def exon_ids_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.exon_ids_shared(loading.scan_exon_file(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, CR LF lines, records, malformed records and bases."""
    files = tables.fasta_files(spark, data_dir).select("file_name", "kind", "chromosome")
    lines = (
        tables.gene_lines(spark, data_dir).withColumn("kind", F.lit("genes"))
        .unionByName(tables.exon_lines(spark, data_dir).withColumn("kind", F.lit("exons")))
        .groupBy("kind", "file_name")
        .agg(F.count("*").alias("n_lines"), F.count_if(F.endswith("text", F.lit("\r"))).alias("n_crlf_lines"))
    )
    records = loading.scan_fasta_records(spark, data_dir)
    per_file = records.groupBy("kind", "file_name").agg(
        F.count("*").alias("n_records"),
        F.count_if(~well_formed()).alias("n_malformed"),
        F.sum(F.when(well_formed(), F.length("sequence")).otherwise(0)).alias("n_bases"),
    )
    out = files.join(lines, ["kind", "file_name"], "left").join(per_file, ["kind", "file_name"], "left")
    z = _zero_if_null
    return out.select(
        "file_name", "kind", "chromosome", z("n_lines"), z("n_crlf_lines"), z("n_records"), z("n_malformed"), z("n_bases")
    )


def kmer_profile_by_label(spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (3, 4, 5, 6)) -> DataFrame:
    """How often each run of k bases occurs in exon and in intron stretches, and its share of their k-mers.

    Genes and masks are cut into the same chunks, which reach far enough past
    their end for the longest k-mer, so no task holds more than a chunk at a
    time and k-mers across a label change are told from the mask alone.
    """
    reach = max(sizes) - 1
    masked = valid_masked(spark, data_dir).select("record_key", "sequence", "mask")

    def chunks(text: str, name: str) -> DataFrame:
        source = masked.select("record_key", F.col(text).alias("sequence"))
        cut = FR.frame_chunks(source, reach, keys=["record_key"], with_labels=False)
        return cut.select("record_key", "chunk_idx", F.col("n_pos").alias(f"{name}_pos"), F.col("window").alias(name))

    both = chunks("sequence", "bases").join(chunks("mask", "marks"), ["record_key", "chunk_idx"])
    start = F.col("j") + reach + 1
    k = F.explode(F.array(*[F.lit(n) for n in sizes])).alias("k")
    starts = both.select("bases", "marks", F.explode(F.sequence(F.lit(0), F.col("bases_pos") - 1)).alias("j")).select("*", k)
    kmers = starts.select(
        F.substring("marks", start, 1).alias("label"), "k",
        F.substring("bases", start, F.col("k")).alias("kmer"), F.substring("marks", start, F.col("k")).alias("marks"),
    )
    counts = kmers.where(F.col("marks") == F.repeat("label", F.col("k"))).groupBy("label", "k", "kmer").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("label", "k")))
