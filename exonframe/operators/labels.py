"""Label every base of a gene as exon '+' or intron '-'.

Labels come from successive string replacement, not from intervals: each exon,
in the order of the gene's ``exons`` array, replaces every non-overlapping
occurrence of its sequence in the *already replaced* text by '+' characters.
An occurrence overlapping earlier marks is no longer found, and every copy of
a repeated exon is marked. The fold runs as a Spark higher-order
``aggregate`` over the exon array, so it stays on the JVM and costs
exons x length per gene.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exonframe.functions.strings import EXON_SYMBOL, INTRON_SYMBOL, count_chars, regex_literal


def _mark(acc: Column, exon: Column) -> Column:
    return F.replace(acc, exon["sequence"], F.repeat(F.lit(EXON_SYMBOL), F.length(exon["sequence"])))


def replacement_fold(exons: Column | str = "exons", sequence: Column | str = "sequence") -> Column:
    ex = F.col(exons) if isinstance(exons, str) else exons
    seq = F.col(sequence) if isinstance(sequence, str) else sequence
    return F.aggregate(ex, seq, _mark)


def label_mask(exons: Column | str = "exons", sequence: Column | str = "sequence") -> Column:
    """The '+'/'-' mask, one character per character of the sequence."""
    return F.regexp_replace(replacement_fold(exons, sequence), r"[^+]", INTRON_SYMBOL)


def with_mask(genes: DataFrame) -> DataFrame:
    """Add ``mask``, computed once in a projection so later steps reuse it."""
    return genes.withColumn("mask", label_mask())


def exonic_base_counts(masked: DataFrame) -> DataFrame:
    return masked.select(
        "record_key",
        "gene_id",
        F.length("sequence").cast("long").alias("n_bases"),
        count_chars("mask", EXON_SYMBOL).alias("n_exon_bases"),
        F.size("exons").cast("int").alias("n_exons"),
    )


def exon_mask_contribution(genes: DataFrame) -> DataFrame:
    """Per exon of each gene, in labelling order: occurrences replaced and bases newly marked.

    Every occurrence of an exon newly marks as many bases as the exon has other than '+', so one replacement and
    one count a step give both figures. Only an exon of nothing but '+' has its occurrences counted on their own.
    """
    step = F.struct(
        F.col("sequence").alias("m"), count_chars("sequence", EXON_SYMBOL).alias("plus"),
        F.array().cast("array<struct<hits:bigint,marked:bigint>>").alias("stats"),
    )

    def fold(acc: Column, e: Column) -> Column:
        exon, size = e["sequence"], F.length(e["sequence"])
        fresh = size - count_chars(exon, EXON_SYMBOL)

        def state(x: Column) -> Column:
            marked = x["plus"] - acc["plus"]
            hits = F.when(fresh > 0, marked / fresh).otherwise((F.length(x["m"]) - F.length(F.replace(x["m"], exon, F.lit("")))) / size)
            stat = F.struct(hits.cast("long").alias("hits"), marked.alias("marked"))
            return F.struct(x["m"].alias("m"), x["plus"].alias("plus"), F.array_append(acc["stats"], stat).alias("stats"))

        after = F.transform(F.array(_mark(acc["m"], e)), lambda m: F.struct(m.alias("m"), count_chars(m, EXON_SYMBOL).alias("plus")))
        return F.transform(after, state)[0]

    stats = F.aggregate("exons", step, fold)["stats"]
    placed = F.transform(
        "exons",
        lambda e: F.struct(
            e["exon_id"].alias("exon_id"), F.length(e["sequence"]).alias("length"),
            (F.instr(F.col("sequence"), e["sequence"]) - 1).alias("offset"),
        ),
    )
    zipped = F.arrays_zip(placed.alias("e"), stats.alias("s"))
    return genes.select("record_key", "gene_id", F.posexplode(zipped).alias("exon_index", "z")).select(
        "record_key",
        F.col("exon_index").cast("int").alias("exon_index"),
        "gene_id",
        F.col("z.e.exon_id").alias("exon_id"),
        F.col("z.e.length").cast("int").alias("exon_length"),
        F.col("z.e.offset").cast("int").alias("offset"),
        F.col("z.s.hits").cast("int").alias("n_matches"),
        F.col("z.s.marked").alias("n_marked"),
    )


def run_lengths(text: Column) -> Column:
    """Lengths-and-symbols of the maximal runs of '+' and of non-'+' characters, in order."""
    runs = F.split(text, r"(?<=\+)(?=[^+])|(?<=[^+])(?=\+)", -1)
    return F.filter(
        F.transform(runs, lambda r: F.struct(F.length(r).alias("len"), (F.substring(r, 1, 1) == EXON_SYMBOL).alias("plus"))),
        lambda r: r["len"] > 0,
    )


def plus_segments(df: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """Maximal runs of '+' in ``text_col``: ``keys + (seg_start, seg_end, seg_length)``.

    Runs are exploded to small integer rows and positioned with a running sum
    over the runs of one text, so no text is copied per run.
    """
    exploded = df.select(*keys, F.posexplode(run_lengths(F.col(text_col))).alias("_run_idx", "_run"))
    w = Window.partitionBy(*keys).orderBy("_run_idx").rowsBetween(Window.unboundedPreceding, -1)
    placed = exploded.select(
        *keys,
        F.coalesce(F.sum("_run.len").over(w), F.lit(0)).alias("seg_start"),
        F.col("_run.len").alias("seg_length"),
        F.col("_run.plus").alias("_plus"),
    )
    return placed.filter("_plus").select(
        *keys,
        F.col("seg_start").cast("int").alias("seg_start"),
        (F.col("seg_start") + F.col("seg_length")).cast("int").alias("seg_end"),
        F.col("seg_length").cast("int").alias("seg_length"),
    )


def with_segment_texts(genes: DataFrame, masks: DataFrame) -> DataFrame:
    """Add ``exons`` to genes: the '+' runs of their masks as ``(seg_start, seg_end, sequence)`` in order, or none.

    A gene is cut into short pieces once and each run is taken from the pieces it spans, so time grows with the
    length of the gene and not with that times the number of runs.
    """
    size = 256
    runs = plus_segments(masks, "mask", ["record_key"]).groupBy("record_key").agg(
        F.array_sort(F.collect_list(F.struct("seg_start", "seg_end"))).alias("runs")
    )

    def cut(pieces: Column, run: Column) -> Column:
        first, last = (F.floor(run[side] / size).cast("int") for side in ("seg_start", "seg_end"))
        spanned = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
        text = F.substr(spanned, run["seg_start"] - first * size + 1, run["seg_end"] - run["seg_start"])
        return F.struct(run["seg_start"].alias("seg_start"), run["seg_end"].alias("seg_end"), text.alias("sequence"))

    pieces = F.regexp_extract_all("sequence", F.lit(f"(?s).{{1,{size}}}"), 0)
    known = F.coalesce("runs", F.array().cast("array<struct<seg_start:int,seg_end:int>>"))
    exons = F.transform(F.array(pieces), lambda p: F.transform(known, lambda run: cut(p, run)))[0]
    return genes.join(runs, "record_key", "left").withColumn("exons", exons).drop("runs")


def mask_segments(masked: DataFrame) -> DataFrame:
    segs = plus_segments(masked, "mask", ["record_key", "gene_id"])
    return segs.select("record_key", "seg_start", "gene_id", "seg_end", "seg_length")


def _mask_pieces(mask: Column) -> Column:
    """The runs of a mask as pieces (see :func:`_compare_with_mask`), in a group of their own."""
    return F.transform(
        run_lengths(mask),
        lambda run, k: F.struct(
            F.lit(-1).alias("grp"), k.alias("k"), F.lit(0).cast("long").alias("at"), run["len"].alias("len"),
            F.when(run["plus"], run["len"]).otherwise(0).cast("long").alias("width"),
        ),
    )


def _exon_pieces() -> Column:
    """Every start of every exon sequence in its gene, overlapping starts included, as pieces.

    The sequence is split before each position where the exon begins (a zero-width look-ahead), so the lengths of
    the parts give the starts.
    """

    def parts(exon: Column, grp: Column) -> Column:
        cut = F.split(F.col("sequence"), F.concat(F.lit("(?="), regex_literal(exon), F.lit(")")), -1)
        return F.transform(
            cut,
            lambda part, k: F.struct(
                grp.alias("grp"), k.alias("k"), F.lit(0).cast("long").alias("at"), F.length(part).alias("len"),
                F.when((k > 0) | F.startswith(F.col("sequence"), exon), F.length(exon)).otherwise(0).cast("long").alias("width"),
            ),
        )

    return F.flatten(F.transform(F.array_distinct(F.transform("exons", lambda e: e["sequence"])), parts))


def _interval_pieces(intervals: Column, length: Column) -> Column:
    """Intervals ``(first, past)``, cut to the gene, as pieces; each is a group of its own."""

    def piece(i: Column, grp: Column) -> Column:
        first, past = F.greatest(i["first"], F.lit(0)), F.least(i["past"], length)
        return F.struct(
            grp.alias("grp"), F.lit(0).alias("k"), F.least(first, length).cast("long").alias("at"), F.lit(0).alias("len"),
            F.greatest(past - first, F.lit(0)).cast("long").alias("width"),
        )

    return F.transform(intervals, piece)


def _compare_with_mask(masked: DataFrame, pieces: Column) -> DataFrame:
    """Per gene: bases, '+' bases, bases that ``pieces`` cover, and those only one of the two has.

    A piece ``(grp, k, at, len, width)`` covers ``width`` bases from ``at`` plus the lengths of the earlier pieces of
    its group. One generator a gene gives these small rows, so neither the gene nor its mask is copied. They are spread
    by gene once; then a sweep over the ends of the pieces says how long each stretch is and what covers it.
    """
    small = masked.select(
        "record_key", "gene_id", F.length("sequence").cast("long").alias("n_bases"),
        F.inline_outer(F.concat(_mask_pieces(F.col("mask")), pieces)),
    ).repartition("record_key")
    earlier = Window.partitionBy("record_key", "grp").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("at") + F.coalesce(F.sum("len").over(earlier), F.lit(0))
    placed = small.withColumn("start", start).withColumn("is_mask", F.col("grp") == -1)

    def edge(x: Column, step: int) -> Column:
        step = F.when(F.col("width") > 0, step).otherwise(0)
        mask = F.when(F.col("is_mask"), step).otherwise(0)
        return F.struct(x.alias("x"), mask.alias("dm"), (step - mask).alias("dc"))

    edges = placed.select(
        "record_key", "gene_id", "n_bases", F.inline(F.array(edge(F.col("start"), 1), edge(F.col("start") + F.col("width"), -1)))
    )
    depths = edges.groupBy("record_key", "gene_id", "n_bases", "x").agg(F.sum("dm").alias("dm"), F.sum("dc").alias("dc"))
    along = Window.partitionBy("record_key").orderBy("x")
    swept = depths.select(
        "record_key", "gene_id", "n_bases",
        (F.lead("x").over(along) - F.col("x")).alias("span"),
        (F.sum("dm").over(along) > 0).alias("marked"),
        (F.sum("dc").over(along) > 0).alias("covered"),
    )

    def bases(which: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("span"))), F.lit(0)).cast("long").alias(name)

    marked, covered = F.col("marked"), F.col("covered")
    return swept.groupBy("record_key", "gene_id", "n_bases").agg(
        bases(marked, "n_mask"), bases(covered, "n_covered"),
        bases(covered & ~marked, "n_covered_only"), bases(marked & ~covered, "n_mask_only"),
    )


def mask_vs_interval_union(masked: DataFrame) -> DataFrame:
    """Compare the replacement mask with the union of all exon occurrences."""
    return _compare_with_mask(masked, _exon_pieces()).select(
        "record_key", "gene_id", "n_bases", "n_mask", F.col("n_covered").alias("n_union"),
        F.col("n_covered_only").alias("n_union_only"), "n_mask_only",
    )


def annotated_intervals(positions: DataFrame) -> DataFrame:
    """``(gene_id, intervals)``: the distinct exon intervals ``(first, past)`` of each gene, from 0 in reading direction.

    Rows of no known strand are left out. Intervals may reach past the ends of their gene.
    """
    first = F.when(F.col("strand") == 1, F.col("exon_start") - F.col("gene_start")).when(
        F.col("strand") == -1, F.col("gene_end") - F.col("exon_end")
    )
    interval = F.struct(first.alias("first"), (first + F.col("exon_end") - F.col("exon_start") + 1).alias("past"))
    return positions.where(first.isNotNull()).groupBy("gene_id").agg(F.collect_set(interval).alias("intervals"))


def mask_vs_coordinates(masked: DataFrame, positions: DataFrame) -> DataFrame:
    """Compare the replacement mask with exon coordinates on the chromosome, counted in reading direction.

    Repeated position rows count once; parts outside the gene, and rows of no known strand, cover nothing.
    """
    placed = masked.join(annotated_intervals(positions), "gene_id", "left")
    none = F.array().cast("array<struct<first:bigint,past:bigint>>")
    intervals = _interval_pieces(F.coalesce("intervals", none), F.length("sequence"))
    return _compare_with_mask(placed, intervals).select(
        "record_key", "gene_id", "n_bases", F.col("n_covered").alias("n_annotated"), "n_mask",
        F.col("n_covered_only").alias("n_annotated_only"), "n_mask_only",
    )
