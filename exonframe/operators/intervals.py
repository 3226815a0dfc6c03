"""Overlaps of intervals by an equality join on bins, whatever the intervals' lengths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bin widths as powers of two. An interval lies in the bins of the least width that is not below its length, two at most.
WIDTHS = tuple(range(8, 63, 3))


def _with_bins(intervals: DataFrame, wider: bool) -> DataFrame:
    """A row for each bin of an interval: of its own width, or of that and all wider ones."""
    length = F.col("iv.end") - F.col("iv.start") + 1
    own = F.array_min(F.filter(F.array(*map(F.lit, WIDTHS)), lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), w) >= length))
    widths = F.filter(F.array(*map(F.lit, WIDTHS)), lambda w: w >= F.col("own")) if wider else F.array("own")

    def bin_of(end: str) -> Column:
        return F.call_function("shiftright", F.col(f"iv.{end}"), F.col("width"))

    spread = intervals.withColumn("own", own).withColumn("width", F.explode(widths))
    return spread.withColumn("bin", F.explode(F.sequence(bin_of("start"), bin_of("end"))))


def overlapping_pairs(intervals: DataFrame, group: list[str]) -> DataFrame:
    """``group + (a, b, n_shared)``: each pair of different intervals of a group that share a place, once.

    ``intervals`` has the group's columns and a struct ``iv`` whose fields ``start`` and ``end``, both included, say
    where it lies; ``a`` is the smaller struct. Repeated rows count once and intervals that end before they start
    not at all. An interval meets the longer ones in their bins, and a pair counts in the bin where the later of the two starts.
    """
    whole = intervals.select(*group, "iv").where("iv.start <= iv.end").distinct()
    long = _with_bins(whole, wider=False).select(*group, "width", "bin", F.col("iv").alias("x"))
    short = _with_bins(whole, wider=True).select(*group, "width", "bin", F.col("iv").alias("y"), F.col("own").alias("y_own"))
    start, end = F.greatest("x.start", "y.start"), F.least("x.end", "y.end")
    met = long.join(short, [*group, "width", "bin"]).where(
        (start <= end) & (F.call_function("shiftright", start, F.col("width")) == F.col("bin"))
        & ((F.col("y_own") < F.col("width")) | (F.col("x") < F.col("y")))
    )
    return met.select(*group, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), (end - start + 1).alias("n_shared"))
