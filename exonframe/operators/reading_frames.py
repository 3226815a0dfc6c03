"""Genes spliced by the coordinates of their exons, and the protein that they can make."""

from __future__ import annotations

import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exonframe.functions.strings import ascii_upper
from exonframe.operators.labels import annotated_intervals

#: The standard genetic code: amino acids of the codons TTT, TTC, TTA, TTG, TCT, ... GGG; '*' is a stop.
AMINO_ACIDS = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
CODE = dict(zip(map("".join, itertools.product("TCAG", repeat=3)), AMINO_ACIDS))


def spliced(intervals: Column, sequence: Column) -> Column:
    """The parts of a sequence that the intervals ``(first, past)`` cover, in order, each base once."""
    start = F.struct(F.lit(0).cast("long").alias("reach"), F.lit("").alias("text"))

    def add(done: Column, i: Column) -> Column:
        first, past = F.greatest(done["reach"], i["first"]), F.greatest(done["reach"], i["past"])
        part = sequence.substr((first + 1).cast("int"), F.greatest(past - first, F.lit(0)).cast("int"))
        return F.struct(past.alias("reach"), F.concat(done["text"], part).alias("text"))

    return F.aggregate(F.array_sort(intervals), start, add, lambda done: done["text"])


def longest_reading_frame(text: str) -> tuple[int, int, str] | None:
    """``(start, end, protein)`` of the longest run of codons from an ATG to its first stop, the first of equals."""
    best = None
    for phase in range(3):
        start, protein = 0, []
        for at in range(phase, len(text) - 2, 3):
            amino = CODE.get(text[at : at + 3], "X")
            if not protein:
                start = at
                if text[at : at + 3] != "ATG":
                    continue
            if amino != "*":
                protein.append(amino)
                continue
            if best is None or (-len(protein), start) < (-len(best[2]), best[0]):
                best = start, at + 3, "".join(protein)
            protein = []
    return best


def spliced_reading_frames(genes: DataFrame, positions: DataFrame) -> DataFrame:
    """Per gene record, the length of its spliced sequence and its longest open reading frame; nulls if it has none.

    Coordinates count as in :func:`~exonframe.operators.labels.mask_vs_coordinates`. Only the spliced text leaves the JVM.
    """

    @F.pandas_udf("orf_start int, orf_end int, protein string")
    def translate(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([longest_reading_frame(t) or (None, None, None) for t in texts], columns=["orf_start", "orf_end", "protein"], dtype=object)
        return found.astype({"orf_start": "Int32", "orf_end": "Int32"})

    none = F.array().cast("array<struct<first:bigint,past:bigint>>")
    joined = genes.select("record_key", "gene_id", "sequence").join(annotated_intervals(positions), "gene_id", "left")
    text = ascii_upper(spliced(F.coalesce("intervals", none), F.col("sequence")))
    return joined.select("record_key", "gene_id", text.alias("text")).select(
        "record_key", "gene_id", F.length("text").cast("long").alias("n_spliced"), translate("text").alias("orf")
    ).select("record_key", "gene_id", "n_spliced", "orf.*")
