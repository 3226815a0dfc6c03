"""Rebuild FASTA-style records from export files stored line by line.

A line table holds ``(file_name, line_pos, text)``; a file is its lines in
``line_pos`` order, each followed by a newline. Every ``>`` character starts a
record, wherever it stands in a line, and text before a file's first ``>`` is a
record of its own.

Finding the record a line belongs to is an as-of lookup: the latest ``>`` at or
before the line in the same file. A window over a whole file would put one
file in one task, and one export file can hold a tenth of all lines, so the
lookup is split in two levels:

1. lines are grouped into blocks of ``block_lines`` consecutive positions; a
   window inside each (file, block) finds the latest start earlier in the block;
2. a small table with one row per block carries the latest start of all
   earlier blocks, found with a window over blocks only (lines / block_lines
   rows per file).

Pieces of text are then keyed by their record and concatenated per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exonframe.functions.strings import trim_control

DEFAULT_BLOCK_LINES = 1 << 16

_START = "struct<p:bigint,c:int>"


def _split_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """One row per line: its parts between '>' and the line's last record start."""
    parts = F.split(F.concat(F.col("text"), F.lit("\n")), ">", -1)
    n_parts = F.size("parts")
    last_idx = F.length(F.array_join(F.slice("parts", 1, n_parts - 1), ">"))
    return (
        lines.select("file_name", "line_pos", parts.alias("parts"))
        .withColumn("blk", F.floor(F.col("line_pos") / F.lit(block_lines)))
        .withColumn(
            "last_start",
            F.when(n_parts > 1, F.struct(F.col("line_pos").alias("p"), last_idx.cast("int").alias("c"))),
        )
    )


def _block_carry(split: DataFrame, open_keys: DataFrame | None) -> DataFrame:
    """Per (file, block): the latest record start before the block and the file's first line."""
    blocks = split.groupBy("file_name", "blk").agg(
        F.max("last_start").alias("blk_last"), F.min("line_pos").alias("blk_min")
    )
    by_file = Window.partitionBy("file_name")
    before = by_file.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        "file_name",
        "blk",
        F.last("blk_last", ignorenulls=True).over(before).alias("carry"),
        F.min("blk_min").over(by_file).alias("file_first"),
    )
    if open_keys is None:
        return carried
    # Lines arriving later in a stream: records still open from earlier input come first.
    return (
        carried.join(open_keys, "file_name", "left")
        .select(
            "file_name",
            "blk",
            F.coalesce("carry", "open_key").alias("carry"),
            F.coalesce("open_first", "file_first").alias("file_first"),
        )
    )


def line_pieces(
    lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES, open_keys: DataFrame | None = None
) -> DataFrame:
    """Cut lines at every '>' and key each piece by the record it belongs to.

    Returns ``(file_name, key struct<p, c>, line_pos, k, piece)``; ``k`` orders
    pieces inside one line. ``open_keys`` optionally gives, per file, the key of
    a record left open by earlier lines (``open_key``) and that file's first
    line position (``open_first``).
    """
    split = _split_lines(lines, block_lines)
    carry = _block_carry(split, open_keys)
    in_block = Window.partitionBy("file_name", "blk").orderBy("line_pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev = F.coalesce(
        F.last("last_start", ignorenulls=True).over(in_block),
        F.col("carry"),
        F.struct(F.col("file_first").alias("p"), F.lit(-1).alias("c")),
    )
    keyed = split.join(carry, ["file_name", "blk"]).select(
        "file_name", "line_pos", "parts", prev.alias("prev")
    )
    # For part i >= 1: the index of the '>' before it is the length of parts[0..i-1] joined by '>'.
    exploded = keyed.select(
        "file_name",
        "line_pos",
        "prev",
        F.posexplode(
            F.transform(
                "parts",
                lambda p, i: F.struct(
                    p.alias("piece"), F.length(F.array_join(F.slice("parts", 1, i), ">")).cast("int").alias("c")
                ),
            )
        ).alias("k", "part"),
    )
    key = F.when(F.col("k") == 0, F.col("prev")).otherwise(
        F.struct(F.col("line_pos").alias("p"), F.col("part.c").alias("c"))
    )
    return exploded.select("file_name", key.cast(_START).alias("key"), "line_pos", "k", F.col("part.piece").alias("piece"))


def concat_pieces(pieces: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Concatenate pieces per record in (line_pos, k) order: ``(file_name, key, raw)``."""
    keys = ["file_name", "key"] + (extra_keys or [])
    ordered = F.array_sort(F.collect_list(F.struct("line_pos", "k", "piece")))
    return pieces.groupBy(*keys).agg(F.array_join(F.transform(ordered, lambda x: x["piece"]), "").alias("raw"))


def record_key(file_name: Column, key: Column) -> Column:
    return F.concat_ws(":", file_name, key["p"].cast("string"), key["c"].cast("string"))


def text_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of a text file or a folder of them, plain or gzip-compressed.

    The reader itself ends a row at every '>', so a row is one record, whichever input splits it spans, and
    nothing is shuffled. ``record_key`` is the file's name, the start of the input split and a number unique to
    the record. It identifies a record within one read, not across reads with other split sizes.
    """
    raw = spark.read.text(path, lineSep=">").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.struct(F.col("_metadata.file_block_start").alias("p"), F.monotonically_increasing_id().alias("c")).alias("key"),
        F.col("value").alias("raw"),
    )
    return finish_records(raw)


def finish_records(raw: DataFrame) -> DataFrame:
    """Trim raw record text and cut it into header and sequence; empty records are dropped."""
    text = trim_control("raw")
    trimmed = raw.select("file_name", "key", text.alias("rec")).filter(F.col("rec") != "")
    nl = F.instr("rec", "\n")
    header = F.when(nl > 0, F.substring_index("rec", "\n", 1)).otherwise(F.col("rec"))
    rest = F.when(nl > 0, F.substr("rec", nl + 1)).otherwise(F.lit(""))
    return trimmed.select(
        record_key(F.col("file_name"), F.col("key")).alias("record_key"),
        "file_name",
        F.translate(header, "\r", "").alias("header"),
        F.translate(rest, "\r\n", "").alias("sequence"),
    )


def fasta_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """All records of a line table: ``(record_key, file_name, header, sequence)``.

    ``record_key`` is ``file_name:line_pos:char`` of the record's '>' (0-based
    character index in its line); text before a file's first '>' gets the first
    line's position and -1. Repeated records stay separate rows.
    """
    return finish_records(concat_pieces(line_pieces(lines, block_lines)))


def scan_fasta_records(
    gene_lines: DataFrame, exon_lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Records of both exports, tagged ``kind`` 'genes' or 'exons'."""
    cols = ["kind", "record_key", "file_name", "header", "sequence"]
    genes = fasta_records(gene_lines, block_lines).withColumn("kind", F.lit("genes")).select(cols)
    exons = fasta_records(exon_lines, block_lines).withColumn("kind", F.lit("exons")).select(cols)
    return genes.unionByName(exons)
