"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints at most `MAX_BITS` differing bits apart are linked. To find them without comparing all
pairs, a fingerprint is mapped to a point whose coordinates are the bit counts of its 32 two-bit
segments. Changing one bit moves the point by one step along one axis, so the Manhattan distance of
two points never exceeds the bit distance of their fingerprints. Two points within three steps
differ in three coordinates at most. With the axes dealt into six blocks, they therefore lie in the
same grid cell of at least one of the twenty subspaces that three blocks span. An equality join on
the cells finds every candidate, and the bit distance itself decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exonframe.operators.components import smallest_linked
from exonframe.llm.texts import Texts, map_texts
from exonframe.session import shared_checkpoints

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42

_BLOCKS = 6
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned 64-bit integer.

    Capitals A-Z are lowered. Words are runs of characters other than ASCII white space. Each
    shingle of consecutive words, repeats included, votes with the bits of its XXH64; a bit is
    set when over half of the shingles have it. A shorter text is one shingle; a text without
    words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
    rows = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for first in range(0, len(rows), _HASHES_AT_ONCE):
        votes += np.unpackbits(rows[first : first + _HASHES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(rows)).tobytes(), "big")


def fingerprints(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The columns `keep` and `simhash` (long, the fingerprint's bits) for every row."""

    def start():
        def apply(texts: Texts) -> list[pa.Array]:
            return [pa.array(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))]

        return apply

    return map_texts(docs, keep, text_column, start, "simhash long")


def segment_counts(fingerprint: Column) -> Column:
    """The 32 two-bit segments' bit counts, packed into the places of their segments."""
    every_second = F.lit(0x5555555555555555)
    low = fingerprint.bitwiseAND(every_second)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(every_second)
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _subspaces() -> list[int]:
    """For each choice of three blocks of axes, the mask of their segments as a signed 64-bit integer."""
    blocks = [sum(3 << (2 * s) for s in range(b, 32, _BLOCKS)) for b in range(_BLOCKS)]
    masks = [sum(blocks[b] for b in chosen) for chosen in combinations(range(_BLOCKS), _BLOCKS - MAX_BITS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, column: str = "simhash") -> DataFrame:
    """(a, b): distinct fingerprints of `prints`, a < b, at most `MAX_BITS` differing bits apart."""
    masks = F.array(*[F.lit(m) for m in _subspaces()])
    cells = (
        prints.select(F.col(column).alias("print"))
        .distinct()
        .select("print", F.posexplode(masks).alias("subspace", "mask"))
        .select("print", "subspace", segment_counts(F.col("print")).bitwiseAND(F.col("mask")).alias("cell"))
    )
    left, right = cells.withColumnRenamed("print", "a"), cells.withColumnRenamed("print", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    return left.join(right, ["subspace", "cell"]).where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def grouped(prints: DataFrame, id_column: str) -> DataFrame:
    """`prints` with its group's `root` fingerprint and `component_id`, the smallest id in the group."""
    nodes = prints.groupBy("simhash").agg(F.min(id_column).alias("least_id"))
    roots = smallest_linked(close_pairs(prints)).withColumnRenamed("node", "simhash")
    rooted = nodes.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("simhash", "root", "component_id"), "simhash")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of `docs`.

    `fingerprint` is 16 lowercase hex digits. `component_id` is the smallest id that a row reaches
    over links, its own included; it is null only where every id of the component is. Texts with
    equal fingerprints are one node, so a text copied any number of times adds no pairs. Null and
    blank texts share fingerprint zero and are linked like others. Repeated rows are returned as
    often as they occur. Other columns of `docs` are not read.
    """
    shared_checkpoints(docs.sparkSession)
    prints = fingerprints(docs, [id_column], text_column, shingle_words).checkpoint()
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return grouped(prints, id_column).select(id_column, fingerprint, "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of `docs`, all columns unchanged, for each group of near-duplicates.

    The row with the group's smallest id stays, a null id only where the group has no other. Rows
    that share that id are told apart by two hashes of the whole row, and of wholly equal rows one
    stays. Only the join that applies the choice moves texts, once.
    """
    shared_checkpoints(docs.sparkSession)
    row_key = ["_row_hash", "_row_check"]
    keyed = docs.withColumns({"_row_hash": F.xxhash64(*docs.columns), "_row_check": F.hash(*docs.columns)})
    prints = fingerprints(keyed, [id_column, *row_key], text_column).checkpoint()
    order = F.struct(F.col(id_column).isNull().alias("no_id"), id_column, *row_key)
    chosen = grouped(prints, id_column).groupBy("root").agg(F.min(order).alias("first"))
    return (
        keyed.join(chosen.select(*[f"first.{k}" for k in row_key]), row_key, "left_semi")
        .dropDuplicates(row_key)
        .select(*docs.columns)
    )
