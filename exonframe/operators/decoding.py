"""The most probable exon and intron labelling of whole genes, decoded by many tasks.

A gene is cut into chunks. What a chunk adds to a path's score depends only on the labels before and at the end
of it, a table of two by two best scores. Such tables combine like matrices, with the maximum for the sum and the
sum for the product. Folding them from the end of a gene gives the value of either label at every border, and then all
chunks are decoded side by side, once for each label that may come before. One more fold picks the paths that meet.

Scores are kept as whole multiples of 2^-36. Their sums are exact and don't depend on how a gene is cut, so ties
are ties.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exonframe.operators import frames as FR
from exonframe.operators import labels as LB
from exonframe.session import stored

#: Successive bases in a word; each depends on those before it.
WORD = 6
CHUNK = 2048
LABELS = "-+"

_WORDS = 4**WORD
_UNIT = 2.0**36
_NEVER = -(2**62)
_MOVES = 2 * _WORDS  # counts of moves follow those of words, and counts of first labels come last
_STARTS = _MOVES + 4
_BASE_CODES = np.full(256, 4, np.uint8)
_BASE_CODES[[ord(c) for c in "ACGT"]] = range(4)


@dataclass(frozen=True)
class LabelModel:
    """Log probabilities in units of 2^-36: of a first label, a next label, and a word's last base; 0 for no word."""

    start: np.ndarray  # label
    move: np.ndarray  # label before, label
    base: np.ndarray  # label, word


def _text_codes(texts: list[str], width: int) -> np.ndarray:
    padded = "".join([t.ljust(width, "X") for t in texts]).encode("latin-1", "replace")
    return np.frombuffer(padded, np.uint8).reshape(len(texts), width)


def _words(windows: list[str], size: int) -> np.ndarray:
    """The word that ends at each of the first `size` positions of the chunks, `_WORDS` where a base is missing or unknown."""
    codes = _BASE_CODES[_text_codes(windows, size + 2 * (WORD - 1))]
    words, unknown = np.zeros((len(windows), size), np.int32), np.zeros((len(windows), size), bool)
    for k in range(WORD):
        column = codes[:, k : k + size]
        words = words * 4 + column
        unknown |= column == 4
    return np.where(unknown, _WORDS, words)


def _chunks(genes: DataFrame, chunk: int, with_labels: bool) -> DataFrame:
    return FR.frame_chunks(genes, WORD - 1, chunk, ["record_key", "gene_id"], with_labels)


def learn(masked: DataFrame, chunk: int = CHUNK) -> LabelModel:
    """Counts first labels, moves and words over all labelled genes, each one up. No gene is an error."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_STARTS + 2, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            lengths = batch["n_pos"].to_pylist()
            words = _words(batch["window"].to_pylist(), max(lengths))
            # the label before the chunk, a blank at the start of a gene, then those of its positions
            labels = _text_codes([m[: n + 1] for m, n in zip(batch["marks"].to_pylist(), lengths)], max(lengths) + 1)
            plus, known = (labels == ord("+")).astype(np.int64), labels != ord("X")
            here, inside = plus[:, 1:], known[:, 1:]
            first = labels[:, :-1] == ord(" ")
            total[:_MOVES] += np.bincount((here * _WORDS + words)[inside & (words < _WORDS)], minlength=_MOVES)
            total[_MOVES:_STARTS] += np.bincount((2 * plus[:, :-1] + here)[inside & ~first], minlength=4)
            total[_STARTS:] += np.bincount(here[inside & first], minlength=2)
        (seen,) = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["what", "n"])

    # One row for each kind of count, 8,198 at most, whatever the number of genes.
    rows = _chunks(masked, chunk, True).select("window", "marks", "n_pos").mapInArrow(count, "what long, n long")
    counts = np.zeros(_STARTS + 2)
    for row in rows.groupBy("what").agg(F.sum("n").alias("n")).collect():
        counts[row["what"]] = row["n"]
    if not counts[_STARTS:].sum():
        raise ValueError("no training genes: the training split is empty")

    def shares(n: np.ndarray) -> np.ndarray:
        logs = np.log((n + 1) / (n.sum(axis=-1, keepdims=True) + n.shape[-1]))
        return np.rint(logs * _UNIT).astype(np.int64)

    base = shares(counts[:_MOVES].reshape(2, -1, 4)).reshape(2, -1)
    return LabelModel(shares(counts[_STARTS:]), shares(counts[_MOVES:_STARTS].reshape(2, 2)), np.pad(base, ((0, 0), (0, 1))))


def _backward(model: LabelModel, batch: pa.RecordBatch, ends: np.ndarray, choices: np.ndarray | None = None) -> np.ndarray:
    """Best scores from before a chunk to its end, given those at its end: (chunk, case, label before).

    `ends` is (chunk, case, last label). `choices`, if given, receives whether the next label is '+' after
    either label: (position, chunk, label before). Of equal paths the one with '-' first is taken.
    """
    lengths = batch["n_pos"].to_numpy()
    words = _words(batch["window"].to_pylist(), int(lengths.max()))
    first = (batch["chunk_idx"].to_numpy() == 0)[:, None, None]
    values = ends
    for j in range(words.shape[1] - 1, -1, -1):
        onward = values + model.base[:, words[:, j]].T[:, None, :]
        move = np.where(first, model.start, model.move) if j == 0 else model.move[None]
        minus = onward[:, :, 0, None] + move[:, None, :, 0]
        plus = onward[:, :, 1, None] + move[:, None, :, 1]
        inside = (j < lengths)[:, None, None]
        values = np.where(inside, np.maximum(minus, plus), values)
        if choices is not None:
            choices[j] = (plus > minus)[:, 0]
    return np.maximum(values, _NEVER)


def _border_tables(chunks: DataFrame, model: LabelModel) -> DataFrame:
    """``(record_key, chunk_idx, best)``: scores from '-' to '-', '-' to '+', '+' to '-' and '+' to '+'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ends = np.broadcast_to(np.where(np.eye(2, dtype=bool), 0, _NEVER), (len(batch), 2, 2))
                best = _backward(model, batch, ends).transpose(0, 2, 1).reshape(-1, 4)
                yield pa.RecordBatch.from_arrays([batch["record_key"], batch["chunk_idx"], pa.array(list(best))], ["record_key", "chunk_idx", "best"])

    return chunks.mapInArrow(run, "record_key string, chunk_idx int, best array<long>")


def _border_values(tables: DataFrame) -> DataFrame:
    """``(record_key, chunk_idx, ends, score)``: the best score from the end of each chunk to that of the gene, after
    either label, and the best of the whole gene. Folds one short row a chunk, from the last to the first."""
    zero = F.struct(F.lit(0).cast("long").alias("minus"), F.lit(0).cast("long").alias("plus"))
    kind = "array<struct<chunk_idx:int,minus:bigint,plus:bigint>>"
    nothing = F.struct(zero.alias("after"), F.array().cast(kind).alias("ends"))

    def fold(done: Column, chunk: Column) -> Column:
        after, best = done["after"], chunk["best"]
        before = F.struct(*[
            F.greatest(best[k] + after["minus"], best[k + 1] + after["plus"]).alias(name) for k, name in ((0, "minus"), (2, "plus"))
        ])
        end = F.struct(chunk["chunk_idx"].alias("chunk_idx"), after["minus"].alias("minus"), after["plus"].alias("plus"))
        return F.struct(before.alias("after"), F.array_append(done["ends"], end).alias("ends"))

    ordered = F.reverse(F.array_sort(F.collect_list(F.struct("chunk_idx", "best"))))
    folded = tables.groupBy("record_key").agg(ordered.alias("chunks")).select("record_key", F.aggregate("chunks", nothing, fold).alias("f"))
    # Before the first position both labels lead to the same start, so either value is the gene's.
    return folded.select("record_key", (F.col("f.after.minus") / F.lit(_UNIT)).alias("score"), F.inline("f.ends")).select(
        "record_key", "chunk_idx", "score", F.array("minus", "plus").alias("ends")
    )


def _paths(chunks: DataFrame, model: LabelModel) -> DataFrame:
    """``(record_key, gene_id, score, chunk_idx, after_minus, after_plus)``: the best labels of each chunk after either label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            n, size, every = len(batch), max(batch["n_pos"].to_pylist()), np.arange(len(batch))[:, None]
            choices = np.zeros((size, n, 2), bool)
            _backward(model, batch, np.array(batch["ends"].to_pylist(), np.int64)[:, None, :], choices)
            label, path = np.broadcast_to(np.arange(2), (n, 2)), np.empty((n, 2, size), np.uint8)
            for j in range(size):
                label = choices[j][every, label].astype(np.int64)
                path[:, :, j] = label
            signs = np.frombuffer(LABELS.encode(), np.uint8)[path]
            texts = [[signs[row, case, :length].tobytes().decode() for row, length in enumerate(batch["n_pos"].to_pylist())] for case in (0, 1)]
            kept = ["record_key", "gene_id", "score", "chunk_idx"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], *map(pa.array, texts)], [*kept, "after_minus", "after_plus"])

    return chunks.mapInArrow(
        run, "record_key string, gene_id string, score double, chunk_idx int, after_minus string, after_plus string"
    )


def _joined(paths: DataFrame) -> DataFrame:
    """``(record_key, gene_id, score, mask)``: each gene's chunks put together, each after the label that the last one ends with."""
    pieces = F.array_sort(F.collect_list(F.struct("chunk_idx", "after_minus", "after_plus")))
    ends = F.transform("pieces", lambda p: F.struct(F.right(p["after_minus"], F.lit(1)).alias("minus"), F.right(p["after_plus"], F.lit(1)).alias("plus")))

    def follow(done: Column, end: Column) -> Column:
        return F.array_append(done, F.when(F.element_at(done, -1) == "+", end["plus"]).otherwise(end["minus"]))

    before = F.aggregate(ends, F.array(F.lit("-")), follow)
    gathered = paths.groupBy("record_key", "gene_id", "score").agg(pieces.alias("pieces")).withColumn("before", before)
    chosen = F.transform("pieces", lambda p, i: F.when(F.get("before", i) == "+", p["after_plus"]).otherwise(p["after_minus"]))
    return gathered.select("record_key", "gene_id", "score", F.array_join(chosen, "").alias("mask"))


def decode(genes: DataFrame, model: LabelModel, chunk: int = CHUNK) -> DataFrame:
    """``(record_key, gene_id, score, exons)``: the log probability of each gene's best labelling and its '+' runs.

    Record keys must not repeat. Genes without a base give no row. Of equally probable labellings, the one with '-' at
    the first difference is taken. The length of a chunk changes no result.
    """
    chunks = stored(_chunks(genes, chunk, False).select("record_key", "gene_id", "chunk_idx", "n_pos", "window"), "gene-chunks")
    borders = _border_values(_border_tables(chunks, model))
    masks = stored(_joined(_paths(chunks.join(borders, ["record_key", "chunk_idx"]), model)), "decoded-masks")
    runs = LB.plus_segments(masks, "mask", ["record_key"]).groupBy("record_key").agg(
        F.array_sort(F.collect_list(F.struct("seg_start", "seg_end"))).alias("exons")
    )
    none = F.array().cast("array<struct<seg_start:int,seg_end:int>>")
    return masks.join(runs, "record_key", "left").select("record_key", "gene_id", "score", F.coalesce("exons", none).alias("exons"))
