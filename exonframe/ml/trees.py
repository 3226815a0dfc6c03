"""Growing a decision tree on frames that are never kept.

A base lies in ``2r + 1`` frames, so coded frames take a hundred times the space of their genes. Here only chunks of
genes are cached, at about two bytes a base. Each level of the tree takes one pass over them: a task sends its frames down
the levels known so far, and counts codes by node, label and position. Only these counts are shuffled. Their number
depends on the tree and the vocabulary and not on the genes.

Splits are chosen as Spark's ``DecisionTreeClassifier`` does it, and the result is its model. It differs in one point: codes
that are rare enough to be missing in a sample of frames get their thresholds, too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frames that are counted at once, so that their arrays stay small.
STEP = 1 << 18
#: Codes of neighbouring positions are counted together while they have at most so many combinations.
COMBINED = 512
#: An impurity below this is none.
PURE = 2.0**-52


def _lookup(symbols: list[str]) -> np.ndarray:
    """The place of each one-character symbol in the list, by code point."""
    table = np.zeros(0x110000, np.int64)
    for code, symbol in reversed(list(enumerate(symbols))):
        table[ord(symbol)] = code
    return table


def _points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


class _Level:
    """Counts codes by open node, label and position. ``splits`` maps inner nodes to ``(position, last code on the left)``."""

    def __init__(self, size: int, n_codes: int, n_labels: int, splits: dict[int, tuple[int, int]], nodes: list[int]):
        self.size, self.n_codes, self.n_labels, self.nodes = size, n_codes, n_labels, nodes
        self.depth = nodes[0].bit_length() - 1
        self.position, self.last_left = np.full(2 << self.depth, -1), np.zeros(2 << self.depth, np.int64)
        for node, split in splits.items():
            self.position[node], self.last_left[node] = split
        self.slot = np.full(2 << self.depth, -1)
        self.slot[nodes] = np.arange(len(nodes))
        self.together = max(k for k in range(1, size + 1) if k == 1 or n_codes**k <= COMBINED)
        self.totals = [
            np.zeros(len(nodes) * n_labels * n_codes ** min(self.together, size - p), np.int64) for p in range(0, size, self.together)
        ]

    def add(self, codes: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> None:
        node = np.ones(len(starts), np.int64)
        for _ in range(self.depth):
            position = self.position[node]
            inner = position >= 0
            if not inner.all():
                node, starts, labels, position = node[inner], starts[inner], labels[inner], position[inner]
            node = 2 * node + (codes[starts + position] > self.last_left[node])
        slot = self.slot[node]
        if (slot < 0).any():
            starts, labels, slot = starts[slot >= 0], labels[slot >= 0], slot[slot >= 0]
        group = slot * self.n_labels + labels
        for total, p in zip(self.totals, range(0, self.size, self.together)):
            width = min(self.together, self.size - p)
            n = len(codes) - width + 1
            combined = codes[:n]
            for k in range(1, width):
                combined = combined * self.n_codes + codes[k : n + k]
            total += np.bincount(group * self.n_codes**width + combined[starts + p], minlength=len(total))

    def counts(self) -> np.ndarray:
        """By node, label, position and code."""
        shape = len(self.nodes), self.n_labels
        found = []
        for total, p in zip(self.totals, range(0, self.size, self.together)):
            width = min(self.together, self.size - p)
            joint = total.reshape(*shape, *[self.n_codes] * width)
            found += [joint.sum(axis=tuple(2 + k for k in range(width) if k != own)) for own in range(width)]
        return np.stack(found, axis=2)


def code_counts(
    chunks: DataFrame, size: int, symbols: list[str], labels: list[str], splits: dict[int, tuple[int, int]], nodes: list[int]
) -> np.ndarray:
    """How many frames of each open node have a label and, at a position, a code: by node, label, position and code.

    ``chunks`` holds ``window`` and ``labels`` as :func:`frames.frame_chunks` makes them. Nodes are numbered so that those
    below ``n`` are ``2n`` and ``2n + 1``; all of ``nodes`` lie on one level.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = _Level(size, len(symbols), len(labels), splits, nodes)
        code_of, label_of = _lookup(symbols), _lookup(labels)
        for batch in batches:
            windows, marks = (batch.column(name).to_pylist() for name in ("window", "labels"))
            step = max(1, STEP // max(map(len, windows), default=1))
            for k in range(0, len(windows), step):
                lengths = np.array([len(text) for text in marks[k : k + step]])
                # Before a chunk's first frame lie all earlier frames, and the ``size - 1`` more symbols of each earlier window.
                starts = np.arange(lengths.sum()) + np.repeat(np.arange(len(lengths)) * (size - 1), lengths)
                level.add(code_of[_points(windows[k : k + step])], starts, label_of[_points(marks[k : k + step])])
        counts = level.counts().ravel()
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(counts[cell], pa.int64())], ["cell", "n"])

    summed = chunks.select("window", "labels").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(nodes) * len(labels) * size * len(symbols), np.int64)
    counts[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return counts.reshape(len(nodes), len(labels), size, len(symbols))


def _borders(counts: np.ndarray, most: int) -> list[tuple[int, float]]:
    """Where codes may be split: the last code on the left, and the threshold. Beyond ``most``, at equal shares of frames."""
    present = np.flatnonzero(counts)
    ends = np.arange(len(present) - 1)
    if len(ends) > most:
        shares = counts.sum() * np.arange(1, most + 1) / (most + 1)
        ends = np.unique(np.minimum(np.searchsorted(counts[present].cumsum(), shares), len(present) - 2))
    return [(int(present[k]), float(present[k] + present[k + 1]) / 2) for k in ends]


def _gini(counts: np.ndarray) -> np.ndarray:
    """Impurity of label counts, which lie along the first axis."""
    total = np.maximum(counts.sum(axis=0), 1)
    impurity = np.ones(counts.shape[1:])
    for of_label in counts:
        impurity = impurity - (of_label / total) ** 2
    return np.where(counts.sum(axis=0) > 0, impurity, 0.0)


def grow(
    chunks: DataFrame, size: int, symbols: list[str], labels: list[str], settings: DecisionTreeClassifier, root: np.ndarray
) -> DecisionTreeClassificationModel:
    """The tree fitted on all frames of ``chunks``; ``root`` holds their :func:`code_counts` at node 1."""
    borders = [(p, *b) for p in range(size) for b in _borders(root[0, :, p].sum(axis=0), settings.getMaxBins() - 1)]
    position, last_left = (np.array([b[k] for b in borders], np.int64) for k in (0, 1))
    stats = {1: root[0, :, 0].sum(axis=1)}
    chosen: dict[int, tuple[int, float, float]] = {}
    splits: dict[int, tuple[int, int]] = {}
    nodes, counts = [1], root
    for depth in range(settings.getMaxDepth() if borders else 0):
        if depth:
            counts = code_counts(chunks, size, symbols, labels, splits, nodes)
        below = []
        for node, of_node in zip(nodes, counts):
            left = of_node.cumsum(axis=2)[:, position, last_left]
            right = stats[node][:, None] - left
            share = left.sum(axis=0) / stats[node].sum()
            gain = _gini(stats[node]) - share * _gini(left) - right.sum(axis=0) / stats[node].sum() * _gini(right)
            gain = np.where((left.sum(axis=0) > 0) & (right.sum(axis=0) > 0), gain, -1.0)
            best = int(gain.argmax())
            if gain[best] <= 0:
                continue
            chosen[node], splits[node] = (borders[best][0], borders[best][2], float(gain[best])), borders[best][:2]
            for child, held in ((2 * node, left[:, best]), (2 * node + 1, right[:, best])):
                stats[child] = held
                below += [child] if _gini(held) >= PURE else []
        nodes = below
        if not nodes:
            break
    return _model(chunks.sparkSession, size, stats, chosen, settings)


def _model(
    spark: SparkSession, size: int, stats: dict[int, np.ndarray], chosen: dict[int, tuple[int, float, float]], settings: DecisionTreeClassifier
) -> DecisionTreeClassificationModel:
    """Spark's model of the tree. Two leaves side by side that predict the same label become one."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    tree = jvm.org.apache.spark.ml.tree

    def built(node: int) -> tuple[object, float | None]:
        """The node, and its prediction if it is a leaf."""
        counts, impurity, label = gateway.new_array(jvm.double, len(stats[node])), float(_gini(stats[node])), float(stats[node].argmax())
        for k, n in enumerate(stats[node]):
            counts[k] = float(n)
        held = jvm.org.apache.spark.mllib.tree.impurity.GiniCalculator(counts, int(stats[node].sum()))
        if node in chosen:
            (left, left_label), (right, right_label) = built(2 * node), built(2 * node + 1)
            if left_label is None or left_label != right_label:
                position, threshold, gain = chosen[node]
                return tree.InternalNode(label, impurity, gain, left, right, tree.ContinuousSplit(position, threshold), held), None
            label = left_label
        return tree.LeafNode(label, impurity, held), label

    model = jvm.org.apache.spark.ml.classification.DecisionTreeClassificationModel(settings.uid, built(1)[0], size, len(stats[1]))
    return settings._copyValues(DecisionTreeClassificationModel(model))
