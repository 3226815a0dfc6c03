"""Finds each query's nearest vectors by inner product, through low-dimensional projections.

Every vector gets one more component that makes all lengths equal, so the largest inner product is the smallest
distance. Projected by a few random Gaussian directions, the squared distance of two points is their true one
times a chi-squared variable. The projected points stand in kd-trees, whose leaves are written as a table.

A query visits leaves from the nearest on and computes true inner products there. It stops when the next leaf is so
far away that a vector nearer than the ones found would lie beyond it by a small chance only. Each tree starts
with what the query found in the trees before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exonframe.session import work_dir

NEIGHBOURS = 20
#: Directions of the projection, and the chance to have seen a nearer vector at which a query stops.
DIRECTIONS = 8
CONFIDENCE = 0.9
SEED = 42

_TREE_POINTS = 1 << 16
_LEAF_POINTS = 256
_QUERIES_AT_ONCE = 1 << 15
_CANDIDATES_HELD = 1 << 21


def chi_square_bound(confidence: float, directions: int) -> float:
    """The value that a chi-squared variable of an even number of degrees of freedom stays below with `confidence`."""

    def below(x: float) -> float:
        terms = [1.0]
        for i in range(1, directions // 2):
            terms.append(terms[-1] * x / 2 / i)
        return 1 - math.exp(-x / 2) * sum(terms)

    low, high = 0.0, 1.0
    while below(high) < confidence:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < confidence else (low, middle)
    return high


def usable(vector: Column) -> Column:
    """Whether a vector is there, has no null or non-finite component and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """The row numbers of each kd-tree leaf; a node is halved at the median of its widest axis."""
    done, open_nodes = [], [np.arange(len(points))]
    while open_nodes:
        node = open_nodes.pop()
        if len(node) <= _LEAF_POINTS:
            done.append(node)
            continue
        inside = points[node]
        axis = np.argmax(inside.max(axis=0) - inside.min(axis=0))
        order = np.argpartition(inside[:, axis], len(node) // 2)
        open_nodes += [node[order[: len(node) // 2]], node[order[len(node) // 2 :]]]
    return done


class _Space:
    """The projection of vectors of one size whose length is `longest` at most."""

    def __init__(self, size: int, longest: float, directions: int) -> None:
        self.longest = longest
        self.axes = np.random.default_rng(SEED).standard_normal((size + 1, directions))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(0, self.longest**2 - (vectors * vectors).sum(axis=1)))
        return vectors @ self.axes[:-1] + missing[:, None] * self.axes[-1]

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Queries are stretched to the greatest length, which changes no order of their neighbours."""
        return (vectors @ self.axes[:-1]) * (self.longest / np.linalg.norm(vectors, axis=1))[:, None]


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def build_index(vectors: DataFrame, space: _Space) -> DataFrame:
    """A row for each leaf: the corners `low` and `high` of its box, its `ids` and `vectors`. Takes (id, vector).

    Each task builds trees of a bounded number of points, so the index needs no shuffle.
    """

    def tree(batch: pa.Table) -> pa.RecordBatch:
        ids, points = batch["id"].combine_chunks(), _matrix(batch["vector"].combine_chunks())
        projected, rows = space.project(points), []
        for leaf in leaves(projected):
            inside = projected[leaf]
            rows.append((inside.min(axis=0), inside.max(axis=0), ids.take(pa.array(leaf)).to_numpy(), points[leaf].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(list(column)) for column in zip(*rows)], ["low", "high", "ids", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, points = [], 0
        for batch in batches:
            held.append(batch)
            points += len(batch)
            if points >= _TREE_POINTS:
                yield tree(pa.Table.from_batches(held))
                held, points = [], 0
        if points:
            yield tree(pa.Table.from_batches(held))

    return vectors.mapInArrow(run, "low array<double>, high array<double>, ids array<long>, vectors binary")


class _Search:
    """The nearest vectors of a block of queries among the leaves shown so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, space: _Space, neighbours: int, bound: float) -> None:
        self.ids, self.vectors, self.space, self.bound = ids, vectors, space, bound
        self.projected = space.project_queries(vectors)
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.found = np.full((len(ids), neighbours), -1, np.int64)
        self.scores = np.full((len(ids), neighbours), -np.inf)
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def reach(self) -> np.ndarray:
        """The squared projected distance beyond which each query stops."""
        longest = self.space.longest
        least = self.scores[:, -1] * longest / self.lengths
        return np.maximum(self.bound * 2 * (longest**2 - least), 1e-9 * longest**2)

    def visit(self, low: np.ndarray, high: np.ndarray, ids: list[np.ndarray], vectors: list[np.ndarray]) -> None:
        """Visits the leaves of a tree, the nearest of each query first, twice as many each time."""
        distance = np.zeros((len(self.ids), len(low)))
        for axis in range(low.shape[1]):
            at = self.projected[:, axis, None]
            distance += np.maximum(0, np.maximum(low[:, axis] - at, at - high[:, axis])) ** 2
        order, first, count = np.argsort(distance, axis=1, kind="stable"), 0, 1
        while first < len(low):
            leaf = order[:, first : first + count]
            query, place = np.nonzero(np.take_along_axis(distance, leaf, axis=1) <= self.reach()[:, None])
            if not len(query):
                return
            leaf = leaf[query, place]
            by_leaf = np.argsort(leaf, kind="stable")
            starts = np.searchsorted(leaf[by_leaf], np.arange(len(low) + 1))
            for number in np.flatnonzero(np.diff(starts)):
                self._verify(query[by_leaf[starts[number] : starts[number + 1]]], ids[number], vectors[number])
            self._keep_best()
            first, count = first + count, 2 * count

    def _verify(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Holds the vectors that score as high as the last of a query's found ones, or higher."""
        products = self.vectors[queries] @ vectors.T
        slack = 1e-12 * self.lengths[queries] * self.space.longest
        row, column = np.nonzero(products >= (self.scores[queries, -1] - slack)[:, None])
        other = ids[column] != self.ids[queries[row]]
        row, column = row[other], column[other]
        # The same order of summation for every pair, so equal vectors score exactly the same.
        exact = np.einsum("ij,ij->i", self.vectors[queries[row]], vectors[column])
        self.held.append((queries[row], exact, ids[column]))
        self.waiting += len(row)
        if self.waiting > _CANDIDATES_HELD:
            self._keep_best()

    def _keep_best(self) -> None:
        """Merges what is held into the found ones: highest scores first, then smaller ids."""
        if not self.waiting:
            return
        query, score, found = (np.concatenate(column) for column in zip(*self.held))
        touched = np.unique(query)
        width = self.found.shape[1]
        query = np.concatenate([query, np.repeat(touched, width)])
        score = np.concatenate([score, self.scores[touched].ravel()])
        found = np.concatenate([found, self.found[touched].ravel()])
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < width
        self.scores[query[best], rank[best]] = score[best]
        self.found[query[best], rank[best]] = found[best]
        self.held, self.waiting = [], 0


def _stored_trees(folder: str) -> Iterator[tuple]:
    """The leaves written to `folder`, as many at a time as a tree has."""
    store, root = fs.FileSystem.from_uri(folder)
    size = _TREE_POINTS // _LEAF_POINTS
    for batch in ds.dataset(root, filesystem=store, format="parquet").to_batches(batch_size=size, batch_readahead=1, fragment_readahead=1):
        if len(batch):
            ids = [np.array(row, np.int64) for row in batch["ids"].to_pylist()]
            vectors = [np.frombuffer(row, np.float64).reshape(len(i), -1) for i, row in zip(ids, batch["vectors"].to_pylist())]
            yield _matrix(batch["low"]), _matrix(batch["high"]), ids, vectors


def nearest(
    vectors: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
    neighbours: int = NEIGHBOURS, directions: int = DIRECTIONS, confidence: float = CONFIDENCE,
) -> DataFrame:
    """(query_id, rank, id, score): the `neighbours` nearest rows of `vectors` found for each row of `queries`.

    Nearness is the largest inner product in double precision; equal scores rank by the smaller id. A query is not
    its own neighbour. Of fewer candidates all are returned. The result is approximate: each of a query's neighbours
    is found with a chance of about `confidence` or more, and given scores are exact. Vectors that are null or zero, hold a null
    or non-finite component, or differ in size from the most common one take no part, nor do null ids. Repeated rows of
    `vectors` are found each time. Other columns are not read.
    """
    def clean(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return rows.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(usable(F.col("vector")) & F.col("id").isNotNull())

    spark, points = vectors.sparkSession, clean(vectors)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    common = points.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(squares).alias("longest")).orderBy(F.desc("n"), "size").first()
    schema = f"query_id long, rank int, {id_column} long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    space, bound = _Space(common["size"], math.sqrt(common["longest"]), directions), chi_square_bound(confidence, directions)
    folder = work_dir(spark, "vector-index")
    alike = F.size("vector") == common["size"]
    build_index(points.where(alike), space).write.parquet(folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            search = _Search(batch["id"].to_numpy(), _matrix(batch["vector"]), space, neighbours, bound)
            for tree in _stored_trees(folder):
                search.visit(*tree)
            row, rank = np.nonzero(search.scores > -np.inf)
            columns = [search.ids[row], (rank + 1).astype(np.int32), search.found[row, rank], search.scores[row, rank]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", id_column, "score"])

    asked = clean(queries).where(alike)
    # Each block of queries reads the index once, so blocks are as few as memory and the cluster's cores allow.
    blocks = max(-(-asked.count() // _QUERIES_AT_ONCE), spark.sparkContext.defaultParallelism)
    return _in_blocks(asked.repartition(blocks), search, schema)


def _in_blocks(queries: DataFrame, search, schema: str) -> DataFrame:
    """Runs `search` over each partition of `queries` as one batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            yield from search(iter(pa.Table.from_batches(held).combine_chunks().to_batches()))

    return queries.mapInArrow(run, schema)
