"""A small convolutional network over bytes that rates a document's quality.

A byte enters as its eight bits. Learned filters, eight bytes wide, slide over the whole document in steps
of four bytes. Their strongest responses are taken in chunks of 512 bytes that overlap by half; the mean over
all chunks goes through one weighted sum to a probability. Fitting and scoring are numpy; fitting sees a
bounded sample of labelled documents, scoring every byte of every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exonframe.llm.texts import Texts, map_texts

STEP, HALF, FILTERS = 4, 256, 32
#: Labelled documents that fitting sees at most, each as a whole.
TRAIN_DOCS = 4000
STEPS, BATCH, RATE = 1600, 64, 0.01

_SEGMENT = 512 * HALF
_HALVES_AT_ONCE = 512
_BITS = (np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1.0).astype(np.float32)


def _padded(data: bytes) -> np.ndarray:
    """The bytes with zeros up to whole halves of a chunk, one chunk at least."""
    halves = max(2, -(-len(data) // HALF))
    out = np.zeros(halves * HALF, np.uint8)
    out[: len(data)] = np.frombuffer(data, np.uint8)
    return out


@dataclass
class ByteNetwork:
    filters: np.ndarray  # (2 * STEP * 8, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    offset: float

    def probability(self, data: bytes) -> float:
        codes = _padded(data)
        halves = np.concatenate(
            [self._half_maxima(codes[at : at + _SEGMENT + STEP]) for at in range(0, len(codes), _SEGMENT)]
        )
        chunks = np.maximum(halves[1:], halves[:-1])
        logit = float(np.maximum(chunks + self.bias, 0).mean(axis=0) @ self.weights + self.offset)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def _half_maxima(self, codes: np.ndarray) -> np.ndarray:
        """Each filter's strongest response per half chunk. Up to STEP bytes more than whole halves may follow."""
        halves = len(codes) // HALF
        blocks = _BITS[codes].reshape(-1, STEP * 8)
        split = len(self.filters) // 2
        here, after = blocks @ self.filters[:split], blocks @ self.filters[split:]
        responses = np.full((halves * (HALF // STEP), FILTERS), -np.inf, np.float32)
        n = min(len(responses), len(blocks) - 1)
        np.add(here[:n], after[1 : n + 1], out=responses[:n])
        return responses.reshape(halves, -1, FILTERS).max(axis=1)


def fit(texts: Sequence[bytes], labels: Sequence[int], seed: int = 1) -> ByteNetwork:
    """The network fitted by Adam on texts labelled 0 or 1; without texts, one that always says 0.5."""
    random = np.random.default_rng(seed)
    width = 2 * STEP * 8
    net = ByteNetwork(
        (random.standard_normal((width, FILTERS)) / np.sqrt(width)).astype(np.float32),
        np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), 0.0,
    )
    if not texts:
        return net
    padded = [_padded(text) for text in texts]
    target = np.asarray(labels, np.float32)
    values = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    step = 0
    while step < STEPS:
        order = random.permutation(len(texts))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            step += 1
            rate = RATE * max(0, 1 - step / STEPS)
            slopes = _slopes([padded[row] for row in rows], target[rows], *values)
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(*values[:3], float(values[3][0]))


def _slopes(
    texts: list[np.ndarray], target: np.ndarray, filters: np.ndarray, bias: np.ndarray, weights: np.ndarray, offset: np.ndarray
) -> list[np.ndarray]:
    """The loss's slope along each group of values, over whole texts padded to halves of chunks.

    The texts stand one after the other. Responses are worked out for a bounded number of halves at a time, and only
    the strongest of each half are kept.
    """
    halves = np.array([len(text) // HALF for text in texts])
    ends = np.cumsum(halves)
    codes, per_half = np.concatenate([*texts, np.zeros(STEP, np.uint8)]), HALF // STEP
    best, where = np.empty((ends[-1], FILTERS), np.float32), np.empty((ends[-1], FILTERS), np.int64)
    for first in range(0, ends[-1], _HALVES_AT_ONCE):
        last = min(first + _HALVES_AT_ONCE, ends[-1])
        blocks = _BITS[codes[first * HALF : last * HALF + STEP]].reshape(-1, STEP * 8)
        responses = (np.concatenate([blocks[:-1], blocks[1:]], axis=1) @ filters).reshape(last - first, per_half, FILTERS)
        closing = ends[(ends > first) & (ends <= last)] - 1 - first
        responses[closing, -1] = -np.inf  # a text's last position would look past its end
        at = responses.argmax(axis=1)
        best[first:last] = np.take_along_axis(responses, at[:, None], axis=1)[:, 0]
        where[first:last] = at + np.arange(first, last)[:, None] * per_half

    left = np.setdiff1d(np.arange(ends[-1]), ends - 1)  # each chunk is a half and the one after it
    text_of = np.repeat(np.arange(len(texts)), halves - 1)
    earlier = best[left] >= best[left + 1]
    where = np.where(earlier, where[left], where[left + 1])
    active = np.maximum(np.where(earlier, best[left], best[left + 1]) + bias, 0)
    share = (1 / (halves - 1))[text_of, None].astype(np.float32)
    pooled = np.add.reduceat(active * share, np.cumsum(halves - 1) - (halves - 1))
    error = ((1 / (1 + np.exp(-np.clip(pooled @ weights + offset, -30, 30))) - target) / len(texts)).astype(np.float32)
    back = error[text_of, None] * share * weights * (active > 0)
    slope = np.zeros_like(filters)
    for first in range(0, len(back), _HALVES_AT_ONCE):
        part = slice(first, first + _HALVES_AT_ONCE)
        seen = _BITS[codes[where[part, :, None] * STEP + np.arange(2 * STEP)]].reshape(-1, FILTERS, len(filters))
        slope += np.einsum("cf,cfk->kf", back[part], seen, optimize=True)
    return [slope, back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]


def fit_on_sample(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text_column: str = "text",
    max_docs: int = TRAIN_DOCS,
) -> ByteNetwork:
    """A network fitted on at most `max_docs` labelled documents, drawn by a hash of their key.

    Only the drawn documents reach the driver, as a whole. Rows without key, label or text are left out.
    """
    drawn = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(key, F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64(key), "_label")
        .limit(max_docs)
    )
    rows = (
        docs.select(key, F.col(text_column).cast("string").alias("_text"))
        .join(F.broadcast(drawn), key)
        .where(F.col("_text").isNotNull())
        .select("_text", "_label")
        .orderBy(F.xxhash64("_text"), "_label")
        .limit(max_docs)
        .collect()
    )
    return fit([r["_text"].encode("utf-8", "surrogatepass") for r in rows], [r["_label"] for r in rows])


def score(docs: DataFrame, net: ByteNetwork, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The columns `keep` and `score`, from 0 to 1, for every row; null texts score as empty ones."""

    def start():
        def apply(texts: Texts) -> list[pa.Array]:
            found = [net.probability((t or "").encode("utf-8", "surrogatepass")) for t in texts]
            return [pa.array(found, pa.float64())]

        return apply

    return map_texts(docs, keep, text_column, start, "score double")
