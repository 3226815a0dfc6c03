"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts up to three bytes long. A byte costs the bits that its language
needs to code it after the longest known context; a byte new to a context costs an escape and is then coded
in the context one byte shorter, down to an even chance for all 256 bytes. The language with the shortest
code for the whole text wins. The counts are frozen after fitting, so the cost of each byte in each
context is worked out once, and a text is scored by table look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exonframe.llm.texts import Texts, map_texts

#: Distinct texts per language that fitting sees at most.
TRAIN_DOCS = 400

_LETTER = re.compile(r"[^\W\d_]")
_AT_ONCE = 1 << 20


@dataclass
class ContextTrees:
    languages: list[str]
    symbol: np.ndarray  # byte -> symbol; bytes never seen share the last symbol
    node: np.ndarray  # three symbols before -> the longest context that the trees know
    bits: np.ndarray  # (node, symbol, language) -> code length

    def code_lengths(self, data: bytes) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        total = np.zeros(len(self.languages))
        unseen = len(self.node) - 1
        symbols = np.concatenate([np.full(3, unseen), self.symbol[np.frombuffer(data, np.uint8)]])
        for at in range(0, len(data), _AT_ONCE):
            s = symbols[at : at + _AT_ONCE + 3]
            total += self.bits[self.node[s[:-3], s[1:-2], s[2:-1]], s[3:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the evidence; `und` with 0 for a text without a letter."""
        if not self.languages or not text or not _LETTER.search(text):
            return "und", 0.0
        bits = self.code_lengths(text.encode("utf-8", "surrogatepass"))
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum())


def fit(texts: Mapping[str, Sequence[bytes]]) -> ContextTrees:
    """Context trees for the languages of `texts`; ties go to the language first in order."""
    languages = sorted(texts)
    joined = {name: b"".join(texts[name]) for name in languages}
    seen = np.unique(np.frombuffer(b"".join(joined.values()), np.uint8))
    base, unseen = len(seen) + 1, len(seen)
    symbol = np.full(256, unseen)
    symbol[seen] = np.arange(len(seen))

    # Occurrences of each context with each next symbol, for contexts of 0 to 3 bytes inside one text.
    counts: list[dict[str, tuple[np.ndarray, np.ndarray]]] = [{} for _ in range(4)]
    for name in languages:
        coded = [symbol[np.frombuffer(t, np.uint8)] for t in texts[name]]
        for order in range(4):
            grams = [sum(c[k : len(c) - order + k] * base ** (order - k) for k in range(order + 1)) for c in coded if len(c) > order]
            counts[order][name] = np.unique(np.concatenate(grams), return_counts=True) if grams else (np.zeros(0, int),) * 2

    node = np.zeros((base,) * 3, np.int32)
    bits = [np.full((1, base, len(languages)), 8.0)]
    place = np.zeros(1, np.int64)  # context of the order before -> its row in bits
    for order in range(4):
        known = np.unique(np.concatenate([grams // base for grams, _ in counts[order].values()] or [np.zeros(0, int)]))
        parents = place[known % base ** max(order - 1, 0)] if order else np.zeros(len(known), np.int64)
        above = np.concatenate(bits)[parents]
        table = np.zeros((len(known), base, len(languages)))
        for k, name in enumerate(languages):
            grams, n = counts[order][name]
            kept = np.isin(grams // base, known)
            table[np.searchsorted(known, grams[kept] // base), grams[kept] % base, k] = n[kept]
        total, distinct = table.sum(axis=1, keepdims=True), (table > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            coded = -np.log2(table / (total + distinct))
            escaped = above - np.log2(distinct / (total + distinct))
        first = sum(map(len, bits))
        bits.append(np.where(total == 0, above, np.where(table > 0, coded, escaped)))
        # contexts unknown at this order stand for their ends
        place = place[np.arange(base**order) % base ** max(order - 1, 0)] if order else place
        place = place.copy()
        place[known] = first + np.arange(len(known))
    node[...] = place.reshape(node.shape)
    return ContextTrees(languages, symbol, node, np.concatenate(bits).astype(np.float32))


def fit_on_sample(docs: DataFrame, language: str = "lang", text_column: str = "text", max_docs: int = TRAIN_DOCS) -> ContextTrees:
    """Trees fitted on at most `max_docs` distinct texts of each language, drawn by their hash.

    Only the drawn texts reach the driver, as a whole. Rows without language or text are left out.
    """
    known = docs.select(
        F.col(language).alias("_language"), F.col(text_column).alias("_text"), F.xxhash64(text_column).alias("_draw")
    ).where("_language is not null and _text != ''")
    # The first of each part of a language, then the first of those: no task sees all of a language's texts.
    drawn = known.select("_language", "_draw").distinct()
    for part in ([F.pmod("_draw", F.lit(16))], []):
        place = F.row_number().over(Window.partitionBy("_language", *part).orderBy("_draw"))
        drawn = drawn.withColumn("_place", place).where(F.col("_place") <= max_docs).drop("_place")
    rows = (
        known.join(F.broadcast(drawn), ["_language", "_draw"])
        .dropDuplicates(["_language", "_draw"])
        .orderBy("_language", "_draw")
        .select("_language", "_text")
        .collect()
    )
    texts: dict[str, list[bytes]] = {}
    for row in rows:
        texts.setdefault(row["_language"], []).append(row["_text"].encode("utf-8", "surrogatepass"))
    return fit(texts)


def identify(docs: DataFrame, trees: ContextTrees, keep: Sequence[str] = ("doc_id",), text_column: str = "text") -> DataFrame:
    """The columns `keep`, `lang_pred` and `score` (0 to 1) for every row, judged by its whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def start():
        model = shared.value

        def apply(texts: Texts) -> list[pa.Array]:
            found = [model.predict(t) for t in texts]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return apply

    return map_texts(docs, keep, text_column, start, "lang_pred string, score double")
