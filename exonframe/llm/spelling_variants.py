"""Groups rare spellings with the common word that they differ from by one letter.

Two words are near when one inserted, deleted or replaced letter makes them equal. One such change moves
the vector of a word's letter counts by a squared distance of one or two, so vectors further apart rule a pair
out. The distances of whole blocks of words come from one matrix product each.

Words are blocked by how many letters of each of a few classes they have, and so by length as well. A change
of one letter leads to the same block or to one of few next to it, which leaves most blocks uncompared and
loses no pair. Large blocks are cut into tiles, so a task holds two tiles at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exonframe.functions.strings import count_chars
from exonframe.llm.texts import pieces
from exonframe.session import shared_checkpoints

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form must be this many times as frequent as the word.
RATIO = 2

# The letters of A-Z and U+00C0 to U+00FF as Latin-1 bytes; every other byte becomes a space.
_LETTERS = bytes(b if 65 <= b <= 90 or 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
# Letters by falling frequency in European languages, dealt to the classes in turn.
_BY_FREQUENCY = "etaoinshrdlucmfwypvbgkqjxz"
_TILE_LETTERS = 1 << 15
_WORDS_HELD = 1_000_000
_PAIRS_AT_ONCE = 1 << 18


def words_of(text: str) -> list[bytes]:
    """The maximal runs of letters A-Z, a-z and U+00C0 to U+00FF, A-Z lowered, in Latin-1."""
    return text.encode("latin-1", "replace").lower().translate(_LETTERS).split()


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts. Null texts have none.

    Words are counted within each task first, in a memory of bounded size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in counts]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for piece in chain.from_iterable(pieces(batch, 0) for batch in batches):
            for text in piece.column(0).to_pylist():
                counts.update(words_of(text or ""))
            if len(counts) > _WORDS_HELD:
                yield counted()
                counts.clear()
        yield counted()

    texts = docs.select(F.col(text_column).cast("string"))
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every ordered pair of words of `words` (word, n) that differ by one letter.

    Words must be distinct and not empty. The number of letter classes grows with the number of words, so
    that blocks stay small; the pairs do not depend on it.
    """
    classes = max(2, int(math.log(max(1, words.count()) / 2000 + 1, 3)))
    tiles = _tiles(words, classes)
    steps = F.array(*[F.array(*map(F.lit, step)) for step in _steps(classes)])
    left = tiles.select(
        F.col("members").alias("a"), F.col("tile").alias("a_tile"), F.col("cell").alias("from"), F.explode(steps).alias("step")
    ).withColumn("cell", F.zip_with("from", "step", lambda count, change: count + change))
    pairs = left.join(tiles.withColumnRenamed("members", "b"), "cell").where(
        (F.col("from") != F.col("cell")) | (F.col("a_tile") <= F.col("tile"))
    )
    same = ((F.col("from") == F.col("cell")) & (F.col("a_tile") == F.col("tile"))).alias("same")
    return pairs.select("a", "b", same).mapInArrow(_compare_tiles, "word string, near string, near_n long")


def _steps(classes: int) -> list[tuple[int, ...]]:
    """What one change of a letter does to the class counts: nothing, one more in a class, or one moved to another.

    Of two opposite changes only one is listed, so every pair of blocks meets once.
    """
    unit = np.eye(classes, dtype=int)
    moved = [unit[i] - unit[j] for i, j in combinations(range(classes), 2)]
    return [tuple(map(int, step)) for step in [0 * unit[0], *unit, *moved]]


def _tiles(words: DataFrame, classes: int) -> DataFrame:
    """(cell, tile, members): the words of each block in tiles of a bounded number of letters."""
    word = F.col("word")
    named = [count_chars(word, _BY_FREQUENCY[i::classes]).cast("int") for i in range(classes - 1)]
    rest = F.length(word) - sum(named[1:], named[0])
    celled = words.select("word", "n", F.array(*named, rest).alias("cell"), F.length(word).alias("letters"))
    sizes = celled.groupBy("cell").agg(F.ceil(F.sum("letters") / _TILE_LETTERS).alias("tiles"))
    members = F.collect_list(F.struct("word", "n"))
    return (
        celled.join(sizes, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("word"), "tiles").alias("tile"))
        .agg(members.alias("m"))
        .select("cell", "tile", F.struct(F.array_join("m.word", " ").alias("words"), F.col("m.n").alias("n")).alias("members"))
    )


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            # A tile is gathered anew for each side, maybe in another order, and `same` needs one order.
            a, b = row["a"], row["a"] if row["same"] else row["b"]
            a_words, b_words = np.array(a["words"].split(" "), object), np.array(b["words"].split(" "), object)
            a_n, b_n = np.array(a["n"], np.int64), np.array(b["n"], np.int64)
            i, j = one_letter_apart(a_words, b_words, row["same"])
            if len(i):
                words = pa.array(np.concatenate([a_words[i], b_words[j]]), pa.string())
                near = pa.array(np.concatenate([b_words[j], a_words[i]]), pa.string())
                yield pa.RecordBatch.from_arrays([words, near, pa.array(np.concatenate([b_n[j], a_n[i]]))], ["word", "near", "near_n"])


def one_letter_apart(a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words of `a` and `b` that one change of a letter makes equal.

    The words of `a` have one length, and those of `b` the same or one more or less. With `same`, both are
    the same words and each pair is returned once.
    """
    a_codes, b_codes = _codes(a), _codes(b)
    letters, column = np.unique(np.concatenate([a_codes.ravel(), b_codes.ravel()]), return_inverse=True)
    exact = np.float32 if max(a_codes.shape[1], b_codes.shape[1]) < 2000 else np.float64

    def letter_counts(columns: np.ndarray, rows: int) -> np.ndarray:
        place = np.repeat(np.arange(rows), len(columns) // rows) * len(letters) + columns
        return np.bincount(place, minlength=rows * len(letters)).reshape(rows, -1).astype(exact)

    p, q = letter_counts(column[: a_codes.size], len(a)), letter_counts(column[a_codes.size :], len(b))
    squared = (p * p).sum(axis=1)[:, None] + (q * q).sum(axis=1) - 2 * (p @ q.T)
    i, j = np.nonzero(np.triu(squared <= 2, 1) if same else squared <= 2)
    parts = range(0, len(i), _PAIRS_AT_ONCE)
    kept = [_one_edit(a_codes[i[k : k + _PAIRS_AT_ONCE]], b_codes[j[k : k + _PAIRS_AT_ONCE]]) for k in parts]
    near = np.concatenate(kept) if kept else np.zeros(0, bool)
    return i[near], j[near]


def _codes(words: np.ndarray) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by exactly one inserted, deleted or replaced letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    long, short = (a, b) if a.shape[1] > b.shape[1] else (b, a)
    front = np.logical_and.accumulate(long[:, :-1] == short, axis=1).sum(axis=1)
    back = np.logical_and.accumulate((long[:, 1:] == short)[:, ::-1], axis=1).sum(axis=1)
    return front + back >= short.shape[1]


def follow(links: DataFrame) -> DataFrame:
    """(word, root): for each word of `links` (word, form), the end of the chain of forms that starts there.

    Every round doubles how far a word looks ahead. Chains must have no loop.
    """
    shared_checkpoints(links.sparkSession)
    current = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        current = current.join(further, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")
        ).checkpoint()
        if not current.where("moved").limit(1).count():
            return current.select("word", "root")
        current = current.select("word", "root")


def group_variants(
    docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with enough letters and occurrences in all texts.

    `n_near` counts the words one letter away. `form` is the most frequent of them, the first in code-point
    order of equals, if it occurs at least `ratio` times as often as the word, else null; `form_n` is its count.
    `root` is the last word on the way from form to form, the word itself where it has none. Null and empty
    texts hold no words, repeated rows count each time, and an empty table gives no rows. Only the text is read.
    """
    if ratio <= 1:
        raise ValueError(f"ratio must be above 1, or forms could lead back to the word: {ratio!r}")
    shared_checkpoints(docs.sparkSession)
    words = count_words(docs, text_column).where((F.length("word") >= min_letters) & (F.col("n") >= min_count)).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    named = words.join(near, "word", "left")
    common = -F.col("best.minus") >= ratio * F.col("n")

    def if_common(value: Column) -> Column:
        return F.when(common, value)

    formed = named.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        if_common(F.col("best.near")).alias("form"), if_common(-F.col("best.minus")).alias("form_n"),
    ).checkpoint()
    roots = follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
