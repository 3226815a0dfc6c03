"""Finds the phrases of two and three words that each language's texts hold more often than their parts suggest.

A phrase that occurs `a` times is cut into a first and a second part, which occur `l` and `r` times; its
score is a * a / (l * r) in millionths, for the cut that scores least. Phrases grow from their first words.
As no extension of "u v" occurs more often than "u v" itself, none scores above f(u v) / f(u). So single words
and pairs are counted first, and only the pairs with the highest bounds are extended, best first. The search
goes on to lower bounds for the languages whose best phrases are not settled yet.

A pair that mostly occurs within one longer phrase is left out. The pairs that may begin such a longer phrase
are extended as well, whatever their bound.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exonframe.llm.texts import pieces
from exonframe.session import shared_checkpoints

TOP = 2000
MIN_COUNT = 10
#: A pair is left out when this percentage of its occurrences lies within one longer phrase.
WITHIN_PERCENT = 50

_SCALE = 1_000_000
_BREAK = b"\xff"  # occurs in no UTF-8 text
_BREAKS = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_MAP_BITS = 26
_PARTS = 64
#: Languages whose texts a later round picks out by name; with more of them it reads all texts.
_NAMED = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, phrase string, n long"


def words_and_breaks(texts: list[str | None]) -> list[bytes]:
    """The words of all texts in UTF-8, A-Z lowered, with a break between texts and for each stop or line end."""
    joined = _BREAK.join([(text or "").encode("utf-8", "surrogatepass") for text in texts])
    return joined.lower().translate(_BREAKS).replace(_BREAK, b" \xff ").split()


class _Numbered:
    """The words of some texts as numbers in order of first use; a break is zero."""

    def __init__(self, texts: list[str | None]) -> None:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        numbers[_BREAK]
        found = words_and_breaks(texts)
        self.text = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
        self.words = list(numbers)

    def starts(self, size: int) -> np.ndarray:
        """Where phrases of `size` words begin."""
        if len(self.text) < size:
            return np.zeros(0, np.int64)
        windows = np.lib.stride_tricks.sliding_window_view(self.text, size)
        return np.flatnonzero(windows.all(axis=1))

    def phrases(self, starts: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
        """The distinct phrases of `size` words that begin at `starts`, and how often each does."""
        keys = self.text[starts]
        for k in range(1, size):
            first = keys
            if k > 1:  # numbers of phrases so far, which leave room for those of the next word
                _, first = np.unique(keys, return_inverse=True)
            keys = first << 32 | self.text[starts + k]
        _, one_each, counts = np.unique(keys, return_index=True, return_counts=True)
        spelled = pa.array(self.words[1:], pa.binary())
        parts = [spelled.take(pa.array(self.text[starts[one_each] + k] - 1)) for k in range(size)]
        return pc.binary_join_element_wise(*parts, b" ").cast(pa.string()), counts


def _count(docs: DataFrame, start) -> DataFrame:
    """(lang, phrase, n): sums over what `start()` counts in each language's texts of a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = start()
        for piece in chain.from_iterable(pieces(batch, 1) for batch in batches):
            for lang in piece.column(0).unique().to_pylist():
                texts = piece.column(1).filter(pc.equal(piece.column(0), lang)).to_pylist()
                for phrases, counts in count(lang, _Numbered(texts)):
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(counts)), phrases, pa.array(counts)], ["lang", "phrase", "n"])

    return docs.mapInArrow(run, _COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_words_and_pairs(docs: DataFrame) -> DataFrame:
    """(lang, phrase, n) for every word and pair of words; the empty phrase stands for the number of words."""

    def start():
        def count(lang: str, text: _Numbered):
            starts = text.starts(1)
            yield pa.array([""]), np.array([len(starts)])
            yield text.phrases(starts, 1)
            yield text.phrases(text.starts(2), 2)

        return count

    return _count(docs, start)


def count_triples(docs: DataFrame, frontier: DataFrame) -> DataFrame:
    """(lang, phrase, n) for every phrase of three words that begins with a pair of `frontier` (lang, phrase).

    The pairs are looked up in a bit map of fixed size. A few others share a bit with one of them;
    their phrases are counted in full as well.
    """
    marked = _bit_map(frontier)

    def start():
        bits = marked.value

        def count(lang: str, text: _Numbered):
            starts = text.starts(3)
            hashes = np.array([xxhash.xxh64_intdigest(word) for word in text.words], np.uint64)
            places = _places(lang, hashes[text.text[starts]], hashes[text.text[starts + 1]])
            yield text.phrases(starts[bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1], 3)

        return count

    return _count(docs, start)


def _places(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Bit numbers of pairs of words, from the words' hashes."""
    mixed = (first * _MIX ^ second) * _MIX + np.uint64(xxhash.xxh64_intdigest(lang))
    return (mixed * _MIX >> np.uint64(64 - _MAP_BITS)).astype(np.int64)


def _bit_map(pairs: DataFrame) -> Broadcast:
    """The pairs' bits, 8 MB however many pairs there are. Tasks set bits, Spark joins them by eight bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << _MAP_BITS - 3, np.uint8)
        for batch in batches:
            for lang, phrase in zip(*(column.to_pylist() for column in batch.columns)):
                first, second = (np.array([xxhash.xxh64_intdigest(word)], np.uint64) for word in phrase.split(" "))
                place = int(_places(lang, first, second)[0])
                bits[place >> 3] |= 1 << (place & 7)
        words = bits.view("<i8")
        (used,) = np.nonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used])], ["at", "bits"])

    rows = pairs.select("lang", "phrase").mapInArrow(run, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(1 << _MAP_BITS - 6, "<i8")
    words[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return pairs.sparkSession.sparkContext.broadcast(words.view(np.uint8))


def _part(first: int, last: int) -> Column:
    """The words `first` to `last` of a phrase, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def score(a: Column, l: Column, r: Column) -> Column:
    """a * a / (l * r) in whole millionths, exact for counts below 10^15."""
    a, l, r = (x.cast("decimal(15,0)") for x in (a, l, r))
    return F.call_function("div", (a * a * F.lit(_SCALE).cast("decimal(7,0)")).cast("decimal(38,0)"), l * r)


def _scored(phrases: DataFrame, counts: DataFrame, size: int) -> DataFrame:
    """`phrases` of `size` words with `l`, `r` and `score` of the cut that scores least, the first of equals."""
    cuts = F.array(*[F.struct(F.lit(k).alias("k"), _part(1, k).alias("first"), _part(k + 1, size).alias("rest")) for k in range(1, size)])
    known = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    also = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    cut = phrases.select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts)).join(known, ["lang", "first"]).join(also, ["lang", "rest"])
    least = F.min(F.struct(score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "phrase", "a").agg(least).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _least_score(scored: DataFrame, wanted: int) -> DataFrame:
    """(lang, least): the highest score that at least `wanted` phrases reach, zero where there are fewer phrases.

    Scores are whole numbers up to a million, so a language's distinct scores fit one task.
    """
    counts = scored.groupBy("lang", "score").agg(F.count("*").alias("phrases"))
    reached = F.sum("phrases").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    enough = F.max(F.when(F.col("reached") >= wanted, F.col("score")))
    return counts.withColumn("reached", reached).groupBy("lang").agg(F.coalesce(enough, F.lit(0)).alias("least"))


def _with_language(phrases: DataFrame, languages: DataFrame, how: str = "inner") -> DataFrame:
    """Joins rows of phrases with one row a language, which is repeated so that a large language is spread over tasks."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)).cast("int")
    repeated = languages.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    return phrases.withColumn("_part", part).join(repeated, ["lang", "_part"], how).drop("_part")


def _frontier(pairs: DataFrame, least: DataFrame, within_percent: int) -> DataFrame:
    """The pairs to extend: those whose extensions may reach their language's least score, and those that may
    begin a phrase around a pair that reaches it."""
    bounded = _with_language(pairs, least)
    reach = bounded.where(F.floor(F.col("a") * _SCALE / F.col("l")) + 1 >= F.col("least"))
    ends = bounded.where("score >= least").groupBy("lang", _part(1, 1).alias("last")).agg(F.min("a").alias("rarest"))
    around = pairs.withColumn("last", _part(2, 2)).join(ends, ["lang", "last"]).where(100 * F.col("a") >= within_percent * F.col("rarest"))
    return reach.select("lang", "phrase").unionByName(around.select("lang", "phrase"))


def _not_within(pairs: DataFrame, triples: DataFrame, within_percent: int) -> DataFrame:
    """The pairs without those that mostly occur within one phrase of `triples`."""
    inner = triples.select("lang", F.explode(F.array(_part(1, 2), _part(2, 3))).alias("phrase"), "n")
    longest = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    joined = pairs.join(longest, ["lang", "phrase"], "left")
    return joined.where(F.col("longer").isNull() | (100 * F.col("longer") < within_percent * F.col("a"))).drop("longer")


def _first_of_each(found: DataFrame, top: int) -> DataFrame:
    """The first `top` phrases of each language with their `rank`. Parts of a language are cut down first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    in_part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))).orderBy(*order))
    few = found.withColumn("rank", in_part).where(F.col("rank") <= top)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)


def collocations(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
    top: int = TOP, min_count: int = MIN_COUNT, within_percent: int = WITHIN_PERCENT,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's `top` phrases of two or three words.

    Phrases lie between stops, commas, colons, exclamation and question marks and line ends, and occur
    `min_count` times at least. `n` is the number of words in all of the language's texts. Equal scores rank by
    falling `a`, then by phrase. Null texts hold no words, texts of unknown language count as `und`, repeated
    rows count each time, and an empty table gives no rows. Other columns are not read.
    """
    shared_checkpoints(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    counts = count_words_and_pairs(texts).where((F.col("n") >= min_count) | (F.col("phrase") == "")).checkpoint()
    pairs = _scored(counts.where("phrase like '% %'"), counts, 2).checkpoint()
    settled, wanted, asked = [], 2 * top, texts
    while not pairs.isEmpty():
        least = _least_score(pairs, wanted).checkpoint()
        triples = count_triples(asked, _frontier(pairs, least, within_percent)).where(F.col("n") >= min_count).checkpoint()
        found = _not_within(pairs, triples, within_percent).unionByName(_scored(triples, counts, 3))
        reached = _with_language(found, least).where("score >= least").drop("least").checkpoint()
        enough = reached.groupBy("lang").agg(F.count("*").alias("phrases"))
        done = least.join(enough, "lang", "left").where((F.col("least") == 0) | (F.col("phrases") >= top)).select("lang").checkpoint()
        settled.append(_with_language(reached, done, "left_semi"))
        pairs, wanted = _with_language(pairs, done, "left_anti").checkpoint(), 4 * wanted
        unsettled = [row["lang"] for row in pairs.select("lang").distinct().limit(_NAMED + 1).collect()]
        asked = texts.where(F.col("lang").isin(unsettled)) if len(unsettled) <= _NAMED else texts
    total = counts.where("phrase = ''").select("lang", "n")
    if not settled:
        settled.append(_scored(counts.limit(0), counts, 2))
    best = _first_of_each(reduce(DataFrame.unionByName, settled), top)
    return _with_language(best, total).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
