"""Quality rules run as a short-circuit cascade.

Each rule looks at one document and may reject it. The rules' cost and rejection rate are measured
on a bounded sample of the input, and the cascade runs them by falling rejections per second, so
most bad documents are dropped by a cheap rule and never reach the dear ones. The order changes only
the time taken: a document is kept exactly when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exonframe.llm.texts import Texts, map_texts

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 8
SAMPLE_ROWS = 300


class TextFacts:
    """What the rules ask about one text; each fact is computed when first asked for.

    Words are runs of characters other than ASCII white space. A null text has no words.
    """

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def data(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_codes(self) -> np.ndarray:
        """One integer per word, equal for equal words."""
        code = dict(zip(self.words, range(len(self.words))))
        return np.fromiter(map(code.__getitem__, self.words), np.int64, len(self.words))

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def duplicate_lines(self) -> int:
        """Lines holding a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def repeated_window_words(self) -> int:
        return words_in_repeated_windows(self.word_codes, WINDOW)


def words_in_repeated_windows(codes: np.ndarray, width: int) -> int:
    """Positions covered by windows of `width` codes that occur twice or more."""
    n = len(codes) - width + 1
    if n < 2:
        return 0
    weights = np.random.default_rng(7).integers(1, 2**63, width, dtype=np.uint64) | np.uint64(1)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    sums = np.zeros(n, np.uint64)
    for k in range(width):
        sums += mixed[k : k + n] * weights[k]
    ordered = np.sort(sums)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    # equal sums only nominate windows; the words themselves decide
    starts = np.flatnonzero(np.isin(sums, twice))
    rows = np.lib.stride_tricks.sliding_window_view(codes, width)[starts]
    _, which, counts = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
    starts = starts[counts[which.reshape(-1)] > 1]
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextFacts], bool]


def _too_short(t: TextFacts) -> bool:
    return len(t.words) < 20


def _repeated_windows(t: TextFacts) -> bool:
    return 100 * t.repeated_window_words > 30 * len(t.words)


def _symbols(t: TextFacts) -> bool:
    return 10 * t.symbols > len(t.words)


def _duplicate_lines(t: TextFacts) -> bool:
    return 2 * t.duplicate_lines > t.text.count("\n") + 1


def _word_length(t: TextFacts) -> bool:
    return not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)


def _exclamations(t: TextFacts) -> bool:
    return 5 * t.text.count("!") > len(t.words)


def _shouting(t: TextFacts) -> bool:
    """More capitals than small letters, in scripts that have both."""
    upper = sum(map(str.isupper, t.text))
    return upper > 20 and upper > sum(map(str.islower, t.text))


def _stutter(t: TextFacts) -> bool:
    """A fifth of the words repeat the word before them."""
    return 5 * int(np.count_nonzero(t.word_codes[1:] == t.word_codes[:-1])) > len(t.words)


#: Run first, on every document.
BASE_RULES = (Rule("too_short", _too_short), Rule("repeated_windows", _repeated_windows))
#: Run on what the base rules leave, in the order that the sample suggests.
RULES = (
    Rule("symbols", _symbols),
    Rule("duplicate_lines", _duplicate_lines),
    Rule("word_length", _word_length),
    Rule("exclamations", _exclamations),
    Rule("shouting", _shouting),
    Rule("stutter", _stutter),
)


def cascade_order(
    docs: DataFrame,
    text_column: str = "text",
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[Rule]:
    """The rules by falling rejections per second on at most `sample_rows` documents.

    Spark reads only as many partitions as the sample needs, and the rules are timed on the driver. On an
    empty sample the given order stays.
    """
    sample = docs.select(F.col(text_column).cast("string")).head(sample_rows)
    gain = []
    for rule in rules:
        facts = [TextFacts(row[0]) for row in sample]
        began = time.perf_counter()
        rejected = sum(map(rule.rejects, facts))
        gain.append(rejected / max(time.perf_counter() - began, 1e-9))
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain[k])]


def first_rejection(facts: TextFacts, rules: Sequence[Rule]) -> str | None:
    """The name of the first rule that rejects; later rules are not run."""
    return next((rule.name for rule in rules if rule.rejects(facts)), None)


def score_quality(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Counts, the base verdict and the cascade's verdict for every row of `docs`.

    Returns the columns `keep`, then n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words
    (long), base_failed and kept (boolean). Null, empty and blank texts fail the base rules.
    Repeated rows are judged each for itself; an empty table gives an empty result; other columns
    of `docs` are not read.
    """
    ordered = list(rules) if rules is not None else cascade_order(docs, text_column)

    def start():
        def apply(texts: Texts) -> list[pa.Array]:
            rows = []
            for text in texts:
                facts = TextFacts(text)
                base_failed = first_rejection(facts, BASE_RULES) is not None
                kept = not base_failed and first_rejection(facts, ordered) is None
                rows.append((len(facts.words), facts.word_chars, facts.symbols, facts.duplicate_lines,
                             facts.repeated_window_words, base_failed, kept))
            columns = list(zip(*rows))
            return [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(c, pa.bool_()) for c in columns[5:]]

        return apply

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean"
    )
    return map_texts(docs, keep, text_column, start, fields)


def keep_good_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs`, all columns unchanged, that no rule rejects.

    The cascade runs inside the scan's tasks; nothing is shuffled and no counts are made that
    the rules do not ask for.
    """
    ordered = [*BASE_RULES, *cascade_order(docs, text_column)]
    position = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position)
            kept = [first_rejection(TextFacts(texts[i].as_py()), ordered) is None for i in range(batch.num_rows)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
