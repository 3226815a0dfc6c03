"""Personal data in texts: patterns for the regular cases, a conditional random field for the rest.

The field is a linear chain over words. It sees a word's shape, such as "three digits, a dash, four digits", and
its neighbours' shapes, and labels each word as the start or inside of a kind of personal data or as neither. It is
trained when needed, within seconds, from the small labelled table beside this module. Every kind holds a digit or
an @, so only the words around one are decoded; they go through the Viterbi algorithm in numpy, many at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exonframe.llm.texts import Texts, map_texts

KINDS = ("email", "ip", "card", "phone")
TAGS = ("O", *(f"{place}-{kind}" for kind in KINDS for place in "BI"))
#: Words on either side of a word with a digit or @ that are decoded with it.
CONTEXT = 2
STEPS, RATE, DECAY = 300, 0.1, 0.01

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_CORE = re.compile(r"[\w(+@].*[\w)]|[\w@]", re.S)
_DIGITS = re.compile(r"[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans found by pattern, by kind and then start; kinds may overlap each other."""
    spans: list[Span] = [("email", *s) for s in _emails(text)]
    if not any(d in text for d in "0123456789"):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _size(digits: re.Match) -> str:
    n = len(digits[0])
    return "d" if n < 4 else "q" if n == 4 else "m" if n < 13 else "c" if n < 20 else "z"


@lru_cache(maxsize=100_000)
def shape(word: str) -> str:
    """Letters become A, runs of digits a letter for their length; other characters stay."""
    return _DIGITS.sub(_size, _LETTERS.sub("A", word))


def features(words: Sequence[str]) -> list[list[str]]:
    shapes = ["<", *map(shape, words), ">"]
    rows = []
    for word, before, here, after in zip(words, shapes, shapes[1:], shapes[2:]):
        digits = sum(map(str.isdigit, word))
        rows.append([
            f"0{here}", f"-{before}", f"+{after}", f"-{before} {here}", f"+{here} {after}",
            f"n{min(digits, 20)}", f"@{word.count('@')}.{min(word.count('.'), 4)}A{'A' in here}", "bias",
        ])
    return rows


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field."""

    index: dict[str, int]  # feature -> row of emit; unknown features use the last row, which is zero
    emit: np.ndarray  # (feature, tag)
    follow: np.ndarray  # (tag, next tag)

    def scores(self, sentences: Sequence[Sequence[str]]) -> tuple[np.ndarray, np.ndarray]:
        """(sentence, word, tag) scores and each sentence's length."""
        rows = feature_rows(sentences, self.index)
        return self.emit[rows].sum(axis=2), np.array([len(s) for s in sentences])

    def tag(self, sentences: Sequence[Sequence[str]]) -> list[np.ndarray]:
        """The best tags of each sentence, by the Viterbi algorithm over all sentences at once."""
        if not sentences:
            return []
        scores, sizes = self.scores(sentences)
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + self.follow
            back.append(paths.argmax(axis=1))
            best = np.where((t < sizes)[:, None], paths.max(axis=1) + scores[:, t], best)
        tags = np.zeros(scores.shape[:2], np.int64)
        now = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, -1, -1):
            tags[:, t] = now
            if t:
                now = np.where(t < sizes, back[t - 1][np.arange(len(now)), now], now)
        return [row[:n] for row, n in zip(tags, sizes)]


def feature_rows(sentences: Sequence[Sequence[str]], index: dict[str, int]) -> np.ndarray:
    longest, unknown = max(map(len, sentences)), len(index)
    rows = np.full((len(sentences), longest, 8), unknown)
    for i, words in enumerate(sentences):
        for t, names in enumerate(features(words)):
            rows[i, t] = [index.get(name, unknown) for name in names]
    return rows


def fit(sentences: Sequence[Sequence[str]], tags: Sequence[Sequence[int]]) -> Tagger:
    """Maximises the likelihood of the labelled sentences, less a penalty on large weights."""
    names = sorted({name for words in sentences for row in features(words) for name in row})
    index = {name: i for i, name in enumerate(names)}
    tagger = Tagger(index, np.zeros((len(index) + 1, len(TAGS))), np.zeros((len(TAGS),) * 2))
    rows, sizes = feature_rows(sentences, index), np.array([len(s) for s in sentences])
    longest = rows.shape[1]
    inside = np.arange(longest) < sizes[:, None]
    gold = np.zeros((len(sentences), longest, len(TAGS)))
    for i, row in enumerate(tags):
        gold[i, np.arange(len(row)), row] = 1
    squares = [np.full_like(tagger.emit, 1e-8), np.full_like(tagger.follow, 1e-8)]
    for _ in range(STEPS):
        scores = tagger.emit[rows].sum(axis=2)
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + tagger.follow, 1) + scores[:, t]
        for t in range(longest - 2, -1, -1):
            step = _log_sum(tagger.follow + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where((t + 1 < sizes)[:, None], step, 0)
        total = _log_sum(forward[np.arange(len(sizes)), sizes - 1], 1)
        word = np.exp(forward + backward - total[:, None, None]) * inside[:, :, None]
        pair = forward[:, :-1, :, None] + tagger.follow + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        pair = np.where(inside[:, 1:, None, None], np.exp(np.minimum(pair, 0)), 0)
        slope_emit = np.zeros_like(tagger.emit)
        np.add.at(slope_emit, rows, (gold - word)[:, :, None, :])
        slope_emit[-1] = 0
        slope_follow = np.einsum("bti,btj->ij", gold[:, :-1], gold[:, 1:]) - pair.sum(axis=(0, 1))
        for value, slope, square in zip((tagger.emit, tagger.follow), (slope_emit, slope_follow), squares):
            slope -= DECAY * value
            square += slope * slope
            value += RATE * slope / np.sqrt(square)
    return tagger


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def examples() -> tuple[list[list[str]], list[list[int]]]:
    """The words and tags of the labelled table."""
    sentences, tags = [], []
    for line in files(__package__).joinpath("personal_data_examples.txt").read_text("utf-8").splitlines():
        if not line or line.startswith("#"):
            continue
        words, row = [], []
        for marked in re.finditer(r"\[(\w+) ([^\]]+)\]\S*|\S+", line):
            for k, word in enumerate((marked[2] or marked[0]).split()):
                words.append(core(word)[0])
                row.append(TAGS.index(f"{'I' if k else 'B'}-{marked[1]}") if marked[1] else 0)
        sentences.append(words)
        tags.append(row)
    return sentences, tags


def core(word: str) -> tuple[str, int]:
    """The word without the punctuation around it, and how many characters went in front."""
    found = _CORE.search(word)
    return (found[0], found.start()) if found else (word, 0)


def stretches(text: str) -> list[list[tuple[str, int]]]:
    """Runs of words, with their positions, that reach `CONTEXT` words beyond each digit or @."""
    words: list[tuple[str, int]] = []
    runs, until = [], -1
    if not _HINT.search(text):
        return runs
    run: list[tuple[str, int]] = []
    recent: list[tuple[str, int]] = []
    for number, found in enumerate(_WORD.finditer(text)):
        word, skipped = core(found[0])
        item = (word, found.start() + skipped)
        if _HINT.search(word):
            run += [*recent, item]
            recent, until = [], number + CONTEXT
        elif number <= until:
            run.append(item)
        else:
            recent.append(item)
            if len(recent) > CONTEXT:
                recent.pop(0)
                if run:
                    runs.append(run)
                    run = []
    return [*runs, run] if run else runs


def tagged_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[Span]]:
    """The spans that the tagger finds in each text."""
    runs = [(i, run) for i, text in enumerate(texts) for run in stretches(text)]
    runs.sort(key=lambda r: len(r[1]))  # sentences of like length are decoded together
    found: list[list[Span]] = [[] for _ in texts]
    for first in range(0, len(runs), 256):
        some = runs[first : first + 256]
        for (i, run), tags in zip(some, tagger.tag([[w for w, _ in run] for _, run in some])):
            spans = found[i]
            for (word, start), tag in zip(run, tags):
                place, _, kind = TAGS[tag].partition("-")
                if place == "I" and open_kind == kind:
                    spans[-1] = (kind, spans[-1][1], start + len(word))
                elif place != "O":
                    spans.append((kind, start, start + len(word)))
                open_kind = kind
            open_kind = ""
    return found


def all_spans(tagger: Tagger, texts: Texts) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the spans found by pattern, and all spans: those and the tagger's that overlap none of them."""
    whole = [t or "" for t in texts]
    for text, more in zip(whole, tagged_spans(tagger, whole)):
        base = pattern_spans(text)
        new = [s for s in more if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
        yield base, sorted(base + new, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_SPANS_SQL = "array<struct<kind: string, start: bigint, end: bigint>>"


def find_personal_data(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), text_column: str = "text", tagger: Tagger | None = None
) -> DataFrame:
    """The columns `keep`, `pattern_spans` and `spans` for every row of `docs`.

    Spans are (kind, start, end) in characters, the end exclusive, by kind and start. Null and empty texts have none.
    Texts are read whole; repeated rows come back as often as they occur; other columns are not read.
    """
    tagger = tagger or fit(*examples())

    def start():
        def apply(texts: Texts) -> list[pa.Array]:
            columns = list(zip(*all_spans(tagger, texts)))
            return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in c], _SPANS) for c in columns]

        return apply

    return map_texts(docs, keep, text_column, start, f"pattern_spans {_SPANS_SQL}, spans {_SPANS_SQL}")


def redacted(text: str, spans: Sequence[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, end = [], 0
    for kind, first, last in sorted(spans, key=lambda s: (s[1], -s[2])):
        if first >= end:
            parts += [text[end:first], f"<{kind.upper()}>"]
        end = max(end, last)
    return "".join([*parts, text[end:]])


def redact(docs: DataFrame, text_column: str = "text", length_column: str | None = None, tagger: Tagger | None = None) -> DataFrame:
    """The rows and columns of `docs` with personal data replaced in the text, and its length in `length_column`.

    Rows without personal data, null texts included, stay as they are.
    """
    tagger = tagger or fit(*examples())
    at = docs.columns.index(text_column)
    length_at = docs.columns.index(length_column) if length_column else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, columns = batch.column(at).to_pylist(), list(batch.columns)
            changed = [redacted(t, s) if s else t for t, (_, s) in zip(texts, all_spans(tagger, texts))]
            columns[at] = pa.array(changed, batch.schema.field(at).type)
            if length_at is not None:
                before = batch.column(length_at).to_pylist()
                sizes = [n if new is old else len(new) for n, new, old in zip(before, changed, texts)]
                columns[length_at] = pa.array(sizes, batch.schema.field(length_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
