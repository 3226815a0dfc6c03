"""SentencePiece encoding and decoding for vocabularies built by merging (BPE with byte fallback).

A text starts as single characters. The adjacent pairs whose joined piece is in the vocabulary stand
on an agenda ordered by the piece's score; the best pair, the leftmost of equals, is merged and its new
neighbours join the agenda until it is empty. Characters outside the vocabulary become bytes.

No piece reaches across the start of a word or a line break, so a text is encoded in such chunks and
each worker keeps the codes of the chunks it has met. New chunks of equal length are merged side by side in
numpy, one pair of each at a time. Every new chunk's codes are compared, in batches, with those of the
sentencepiece library, which also turns codes back into text.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from exonframe.llm.texts import Texts, map_texts

SPACE = "▁"
#: Chunks whose codes a worker keeps. Beyond it, those not used since half as many were added are dropped.
KNOWN_CHUNKS = 800_000
#: Longer chunks are merged one by one, with their agenda in a heap.
_SHORT = 64
_MERGED_AT_ONCE = 1 << 15


class PieceCodec:
    """Encodes and decodes texts with one model, given as the bytes of its file."""

    def __init__(self, model: bytes) -> None:
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        special = [sp.is_unknown(i) or sp.is_control(i) or sp.is_byte(i) for i in range(size)]
        self.ids = {sp.id_to_piece(i): i for i in range(size) if not special[i]}
        self.scores = {piece: sp.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        long_pieces = [p for p in self.ids if len(p) > 1]
        if not all(map(sp.is_byte, self.bytes)) or any(SPACE in p.lstrip(SPACE) or "\n" in p for p in long_pieces):
            raise ValueError("the model must have byte fallback, and no piece may run over a word's start or a line break")
        self._number_pairs(long_pieces)
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _number_pairs(self, long_pieces: list[str]) -> None:
        """Symbols are pieces under their codes and further characters; `pairs` lists which two make up a piece."""
        symbols = dict(self.ids)
        for char in sorted(set(chain.from_iterable(long_pieces)).difference(symbols)):
            symbols[char] = self.library.get_piece_size() + len(symbols)
        self.symbol_count = max(symbols.values()) + 2  # the last one stands for all other characters
        self.symbol_of = np.full(0x110000, self.symbol_count - 1, np.int64)
        for symbol, code in symbols.items():
            if len(symbol) == 1:
                self.symbol_of[ord(symbol)] = code
        splits = [(p[:i], p[i:], code) for p, code in self.ids.items() for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols]
        pairs = np.array([symbols[a] * self.symbol_count + symbols[b] for a, b, _ in splits], np.int64)
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.joined = np.append(np.array([code for *_, code in splits], np.int64)[order], -1)
        self.is_piece = np.zeros(self.symbol_count, bool)
        self.is_piece[list(self.ids.values())] = True
        self.score_of = np.full(self.symbol_count + 1, -np.inf)  # the last one is that of -1, no piece
        self.score_of[list(self.ids.values())] = list(self.scores.values())

    def encode(self, texts: Texts) -> list[list[int]]:
        """The codes of whole texts, without begin or end codes; none for null and empty texts."""
        return [np.frombuffer(codes, np.int32).tolist() for codes in self.encode_packed(texts)]

    def encode_packed(self, texts: Texts) -> list[bytes]:
        """The same codes as 32-bit integers in the machine's byte order."""
        chunked = [self._chunks(text) if text else [] for text in texts]
        if len(self.known) > KNOWN_CHUNKS // 2:
            self.known, self.older = {"": b""}, self.known
        new = set(chain.from_iterable(chunked)).difference(self.known)
        again = new.intersection(self.older)
        self.known.update((chunk, self.older[chunk]) for chunk in again)
        self._learn(list(new - again))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in chunked]

    def decode(self, codes: Sequence[int]) -> str:
        return self.library.decode(codes)

    def _chunks(self, text: str) -> list[str]:
        marked = self.library.normalize(text)
        if SPACE * 2 not in marked:
            return marked.replace(SPACE, " " + SPACE).replace("\n", " \n ").split(" ")
        words = marked.replace("\n", " \n ").split(" ")
        return list(chain.from_iterable(map(_split_runs, words)))

    def _learn(self, chunks: list[str]) -> None:
        by_length: dict[int, list[str]] = {}
        for chunk in chunks:
            by_length.setdefault(len(chunk), []).append(chunk)
        for length, alike in by_length.items():
            for first in range(0, len(alike), _MERGED_AT_ONCE):
                some = alike[first : first + _MERGED_AT_ONCE]
                self._check_and_keep(some, self._merge_alike(some) if length <= _SHORT else [_packed(self.merge(c)) for c in some])

    def _check_and_keep(self, chunks: list[str], codes: list[bytes]) -> None:
        # The library puts a space mark before a text. A chunk without one is therefore checked
        # after a line break, which is two codes of its own.
        marked = [c[0] == SPACE and c != SPACE for c in chunks]
        theirs = self.library.encode([c[1:] if m else "\n" + c for c, m in zip(chunks, marked)], num_threads=1)
        for chunk, m, own, other in zip(chunks, marked, codes, theirs):
            if own != _packed(other if m else other[2:]):
                raise ValueError(f"codes of {chunk!r} differ from the library's: {np.frombuffer(own, np.int32)}, {other}")
            self.known[chunk] = own

    def _merge_alike(self, chunks: list[str]) -> list[bytes]:
        """The codes of chunks of one length. Every step merges the best pair of each chunk that has one left."""
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32).reshape(len(chunks), -1)
        symbols, rows = self.symbol_of[points], np.arange(len(chunks))
        codes = [b""] * len(chunks)
        agenda = self._join(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            scores = self.score_of[agenda]
            best = scores.argmax(axis=1) if agenda.shape[1] else np.zeros(len(rows), np.int64)
            every = np.arange(len(rows))
            going = scores[every, best] > -np.inf if agenda.shape[1] else np.zeros(len(rows), bool)
            done, width = symbols[~going].astype(np.int32), 4 * symbols.shape[1]
            packed, known = done.tobytes(), self.is_piece[done].all(axis=1).tolist()
            for k, row in enumerate(rows[~going].tolist()):
                codes[row] = packed[k * width : (k + 1) * width] if known[k] else _packed(self.merge(chunks[row]))
            rows, symbols, agenda, best = rows[going], symbols[going], agenda[going], best[going]
            if not len(rows):
                break
            every, at = np.arange(len(rows)), np.arange(symbols.shape[1] - 1)
            made = agenda[every, best]
            symbols = np.take_along_axis(symbols, at + (at > best[:, None]), axis=1)
            symbols[every, best] = made
            agenda = np.take_along_axis(agenda, at[:-1] + (at[:-1] >= best[:, None]), axis=1)
            for has, pair in ((best > 0, best - 1), (best < agenda.shape[1], best)):
                row, pair = every[has], pair[has]
                agenda[row, pair] = self._join(symbols[row, pair], symbols[row, pair + 1])
        return codes

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two symbols make up, -1 for none."""
        pairs = left * self.symbol_count + right
        place = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[place] == pairs, self.joined[place], -1)

    def merge(self, chunk: str) -> list[int]:
        """One chunk's codes; characters outside the vocabulary become bytes."""
        codes: list[int] = []
        for piece in self._merge_long(chunk):
            code = self.ids.get(piece)
            if code is None:
                codes.extend(self.bytes[b] for b in piece.encode())
            else:
                codes.append(code)
        return codes

    def _merge_long(self, chunk: str) -> list[str]:
        score = self.scores.get
        pieces: list[str | None] = list(chunk)
        following, before = list(range(1, len(chunk) + 1)), list(range(-1, len(chunk) - 1))

        def pair(i: int, j: int) -> tuple | None:
            joined = pieces[i] + pieces[j]
            found = score(joined)
            return None if found is None else (-found, i, j, joined)

        agenda = [p for i in range(len(chunk) - 1) if (p := pair(i, i + 1))]
        heapify(agenda)
        while agenda:
            _, i, j, joined = heappop(agenda)
            if pieces[i] is None or pieces[j] is None or len(pieces[i]) + len(pieces[j]) != len(joined):
                continue  # one side has been merged meanwhile
            pieces[i], pieces[j] = joined, None
            following[i] = k = following[j]
            if k < len(pieces):
                before[k] = i
                if p := pair(i, k):
                    heappush(agenda, p)
            if before[i] >= 0 and (p := pair(before[i], i)):
                heappush(agenda, p)
        return [p for p in pieces if p is not None]


def _packed(codes: list[int]) -> bytes:
    return array("i", codes).tobytes()


def _split_runs(word: str) -> list[str]:
    """The word cut before each run of space marks that follows another character."""
    cuts = [i for i in range(1, len(word)) if word[i] == SPACE != word[i - 1]]
    return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The worker's codec; it outlives a task, with the chunks that it knows."""
    return PieceCodec(model)


def model_file(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model's bytes, read on the driver. The folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_and_decode(
    docs: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",), text_column: str = "text"
) -> DataFrame:
    """The columns `keep`, `piece_ids` (array<int>) and `decoded` (string) for every row of `docs`.

    Null and empty texts have no ids and decode to the empty text. Each text is encoded whole,
    however long. Repeated rows come back as often as they occur; other columns are not read.
    """

    def start():
        codec = _codec(model)

        def apply(texts: Texts) -> list[pa.Array]:
            codes = codec.encode_packed(texts)
            offsets = np.zeros(len(codes) + 1, np.int32)
            np.cumsum([len(c) // 4 for c in codes], out=offsets[1:])
            decoded = [codec.decode(np.frombuffer(c, np.int32).tolist()) if c else "" for c in codes]
            return [pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(codes), np.int32)), pa.array(decoded, pa.string())]

        return apply

    return map_texts(docs, keep, text_column, start, "piece_ids array<int>, decoded string")
