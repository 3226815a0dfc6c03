"""Token ids written as length-delimited binary records, with an index for shuffled reads.

A `.records` file is a run of records in ascending document order. All numbers are little-endian:

    length   uint64   bytes of the payload
    check    uint32   masked CRC-32 of the eight length bytes
    payload           has_id uint8, width uint8, document id int64, then the token ids in `width` bytes each
    check    uint32   masked CRC-32 of the payload

Masking (rotate right by 15 bits, add a constant) keeps a checksum from being mistaken for data that
holds checksums itself. Beside each file stands an `.index` file with one uint64 per record: where it
starts. A reader can so fetch records in any order without scanning the file.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exonframe.llm.texts import Texts, pieces
from exonframe.session import shared_checkpoints

MASK_DELTA = 0xA282EAD8
#: Text chunks whose ids a worker keeps. Beyond it, those not used since half as many were added are dropped.
KNOWN_CHUNKS = 1_600_000

_HEAD = "<?Bq"  # has_id, width, document id
# How a byte-level vocabulary cuts text into words before merging.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space other than single blanks and line breaks, and the characters that give it away.
_SPACES = "\t\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = re.compile(rf"[ \n{_SPACES}]{{2,}}|[{_SPACES}]")
_RUN_SIGNS = ("  ", "\n\n", " \n", "\n ", *_SPACES)
# Stand-ins for blanks and line breaks within runs; no valid text holds them.
_HELD = {" ": "\udc20", "\n": "\udc0a"}
_LOOSE_STOP = regex.compile(r"[.,] (?<![\p{L}\p{N}][.,] )")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as a printable letter; printable bytes stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: b if b in printable else next(others) for b in range(256)}


def _runs_apart(text: str) -> str:
    """Marks runs of white space as chunks of their own; the word pattern leaves a run's last character to the next word."""

    def apart(match: re.Match) -> str:
        run, at_end = match.group(), match.end() == len(text)
        held, last = (run, "") if at_end else (run[:-1], run[-1])
        marked = " \r" + held.replace(" ", _HELD[" "]).replace("\n", _HELD["\n"]) if held else ""
        return marked + (last if last in " \n" else f" \r{last} \r")

    return _SPACE_RUN.sub(apart, text)


class TokenCodec:
    """Encodes whole texts with one tokenizer of the tokenizers library, given as its JSON text.

    A byte-level BPE cuts texts by a fixed word pattern first. Texts are therefore cut into chunks where the
    pattern always cuts as well; the library's model encodes the words of each new chunk once, and the ids of known
    chunks are joined. Texts with special tokens, and all texts of other kinds of tokenizers, go to the library whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.model = self.library.model
        self.width = 2 if self.library.get_vocab_size() <= 1 << 16 else 4
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.by_chunks = _cuts_by_the_word_pattern(json.loads(tokenizer_json))
        self.letters = _byte_letters()
        self.space = chr(self.letters[32])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Texts) -> list[bytes]:
        """The ids of each text as little-endian uint32; nothing for null and empty texts."""
        if len(self.known) > KNOWN_CHUNKS // 2:
            self.known, self.older = {}, self.known
        return [self._encode(text) if text else b"" for text in texts]

    def _encode(self, text: str) -> bytes:
        if not self.by_chunks or any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if any(sign in text for sign in _RUN_SIGNS):
            text = _runs_apart(text)
        # a \r marks the chunks that have no space in front, such as the first
        marked = ("\r" + text).replace("\n", " \n")
        if not _LOOSE_STOP.search(marked):  # every stop and comma ends a word, and is a chunk of its own
            marked = marked.replace(". ", " \r. ").replace(", ", " \r, ")
        chunks = marked.split(" ")
        known = self.known
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            for chunk in set(chunks).difference(known):
                known[chunk] = self.older.get(chunk) or self._encode_chunk(chunk)
            return b"".join(map(known.__getitem__, chunks))

    def _encode_chunk(self, chunk: str) -> bytes:
        if chunk.isalpha():
            return self._encode_word(" " + chunk)  # one word of letters, as most are
        text = chunk[1:] if chunk[:1] == "\r" else chunk if chunk[:1] == "\n" else " " + chunk
        for space, held in _HELD.items():
            text = text.replace(held, space)
        words = _WORDS.findall(text)
        if len(words) == 1:
            return self._encode_word(words[0])
        return b"".join(self.known.get(w[1:] if w[0] == " " else "\r" + w) or self._encode_word(w) for w in words)

    def _encode_word(self, word: str) -> bytes:
        if word.isascii() and word[1:].isalpha() and word[0] == " ":
            spelled = self.space + word[1:]
        else:
            spelled = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()


def _cuts_by_the_word_pattern(tokenizer: dict) -> bool:
    """Whether a tokenizer file describes a plain byte-level BPE that cuts texts by the pattern above."""
    cutter, model = tokenizer.get("pre_tokenizer") or {}, tokenizer["model"]
    plain = cutter.get("type") == "ByteLevel" and cutter.get("use_regex", True) and not cutter.get("add_prefix_space")
    return bool(plain and model.get("type") == "BPE" and not tokenizer.get("normalizer") and not model.get("dropout") and sys.byteorder == "little")


@lru_cache(maxsize=1)
def _codec(tokenizer_json: str) -> TokenCodec:
    return TokenCodec(tokenizer_json)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's JSON text, read on the driver. The folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def pack_record(doc_id: int | None, ids: bytes, width: int) -> bytes:
    """The framed record of a document; `ids` are little-endian uint32, written in `width` bytes each."""
    if width == 2:
        ids = np.frombuffer(ids, "<u4").astype("<u2").tobytes()
    return frame(struct.pack(_HEAD, doc_id is not None, width, doc_id or 0) + ids)


def unpack_record(payload: bytes) -> tuple[int | None, np.ndarray]:
    """Document id and token ids (little-endian uint32) of a record's payload."""
    has_id, width, doc_id = struct.unpack_from(_HEAD, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEAD)).astype("<u4")
    return (doc_id if has_id else None), ids


def read_frame(source, name: str) -> bytes | None:
    """The next payload of an open file, None at its end. Damaged records raise ValueError."""
    head = source.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(head[:8]):
        raise ValueError(f"damaged record length in {name}")
    (length,) = struct.unpack("<Q", head[:8])
    body = source.read(length + 4)
    if len(body) < length + 4 or struct.unpack("<I", body[length:])[0] != masked(body[:length]):
        raise ValueError(f"damaged record in {name}")
    return body[:length]


def write_records(
    docs: DataFrame, tokenizer_json: str, folder: str, end_id: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Encodes every text, appends `end_id`, and writes the records of all documents to `folder`.

    Documents are dealt to files by ranges of their id, null ids first, and sorted within; rows that
    share an id are ordered by their text. `folder` is a path or URI that every executor reaches. A
    task writes under a name of its own and renames the files when they are whole, so a retried
    task leaves no half file under a final name. Returns one row per file, in order: part, file,
    n_records, n_tokens and first_token, the number of tokens in the files before it.
    """
    shared_checkpoints(docs.sparkSession)
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
        .repartitionByRange("id", F.xxhash64("text"))
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, codec = TaskContext.get().partitionId(), _codec(tokenizer_json)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, own = f"{root}/part-{part:06d}", f"{root}/.part-{part:06d}-{uuid.uuid4().hex}"
        starts, position, tokens = [], 0, 0
        with store.open_output_stream(f"{own}.records") as out:
            for piece in chain.from_iterable(pieces(batch, 1) for batch in batches):
                for doc_id, ids in zip(piece.column(0).to_pylist(), codec.encode(piece.column(1).to_pylist())):
                    record = pack_record(doc_id, ids + end, codec.width if end_id < 1 << 16 else 4)
                    out.write(record)
                    starts.append(position)
                    position += len(record)
                    tokens += len(ids) // 4 + 1
        with store.open_output_stream(f"{own}.index") as out:
            out.write(np.array(starts, "<u8").tobytes())
        for kind in ("index", "records"):
            store.move(f"{own}.{kind}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "file": [f"part-{part:06d}"], "n_records": [len(starts)], "n_tokens": [tokens]}
        )

    files = ordered.mapInArrow(write, "part long, file string, n_records long, n_tokens long").checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_records(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every record in `files`, as `write_records` returned them.

    `start` counts the tokens of all documents before; `ids` holds the token ids as little-endian
    uint32. Lengths and checksums are verified.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            start, rows, size = row["first_token"], [], 0
            with store.open_input_stream(f"{root}/{row['file']}.records", buffer_size=1 << 20) as source:
                while (payload := read_frame(source, row["file"])) is not None:
                    doc_id, numbers = unpack_record(payload)
                    ids = numbers.tobytes()
                    rows.append((doc_id, start, ids))
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size > 8 << 20:
                        yield _batch(rows)
                        rows, size = [], 0
            if rows:
                yield _batch(rows)

    one_file_each = files.select("file", "first_token").repartition(max(1, files.count()), "file")
    return one_file_each.mapInArrow(read, "doc_id long, start long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()))
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], names=[n for n, _ in kinds])


def read_record(store: fs.FileSystem, path: str, number: int) -> tuple[int | None, np.ndarray]:
    """Document id and token ids of one record, found through the index; `path` has no extension."""
    with store.open_input_file(f"{path}.index") as index:
        index.seek(8 * number)
        (position,) = struct.unpack("<Q", index.read(8))
    with store.open_input_file(f"{path}.records") as source:
        source.seek(position)
        payload = read_frame(source, path)
    return unpack_record(payload)
