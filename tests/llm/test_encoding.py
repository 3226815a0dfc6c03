"""Token codes against the libraries, record files by round trip, and shards."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from exonframe.llm import sentence_pieces, sharding, token_records
from tests.llm.builders import ODD_TEXTS, documents

PARTS = ["a", "the", " ", " ", "  ", "\n", "▁", "é", "漢", "🙂", "in", "er", "\t", ".", ",", "ing", "\r", "1", "'s", "\xa0"]


def random_texts(n: int) -> list[str]:
    dice = random.Random(3)
    return ["".join(dice.choice(PARTS) for _ in range(dice.randrange(1, 60))) for _ in range(n)]


def test_pieces_equal_the_library(spark):
    codec = sentence_pieces.PieceCodec(sentence_pieces.model_file())
    texts = [*random_texts(2000), "", " ", "a" * 1000, "abc" * 50 + "   " + "é" * 90]
    assert codec.encode(texts) == codec.library.encode(texts)
    rows = sentence_pieces.encode_and_decode(documents(spark), sentence_pieces.model_file()).collect()
    assert sorted((r["decoded"] for r in rows)) == sorted(t or "" for _, t in ODD_TEXTS)


def test_token_ids_equal_the_library():
    codec = token_records.TokenCodec(token_records.tokenizer_file())
    for text, ids in zip(texts := [*random_texts(2000), "x<|endoftext|>y", "a\n b", "1abc d", ". a", "a . b", "a.. b", "a, b. c,\nd.\n", "5. x", "-re", "٣abc ٣"], codec.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == codec.library.encode(text, add_special_tokens=False).ids


def test_records_round_trip_and_detect_damage(spark, tmp_path):
    folder = str(tmp_path / "records")
    files = token_records.write_records(documents(spark), token_records.tokenizer_file(), folder, end_id=2)
    rows = sorted(token_records.read_records(spark, folder, files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 2, 3, 4, 5, 6, 7]
    assert [r["start"] for r in rows] == [0, *np.cumsum([len(r["ids"]) // 4 for r in rows])[:-1]]
    store, first = fs.LocalFileSystem(), files.orderBy("part").first()
    path = os.path.join(folder, first["file"])
    doc_id, ids = token_records.read_record(store, path, first["n_records"] - 1)
    assert ids.tobytes() == bytes(rows[first["n_records"] - 1]["ids"])
    damaged = bytearray(open(f"{path}.records", "rb").read())
    damaged[20] ^= 1
    open(f"{path}.records", "wb").write(damaged)
    with pytest.raises(ValueError, match="damaged"):
        token_records.read_record(store, path, 0)


def test_shards_are_even_and_gapless(spark):
    # a third of the records share one key
    records = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, 5).otherwise(F.xxhash64("id")).alias("key"),
        (F.col("id") % 90 + 10).alias("size"), "id", F.lit("x").alias("shard"),
    )
    rows = sharding.shard_by_size(records, "key", "size", 8, ["id"]).collect()
    assert len({r["id"] for r in rows}) == len(rows) == 6000
    loads = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(loads) - min(loads) <= 200
    for s in range(8):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert sharding.shard_by_size(records.limit(0), "key", "size", 8, ["id"]).count() == 0


def test_copies_beside_a_heavy_key_stay_together(spark):
    # half of the bytes share key 500; every other key has ten records
    records = spark.range(20000).select(
        F.when(F.col("id") % 2 == 0, 500).otherwise(F.floor(F.col("id") / 2) % 1000).cast("long").alias("key"),
        F.lit(10).cast("long").alias("size"), "id",
    )
    rows = sharding.shard_by_size(records, "key", "size", 20, ["id"]).collect()
    assert len({r["id"] for r in rows}) == len(rows) == 20000
    held = {}
    for r in rows:
        held.setdefault(r["key"], set()).add(r["shard"])
    assert all(max(s) - min(s) < 2 for k, s in held.items() if k != 500)
    assert max(held[500]) - min(held[500]) == len(held[500]) - 1
    line = [r["key"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert line == sorted(line)
