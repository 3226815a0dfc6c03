"""Collocations, spelling variants and nearest vectors against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest


from exonframe.llm import nearest_vectors, phrase_collocations, spelling_variants
from tests.llm.builders import documents

SQL = os.path.join(os.path.dirname(phrase_collocations.__file__), "phrase_collocations.sql")


def counted_in_full(data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    with open(SQL) as f:
        return sorted(con.execute(f.read()).fetchall())


def test_collocations_equal_a_full_count(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert sorted(map(tuple, phrase_collocations.collocations(docs).collect())) == counted_in_full(small_dir)


def test_growth_settles_few_phrases_without_the_rest(spark, small_dir):
    """With few phrases asked for, languages are settled in several rounds; the first ones stay the same."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    want = [row for row in counted_in_full(small_dir) if row[1] <= 7]
    assert sorted(map(tuple, phrase_collocations.collocations(docs, top=7).collect())) == want


def test_collocations_of_odd_rows(spark):
    rows = [(1, "Red Door, red\tdoor! RED DOOR\nred door"), (None, "red door É é"), (2, None), (3, ""), (4, " ,. ")]
    docs = documents(spark, rows).selectExpr("*", "cast(null AS string) AS lang")
    got = [tuple(r) for r in phrase_collocations.collocations(docs, min_count=5).collect()]
    assert got == [("und", 1, "red door", 5, 5, 5, 12, 1_000_000)]
    assert phrase_collocations.collocations(docs.limit(0)).collect() == []


def test_score_is_exact_beyond_64_bits(spark):
    a, l, r = 123_456_789_012, 987_654_321_987, 123_456_789_013
    row = spark.range(1).selectExpr(f"{a}L AS a", f"{l}L AS l", f"{r}L AS r")
    assert row.select(phrase_collocations.score(row.a, row.l, row.r)).first()[0] == 1_000_000 * a * a // (l * r)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_hand(counts, ratio=2):
    rows, form = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= ratio * n else None
        rows[word] = (n, len(near))
    for word, (n, near) in rows.items():
        root = word
        while form[root]:
            root = form[root]
        rows[word] = (word, form[word], root, n, near, counts.get(form[word]))
    return sorted(rows.values())


def test_spelling_variants_equal_comparing_all_pairs(spark):
    draw = random.Random(5)
    words = ["".join(draw.choice("abcé") for _ in range(draw.randint(5, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, weights=range(1, 301), k=400)) for _ in range(20)]
    counts = {w: n for w, n in Counter(" ".join(texts).split()).items() if n >= 3}
    got = spelling_variants.group_variants(documents(spark, list(enumerate(texts))))
    assert sorted(map(tuple, got.collect())) == variants_by_hand(counts)


def test_a_tile_gathered_in_two_orders_loses_no_pair():
    words = ["house", "mouse", "horse"]
    tiles = [{"words": " ".join(w), "n": [len(x) for x in w]} for w in (words, words[::-1])]
    batch = pa.RecordBatch.from_pylist([{"a": tiles[0], "b": tiles[1], "same": True}])
    pairs = [(r["word"], r["near"]) for found in spelling_variants._compare_tiles([batch]) for r in found.to_pylist()]
    assert sorted(pairs) == [("horse", "house"), ("house", "horse"), ("house", "mouse"), ("mouse", "house")]


def test_long_chains_of_forms_lead_to_the_last(spark):
    chain = ["aaaaa" + "b" * k for k in range(12)]
    text = " ".join(" ".join([word] * (3 << k)) for k, word in enumerate(chain))
    got = {r["word"]: r["root"] for r in spelling_variants.group_variants(documents(spark, [(1, text)])).collect()}
    assert got == dict.fromkeys(chain, chain[-1])


def test_spelling_variants_of_odd_rows(spark):
    long_word = "z" * 30_000
    rows = [(1, "HOUSE house Hou漢se house"), (1, None), (None, ""), (2, f"{long_word} {long_word}y " * 3), (3, "ÉCOLE école " * 3)]
    got = {r["word"]: r for r in spelling_variants.group_variants(documents(spark, rows)).collect()}
    assert set(got) == {"house", long_word, long_word + "y", "École", "école"}
    assert got[long_word]["n_near"] == 1 and got["house"]["n"] == 3 and got["école"]["n_near"] == 1
    assert spelling_variants.group_variants(documents(spark).limit(0)).collect() == []


def vector_table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS score", "0 AS rank", "1 AS low")


def test_neighbours_against_all_products(spark):
    """Vectors of many lengths, some of them copies: nearly all neighbours are found, with exact scores and ranks."""
    draw = np.random.default_rng(1)
    points = draw.standard_normal((3000, 24)) * draw.uniform(0.5, 2, (3000, 1))
    points[100:400] = points[7]
    table = vector_table(spark, [(i, [float(x) for x in p]) for i, p in enumerate(points)])
    rows = nearest_vectors.nearest(table, table.where("vec_id % 20 = 0")).collect()
    found = {}
    for query, rank, other, score in sorted(map(tuple, rows)):
        assert score == pytest.approx(points[query] @ points[other], abs=1e-12)
        found.setdefault(query, []).append(other)
    hits = 0
    for query, others in found.items():
        products = np.einsum("j,ij->i", points[query], points)
        products[query] = -np.inf
        want = np.lexsort((np.arange(3000), -products))[:20]
        hits += len(set(want) & set(others))
        assert len(others) == 20 and list(others) == sorted(others, key=lambda o: (-products[o], o))
    assert len(found) == 150 and hits >= 0.95 * 20 * 150


def test_neighbours_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (8, [1.0]), (None, [1.0, 1.0])]
    table = vector_table(spark, rows)
    got = sorted(map(tuple, nearest_vectors.nearest(table, table).collect()))
    assert got == [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (1, 1, 2, 4.0), (1, 2, 0, 2.0), (2, 1, 1, 4.0), (2, 2, 0, 2.0)]
    assert nearest_vectors.nearest(table.limit(0), table).collect() == []


def test_chi_square_bound():
    assert nearest_vectors.chi_square_bound(0.95, 8) == pytest.approx(15.507, abs=1e-3)
