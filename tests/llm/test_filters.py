"""Quality rules, near-duplicates and benchmark questions against plain-Python versions."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from exonframe.llm import quality_rules, simhash
from exonframe.operators.components import smallest_linked
from tests.llm.builders import ODD_TEXTS, documents


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(spark):
    rows = [*ODD_TEXTS, (8, "a b c d e f g h\n" * 3 + "x\x1cy\xa0z # $$ <b>\n\n\n"), (9, "k " * 9)]
    got = {(r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
           for r in quality_rules.score_quality(documents(spark, rows)).collect()}
    want = set()
    for doc_id, text in rows:
        w, seen, duplicates, covered, where = words(text), set(), 0, set(), {}
        for line in (text or "").split("\n"):
            duplicates += bool(words(line)) and line in seen
            seen.add(line)
        for i in range(len(w) - 7):
            where.setdefault(tuple(w[i : i + 8]), []).append(i)
        for starts in where.values():
            if len(starts) > 1:
                covered.update(p for s in starts for p in range(s, s + 8))
        failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
        want.add((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), duplicates, len(covered), failed))
    assert got == want


def test_rule_order_never_changes_the_verdict(spark):
    good = "The red fox runs over the hill while a small bird sings in the tall tree near the quiet river today."
    rows = [(1, good), (2, re.sub(r" ", "&& ", good)), (3, good.upper()), (4, " ".join(w + " " + w for w in good.split()))]
    for rules in (quality_rules.RULES, quality_rules.RULES[::-1]):
        kept = quality_rules.score_quality(documents(spark, rows), rules=rules).where("kept").select("doc_id").collect()
        assert [r[0] for r in kept] == [1]
    assert quality_rules.keep_good_documents(documents(spark, rows)).collect()[0]["text"] == good
    assert quality_rules.score_quality(documents(spark, [])).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    dice = random.Random(5)
    base = [f"w{dice.randrange(50)}" for _ in range(400)]
    rows = list(ODD_TEXTS)
    for k in range(150):
        text = list(base if k % 2 else [f"v{dice.randrange(900)}" for _ in range(60)])
        for _ in range(dice.randrange(4)):
            text[dice.randrange(len(text))] = f"new{k}"
        rows.append((100 + k, " ".join(text)))
    prints = [simhash.simhash(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [[r[0] for r, g in zip(rows, group) if g == mine and r[0] is not None] for mine in group]
    want = sorted(((r[0], f"{p:016x}", min(i, default=None)) for r, p, i in zip(rows, prints, ids)), key=str)
    got = simhash.near_duplicates(documents(spark, rows))
    assert sorted(map(tuple, got.collect()), key=str) == want
    kept = simhash.keep_one_of_each_group(documents(spark, rows))
    assert kept.count() == len(set(group)) and kept.columns == documents(spark).columns
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_grid_cells_follow_segment_counts(spark):
    numbers = [int(x) for x in np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 50)] + [0, -1]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").select("n", simhash.segment_counts(F.col("n"))).collect()
    for n, packed in rows:
        assert all((n >> s & 3).bit_count() == (packed >> s & 3) for s in range(0, 64, 2))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert {r["root"] for r in smallest_linked(links).collect()} == {0}
    assert smallest_linked(links.where("a < 0")).count() == 0


QUESTION = "Yesterday Ann has 12 apples and gives 12 apples to Bob who then eats 3 of them at home."
