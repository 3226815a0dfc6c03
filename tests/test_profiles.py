"""K-mer profiles and the tree's use of frame positions."""

from __future__ import annotations

from collections import Counter

import pytest

from exonframe.plans import labelling, training


def test_kmer_profile(spark, small_dir):
    counts: Counter = Counter()
    for gene in labelling.valid_masked(spark, small_dir).select("sequence", "mask").collect():
        bases, mask = gene["sequence"].upper(), gene["mask"]
        for k in (3, 4, 5, 6):
            for label in "+-":
                runs = (i for i in range(len(mask) - k + 1) if mask[i : i + k] == label * k)
                counts.update((label, k, bases[i : i + k]) for i in runs)
    rows = labelling.kmer_profile_by_label(spark, small_dir).collect()
    assert {(r["label"], r["k"], r["kmer"]): r["n"] for r in rows} == dict(counts)
    totals: Counter = Counter()
    for r in rows:
        totals[r["label"], r["k"]] += r["share"]
    assert list(totals.values()) == pytest.approx([1.0] * 8)


def test_tree_feature_importance(spark, small_dir):
    rows = training.tree_feature_importance(spark, small_dir).collect()
    assert sorted(r["position"] for r in rows) == list(range(21))
    assert all(r["offset"] == r["position"] - 10 for r in rows)
    assert sum(r["importance"] for r in rows) == pytest.approx(1.0)
    assert all(r["importance"] >= 0 and (r["n_splits"] > 0 or r["importance"] == 0) for r in rows)
    splits = training.decision_tree_model(spark, small_dir).where("not is_leaf").count()
    assert sum(r["n_splits"] for r in rows) == splits
