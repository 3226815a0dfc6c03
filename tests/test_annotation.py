"""Exons predicted for genes without exon records, and the choice of a frame radius."""

from __future__ import annotations

import hashlib
import re

import pytest

from exonframe.operators import labels as LB
from exonframe.plans import framing, loading, training


def test_stretches_are_cut_from_long_genes(spark):
    # Made-up genes: runs inside a piece, across pieces, at both ends, and none at all.
    genes = [("a", "acgtACGTnn" * 120), ("b", "ACGT" * 64), ("c", "GGCC"), ("d", "é😀x" * 300)]
    masks = [("a", ("-" * 250 + "+" * 20) * 4 + "+" * 120), ("b", "+" * 256), ("c", "----"), ("d", "+--" * 300)]
    got = LB.with_segment_texts(
        spark.createDataFrame(genes, "record_key string, sequence string"), spark.createDataFrame(masks, "record_key string, mask string")
    )
    want = {k: [(*m.span(), s[slice(*m.span())]) for m in re.finditer(r"\++", dict(masks)[k])] for k, s in genes}
    assert {r["record_key"]: [tuple(e) for e in r["exons"]] for r in got.collect()} == want


def test_every_gene_without_exons_is_annotated(spark, small_dir):
    rows = training.annotate_unannotated_genes(spark, small_dir).collect()
    without = loading.load_genes_with_exons(spark, small_dir).where("size(exons) = 0").collect()
    texts = {r["record_key"]: r["sequence"] for r in without}
    assert sorted(r["record_key"] for r in rows) == sorted(texts)
    for r in rows:
        end = -1
        for e in r["exons"]:
            assert end < e["seg_start"] < e["seg_end"] <= r["n_bases"]
            assert e["sequence"] == texts[r["record_key"]][e["seg_start"] : e["seg_end"]]
            end = e["seg_end"]


def test_choice_of_radius(spark):
    rows = [
        (3, "decision_tree", 10, 8, 2, 1), (3, "decision_tree", 10, 9, 3, 1), (3, "naive_bayes", 20, 17, 5, 0),
        (10, "decision_tree", 20, 17, 5, 3), (10, "naive_bayes", 20, 10, 5, 5),
    ]
    counts = spark.createDataFrame(
        rows, "radius int, model string, n_frames long, n_correct long, n_exon_frames long, n_exon_correct long"
    )
    got = {(r["radius"], r["model"]): r for r in training.choose_radius(counts).collect()}
    assert [k for k, r in got.items() if r["chosen"]] == [(3, "decision_tree")]
    first = got[3, "decision_tree"]
    assert (first["n_frames"], first["n_wrong"], first["n_exon_frames"], first["n_exon_wrong"]) == (20, 3, 5, 3)
    assert first["error"] == pytest.approx(0.15)


def test_radius_is_tuned_on_training_genes_only(spark, small_dir):
    rows = training.tune_frame_radius(spark, small_dir, radii=(1, 3)).collect()
    assert sorted((r["radius"], r["model"]) for r in rows) == [(r, m) for r in (1, 3) for m in ("decision_tree", "naive_bayes")]
    folds: dict[int, list[str]] = {}
    for gene in framing.train_genes(spark, small_dir).select("gene_id", "sequence").collect():
        fold = int(hashlib.md5(f"fold:42:{gene['gene_id']}".encode()).hexdigest()[:8], 16) % 3
        folds.setdefault(fold, []).append(gene["sequence"].upper())
    for row in rows:
        r, known_frames = row["radius"], 0
        for fold, genes in folds.items():
            known = {"X"}.union(*(text for other, texts in folds.items() if other != fold for text in texts))
            padded = ["X" * r + g + "X" * r for g in genes]
            known_frames += sum(known.issuperset(p[i : i + 2 * r + 1]) for p in padded for i in range(len(p) - 2 * r))
        assert row["n_frames"] == known_frames
    assert sum(row["chosen"] for row in rows) == 1
