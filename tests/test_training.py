"""Fitting, scoring and evaluation over the smallest tables, checked against brute force.

The tree has no closed form, so its node table is walked in Python over the
coded test frames and must reproduce every tree prediction; the metrics are
recounted in Python from the scored rows.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from exonframe.ml import models as M
from exonframe.operators import frames as FR
from exonframe.plans import training


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    return [r.asDict() for r in training.fit_and_score_models(spark, small_dir).collect()]


@pytest.fixture(scope="module")
def labels(spark, small_dir):
    return M.stages(training.fit_models(spark, small_dir))[1].labels


PREDICTIONS = dict(training.MODELS)


def test_scored_frames_cover_every_test_base(scored):
    assert scored
    assert len({(r["record_key"], r["pos"]) for r in scored}) == len(scored)


def test_model_accuracy_and_exon_error(spark, small_dir, scored):
    acc = {r["model"]: r for r in training.model_accuracy(spark, small_dir).collect()}
    exon = {r["model"]: r for r in training.exon_error(spark, small_dir).collect()}
    for model, col in PREDICTIONS.items():
        right = [r for r in scored if r[col] == r["indexed_label"]]
        exon_rows = [r for r in scored if r["label"] == "+"]
        exon_right = [r for r in exon_rows if r[col] == r["indexed_label"]]
        assert acc[model]["n_frames"] == len(scored)
        assert acc[model]["n_correct"] == len(right)
        assert acc[model]["error"] == pytest.approx(1 - len(right) / len(scored))
        assert exon[model]["n_exon_frames"] == len(exon_rows)
        assert exon[model]["n_exon_correct"] == len(exon_right)


def test_confusion_matrix(spark, small_dir, scored, labels):
    got = {(r["model"], r["label"], r["predicted_label"]): r["n"] for r in training.confusion_matrix(spark, small_dir).collect()}
    want: Counter = Counter()
    for model, col in PREDICTIONS.items():
        for r in scored:
            want[(model, r["label"], labels[int(r[col])])] += 1
    assert got == dict(want)


def test_per_gene_error(spark, small_dir, scored):
    got = {(r["model"], r["record_key"]): (r["n_frames"], r["n_wrong"], r["n_exon_wrong"]) for r in training.per_gene_error(spark, small_dir).collect()}
    want: dict = {}
    for model, col in PREDICTIONS.items():
        for r in scored:
            n, w, ew = want.get((model, r["record_key"]), (0, 0, 0))
            wrong = r[col] != r["indexed_label"]
            want[(model, r["record_key"])] = (n + 1, w + wrong, ew + (wrong and r["label"] == "+"))
    assert got == want


def test_correct_predictions(spark, small_dir, scored):
    got = sorted((r["model"], r["record_key"], r["pos"]) for r in training.correct_predictions(spark, small_dir).collect())
    want = sorted((m, r["record_key"], r["pos"]) for m, c in PREDICTIONS.items() for r in scored if r[c] == r["indexed_label"])
    assert got == want


def test_tree_table_reproduces_tree_predictions(spark, small_dir, scored):
    nodes = {r["node_id"]: r for r in training.decision_tree_model(spark, small_dir).collect()}
    assert 1 in nodes and max(r["depth"] for r in nodes.values()) <= 10
    codes = {(r["record_key"], r["pos"]): r["indexed_features"] for r in training.index_frames(spark, small_dir).collect()}

    def walk(x):
        n = 1
        while not nodes[n]["is_leaf"]:
            n = 2 * n if x[nodes[n]["feature"]] <= nodes[n]["threshold"] else 2 * n + 1
        return nodes[n]["prediction"]

    for r in scored:
        assert walk(codes[(r["record_key"], r["pos"])]) == r["dt_prediction"]


def test_preview_is_first_scored_frames(spark, small_dir, scored):
    got = [(r["record_key"], r["pos"], r["nb_prediction"], r["dt_prediction"]) for r in training.prediction_preview(spark, small_dir).collect()]
    first = sorted(scored, key=lambda r: (r["gene_id"], r["record_key"], r["pos"]))[:20]
    assert got == [(r["record_key"], r["pos"], r["nb_prediction"], r["dt_prediction"]) for r in first]


def test_predicted_masks_and_segments(spark, small_dir, scored, labels):
    plus = float(labels.index("+"))
    by_gene: dict = {}
    for r in scored:
        by_gene.setdefault(r["record_key"], {})[r["pos"]] = "+" if r["dt_prediction"] == plus else "-"
    masks = {r["record_key"]: r for r in training.predicted_gene_masks(spark, small_dir).collect()}
    assert set(masks) == set(by_gene)
    for key, chars in by_gene.items():
        m = masks[key]
        predicted = "".join(chars[i] for i in range(len(chars)))
        assert m["predicted_mask"] == predicted
        assert m["n_agree"] == sum(a == b for a, b in zip(predicted, m["true_mask"]))
    segs = sorted((r["record_key"], r["seg_start"], r["seg_end"]) for r in training.predicted_exon_segments(spark, small_dir).collect())
    want = sorted((k, x.start(), x.end()) for k, m in masks.items() for x in re.finditer(r"\++", m["predicted_mask"]))
    assert segs == want


def test_fitting_caches_few_frames_a_task(spark, monkeypatch):
    genes = spark.createDataFrame(
        [(f"f:{i}", f"G{i}", "ACGTTGCA" * 100, "++------" * 100) for i in range(20)], "record_key string, gene_id string, sequence string, mask string"
    )
    monkeypatch.setattr(FR, "CACHED_FRAMES_PER_TASK", 500)
    monkeypatch.setattr(M, "fit", lambda chunks, *args, **kwargs: chunks)
    sizes = training.fit_on(genes).rdd.mapPartitions(lambda rows: [sum(len(row["labels"]) for row in rows)]).collect()
    assert sum(sizes) == 16_000 and len(sizes) == 32


def _coded_frames(genes, pipeline, r):
    indexer, coder, _, _ = M.stages(pipeline)
    return coder.transform(indexer.transform(FR.frames(genes, r)))


def test_classifiers_learned_from_counts_equal_those_learned_from_frames(spark):
    draw = random.Random(5)
    rows = [
        (f"f:{i}", "".join(draw.choices("ACGT\U0001d49c", (4, 3, 3, 2, 1), k=n)), "".join(draw.choices("+-", k=n)))
        for i, n in enumerate((1, 5, 900, 1024, 1025, 2500))
    ]
    genes = spark.createDataFrame(rows, "record_key string, sequence string, mask string").withColumn("gene_id", F.col("record_key"))
    pipeline = training.fit_on(genes, 2, max_depth=5)
    frames = _coded_frames(genes, pipeline, 2).select(M.INDEXED, M.INDEXED_LABEL).cache()
    _, _, bayes, tree = M.stages(pipeline)
    assert tree.toDebugString.split("\n")[1:] == M.decision_tree(5).fit(frames).toDebugString.split("\n")[1:]
    expected = M.naive_bayes().fit(frames)
    assert bayes.pi.toArray() == pytest.approx(expected.pi.toArray())
    assert bayes.theta.toArray().ravel() == pytest.approx(expected.theta.toArray().ravel())


def test_fitting_keeps_no_frames(spark, monkeypatch):
    genes = spark.createDataFrame([("f:1", "G1", "ACGTTGCA" * 500, "++------" * 500)], "record_key string, gene_id string, sequence string, mask string")
    kept = []
    persist = type(genes).persist
    monkeypatch.setattr(type(genes), "persist", lambda table, *args: kept.append(table.count()) or persist(table, *args))
    training.fit_on(genes)
    assert kept == [4]
