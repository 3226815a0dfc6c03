"""Decoded exons against plain Viterbi decoding, over chunk borders and with ties."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import groupby

import pytest

from exonframe.operators import decoding


def genes(seed, lengths):
    """Invented genes with exons rich in G and C."""
    draw = random.Random(seed)
    rows = []
    for k, n in enumerate(lengths):
        mask = "".join("+-"[(i // 40) % 3 > 0] for i in range(k * 13, k * 13 + n))
        text = "".join(draw.choice("GGGCCCAT" if m == "+" else "AAATTTGC") for m in mask)
        rows.append((f"r{k}", f"g{k}", text[: n // 2] + text[n // 2 : n // 2 + 3].replace("A", "N") + text[n // 2 + 3 :].lower(), mask))
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "record_key string, gene_id string, sequence string, mask string")


def plain(train, text):
    """(score, exons) by one pass over the whole gene."""
    start, move, base = Counter(), Counter(), Counter()
    for *_, sequence, mask in train:
        start[mask[0]] += 1
        move.update(zip(mask, mask[1:]))
        for i in range(5, len(mask)):
            word = sequence[i - 5 : i + 1].upper()
            if set(word) <= set("ACGT"):
                base[mask[i], word] += 1

    def share(counts, key, others):
        return math.log((counts[key] + 1) / (sum(counts[o] for o in others) + len(others)))

    text = text.upper()
    values, choice = {"-": 0.0, "+": 0.0}, []
    for i in range(len(text) - 1, -1, -1):
        word = text[i - 5 : i + 1] if i > 4 and set(text[i - 5 : i + 1]) <= set("ACGT") else None
        gain = {t: values[t] + (share(base, (t, word), [(t, word[:5] + c) for c in "ACGT"]) if word else 0) for t in "-+"}
        step = {s: {t: gain[t] + (share(move, (s, t), [(s, u) for u in "-+"]) if i else share(start, t, "-+")) for t in "-+"} for s in "-+"}
        values = {s: max(step[s].values()) for s in "-+"}
        choice.append({s: "+" if step[s]["+"] > step[s]["-"] + 1e-9 else "-" for s in "-+"})
    label, mask = "-", ""
    for c in reversed(choice):
        label = c[label]
        mask += label
    exons, at = [], 0
    for sign, run in groupby(mask):
        n = len(list(run))
        exons += [(at, at + n)] * (sign == "+")
        at += n
    return values["-"], exons


@pytest.mark.parametrize("chunk", [7, 64, 2048])
def test_decoding_equals_one_pass(spark, chunk):
    train, test = genes(1, [300, 500, 41]), [*genes(2, [1, 6, 7, 250, 448]), ("rn", "gn", "N" * 30, "-" * 30)]
    model = decoding.learn(table(spark, train), chunk)
    got = {r["record_key"]: r for r in decoding.decode(table(spark, test), model, chunk).collect()}
    assert len(got) == len(test)
    for key, _, text, _ in test:
        score, exons = plain(train, text)
        assert got[key]["score"] == pytest.approx(score, rel=1e-9)
        assert [tuple(e) for e in got[key]["exons"]] == exons
    assert any(r["exons"] for r in got.values())


def test_no_training_genes(spark):
    with pytest.raises(ValueError, match="no training genes"):
        decoding.learn(table(spark, genes(1, [30])).limit(0))
