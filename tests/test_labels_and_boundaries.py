"""Labels, exon boundaries and frame counts against plain-Python versions.

The genes, exons and positions below are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import pytest

from exonframe.operators import frames as FR
from exonframe.operators import labels as LB
from exonframe.operators import sampling
from exonframe.plans import framing, labelling, training

GENES = [
    # key, sequence, exons in labelling order
    ("plain", "ACGTACGTTTGACCA", ["CGT", "TTGA"]),
    ("overlap", "AAAAACAAAA", ["AAA", "AAC", "CAAA"]),
    ("absent", "ACGTNNacgt", ["GGG", "ACGT"]),
    ("bare", "TTTTTT", []),
    ("marks", "AC+GT.AC+GT", ["C+G", "+", "T.A"]),
    ("whole", "GATTACA", ["GATTACA", "GATTACA"]),
    ("letter", "ABA" * 60, ["A"]),
]
SCHEMA = "record_key string, gene_id string, sequence string, exons array<struct<exon_id:string,gene_id:string,sequence:string>>"


@pytest.fixture(scope="module")
def masked(spark):
    rows = [(k, f"id-{k}", s, [(f"e{i}", k, e) for i, e in enumerate(ex)]) for k, s, ex in GENES]
    return LB.with_mask(spark.createDataFrame(rows, SCHEMA)).persist()


def mask_of(sequence: str, exons: list[str]) -> str:
    for exon in exons:
        sequence = sequence.replace(exon, "+" * len(exon))
    return re.sub("[^+]", "-", sequence)


def test_mask_against_the_union_of_occurrences(masked):
    want = []
    for key, s, exons in GENES:
        found = {i + j for e in exons for i in range(len(s)) if s.startswith(e, i) for j in range(len(e))}
        plus = {i for i, c in enumerate(mask_of(s, exons)) if c == "+"}
        want.append((key, f"id-{key}", len(s), len(plus), len(found), len(found - plus), len(plus - found)))
    assert sorted(map(tuple, LB.mask_vs_interval_union(masked).collect())) == sorted(want)


def test_contribution_of_each_exon(masked):
    want = []
    for key, s, exons in GENES:
        now = s
        for i, e in enumerate(exons):
            after = now.replace(e, "+" * len(e))
            want.append((key, i, f"id-{key}", f"e{i}", len(e), s.find(e), now.count(e), after.count("+") - now.count("+")))
            now = after
    assert sorted(map(tuple, LB.exon_mask_contribution(masked).collect())) == sorted(want)


def test_mask_against_coordinates(spark, masked):
    schema = "gene_id string, strand int, gene_start long, gene_end long, exon_start long, exon_end long"
    rows = [
        ("id-plain", 1, 101, 115, 102, 104), ("id-plain", 1, 101, 115, 102, 104), ("id-plain", 1, 101, 115, 113, 140),
        ("id-overlap", -1, 11, 20, 18, 25), ("id-overlap", -1, 11, 20, 12, 12), ("id-overlap", 0, 11, 20, 11, 20),
        ("id-bare", 1, 50, 55, 10, 20), ("id-bare", 1, 50, 55, 53, 51), ("no such gene", 1, 1, 9, 1, 9),
    ]
    want = []
    for key, s, exons in GENES:
        covered = set()
        for gene, strand, gene_start, gene_end, start, end in rows:
            if gene == f"id-{key}" and strand in (1, -1):
                first = start - gene_start if strand == 1 else gene_end - end
                covered |= {i for i in range(first, first + end - start + 1) if 0 <= i < len(s)}
        plus = {i for i, c in enumerate(mask_of(s, exons)) if c == "+"}
        want.append((key, f"id-{key}", len(s), len(covered), len(plus), len(covered - plus), len(plus - covered)))
    got = LB.mask_vs_coordinates(masked, spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("r", [0, 1, 10])
def test_symbols_at_frame_positions(masked, r):
    frames = FR.frames(masked, r).collect()
    want = Counter((f["label"], p, t) for f in frames for p, t in enumerate(f["features"]))
    got = FR.position_token_counts(masked, r).collect()
    assert {(g["label"], g["position"], g["token"]): g["n"] for g in got} == dict(want)
    assert len(got) == len(want)


@pytest.mark.parametrize("chunk", [2, 7, 128])
def test_label_changes_at_any_chunk_size(masked, chunk):
    want = []
    for key, s, exons in GENES:
        text, marks = "XXX" + s.upper() + "XXX", f" {mask_of(s, exons)} "
        want += [(key, marks[i], marks[i + 1], text[i : i + 6]) for i in range(len(s) + 1) if marks[i] != marks[i + 1]]
    got = FR.label_changes(masked, 3, chunk, keys=["record_key"]).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_boundary_motifs(spark):
    rows = [("true", "a", "ccGTAAgg", "--++++--"), ("true", "a", "ccGTAAgg", "--++++--"), ("predicted", "a", "ACGT", "++--")]
    motifs = training.boundary_motifs(spark.createDataFrame(rows, "source string, gene_id string, sequence string, mask string"), 3)
    text: dict = {}
    for m in motifs.collect():
        text.setdefault((m["source"], m["site"]), {})[m["offset"]] = m["symbol"]
        assert m["n"] == (2 if m["source"] == "true" else 1) and m["share"] == 1.0
    joined = {k: "".join(v[o] for o in range(-3, 3)) for k, v in text.items()}
    assert joined == {("true", "acceptor"): "XCCGTA", ("true", "donor"): "TAAGGX", ("predicted", "donor"): "XACGTX"}


def exons_in(both: str, marks: str) -> set[tuple[int, int]]:
    return {m.span() for m in re.finditer(f"[{marks}]+", both)}


def test_exons_hit_missed_and_made_up(spark):
    texts = ["-BB--TT--PP-", "BBB", "TBBP-TB-BP-PBT", "PT", "TP-B", "----", "BTTB-PBBP-TTBPP", "B" * 100_000 + "-" + "T" * 100_000]
    want = []
    for i, both in enumerate(texts):
        true, predicted = exons_in(both, "BT"), exons_in(both, "BP")
        free = [sum("B" not in both[a:b] for a, b in side) for side in (true, predicted)]
        want.append((str(i), "g", len(true), len(predicted), len(true & predicted), *free))
    masks = spark.createDataFrame([(str(i), "g", t) for i, t in enumerate(texts)], "record_key string, gene_id string, both string")
    assert sorted(map(tuple, training.exon_hits(masks).collect())) == want


def test_frames_seen_in_training(spark, small_dir, monkeypatch):
    ids = [f"g{i}" for i in range(60)]
    drawn = dict(sampling.split_genes(spark.createDataFrame([(i,) for i in ids], "gene_id string")).collect())
    train, test = ([i for i in ids if drawn[i] == part] for part in ("train", "test"))
    shared = "ACGTTGCAAGGCTTAACCGTAGCATCGATTACG"
    rows = [
        ("r1", train[0], shared, "-" * 33), ("r2", train[0], shared, "-" * 33),
        ("t1", test[0], shared, "-" * 16 + "+" * 17), ("t2", test[1], "GG", "--"),
    ]
    made = spark.createDataFrame(rows, "record_key string, gene_id string, sequence string, mask string")
    monkeypatch.setattr(labelling, "valid_masked", lambda *_: made)
    got = framing.test_frames_seen_in_training(spark, small_dir).collect()
    assert sorted(map(tuple, got)) == [("t1", test[0], 33, 33, 16), ("t2", test[1], 2, 0, 0)]
