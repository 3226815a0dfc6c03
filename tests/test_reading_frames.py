"""Spliced genes and their reading frames against plain versions. The genes are made up for the test."""

from __future__ import annotations

import random

from exonframe.operators import reading_frames


def longest_by_hand(text):
    found = []
    for start in range(len(text)):
        if text[start : start + 3] == "ATG":
            for at in range(start, len(text) - 2, 3):
                if text[at : at + 3] in ("TAA", "TAG", "TGA"):
                    found.append((start - at - 3, start, at + 3))
                    break
    return min(found)[1:] if found else (None, None)


def test_reading_frames_on_both_strands(spark):
    draw = random.Random(8)
    genes, positions, want = [], [], {}
    for k in range(60):
        text = "".join(draw.choice("ACGTacgtN" if k % 3 else "ATG") for _ in range(draw.choice([5, 300, 900])))
        strand, start = draw.choice([1, -1]), draw.randint(1, 10**10)
        end, covered = start + len(text) - 1, set()
        for _ in range(draw.randint(0, 6)):
            first = draw.randint(-20, len(text) + 5)
            past = first + draw.randint(1, 200)
            covered |= set(range(max(first, 0), min(past, len(text))))
            span = (start + first, start + past - 1) if strand == 1 else (end - past + 1, end - first)
            positions += [(f"g{k}", strand, start, end, *span)] * draw.randint(1, 2)
        genes.append((f"r{k}", f"g{k}", text))
        spliced = "".join(text[i] for i in sorted(covered)).upper()
        want[f"r{k}"] = (len(spliced), *longest_by_hand(spliced), spliced)
    positions.append(("g0", 0, 1, 5, 1, 5))
    got = reading_frames.spliced_reading_frames(
        spark.createDataFrame(genes, "record_key string, gene_id string, sequence string"),
        spark.createDataFrame(positions, "gene_id string, strand int, gene_start long, gene_end long, exon_start long, exon_end long"),
    ).collect()
    assert {r["record_key"]: (r["n_spliced"], r["orf_start"], r["orf_end"]) for r in got} == {k: v[:3] for k, v in want.items()}
    assert sum(r["protein"] is not None for r in got) > 10
    for r in got:
        if r["protein"] is not None:
            assert r["protein"][0] == "M" and len(r["protein"]) * 3 + 3 == r["orf_end"] - r["orf_start"] and "*" not in r["protein"]


def test_proteins_of_known_codons():
    assert reading_frames.longest_reading_frame("CCATGGCNTGGAAATAGATG") == (2, 17, "MXWK")
    assert reading_frames.longest_reading_frame("ATGTAAATGTAG") == (0, 6, "M")
    assert reading_frames.longest_reading_frame("ATGGCC") is None
    assert [reading_frames.CODE[c] for c in ("ATG", "TGG", "GGG", "TTT", "TGA", "CAT", "AGA")] == list("MWGF*HR")
