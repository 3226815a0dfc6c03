"""Operators on small hand-built rows, each checked against a plain-Python version.

The sequences and headers below are made up for the tests; they are not real genes.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from builders import lines_df
from exonframe.ml.indexer import SequenceIndexer
from exonframe.operators import frames as FR
from exonframe.operators import genes as G
from exonframe.operators import labels as LB
from exonframe.operators import sampling
from exonframe.sources import lines as LN
from exonframe.sources import records as RC

GENE_SCHEMA = "record_key string, file_name string, gene_id string, exon_ids array<string>, sequence string"
EXON_SCHEMA = "exon_id string, gene_id string, sequence string"


def ascii_upper(s: str) -> str:
    return "".join(c.upper() if "a" <= c <= "z" else c for c in s)


def py_frames(seq: str, mask: str, r: int) -> list[tuple[int, list[str], str]]:
    p = "X" * r + ascii_upper(seq) + "X" * r
    return [(i, list(p[i : i + 2 * r + 1]), mask[i]) for i in range(len(seq))]


def py_records(files: dict[str, str]) -> list[tuple[str, str, str]]:
    """(file, header, sequence) of every record: text cut at each '>', trimmed, empties dropped."""
    ctl = "".join(chr(i) for i in range(0x21))
    out = []
    for name, text in files.items():
        body = text if text.endswith("\n") else text + "\n"
        for piece in body.split(">"):
            rec = piece.strip(ctl)
            if not rec:
                continue
            header, _, rest = rec.partition("\n")
            out.append((name, header.replace("\r", ""), rest.replace("\r", "").replace("\n", "")))
    return sorted(out)


def py_order(exons: list[tuple[str, str, str]], seq: str) -> list[tuple[str, str, str]]:
    return sorted(exons, key=lambda e: (seq.find(e[2]), -len(e[2]), e[0], e[2], e[1]))


def py_mask(seq: str, exons: list[tuple[str, str, str]]) -> str:
    s = seq
    for _, _, e in py_order(exons, seq):
        s = s.replace(e, "+" * len(e))
    return re.sub(r"[^+]", "-", s)


# Odd sequences: empty, shorter than the radius, lower case, unknown symbols,
# a non-ASCII letter and a character outside the basic plane, and one long
# enough to span several chunks.
ODD_SEQUENCES = ["", "A", "acgt", "ACGTNNRYacgt", "AéC😀G", "ACGT" * 90 + "TTGCA"]


@pytest.mark.parametrize("r,chunk", [(0, 128), (2, 3), (10, 128), (10, 7)])
def test_frames_match_python(spark, r, chunk):
    rows = []
    for i, seq in enumerate(ODD_SEQUENCES):
        mask = "".join("+" if (j // 3) % 2 else "-" for j in range(len(seq)))
        rows.append((f"k{i}", f"g{i}", seq, mask))
    genes = spark.createDataFrame(rows, "record_key string, gene_id string, sequence string, mask string")
    got = sorted(
        (r_["record_key"], r_["pos"], list(r_["features"]), r_["label"])
        for r_ in FR.frames(genes, r, chunk=chunk).collect()
    )
    want = sorted((k, p, f, l) for k, _, s, m in rows for p, f, l in py_frames(s, m, r))
    assert got == want


def test_frames_as_text_equal_joined_features(spark):
    genes = spark.createDataFrame([("k", "g", "ACGTTGCA", "--++++--")], "record_key string, gene_id string, sequence string, mask string")
    text = {(r["pos"]): r["frame_text"] for r in FR.frames(genes, 2, as_text=True).collect()}
    feats = {(r["pos"]): "".join(r["features"]) for r in FR.frames(genes, 2).collect()}
    assert text == feats


def test_frames_are_cut_in_all_shuffle_partitions(spark):
    genes = spark.createDataFrame([("f:1", "G1", "ACGT" * 2000, "-" * 8000)], "record_key string, gene_id string, sequence string, mask string")
    assert FR.frames(genes, 10).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_symbols_are_told_apart_once_a_chunk(spark):
    genes = spark.createDataFrame([("g:1:0", "G1", "ACGT" * 100, "-+" * 200)], "record_key string, gene_id string, sequence string, mask string")
    plan = FR.frames(genes, 10)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Generate explode(sequence(", 1)
    assert "split(" not in above and "split(" in below


def test_coded_frames_equal_codes_of_their_symbols(spark):
    genes = spark.createDataFrame([("g:1:0", "G1", "ACGTn" * 50, "-+" * 125)], "record_key string, gene_id string, sequence string, mask string")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<int>")
    def points(symbols):
        seen.add(len(symbols))
        return [ord(s) for s in symbols]

    coded = {r["pos"]: r["features"] for r in FR.frames(genes, 2, code=points).collect()}
    assert coded == {r["pos"]: [ord(s) for s in r["features"]] for r in FR.frames(genes, 2).collect()}
    assert seen.value == 250 + 4 * 2  # two chunks, each with the symbols that its outer frames need


def test_negative_radius_is_rejected():
    with pytest.raises(ValueError):
        FR.check_radius(-1)


ODD_FILES = {
    # Made-up export text: CRLF ends, a '>' inside a line, blank lines, a header
    # with no sequence, leading text before the first '>' and trailing blanks.
    "a.txt": "stray\n>G1|E1;E2\r\nACGT\r\nTTAA\r\n\n>G2|\nCC>G3|E3\nGG\n>\n>G4|E4\nAAAA\n  \n",
    "b.txt": ">G5|E5;;E6\nA\nC\nG\nT\nA\nC\n>G6|E7\nTT",
    "c.txt": "",
}


@pytest.mark.parametrize("block_lines", [1, 2, 1 << 16])
def test_records_match_python(spark, block_lines):
    lines = lines_df(spark, ODD_FILES)
    got = sorted(
        (r["file_name"], r["header"], r["sequence"]) for r in LN.fasta_records(lines, block_lines).collect()
    )
    assert got == py_records(ODD_FILES)


def test_records_do_not_depend_on_line_numbering(spark):
    a = lines_df(spark, ODD_FILES)
    b = lines_df(spark, ODD_FILES, start_pos=100, step=7)
    cols = ["file_name", "header", "sequence"]
    assert sorted(LN.fasta_records(a).select(cols).collect()) == sorted(LN.fasta_records(b).select(cols).collect())


def test_parse_genes_and_quarantine(spark):
    lines = lines_df(spark, ODD_FILES)
    recs = LN.fasta_records(lines).withColumn("kind", F.lit("genes"))
    genes = {r["gene_id"]: list(r["exon_ids"]) for r in RC.parse_genes(recs).collect()}
    assert genes["G1"] == ["E1", "E2"]
    assert genes["G5"] == ["E5", "E6"]
    assert genes["G2"] == []  # a blank id list; its sequence 'CC' ends at the '>' inside the line
    assert genes["G3"] == ["E3"]
    bad = {r["header"]: r["reason"] for r in RC.quarantine(recs).collect()}
    assert bad == {"stray": "no_sequence"}


def _genes_and_exons(spark):
    genes = spark.createDataFrame(
        [
            ("r1", "f", "G1", ["E1", "E2"], "AACCGGTTAACC"),
            ("r2", "f", "G2", ["E3"], "ACGTACGT"),  # ids match, exon absent
            ("r3", "f", "G3", ["E9"], "TTTTGGGG"),  # ids differ, exon contained
            ("r4", "f", "G4", ["E8"], "CCCC"),  # ids differ, exon absent: invalid
            ("r5", "f", "G5", [], "ACAC"),  # no exons at all
            ("r6", "f", "G1", ["E1", "E2"], "AACCGGTTAACC"),  # repeated gene record
        ],
        GENE_SCHEMA,
    )
    exons = spark.createDataFrame(
        [
            ("E1", "G1", "AACC"),
            ("E2", "G1", "CCGG"),  # overlaps E1 and repeats later
            ("E2", "G1", "CCGG"),  # repeated exon row
            ("E3", "G2", "GGGG"),
            ("E5", "G3", "TTGG"),
            ("E4", "G4", "AAAA"),
            ("E7", "G8", "ACGT"),  # names no gene
        ],
        EXON_SCHEMA,
    )
    return genes, exons


def test_attach_orders_exons_and_keeps_repeats(spark):
    genes, exons = _genes_and_exons(spark)
    attached = {r["record_key"]: r for r in G.attach_exons(genes, exons).collect()}
    ex = [tuple(e) for e in attached["r1"]["exons"]]
    want = py_order([("E1", "G1", "AACC"), ("E2", "G1", "CCGG"), ("E2", "G1", "CCGG")], "AACCGGTTAACC")
    assert ex == want
    assert [tuple(e) for e in attached["r6"]["exons"]] == want
    assert list(attached["r5"]["exons"]) == []


def test_checks(spark):
    genes, exons = _genes_and_exons(spark)
    attached = G.attach_exons(genes, exons)
    default = {r["record_key"] for r in G.valid_genes(attached).collect()}
    strict = {r["record_key"] for r in G.valid_genes(attached, G.strict_check()).collect()}
    assert default == {"r1", "r2", "r3", "r5", "r6"}
    assert strict == {"r1", "r5", "r6"}


def test_label_mask_matches_python_fold(spark):
    genes, exons = _genes_and_exons(spark)
    attached = G.attach_exons(genes, exons)
    got = {r["record_key"]: r["mask"] for r in LB.with_mask(attached).collect()}
    for r in attached.collect():
        assert got[r["record_key"]] == py_mask(r["sequence"], [tuple(e) for e in r["exons"]])
    # The replacement rule loses the overlap: CCGG is no longer present once AACC is marked,
    # and the second occurrence of AACC is marked too.
    assert got["r1"] == "++++----++++"


def test_plus_segments_match_regex(spark):
    texts = ["", "+", "-", "++--+", "-+-+-", "+++", "--++++--++"]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "k string, t string")
    got = sorted((r["k"], r["seg_start"], r["seg_end"], r["seg_length"]) for r in LB.plus_segments(df, "t", ["k"]).collect())
    want = sorted((str(i), m.start(), m.end(), m.end() - m.start()) for i, t in enumerate(texts) for m in re.finditer(r"\++", t))
    assert got == want


def test_split_and_sample_do_not_depend_on_partitioning(spark):
    ids = spark.range(2000).select(F.concat(F.lit("ENSG"), F.col("id").cast("string")).alias("gene_id"))
    one = {r["gene_id"]: r["split"] for r in sampling.split_genes(ids.repartition(1)).collect()}
    many = {r["gene_id"]: r["split"] for r in sampling.split_genes(ids.repartition(7)).collect()}
    assert one == many
    share = sum(v == "test" for v in one.values()) / len(one)
    assert 0.15 < share < 0.25
    small = {r["gene_id"] for r in sampling.sample_genes(ids.repartition(3), 0.1).collect()}
    large = {r["gene_id"] for r in sampling.sample_genes(ids.repartition(5), 0.5).collect()}
    assert small <= large
    with pytest.raises(ValueError):
        sampling.sample_genes(ids, 1.5)


def test_indexer_ranks_and_invalid_modes(spark):
    train = spark.createDataFrame(
        [(["A", "C", "A"],), (["G", "A", "C"],), (["T", "G", "A"],)], "features array<string>"
    )
    model = SequenceIndexer(inputCol="features", outputCol="codes").fit(train)
    # A: 4, C: 2, G: 2, T: 1; equal counts ordered by token.
    assert model.getLabels() == ["A", "C", "G", "T"]
    test = spark.createDataFrame([(["A", "T", "G"],), (["A", "N", "C"],)], "features array<string>")
    skip = model.copy().setHandleInvalid("skip").transform(test)
    assert [list(r["codes"]) for r in skip.collect()] == [[0.0, 3.0, 2.0]]
    with pytest.raises(Exception):
        model.transform(test).collect()


@pytest.mark.parametrize("r,chunk", [(0, 128), (2, 3), (10, 7), (10, 128)])
def test_frame_token_counts_equal_counts_over_frames(spark, r, chunk):
    genes = spark.createDataFrame([(s,) for s in ODD_SEQUENCES], "sequence string")
    got = {row["token"]: row["n"] for row in FR.frame_token_counts(genes, r, chunk).collect()}
    want: dict[str, int] = {}
    for s in ODD_SEQUENCES:
        for _, feats, _ in py_frames(s, "-" * len(s), r):
            for t in feats:
                want[t] = want.get(t, 0) + 1
    assert got == want
