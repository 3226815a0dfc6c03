"""Exports read from text files. The records below are made up for the tests."""

from __future__ import annotations

import gzip

import pytest
from pyspark.errors import AnalysisException

from exonframe.plans import loading

GENES = "left over\n>g1|e1;e2\nACGTAC\nGTTTGA\n\n>g2|\nTTTT\n>no fields\nACGT\n>g3|e9\nCC>g4|e4\nGGGG\n>g5|e5\n"
EXONS = ">g1|e2\nTTTG\n>g1|e1\nCGT\n>g4|e4\nGG\n>g3|e8\nAAA\n"
VALID = [
    ("g1", ["e1", "e2"], ["e1", "e2"], "ACGTACGTTTGA"),
    ("g2", [], [], "TTTT"),
    ("g4", ["e4"], ["e4"], "GGGG"),
]


def loaded(spark, folder):
    rows = loading.load_export_folder(spark, str(folder)).collect()
    return sorted((r["gene_id"], r["exon_ids"], [e["exon_id"] for e in r["exons"]], r["sequence"]) for r in rows)


def test_plain_text_files(spark, tmp_path):
    (tmp_path / "genes.txt").write_text(GENES)
    (tmp_path / "exons.txt").write_text(EXONS)
    assert loaded(spark, tmp_path) == VALID
    loading.load_export_folder(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    reasons = {(r["header"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert reasons == {("left over", "no_sequence"), ("no fields", "header_fields"), ("g5|e5", "no_sequence")}


def test_carriage_returns_and_gzip(spark, tmp_path):
    with gzip.open(tmp_path / "genes.txt.gz", "wb") as f:
        f.write(GENES.replace("\n", "\r\n").encode())
    (tmp_path / "exons.txt").mkdir()
    first, second = EXONS.split(">g4")
    (tmp_path / "exons.txt" / "a.txt").write_text(first)
    with gzip.open(tmp_path / "exons.txt" / "b.txt.gz", "wb") as f:
        f.write((">g4" + second).encode())
    assert loaded(spark, tmp_path) == VALID


def test_records_may_span_input_splits(spark, tmp_path):
    (tmp_path / "genes.txt").write_text("".join(f">g{i}|\n{'ACGT' * (i % 50 + 1)}\n" for i in range(500)))
    (tmp_path / "exons.txt").write_text("")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "777")
    try:
        records = loading.export_folder_records(spark, str(tmp_path))
        assert records.rdd.getNumPartitions() > 10
        rows = records.collect()
    finally:
        spark.conf.set(key, before)
    assert sorted((r["header"], r["sequence"]) for r in rows) == sorted((f"g{i}|", "ACGT" * (i % 50 + 1)) for i in range(500))
    assert len({r["record_key"] for r in rows}) == 500


def test_a_missing_export_is_an_error(spark, tmp_path):
    (tmp_path / "genes.txt").write_text(GENES)
    with pytest.raises(AnalysisException):
        loading.load_export_folder(spark, str(tmp_path)).collect()
