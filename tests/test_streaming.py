"""Line batches handed to the ingest one by one. The records below are made up for the tests."""

from __future__ import annotations

import os

from exonframe.streaming.ingest import LineStreamIngest

SCHEMA = "kind string, file_name string, line_pos bigint, text string"
BATCHES = [
    [("genes", "g.txt", 1, ">g1|e1"), ("genes", "g.txt", 2, "ACGT")],
    [("genes", "g.txt", 3, "TTGA"), ("genes", "g.txt", 4, ">g2|e2"), ("genes", "g.txt", 5, "CCCC")],
    [("exons", "e.txt", 1, ">g1|e1"), ("exons", "e.txt", 2, "GTTT"), ("exons", "e.txt", 3, ">g2|e3"), ("exons", "e.txt", 4, "AA")],
    [("genes", "g.txt", 6, ">broken"), ("genes", "g.txt", 7, "AC")],
]


def test_batches_repeats_and_restarts(spark, tmp_path):
    def ingest():
        return LineStreamIngest(str(tmp_path), ("genes", "exons"), track_valid=True)

    run = ingest()
    for i, rows in enumerate(BATCHES):
        if i == 2:
            run = ingest()
        run.process(spark.createDataFrame(rows, SCHEMA), i)
        run.process(spark.createDataFrame(rows, SCHEMA), i)  # as after a failure before the batch was recorded
    run.flush(spark)
    genes = {(r["record_key"], r["gene_id"], r["sequence"]) for r in run.read_records(spark, "genes").collect()}
    assert genes == {("g.txt:1:0", "g1", "ACGTTTGA"), ("g.txt:4:0", "g2", "CCCC")}
    assert run.read_records(spark, "genes").count() == 2 and run.read_records(spark, "exons").count() == 2
    assert [r["header"] for r in run.read_quarantine(spark, "genes").collect()] == ["broken"]
    # The second gene was valid until an exon it neither declares nor contains arrived.
    assert [r["gene_id"] for r in run.read_valid(spark).collect()] == ["g1"]
    assert sorted(os.listdir(tmp_path / "state")) == ["batch_id=0", "batch_id=1", "batch_id=3", "batch_id=4"]


def test_a_batch_reads_only_the_buckets_it_touched(spark, tmp_path):
    run = LineStreamIngest(str(tmp_path), ("genes",))
    run.process(spark.createDataFrame([("genes", "g.txt", i, f">g{i}|\nACGT") for i in range(40)], SCHEMA), 0, final=True)
    folders = [name for name in os.listdir(tmp_path / "records" / "genes") if name.startswith("bucket=")]
    one = int(folders[0].split("=")[1])
    read = run.read_records(spark, "genes", [one])
    assert len(folders) > 10 and 0 < read.count() < 40
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan
