"""How fitted stages react to new data: unseen symbols, changed tables, empty splits; and long genes."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from exonframe.operators import sampling
from exonframe.plans import loading, training
from tests.builders import lines_df


def write_tables(spark, folder, genes: dict[str, str]) -> str:
    """Export tables with these gene sequences; the first ten bases of each are its exon. Made up for the test."""
    gene_text = "".join(f">{g}|E{g}\n{s}\n" for g, s in genes.items())
    exon_text = "".join(f">{g}|E{g}\n{s[:10]}\n" for g, s in genes.items())
    for name, text in (("gene_lines", gene_text), ("exon_lines", exon_text)):
        lines_df(spark, {f"{name}.txt": text}).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def split_ids(spark) -> dict[str, list[str]]:
    """Gene ids by the part of the data that they fall into."""
    ids = spark.range(60).select(F.concat(F.lit("G"), F.col("id")).alias("gene_id"))
    rows = sampling.split_genes(ids).collect()
    return {part: [r["gene_id"] for r in rows if r["split"] == part] for part in ("train", "test")}


SEQUENCE = "ACGTTGCAAC" * 4


def test_unseen_symbol_in_a_late_test_frame_fails_the_preview(spark, tmp_path, split_ids):
    genes = {g: SEQUENCE for g in split_ids["train"][:4] + split_ids["test"][:2]}
    genes[max(split_ids["test"][:2])] = SEQUENCE * 3 + "N"
    folder = write_tables(spark, tmp_path, genes)
    with pytest.raises(ValueError, match="N"):
        training.prediction_preview(spark, folder)
    kept = training.index_frames_skip(spark, folder).count()
    assert kept == 40 + 121 - 11  # frames that reach the last base are dropped


def test_changed_tables_give_a_fresh_vocabulary(spark, tmp_path, split_ids):
    train = split_ids["train"][:3]
    folder = write_tables(spark, tmp_path, {g: SEQUENCE for g in train})
    assert "N" not in training.fit_indexer(spark, folder).getLabels()
    folder = write_tables(spark, tmp_path, {g: SEQUENCE + "NN" for g in train})
    assert "N" in training.fit_indexer(spark, folder).getLabels()


def test_no_training_frames_is_an_error(spark, tmp_path, split_ids):
    folder = write_tables(spark, tmp_path, {split_ids["test"][0]: SEQUENCE})
    with pytest.raises(Exception, match="no training frames"):
        training.fit_sequence_indexer(spark, folder).collect()


def test_coded_frames_carry_the_vocabulary(spark, small_dir):
    coded = training.index_frames(spark, small_dir)
    vocabulary = coded.schema["indexed_features"].metadata["ml_attr"]["vals"]
    assert vocabulary == training.fit_indexer(spark, small_dir).getLabels()


def test_valid_genes_order_exons_once(spark, small_dir):
    plan = loading.load_valid_genes(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_sort(transform(") <= 1


def test_segments_of_long_genes(spark):
    def seconds(bases: int) -> float:
        masks = spark.range(1).select(
            F.lit("r").alias("record_key"), F.lit("g").alias("gene_id"), F.repeat(F.lit("BBPPP--TT-"), bases // 10).alias("both")
        )
        began = time.perf_counter()
        got = training.predicted_segments(masks).agg(F.count("*"), F.sum("overlap_true"), F.max("seg_end")).first()
        assert tuple(got) == (bases // 10, bases // 5, bases - 5)
        return time.perf_counter() - began

    seconds(1000)
    assert seconds(800_000) < 8 * seconds(200_000) + 2
