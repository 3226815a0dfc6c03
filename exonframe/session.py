"""Session settings the jobs rely on, and where they keep intermediate tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It must be set (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    a folder local to one machine would not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    return root


def shared_checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the folder the cluster names.

    Where the session names none, as in a local trial, checkpoints go under the warehouse folder,
    which every executor can reach as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get(CHECKPOINT_KEY, None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        context.setCheckpointDir(root)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root, unique to this call."""
    return os.path.join(checkpoint_root(spark), "exonframe", f"{name}-{uuid.uuid4().hex}")


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to a new folder under the checkpoint root and read from there.

    Computed once, unlike a checkpoint, and never again when an executor is lost.
    """
    folder = work_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def builder(app_name: str = "exonframe", master: str | None = None) -> SparkSession.Builder:
    """A builder with the settings the jobs are tuned for; the caller may add more."""
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    return b.master(master) if master else b
