"""Dealing records to shards of nearly equal size by sampled splitters.

Records are range-partitioned by a key. The splitters between the ranges are quantiles of a sample in
which a record's chance grows with its size, so ranges hold similar numbers of bytes, not of rows. A key
whose records alone exceed a fair share gets a range of its own, and only that range is subdivided by a
second key, so all other keys stay together. The exact sizes of all ranges then place every record on one line from the first byte to the last, which is
cut into equal shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exonframe.session import shared_checkpoints

#: Sampled keys per range.
SAMPLE_PER_RANGE = 32
#: Records that one range should hold at most; more records make more ranges, not larger ones.
RANGE_ROWS = 1_000_000


def splitters(records: DataFrame, key: str, size: str, ranges: int) -> np.ndarray:
    """`ranges` - 1 keys that cut the records into ranges of similar size.

    Draws `SAMPLE_PER_RANGE` records per range without replacement, each with a chance in proportion to
    its size. The draw is a function of the record, so a retried task draws the same.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(*records.columns), 11) + 1) / F.lit(2.0**53 + 1)
    sample = (
        records.select(key, (F.log(uniform) / F.col(size)).alias("draw"))
        .orderBy(F.desc("draw"))
        .limit(ranges * SAMPLE_PER_RANGE)
        .select(key)
        .toPandas()[key]
        .to_numpy(np.int64)
    )
    if not len(sample):
        return sample
    return np.sort(sample)[np.arange(1, ranges) * len(sample) // ranges]


def shard_by_size(records: DataFrame, key: str, size: str, shards: int, tie_columns: Sequence[str]) -> DataFrame:
    """The rows of `records` with `shard` (int, from 0) and `slot` (long, gapless from 0 in each shard).

    `key` is a long and `size` a positive long, neither null. Shards follow the key's order; records
    with equal keys stand together and go to neighbouring shards where they exceed one. They are ordered by
    `tie_columns`, unless they exceed a fair share of all bytes. Shard sizes differ by one record's size at most. Columns named shard or slot are
    replaced. An empty table gives an empty result; of wholly equal rows each gets its own slot.
    """
    shared_checkpoints(records.sparkSession)
    records = records.drop("shard", "slot").checkpoint()
    rows, total = records.agg(F.count("*"), F.sum(size)).first()
    ranges = max(shards, -(-rows // RANGE_ROWS))
    cuts = splitters(records.select(key, size, *tie_columns), key, size, ranges)

    # Keys that exceed a fair share are fewer than the ranges.
    fair = (total or 0) / ranges
    heavy = records.groupBy(key).agg(F.sum(size).alias("load")).where(F.col("load") > fair).toPandas().sort_values(key)
    heavy_keys = heavy[key].to_numpy(np.int64)
    heavy_parts = np.ceil(heavy["load"].to_numpy(float) / (fair or 1.0)).astype(np.int64)
    after = heavy_keys[heavy_keys < np.iinfo(np.int64).max] + 1
    cuts = np.unique(np.concatenate([cuts, heavy_keys, after]))
    at = records.columns.index(key)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(at).to_numpy(zero_copy_only=False)
            parts = np.ones(len(keys), np.int64)
            if len(heavy_keys):
                nearest = np.minimum(np.searchsorted(heavy_keys, keys), len(heavy_keys) - 1)
                parts = np.where(heavy_keys[nearest] == keys, heavy_parts[nearest], 1)
            found = np.searchsorted(cuts, keys, side="right")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.int64()), pa.array(parts, pa.int64())],
                names=[*batch.schema.names, "_range", "_parts"],
            )

    none = F.lit(0).cast("long")
    located = records.mapInArrow(locate, records.withColumns({"_range": none, "_parts": none}).schema)
    divided = located.withColumn("_part", F.pmod(F.xxhash64(*tie_columns), F.col("_parts")))

    place = ["_range", "_part"]
    so_far = Window.orderBy(*place).rowsBetween(Window.unboundedPreceding, -1)  # one row per part of a range
    begins = (
        divided.groupBy(*place)
        .agg(F.sum(size).alias("load"), F.count("*").alias("rows"))
        .select(
            *place,
            F.coalesce(F.sum("load").over(so_far), F.lit(0)).alias("_bytes"),
            F.coalesce(F.sum("rows").over(so_far), F.lit(0)).alias("_rows"),
        )
    )
    within = Window.partitionBy(*place).orderBy(key, *tie_columns).rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_bytes") + F.col("_upto") - F.col(size) / 2
    lined = (
        divided.withColumns({"_upto": F.sum(size).over(within), "_row": F.count("*").over(within)})
        .join(F.broadcast(begins), place)
        .withColumn("shard", F.floor(middle * shards / F.lit(total or 1)).cast("int"))
        .withColumn("_row", F.col("_rows") + F.col("_row"))
        .select(*records.columns, "shard", "_row")
        .checkpoint()
    )
    first = lined.groupBy("shard").agg(F.min("_row").alias("_first"))
    return lined.join(F.broadcast(first), "shard").select(
        *records.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )
