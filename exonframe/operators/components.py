"""Connected components of a table of links, computed by Spark in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exonframe.session import shared_checkpoints


def smallest_linked(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root): for each node of `links`, the smallest node that it is linked to by any path.

    Alternates two steps until the links no longer change: every node first points its larger
    neighbours, then its smaller ones, at the smallest neighbour. Components end as stars around
    their smallest node, after a number of rounds that grows with the logarithm of their size. Each
    round works on aggregates and joins only, and is cut from the lineage by a checkpoint in the
    shared folder, so a lost executor costs one round at most. Null ends and self-links are ignored.
    """
    shared_checkpoints(links.sparkSession)
    current = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .where("node != to")
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(current)
    while True:
        current = _point_smaller(_point_larger(current)).checkpoint()
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    roots = current.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("root"))
    return current.select("node", F.col("to").alias("root")).unionByName(roots)


def _point_larger(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
    return (
        both.where("to > node")
        .join(least, "node")
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
        .where("node != to")
        .distinct()
    )


def _point_smaller(links: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours and itself to the smallest of them."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    moved = links.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.unionByName(least.withColumnRenamed("least", "to")).where("node != to").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and sum of row hashes; one row reaches the driver."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
    return tuple(row)
