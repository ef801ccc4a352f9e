"""Ordering operators: top-k, top-k per group, and exact global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based INT ``rank``.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so no full sort happens; the rank
    is numbered over those ``k`` rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column]) -> DataFrame:
    """Per group, the first ``k`` rows in ``order`` with a 1-based INT ``rank``.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so each task sends at most ``k`` rows per group; a hot group is
    cut down where it is produced instead of being sorted whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def global_positions(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Every row with its 1-based position in a total ``order`` (BIGINT ``name``).

    A ranking window without partitions would move all rows to one task.
    Instead the rows are range-partitioned and sorted, the sorted result is
    checkpointed (so partition boundaries are fixed), each partition's row count
    is turned into a starting offset, and a row's position is its offset plus
    its index inside the partition.  Only one row per partition is ever
    combined centrally.  ``order`` must be a total order for positions to be
    deterministic.
    """
    from tally.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_rowid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        sorted_rows.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + in_part + 1)
        .drop("_part", "_rowid", "_offset")
    )
