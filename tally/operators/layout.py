"""Partition layout: rebalance a table and profile rows per partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Neighbouring lines of a file that stay in one task.
FILE_BLOCK = 10_000
# Lines for which there is one task more, where tasks count words.
TASK_LINES = 50_000


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster only when it has too few partitions.

    A large input already arrives in many splits and is returned unchanged; an
    input read as a handful of splits (for example one file with one row
    group) is spread over ``min_partitions`` tasks (default: the cluster's
    default parallelism) before CPU-heavy work such as tokenizing.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows over exactly ``n`` partitions with a round-robin shuffle."""
    return df.repartition(n)


def compact(df: DataFrame, n: int) -> DataFrame:
    """Merge into at most ``n`` partitions without a shuffle."""
    return df.coalesce(n)


def file_block() -> Column:
    """The block of its file that a line stands in."""
    return F.floor(F.col("line_no") / FILE_BLOCK)


def counting_tasks(lines: DataFrame) -> int:
    """Tasks for counting the words of ``lines``: the session's shuffle width, or more for many lines.

    With a fixed number of tasks, the tables in which they count would grow with the text.
    """
    width = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(width, -(-lines.count() // TASK_LINES))


def by_file(lines: DataFrame, width: int | None = None) -> DataFrame:
    """Text lines (``path, line_no``) dealt out by file, and within large files by blocks of lines.

    A scan's tasks grow with the stored files, and with them the tables in which
    each task counts its words.  Here there are ``width`` tasks (default: see
    ``counting_tasks``), and most files have all their lines in one.
    """
    return lines.repartition(width or counting_tasks(lines), "path", file_block())


def one_block_files(lines: DataFrame) -> DataFrame:
    """``path, block`` of the files whose lines (``path, line_no``) all stand in one block."""
    blocks = lines.select("path", file_block().alias("block")).distinct()
    per_file = blocks.groupBy("path").agg(F.max("block").alias("block"), F.count(F.lit(1)).alias("n_blocks"))
    return per_file.where(F.col("n_blocks") == 1).select("path", "block")


def partition_profile(df: DataFrame, n_partitions: int, values: str | None = None) -> DataFrame:
    """One row per partition id ``0..n_partitions-1``: ``partition_id, n_rows``.

    ``df`` must already have ``n_partitions`` partitions (for example from
    ``rebalance``).  Empty partitions appear with ``n_rows = 0``.  With
    ``values`` set, an array of that column's values per partition is added;
    that suits small inputs, since a partition's values become one row.
    """
    tagged = df.withColumn("partition_id", F.spark_partition_id())
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if values is not None:
        aggs.append(F.collect_list(values).alias("values"))
    counts = tagged.groupBy("partition_id").agg(*aggs)
    ids = df.sparkSession.range(n_partitions).select(F.col("id").cast("int").alias("partition_id"))
    out = ids.join(counts, "partition_id", "left").withColumn(
        "n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint")
    )
    if values is not None:
        out = out.withColumn("values", F.coalesce("values", F.array().cast(f"array<{df.schema[values].dataType.simpleString()}>")))
    return out.orderBy("partition_id")
