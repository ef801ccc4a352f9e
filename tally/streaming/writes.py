"""Replay-safe writes from ``foreachBatch``.

Outputs are partitioned by ``batch_id`` (and optionally more columns) and
written with dynamic partition overwrite: re-running a micro-batch rewrites
exactly the partitions it wrote before.  Write errors propagate and fail the
query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None where its path doesn't exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def folded_through(spark: SparkSession, output: str) -> int:
    """The last micro-batch that compaction folded into ``output``; -1 without a compaction."""
    stored = read_if_present(lambda: spark.read.schema("batch_id BIGINT").parquet(f"{output}/folded"))
    return -1 if stored is None else stored.first()[0]


def check_owner(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Refuse to add batches of ``checkpoint`` to an output written under another one.

    Micro-batch ids restart with a new checkpoint, so a second checkpoint would
    overwrite earlier batches of the same folder.  Every stored batch carries
    its checkpoint in an ``owner`` column; a new output has nothing to check,
    and a restarted one reads only that column.
    """
    stored = read_if_present(lambda: spark.read.schema("owner STRING").parquet(path))
    if stored is None:
        return
    others = [r[0] for r in stored.select("owner").distinct().limit(3).collect() if r[0] is not None and r[0] != checkpoint]
    if others:
        raise ValueError(f"output {path} belongs to checkpoint {others[0]}, not {checkpoint}")


def overwrite_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: tuple[str, ...] = (),
    fmt: str = "parquet",
    owner: str | None = None,
) -> None:
    """Write one micro-batch's rows under ``path``, replacing any earlier attempt.

    With ``owner`` set, rows also carry the checkpoint that numbered the batch
    (see ``check_owner``).
    """
    from pyspark.sql import functions as F

    if owner is not None:
        df = df.withColumn("owner", F.lit(owner))
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .format(fmt)
        .save(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a batch-partitioned output; ``schema`` lists data and partition columns."""
    return spark.read.schema(schema).parquet(path)


def run_to_end(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def preview(results: DataFrame, rows: int, order: list | None = None) -> None:
    """Print the first ``rows`` result rows of each arrival batch under its batch time.

    ``results`` has a ``batch_time`` column; at most ``rows`` rows per batch are
    brought to the driver.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    cols = [c for c in results.columns if c != "batch_time"]
    ranked = results.withColumn(
        "_n", F.row_number().over(Window.partitionBy("batch_time").orderBy(*(order or cols[:1] or ["batch_time"])))
    )
    current = None
    for r in ranked.where(F.col("_n") <= rows).orderBy("batch_time", "_n").collect():
        if r["batch_time"] != current:
            current = r["batch_time"]
            print(f"-------------------------------------------\nBatch time: {current}\n-------------------------------------------")
        print(", ".join(f"{c}={r[c]}" for c in cols))


def start_query(writer, spark: SparkSession, partitions: int | None = None):
    """Start a stream writer with ``partitions`` shuffle partitions for its micro-batches.

    Adaptive execution does not coalesce partitions inside micro-batches, so a
    session-wide setting (200 by default) would give every micro-batch shuffle
    that many tasks.  The query starts with ``partitions`` (default: the
    cluster's default parallelism); stateful queries keep that count in their
    checkpoint.  The session's own setting is restored after the start.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
