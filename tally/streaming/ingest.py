"""Land a line stream in a lasting table, each message once.

A message can be delivered several times, in any order and however long after
the first time.  The delivery with the smallest ``arrived_at`` counts.  The table
is partitioned by micro-batch, and a replayed micro-batch replaces its own rows,
so later jobs can read the table or stream from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.sources.tables import STREAM_LINES
from tally.streaming.writes import check_owner, overwrite_batch, read_if_present, start_query


def first_deliveries(lines: DataFrame) -> DataFrame:
    """For each ``msg_id``, the row that arrived first."""
    others = [c for c in lines.columns if c not in ("msg_id", "arrived_at")]
    first = lines.groupBy("msg_id").agg(F.min(F.struct("arrived_at", *others)).alias("first"))
    return first.select("msg_id", "first.*").select(*lines.columns)


def start_line_ingest(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Add every micro-batch's new messages to ``table``.

    Redeliveries of stored messages are left out.  Only where a delivery turns up
    that arrived before the stored one is it added too; ``read_lines_once`` then
    takes the earlier of the two.
    """
    spark = stream.sparkSession
    check_owner(spark, table, checkpoint)

    def write(micro: DataFrame, batch_id: int) -> None:
        new = first_deliveries(micro)
        stored = read_if_present(
            lambda: micro.sparkSession.read.schema("msg_id BIGINT, arrived_at TIMESTAMP, batch_id BIGINT").parquet(table)
        )
        if stored is not None:
            known = stored.where(F.col("batch_id") < batch_id).select(
                F.col("msg_id").alias("known_id"), F.col("arrived_at").alias("known_at")
            )
            same = F.col("msg_id").eqNullSafe(F.col("known_id")) & (F.col("known_at") <= F.col("arrived_at"))
            new = new.join(known, same, "left_anti")
        overwrite_batch(new, table, batch_id, owner=checkpoint)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), spark, partitions)


def read_lines_once(spark: SparkSession, table: str) -> DataFrame:
    """The landed lines, one row per message."""
    return first_deliveries(spark.read.schema(STREAM_LINES).parquet(table).drop("batch_id"))
