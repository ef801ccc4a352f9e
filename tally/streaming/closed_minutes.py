"""Word counts by the minute a line was sent, settled once, with late lines set apart.

A minute closes ``GRACE_MINUTES`` after its end.  A line that arrives at or after that
moment is late, which its own two times decide.  Two queries read the stream:

* ``start_closed_minutes`` counts the lines in time.  A minute's counts are written
  when the stream has moved past its closing time, and never again;
* ``start_late_lines`` stores the late lines unchanged.

The first relies on lines being read roughly in the order of arrival: a line in time
that is read only after its minute was written would be passed over.  The watermark
follows the earlier of a line's two times, so a sender whose clock runs ahead
can't close minutes early; its lines are settled with the minute they arrived in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.tokens import space_tokens
from tally.sources.tables import STREAM_LINES
from tally.streaming.writes import check_owner, overwrite_batch, start_query

GRACE_MINUTES = 10
COUNTS_SCHEMA = "minute TIMESTAMP, word STRING, cnt BIGINT"


def sent_minute() -> Column:
    """The minute a line was sent, or arrived where the sender gave no time."""
    return F.date_trunc("minute", F.coalesce("sent_at", "arrived_at"))


def is_late() -> Column:
    """Whether a line arrived after its minute was closed."""
    return F.col("arrived_at") >= sent_minute() + F.make_dt_interval(mins=F.lit(GRACE_MINUTES + 1))


def start_closed_minutes(
    stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None
) -> StreamingQuery:
    """Write ``minute, word, cnt`` of the lines in time to ``output`` as minutes close."""
    check_owner(stream.sparkSession, output, checkpoint)
    clock = F.least(sent_minute(), F.date_trunc("minute", "arrived_at"))
    in_time = stream.where(~is_late()).select(clock.alias("clock"), sent_minute().alias("minute"), "value")
    tokens = in_time.withWatermark("clock", f"{GRACE_MINUTES + 1} minutes").select(
        "clock", "minute", F.explode(space_tokens("value")).alias("word")
    )
    counts = tokens.groupBy("clock", "minute", "word").agg(F.count(F.lit(1)).alias("cnt"))

    def write(closed: DataFrame, batch_id: int) -> None:
        overwrite_batch(closed.select("minute", "word", "cnt"), output, batch_id, owner=checkpoint)

    writer = counts.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), stream.sparkSession, state_partitions)


def start_late_lines(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the stream's late lines under ``output``, as they were received."""
    check_owner(stream.sparkSession, output, checkpoint)

    def write(late: DataFrame, batch_id: int) -> None:
        overwrite_batch(late, output, batch_id, owner=checkpoint)

    writer = stream.where(is_late()).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), stream.sparkSession)


def read_late_lines(spark: SparkSession, output: str) -> DataFrame:
    """The stored late lines."""
    return spark.read.schema(STREAM_LINES).parquet(output)


def read_minutes(spark: SparkSession, closed: str, late: str) -> DataFrame:
    """Per minute and word, occurrences in time and late: ``minute, word, cnt, late_cnt``."""
    none = F.lit(0).cast("bigint")
    in_time = spark.read.schema(COUNTS_SCHEMA).parquet(closed).select("minute", "word", "cnt", none.alias("late_cnt"))
    words = read_late_lines(spark, late).select(sent_minute().alias("minute"), F.explode(space_tokens("value")).alias("word"))
    too_late = words.groupBy("minute", "word").agg(none.alias("cnt"), F.count(F.lit(1)).alias("late_cnt"))
    both = in_time.unionByName(too_late)
    return both.groupBy("minute", "word").agg(F.sum("cnt").alias("cnt"), F.sum("late_cnt").alias("late_cnt"))
