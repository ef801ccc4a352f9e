"""Running word totals in Spark's own aggregation state, and what changed between two moments.

The totals live only in the state store of the stream's checkpoint: one count per
word, without Python code and without an output that repeats them.  Spark keeps
the state of the latest micro-batches (``spark.sql.streaming.minBatchesToRetain``), so
a reader that last looked some micro-batches ago can ask what has changed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.tokens import space_tokens
from tally.streaming.writes import start_query


def start_word_totals(stream: DataFrame, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the total of every space token in the state under ``checkpoint``."""
    totals = stream.select(F.explode(space_tokens("value")).alias("word")).groupBy("word").count()
    writer = totals.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), stream.sparkSession, state_partitions)


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The id of the last micro-batch whose totals are stored."""
    return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]


def read_totals(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """``word, total`` as they stood after micro-batch ``batch_id``."""
    state = spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    return state.select("key.word", F.col("value.count").alias("total"))


def total_changes(spark: SparkSession, checkpoint: str, since: int, until: int) -> DataFrame:
    """Words whose total changed after micro-batch ``since`` and up to ``until``: ``word, old_total, new_total``.

    The state's change feed names the words, so those that did not occur are not
    compared.  Totals only grow, so a word's largest one in the feed is its latest.
    """
    feed = (
        spark.read.format("statestore")
        .option("readChangeFeed", True)
        .option("changeStartBatchId", since + 1)
        .option("changeEndBatchId", until)
        .load(checkpoint)
    )
    new = feed.groupBy("key.word").agg(F.max("value.count").alias("new_total"))
    old = read_totals(spark, checkpoint, since).withColumnRenamed("total", "old_total")
    return new.join(old, "word", "left").select("word", F.coalesce("old_total", F.lit(0)).cast("bigint").alias("old_total"), "new_total")
