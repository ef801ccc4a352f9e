"""Hourly vocabulary of a line stream: exact and estimated distinct words over time.

``start_hourly_vocabulary`` stores a summary of each arrival hour per micro-batch:

* ``<output>/hours`` - ``hour_ms, n_tokens, sketch``: a theta sketch of the hour's
  words, from which set operations estimate what two hours share;
* ``<output>/words`` - ``hour_ms, word``: the hour's distinct words.

Both are replaced when a micro-batch is replayed, and the readers merge an hour
that several micro-batches hold, so lines may come in any order.

The exact size of the vocabulary of any span of hours needs no set of words per
span.  A word counts once in a span: in its first hour there, which is the hour
whose preceding hour with that word lies before the span.  So it is enough to know,
per hour, how many of its words were last seen in which earlier hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.tokens import space_tokens
from tally.streaming.writes import check_owner, overwrite_batch, start_query

HOUR_MS = 3_600_000
HOURS_SCHEMA = "hour_ms BIGINT, n_tokens BIGINT, sketch BINARY"
WORDS_SCHEMA = "hour_ms BIGINT, word STRING"
# Sketches keep 2^14 hashes: an estimate is about 0.8 % of the union off.
LG_ENTRIES = 14


def start_hourly_vocabulary(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    keep_words: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the stream that keeps the hourly summaries (see the module docstring).

    Without ``keep_words`` only the sketches are stored, whose size doesn't depend on
    the number of words; ``vocabulary_turnover`` needs no more.
    """
    check_owner(stream.sparkSession, f"{output}/hours", checkpoint)
    ms = F.unix_millis("arrived_at")
    # Hours whose lines have no tokens keep a row, with a null word.
    tokens = stream.select((ms - F.pmod(ms, F.lit(HOUR_MS))).alias("hour_ms"), F.explode_outer(space_tokens("value")).alias("word"))

    def write(micro: DataFrame, batch_id: int) -> None:
        words = micro.groupBy("hour_ms", "word").agg(F.count("word").alias("cnt")).persist()
        if keep_words:
            distinct = words.where("word IS NOT NULL").select("hour_ms", "word")
            overwrite_batch(distinct, f"{output}/words", batch_id)
        # The sketch passes over empty strings, but the empty token is a word.
        sketch = F.theta_sketch_agg(F.concat(F.lit("."), "word"), LG_ENTRIES)
        hours = words.groupBy("hour_ms").agg(F.sum("cnt").alias("n_tokens"), sketch.alias("sketch"))
        overwrite_batch(hours, f"{output}/hours", batch_id, owner=checkpoint)
        words.unpersist()

    writer = tokens.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), stream.sparkSession, partitions)


def read_hours(spark: SparkSession, output: str) -> DataFrame:
    """One row per hour that has lines: ``hour_ms, n_tokens, sketch``."""
    stored = spark.read.schema(HOURS_SCHEMA).parquet(f"{output}/hours")
    return stored.groupBy("hour_ms").agg(
        F.sum("n_tokens").alias("n_tokens"), F.theta_union_agg("sketch", LG_ENTRIES).alias("sketch")
    )


def words_by_last_hour(spark: SparkSession, output: str) -> DataFrame:
    """How many words of each hour were last seen in which earlier hour: ``hour_ms, last_ms, n_words``.

    ``last_ms`` is null for words seen for the first time.
    """
    words = spark.read.schema(WORDS_SCHEMA).parquet(f"{output}/words").distinct()
    last = F.lag("hour_ms").over(Window.partitionBy("word").orderBy("hour_ms"))
    return words.withColumn("last_ms", last).groupBy("hour_ms", "last_ms").agg(F.count(F.lit(1)).alias("n_words"))


def vocabulary_spans(spark: SparkSession, output: str) -> DataFrame:
    """Tokens and exact number of distinct words in every span of hours.

    ``from_hour, to_hour, n_tokens, n_words``, one row per pair of hours with lines.
    The work grows with the number of spans, not with the words in them.
    """
    hours = read_hours(spark, output).select("hour_ms", "n_tokens")
    starts = hours.select(F.array_sort(F.collect_list("hour_ms"))).scalar()
    # Every hour beside each start of a span that reaches it.
    reached = hours.withColumn("starts", starts).select(
        "hour_ms", "n_tokens", F.explode(F.filter("starts", lambda start: start <= F.col("hour_ms"))).alias("from_ms")
    )
    # Words last seen in one hour are new to the spans that start after it.
    seen = words_by_last_hour(spark, output).withColumn("starts", starts).select(
        "hour_ms",
        F.array_min(F.filter("starts", lambda start: start > F.coalesce("last_ms", start - 1))).alias("from_ms"),
        "n_words",
    )
    earlier_starts = Window.partitionBy("hour_ms").orderBy("from_ms").rowsBetween(Window.unboundedPreceding, 0)
    new = reached.join(seen.groupBy("hour_ms", "from_ms").agg(F.sum("n_words").alias("n_words")), ["hour_ms", "from_ms"], "left")
    new = new.withColumn("n_new", F.sum(F.coalesce("n_words", F.lit(0))).over(earlier_starts))
    so_far = Window.partitionBy("from_ms").orderBy("hour_ms").rowsBetween(Window.unboundedPreceding, 0)
    return new.select(
        F.timestamp_millis("from_ms").alias("from_hour"),
        F.timestamp_millis("hour_ms").alias("to_hour"),
        F.sum("n_tokens").over(so_far).alias("n_tokens"),
        F.sum("n_new").over(so_far).alias("n_words"),
    )


def vocabulary_turnover(spark: SparkSession, output: str) -> DataFrame:
    """Per hour that follows an hour with lines, how many words stayed, came and went.

    ``hour, n_kept_est, n_new_est, n_gone_est``, estimated from the two hours' sketches.
    """
    hours = read_hours(spark, output)
    before = hours.select((F.col("hour_ms") + HOUR_MS).alias("hour_ms"), F.col("sketch").alias("before"))
    return hours.join(before, "hour_ms").select(
        F.timestamp_millis("hour_ms").alias("hour"),
        F.theta_sketch_estimate(F.theta_intersection("sketch", "before")).alias("n_kept_est"),
        F.theta_sketch_estimate(F.theta_difference("sketch", "before")).alias("n_new_est"),
        F.theta_sketch_estimate(F.theta_difference("before", "sketch")).alias("n_gone_est"),
    )
