"""Running word totals with keyed streaming state.

State is one ``total`` per word, kept by Spark's state store across
micro-batches and restored from the checkpoint; it never expires.  For each
word and arrival minute the stream emits the range of running totals that the
minute's occurrences reach: ``first_total .. last_total``.  That one row per
(minute, word) encodes both outputs:

* per occurrence - the totals ``first_total..last_total``, one row each, all
  labelled with the minute (``read_running_counts``);
* per update - the new cumulative total ``last_total`` of every word that
  occurred in the minute (``read_update_counts``).

``read_state_totals`` reads the current total of every word straight from
the state store.  The per-minute totals can also be computed without Python
state from the per-minute history (``tally.streaming.history.cumulative_counts``).

Each task first counts its tokens per word and minute, so a very frequent word
reaches its state function as one row per Arrow chunk and minute.  A minute can
arrive late, or in several micro-batches: the readers add up what each minute
holds and number the totals in the order of time, whatever order files came in.
For large vocabularies, configure the RocksDB state store provider.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tally.functions.tokens import space_tokens
from tally.streaming.history import batch_lines, cumulative_counts
from tally.streaming.writes import check_owner, overwrite_batch, start_query

# The state function runs in Python tasks; ship it by value so executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGES_SCHEMA = "word STRING, batch_time_ms BIGINT, first_total BIGINT, last_total BIGINT"
STATE_SCHEMA = "total BIGINT"
STORED_SCHEMA = f"{RANGES_SCHEMA}, batch_id BIGINT"
# Occurrences of one word and minute that are listed together.
LISTED = 10_000


def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, batch_time_ms, n``: the occurrences in each chunk of tokens."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by(["word", "batch_time_ms"]).aggregate([([], "count_all")])
        yield from counted.select(["word", "batch_time_ms", "count_all"]).rename_columns(["word", "batch_time_ms", "n"]).to_batches()


def advance_totals(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add one word's counts of this micro-batch to its running total.

    Minutes are taken in time order, and each gets the range of totals that its
    occurrences reach.
    """
    minutes, counts = [], []
    for chunk in chunks:
        minutes.append(chunk["batch_time_ms"].to_numpy())
        counts.append(chunk["n"].to_numpy())
    if not minutes:
        return
    minute, inverse = np.unique(np.concatenate(minutes), return_inverse=True)
    count = np.bincount(inverse, weights=np.concatenate(counts)).astype(np.int64)
    if len(minute) == 0:
        return
    prior = state.get[0] if state.exists else 0
    last = prior + np.cumsum(count)
    state.update((int(last[-1]),))
    yield pd.DataFrame(
        {
            "word": np.full(len(minute), key[0], dtype=object),
            "batch_time_ms": minute.astype(np.int64),
            "first_total": last - count + 1,
            "last_total": last,
        }
    )


def running_ranges(stream: DataFrame) -> DataFrame:
    """The stateful transformation: ``word, batch_time_ms, first_total, last_total``."""
    tokens = batch_lines(stream).select("batch_time_ms", F.explode(space_tokens(F.col("value"))).alias("word"))
    counted = tokens.select("word", "batch_time_ms").mapInArrow(count_chunks, "word STRING, batch_time_ms BIGINT, n BIGINT")
    return counted.groupBy("word").applyInPandasWithState(
        advance_totals, RANGES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_running_totals(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the stateful stream; each micro-batch's ranges go to ``output``.

    The state is split into ``state_partitions`` parts (default: the cluster's
    default parallelism).  The count is fixed when the query first starts and
    is kept in its checkpoint, so later restarts reuse it whatever is passed.
    """
    spark = stream.sparkSession
    check_owner(spark, output, checkpoint)

    def write(ranges: DataFrame, batch_id: int) -> None:
        overwrite_batch(ranges, output, batch_id, owner=checkpoint)

    writer = running_ranges(stream).writeStream.outputMode("append").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return start_query(writer, spark, state_partitions)


def _minute_counts(spark: SparkSession, output: str) -> DataFrame:
    """What each minute holds of a word, over all micro-batches: ``batch_time_ms, word, cnt``.

    All minutes of a word are in one task, as the running sums over them need it.
    """
    stored = spark.read.schema(STORED_SCHEMA).parquet(output)
    counts = stored.select("batch_time_ms", "word", (F.col("last_total") - F.col("first_total") + 1).alias("cnt"))
    # A task adds up and sorts its words at once, so there are twice the usual tasks to bound its memory.
    width = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return counts.repartition(width, "word").groupBy("batch_time_ms", "word").agg(F.sum("cnt").alias("cnt"))


def read_running_counts(spark: SparkSession, output: str) -> DataFrame:
    """One row per occurrence: ``batch_time, word, total`` (the running total it reached)."""
    per_word = Window.partitionBy("word").orderBy("batch_time_ms").rowsBetween(Window.unboundedPreceding, 0)
    reached = _minute_counts(spark, output).withColumn("last", F.sum("cnt").over(per_word))
    # In two steps, so that no single array lists all occurrences of a frequent word.
    step = F.lit(LISTED).cast("bigint")
    starts = reached.select("batch_time_ms", "word", "last", F.explode(F.sequence(F.col("last") - F.col("cnt") + 1, "last", step)).alias("start"))
    return starts.select(
        F.timestamp_millis("batch_time_ms").alias("batch_time"),
        "word",
        F.explode(F.sequence("start", F.least(F.col("start") + LISTED - 1, "last"))).alias("total"),
    )


def read_state_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The latest committed per-word totals, read from the query's state store.

    This is the current snapshot of every word seen so far, without replaying
    any output; it reads the state of the last committed micro-batch.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.groupState.total").alias("total"))


def read_update_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per minute and word that occurred in it: ``batch_time, word, total`` so far."""
    return cumulative_counts(_minute_counts(spark, output))
