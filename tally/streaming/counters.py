"""A persistent word-counter store fed by a stream, replay-safe.

Layout under the store folder:

* ``base/``       - the starting counters ``word, total`` (copied in once);
* ``increments/`` - each micro-batch's word counts, partitioned by
  ``batch_id`` and overwritten when a micro-batch is replayed;
* ``owner/``      - the checkpoint location the increments belong to.

Counter values are ``base + sum(increments)`` per word, so a replayed
micro-batch is counted once and nothing is incremented in place.  Micro-batch
ids restart with a new checkpoint, so a store only accepts the checkpoint it
was created with.  Write errors propagate and stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.tokens import space_tokens
from tally.streaming.writes import folded_through, overwrite_batch, read_if_present, start_query

BASE_SCHEMA = "word STRING, total BIGINT"
INCREMENT_SCHEMA = "word STRING, cnt BIGINT, batch_id BIGINT"


def _owner(spark: SparkSession, store: str) -> str | None:
    owner = read_if_present(lambda: spark.read.schema("value STRING").text(f"{store}/owner"))
    return None if owner is None else owner.first()[0]


def open_store(spark: SparkSession, store: str, checkpoint: str, initial: DataFrame | None = None) -> None:
    """Create the store on first use (seeded with ``initial``), else check its owner."""
    owner = _owner(spark, store)
    if owner is None:
        seed = initial.select("word", F.col("total").cast("bigint")) if initial is not None else spark.createDataFrame([], BASE_SCHEMA)
        seed.write.mode("errorifexists").parquet(f"{store}/base")
        spark.createDataFrame([(checkpoint,)], "value STRING").coalesce(1).write.mode("errorifexists").text(f"{store}/owner")
    elif owner != checkpoint:
        raise ValueError(f"counter store {store} belongs to checkpoint {owner}, not {checkpoint}")


def start_counter_stream(
    spark: SparkSession,
    stream: DataFrame,
    store: str,
    checkpoint: str,
    initial: DataFrame | None = None,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Add every micro-batch's word counts to the counter store."""
    open_store(spark, store, checkpoint, initial)
    folded = folded_through(spark, store)

    def write(micro: DataFrame, batch_id: int) -> None:
        if batch_id <= folded:  # a replay of what compaction has already taken in
            return
        counts = micro.select(F.explode(space_tokens(F.col("value"))).alias("word")).groupBy("word").agg(
            F.count(F.lit(1)).alias("cnt")
        )
        overwrite_batch(counts, f"{store}/increments", batch_id)

    writer = stream.select("value").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), spark, partitions)


def read_counters(spark: SparkSession, store: str) -> DataFrame:
    """Current counter values: ``word, total``."""
    base = spark.read.schema(BASE_SCHEMA).parquet(f"{store}/base")
    added = read_if_present(lambda: spark.read.schema(INCREMENT_SCHEMA).parquet(f"{store}/increments"))
    parts = base if added is None else base.unionByName(added.select("word", F.col("cnt").alias("total")))
    return parts.groupBy("word").agg(F.sum("total").alias("total"))


def compact_store(spark: SparkSession, store: str, new_store: str) -> None:
    """Fold base and increments into the ``base`` of a new store folder.

    The new store belongs to the same checkpoint.  To go on, stop the stream
    first and then start it on the new store with that checkpoint; a replay of a
    folded micro-batch is skipped.
    """
    added = read_if_present(lambda: spark.read.schema(INCREMENT_SCHEMA).parquet(f"{store}/increments"))
    last = folded_through(spark, store)
    if added is not None:
        last = max(last, added.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0])
    read_counters(spark, store).write.mode("errorifexists").parquet(f"{new_store}/base")
    spark.createDataFrame([(last,)], "batch_id BIGINT").write.mode("errorifexists").parquet(f"{new_store}/folded")
    spark.createDataFrame([(_owner(spark, store),)], "value STRING").coalesce(1).write.mode("errorifexists").text(f"{new_store}/owner")
