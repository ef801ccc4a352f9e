"""Run any SQL text on every arrival batch of a line stream.

Each arrival batch's tokens are registered as the view ``words`` with one column
``word``, and the SQL text runs on it unchanged, so everything that Spark SQL
allows on a view works: comments, ``WITH``, ``ROLLUP``, subqueries on ``words``.
Result rows are stored with the batch time, and the first of them are printed in
the query's own order.

A micro-batch's tokens are written once, in a folder for each arrival batch, so
each batch's query reads its own files only, however often it names the view.
Queries of several batches run side by side.  Every batch costs jobs of its own:
for long replays, ``batch_sql`` answers plain queries on all batches in one plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from queue import SimpleQueue

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.tokens import space_tokens
from tally.streaming.history import batch_lines
from tally.streaming.writes import check_owner, start_query

# The words that make up at least one hundredth of a batch.
DOMINANT_WORDS_SQL = """
SELECT word, COUNT(*) AS total, COUNT(*) / (SELECT COUNT(*) FROM words) AS share
FROM words
GROUP BY word
HAVING 100 * COUNT(*) >= (SELECT COUNT(*) FROM words)
ORDER BY total DESC, word
"""
DOMINANT_WORDS_SCHEMA = "batch_time TIMESTAMP, word STRING, total BIGINT, share DOUBLE"

# Arrival batches whose queries run at the same time.
SIDE_BY_SIDE = 8
# Tokens of an arrival batch for each partition of its query's shuffles.
PARTITION_TOKENS = 1_000_000


def run_user_sql(lines: DataFrame, sql: str) -> Iterator[tuple[int, DataFrame]]:
    """The result of ``sql`` for each arrival batch in ``lines`` (``batch_time_ms, value``), in time order.

    Only the list of batch times comes to the driver.
    """
    session, tokens = lines.sparkSession, _tokens(lines)
    times = [r[0] for r in lines.select("batch_time_ms").distinct().orderBy("batch_time_ms").collect()]
    try:
        for ms in times:
            tokens.where(F.col("batch_time_ms") == ms).select("word").createOrReplaceTempView("words")
            yield ms, session.sql(sql)
    finally:
        session.catalog.dropTempView("words")


def _tokens(lines: DataFrame) -> DataFrame:
    return lines.select("batch_time_ms", F.explode(space_tokens(F.col("value"))).alias("word"))


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` and temporary views of its own."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def start_user_sql(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    sql: str = DOMINANT_WORDS_SQL,
    show_rows: int = 20,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that runs ``sql`` per arrival batch, stores the results and prints their first rows.

    An arrival batch is answered from the micro-batch that holds it; let the
    trigger follow the arrival batches where their answers must cover whole minutes.
    """
    check_owner(stream.sparkSession, output, checkpoint)

    sessions: SimpleQueue[SparkSession] = SimpleQueue()
    for _ in range(SIDE_BY_SIDE):
        sessions.put(_own_session(stream.sparkSession))

    def write(micro: DataFrame, batch_id: int) -> None:
        # Each micro-batch's words take the place of the ones before; names with an underscore aren't read as results.
        folder = f"{output}/_words"
        _tokens(micro).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_time_ms").parquet(folder)

        def answer(batch: Row) -> tuple[int, list[Row]]:
            ms, session = batch["batch_time_ms"], sessions.get()
            try:
                session.conf.set("spark.sql.shuffle.partitions", 1 + batch["tokens"] // PARTITION_TOKENS)
                own = session.read.schema("word STRING").parquet(f"{folder}/batch_time_ms={ms}") if batch["tokens"] else session.createDataFrame([], "word STRING")
                own.createOrReplaceTempView("words")
                result = session.sql(sql).persist()
                labelled = result.select(F.timestamp_millis(F.lit(ms)).alias("batch_time"), "*", F.lit(checkpoint).alias("owner"))
                labelled.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}/batch_time_ms={ms}")
                shown = result.take(show_rows) if show_rows else []
                result.unpersist()
                return ms, shown
            finally:
                sessions.put(session)

        batches = micro.groupBy("batch_time_ms").agg(F.sum(F.size(space_tokens(F.col("value")))).alias("tokens"))
        with ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
            for ms, shown in pool.map(answer, batches.orderBy("batch_time_ms").collect()):
                if show_rows:
                    print(f"Batch time: {ms} ms")
                for row in shown:
                    print(", ".join(f"{name}={value}" for name, value in row.asDict().items()))

    writer = batch_lines(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), stream.sparkSession, partitions)


def read_user_sql(spark: SparkSession, output: str, schema: str = DOMINANT_WORDS_SCHEMA) -> DataFrame:
    """Stored per-batch SQL results (``schema`` lists ``batch_time`` and the SQL's columns)."""
    stored = spark.read.schema(f"{schema}, batch_id BIGINT, batch_time_ms BIGINT").parquet(output)
    return stored.drop("batch_id", "batch_time_ms")
