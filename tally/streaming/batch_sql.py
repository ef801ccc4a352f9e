"""Run a user's SQL on every arrival batch of a line stream.

Each arrival batch's tokens are exposed to the SQL text as the relation
``words`` with one column ``word``, and the text runs once per batch; its
result rows are labelled with the batch time.  The default query counts words
under the column name ``total``.

A micro-batch can span many arrival batches (for example when a recording is
replayed).  Rather than re-binding a view and planning the SQL once per
batch, the text is placed in a ``LATERAL`` subquery over the micro-batch's list
of batches, with ``words`` defined as a CTE correlated on the batch time.
Spark decorrelates that into one plan - for a ``GROUP BY word`` query, one
partial and final aggregation keyed by (batch, word) - so the work is a single
distributed job however many batches the micro-batch holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.tokens import space_tokens
from tally.streaming.history import batch_lines
from tally.streaming.writes import check_owner, overwrite_batch, preview, start_query

WORD_TOTALS_SQL = "SELECT word, COUNT(*) AS total FROM words GROUP BY word"


def per_batch_sql(sql: str, tokens_view: str, batches_view: str, relation: str = "words") -> str:
    """SQL running ``sql`` once per row of ``batches_view`` with ``relation`` bound to that batch."""
    body = sql.strip().rstrip(";")
    binding = f"{relation} AS (SELECT t.word FROM {tokens_view} t WHERE t.batch_time_ms = b.batch_time_ms)"
    if body[:4].upper() == "WITH" and body[4:5].isspace():
        inner = f"WITH {binding}, {body[5:]}"
    else:
        inner = f"WITH {binding} {body}"
    return (
        f"SELECT timestamp_millis(b.batch_time_ms) AS batch_time, r.* "
        f"FROM {batches_view} b, LATERAL ({inner}) r"
    )


def run_batch_sql(tokens: DataFrame, sql: str, relation: str = "words", tag: str = "0") -> DataFrame:
    """The SQL result of every arrival batch in ``tokens`` (``batch_time_ms, word``)."""
    session = tokens.sparkSession
    tokens_view, batches_view = f"_tally_tokens_{tag}", f"_tally_batches_{tag}"
    tokens.createOrReplaceTempView(tokens_view)
    tokens.select("batch_time_ms").distinct().createOrReplaceTempView(batches_view)
    return session.sql(per_batch_sql(sql, tokens_view, batches_view, relation))


def start_batch_sql(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    sql: str = WORD_TOTALS_SQL,
    show_rows: int = 20,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start a stream that runs ``sql`` per arrival batch, stores and previews the results."""
    check_owner(stream.sparkSession, output, checkpoint)

    def write(micro: DataFrame, batch_id: int) -> None:
        tokens = micro.select("batch_time_ms", F.explode(space_tokens(F.col("value"))).alias("word"))
        results = run_batch_sql(tokens, sql, tag=str(batch_id)).persist()
        overwrite_batch(results, output, batch_id, owner=checkpoint)
        if show_rows:
            preview(results, show_rows)
        results.unpersist()

    writer = batch_lines(stream).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_query(writer.trigger(**(trigger or {"availableNow": True})), stream.sparkSession, partitions)


def read_batch_sql(spark: SparkSession, output: str, schema: str = "batch_time TIMESTAMP, word STRING, total BIGINT") -> DataFrame:
    """Stored per-batch SQL results (``schema`` lists the SQL's columns after ``batch_time``)."""
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(output).drop("batch_id")
