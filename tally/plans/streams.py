"""Stream jobs over a recorded line stream, run to the end of the recording.

Each function replays the folder's ``stream_lines`` table as a file stream
(``availableNow``), with its checkpoint and outputs in a new folder under the
session's checkpoint root, waits for the stream to finish, and returns the
stored result.  The same ``start_*`` functions in ``tally.streaming`` run
continuously on live sources with a processing-time trigger.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import run_folder
from tally.sources.tables import read_table
from tally.streaming import (
    batch_sql,
    closed_minutes,
    counters,
    history,
    ingest,
    partition_writer,
    running,
    totals,
    user_sql,
    vocabulary,
)
from tally.streaming.source import read_line_stream, table_stream_path
from tally.streaming.writes import run_to_end


logger = logging.getLogger(__name__)


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_line_stream(spark, table_stream_path(tables_dir, "stream_lines"))


def _history(spark: SparkSession, tables_dir: str, name: str, text: bool = False) -> tuple[str, str | None]:
    folder = run_folder(spark, name)
    text_out = f"{folder}/text" if text else None
    run_to_end(history.start_word_history(_stream(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint", text_out))
    return f"{folder}/out", text_out


def _running(spark: SparkSession, tables_dir: str, name: str) -> str:
    folder = run_folder(spark, name)
    run_to_end(running.start_running_totals(_stream(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint"))
    return f"{folder}/out"


def stream_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute word counts, stored and also written as ``word<TAB>cnt`` folders.

    The rows come from the store, which keeps words that hold a line feed whole.
    """
    out, _ = _history(spark, tables_dir, "stream-batch-word-counts", text=True)
    counts = history.read_history(spark, out)
    return counts.select(F.timestamp_millis("batch_time_ms").alias("batch_time"), "word", "cnt")


def stream_word_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history: counts per minute and word."""
    out, _ = _history(spark, tables_dir, "stream-word-history")
    return history.read_history(spark, out).select("batch_time_ms", "word", "cnt")


def stream_history_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per minute with a map from word to its count."""
    out, _ = _history(spark, tables_dir, "stream-history-wide")
    return history.history_wide(history.read_history(spark, out))


def stream_batch_top_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of every minute."""
    out, _ = _history(spark, tables_dir, "stream-batch-top-words")
    return history.batch_top_words(history.read_history(spark, out), k)


def stream_batch_distinct_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute: lines, tokens and estimated distinct tokens."""
    out, _ = _history(spark, tables_dir, "stream-batch-distinct")
    stats = history.read_batch_stats(spark, out)
    return stats.select(F.timestamp_millis("batch_time_ms").alias("batch_time"), "n_lines", "n_tokens", "n_words_est")


def stream_word_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every minute, every word seen so far with its cumulative count."""
    out, _ = _history(spark, tables_dir, "stream-word-snapshots")
    return history.word_snapshots(history.read_history(spark, out), history.read_batch_stats(spark, out))


def stream_running_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its word's running total."""
    return running.read_running_counts(spark, _running(spark, tables_dir, "stream-running-counts"))


def stream_update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, the new cumulative total of every word that occurred in it.

    Built from the per-minute history with a running sum per word, which costs
    one sort instead of a Python call per word and micro-batch.
    """
    out, _ = _history(spark, tables_dir, "stream-update-counts")
    return history.cumulative_counts(history.read_history(spark, out))


def stream_batch_sql_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute word totals computed by SQL over the view ``words``."""
    folder = run_folder(spark, "stream-batch-sql")
    sql = batch_sql.WORD_TOTALS_SQL
    run_to_end(user_sql.start_user_sql(_stream(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint", sql))
    return user_sql.read_user_sql(spark, f"{folder}/out", "batch_time TIMESTAMP, word STRING, total BIGINT")


def stream_user_sql(spark: SparkSession, tables_dir: str, sql: str = user_sql.DOMINANT_WORDS_SQL) -> DataFrame:
    """What any SQL text finds in the view ``words`` of every minute; here the words that make up a hundredth of it."""
    folder = run_folder(spark, "stream-user-sql")
    run_to_end(user_sql.start_user_sql(_stream(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint", sql))
    return user_sql.read_user_sql(spark, f"{folder}/out")


def stream_rising_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per hour, the ``k`` words whose share of all tokens grew most against the hour before."""
    out, _ = _history(spark, tables_dir, "stream-rising-words")
    return history.rising_words(history.read_history(spark, out), k)


def stream_vocabulary_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and exact number of distinct words in every span of hours."""
    folder = run_folder(spark, "stream-vocabulary-spans")
    run_to_end(vocabulary.start_hourly_vocabulary(_stream(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint"))
    return vocabulary.vocabulary_spans(spark, f"{folder}/out")


def stream_vocabulary_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, the estimated number of words that stayed, came and went since the hour before."""
    folder = run_folder(spark, "stream-vocabulary-turnover")
    lines = _stream(spark, tables_dir)
    run_to_end(vocabulary.start_hourly_vocabulary(lines, f"{folder}/out", f"{folder}/checkpoint", keep_words=False))
    return vocabulary.vocabulary_turnover(spark, f"{folder}/out")


def stream_total_changes(
    spark: SparkSession,
    tables_dir: str,
    since: str = "2026-03-02 08:00:00+00:00",
    until: str = "2026-03-02 09:00:00+00:00",
) -> DataFrame:
    """Words whose running total changed between two moments: ``word, old_total, new_total``.

    The recording is played back up to each moment in turn, and both totals come from
    the stream's state.
    """
    folder = run_folder(spark, "stream-total-changes")
    landing, checkpoint = f"{folder}/landing", f"{folder}/checkpoint"
    recorded = read_table(spark, tables_dir, "stream_lines")
    first, second = (F.lit(moment).cast("timestamp") for moment in (since, until))

    def play(portion: DataFrame) -> int:
        portion.write.mode("append").parquet(landing)
        run_to_end(totals.start_word_totals(read_line_stream(spark, landing), checkpoint))
        return totals.last_batch(spark, checkpoint)

    old = play(recorded.where(F.col("arrived_at") < first))
    new = play(recorded.where((F.col("arrived_at") >= first) & (F.col("arrived_at") < second)))
    return totals.total_changes(spark, checkpoint, old, new)


def stream_closed_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts by the minute a line was sent, in time and late: ``minute, word, cnt, late_cnt``.

    A live stream closes its last minutes when later lines arrive.  A recording has
    none, so one closing line is played after it, whose own minute stays open.
    """
    folder = run_folder(spark, "stream-closed-minutes")
    recorded = read_table(spark, tables_dir, "stream_lines")
    after = F.max("arrived_at") + F.make_dt_interval(mins=F.lit(closed_minutes.GRACE_MINUTES + 2))
    closing = recorded.agg(after.alias("arrived_at")).where("arrived_at IS NOT NULL").withColumn("value", F.lit(""))

    def play(end: DataFrame) -> None:
        end.write.mode("append").parquet(f"{folder}/end")
        lines = _stream(spark, tables_dir).unionByName(read_line_stream(spark, f"{folder}/end"))
        run_to_end(closed_minutes.start_closed_minutes(lines, f"{folder}/closed", f"{folder}/checkpoint"))

    play(closing.limit(0))
    play(closing)
    run_to_end(closed_minutes.start_late_lines(_stream(spark, tables_dir), f"{folder}/late", f"{folder}/late-checkpoint"))
    logger.warning("%d late lines under %s", closed_minutes.read_late_lines(spark, f"{folder}/late").count(), f"{folder}/late")
    return closed_minutes.read_minutes(spark, f"{folder}/closed", f"{folder}/late")


def stream_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream's lines landed in a table, each message once."""
    folder = run_folder(spark, "stream-line-ingest")
    run_to_end(ingest.start_line_ingest(_stream(spark, tables_dir), f"{folder}/lines", f"{folder}/checkpoint"))
    return ingest.read_lines_once(spark, f"{folder}/lines")


def stream_counter_compaction(spark: SparkSession, tables_dir: str, cut: str = "2026-03-02 09:00:00+00:00") -> DataFrame:
    """Counter totals of a stream whose store is compacted at ``cut``: ``word, total_at_cut, total``.

    The recording is played back in two portions.  Between them the store is
    compacted, and the same stream goes on in the compacted store.
    """
    folder = run_folder(spark, "stream-counter-compaction")
    landing, checkpoint = f"{folder}/landing", f"{folder}/checkpoint"
    recorded = read_table(spark, tables_dir, "stream_lines")
    early = F.coalesce(F.date_trunc("minute", "arrived_at") < F.lit(cut).cast("timestamp"), F.lit(False))

    def play(portion: DataFrame, store: str, initial: DataFrame | None = None) -> None:
        portion.write.mode("append").parquet(landing)
        run_to_end(counters.start_counter_stream(spark, read_line_stream(spark, landing), store, checkpoint, initial))

    play(recorded.where(early), f"{folder}/store", read_table(spark, tables_dir, "word_counters"))
    counters.compact_store(spark, f"{folder}/store", f"{folder}/compacted")
    at_cut = counters.read_counters(spark, f"{folder}/compacted").withColumnRenamed("total", "total_at_cut")
    play(recorded.where(~early), f"{folder}/compacted")
    total = counters.read_counters(spark, f"{folder}/compacted")
    both = at_cut.unionByName(total, allowMissingColumns=True)
    return both.groupBy("word").agg(F.max("total_at_cut").alias("total_at_cut"), F.max("total").alias("total"))


def stream_counter_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter store seeded from ``word_counters`` plus every word of the stream."""
    folder = run_folder(spark, "stream-counters")
    initial = read_table(spark, tables_dir, "word_counters")
    query = counters.start_counter_stream(spark, _stream(spark, tables_dir), f"{folder}/store", f"{folder}/checkpoint", initial)
    run_to_end(query)
    return counters.read_counters(spark, f"{folder}/store")


def stream_partition_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute word counts written through one store client per partition, read back."""
    folder = run_folder(spark, "stream-partition-writer")
    factory = partition_writer.json_lines_factory(f"{folder}/store")
    run_to_end(partition_writer.start_partition_writer(_stream(spark, tables_dir), factory, f"{folder}/checkpoint"))
    rows = partition_writer.read_json_lines(spark, f"{folder}/store")
    return rows.groupBy("batch_time_ms", "word").agg(F.sum("cnt").alias("cnt")).select(
        F.timestamp_millis("batch_time_ms").alias("batch_time"), "word", "cnt"
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------------
# Arrival batches are UTC minutes of arrived_at; tokens split on single spaces.

STREAM_TOKENS_CTE = """
st AS (
  SELECT date_trunc('minute', arrived_at) AS batch_time, unnest(string_split(rtrim(value, ' '), ' ')) AS word
  FROM stream_lines WHERE value = '' OR rtrim(value, ' ') <> ''
),
bc AS (SELECT batch_time, word, count(*) AS cnt FROM st GROUP BY batch_time, word)"""

STREAM_BATCH_WORD_COUNTS_SQL = f"WITH {STREAM_TOKENS_CTE} SELECT CAST(batch_time AS TIMESTAMP) AS batch_time, word, cnt FROM bc"

STREAM_BATCH_SQL_WORD_COUNTS_SQL = f"WITH {STREAM_TOKENS_CTE} SELECT CAST(batch_time AS TIMESTAMP) AS batch_time, word, cnt AS total FROM bc"

STREAM_USER_SQL = f"""WITH {STREAM_TOKENS_CTE},
sizes AS (SELECT batch_time, sum(cnt) AS size FROM bc GROUP BY batch_time)
SELECT CAST(batch_time AS TIMESTAMP) AS batch_time, word, cnt AS total, CAST(cnt AS DOUBLE) / CAST(size AS DOUBLE) AS share
FROM bc JOIN sizes USING (batch_time) WHERE 100 * cnt >= size"""

STREAM_WORD_HISTORY_SQL = f"WITH {STREAM_TOKENS_CTE} SELECT epoch_ms(batch_time) AS batch_time_ms, word, cnt FROM bc"

STREAM_HISTORY_WIDE_SQL = f"""WITH {STREAM_TOKENS_CTE}
SELECT epoch_ms(batch_time) AS batch_time_ms, map_from_entries(list(struct_pack(k := word, v := cnt))) AS counts
FROM bc GROUP BY batch_time"""

STREAM_BATCH_TOP_WORDS_SQL = f"""WITH {STREAM_TOKENS_CTE},
r AS (SELECT batch_time, CAST(row_number() OVER (PARTITION BY batch_time ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt FROM bc)
SELECT CAST(batch_time AS TIMESTAMP) AS batch_time, rank, word, cnt FROM r WHERE rank <= 5"""

STREAM_UPDATE_COUNTS_SQL = f"""WITH {STREAM_TOKENS_CTE}
SELECT CAST(batch_time AS TIMESTAMP) AS batch_time, word,
       CAST(sum(cnt) OVER (PARTITION BY word ORDER BY batch_time) AS BIGINT) AS total FROM bc"""

STREAM_RUNNING_WORD_COUNTS_SQL = f"""WITH {STREAM_TOKENS_CTE},
u AS (SELECT batch_time, word, cnt, CAST(sum(cnt) OVER (PARTITION BY word ORDER BY batch_time) AS BIGINT) AS last FROM bc)
SELECT CAST(batch_time AS TIMESTAMP) AS batch_time, word, unnest(range(last - cnt + 1, last + 1)) AS total FROM u"""

STREAM_WORD_SNAPSHOTS_SQL = f"""WITH {STREAM_TOKENS_CTE},
b AS (SELECT DISTINCT date_trunc('minute', arrived_at) AS batch_time FROM stream_lines),
f AS (SELECT word, min(batch_time) AS first_time FROM bc GROUP BY word)
SELECT CAST(b.batch_time AS TIMESTAMP) AS batch_time, f.word,
       (SELECT CAST(sum(cnt) AS BIGINT) FROM bc WHERE bc.word = f.word AND bc.batch_time <= b.batch_time) AS total
FROM b JOIN f ON f.first_time <= b.batch_time"""

STREAM_COUNTER_INCREMENT_SQL = f"""WITH {STREAM_TOKENS_CTE},
s AS (SELECT word, count(*) AS cnt FROM st GROUP BY word)
SELECT coalesce(w.word, s.word) AS word, CAST(coalesce(w.total, 0) + coalesce(s.cnt, 0) AS BIGINT) AS total
FROM word_counters w FULL OUTER JOIN s ON w.word = s.word"""

STREAM_COUNTER_COMPACTION_SQL = f"""WITH {STREAM_TOKENS_CTE},
s AS (SELECT word, count(*) AS cnt, count(*) FILTER (WHERE batch_time < TIMESTAMPTZ '2026-03-02 09:00:00+00') AS early
      FROM st GROUP BY word)
SELECT coalesce(w.word, s.word) AS word,
       CASE WHEN w.total IS NOT NULL OR early > 0 THEN CAST(coalesce(w.total, 0) + coalesce(early, 0) AS BIGINT) END AS total_at_cut,
       CAST(coalesce(w.total, 0) + coalesce(s.cnt, 0) AS BIGINT) AS total
FROM word_counters w FULL OUTER JOIN s ON w.word = s.word"""

STREAM_LINE_INGEST_SQL = """
SELECT msg_id, source, seq, CAST(sent_at AS TIMESTAMP) AS sent_at, CAST(arrived_at AS TIMESTAMP) AS arrived_at, value
FROM (SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY arrived_at) AS n FROM stream_lines) WHERE n = 1"""

STREAM_RISING_WORDS_SQL = f"""WITH {STREAM_TOKENS_CTE},
h AS (SELECT date_trunc('hour', batch_time) AS hour, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM bc GROUP BY ALL),
n AS (SELECT hour, CAST(sum(cnt) AS HUGEINT) AS size FROM h GROUP BY hour),
g AS (SELECT h.hour, h.word, h.cnt, coalesce(p.cnt, 0) AS prev_cnt, n.size, m.size AS prev_size,
             h.cnt * m.size - coalesce(p.cnt, 0) * n.size AS grown
      FROM h JOIN n ON n.hour = h.hour JOIN n m ON m.hour = h.hour - INTERVAL 1 HOUR
      LEFT JOIN h p ON p.hour = m.hour AND p.word = h.word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY grown DESC, word) AS INTEGER) AS rank FROM g WHERE grown > 0)
SELECT CAST(hour AS TIMESTAMP) AS hour, rank, word, cnt, prev_cnt, cnt / size - prev_cnt / prev_size AS gain FROM r WHERE rank <= 10"""

STREAM_VOCABULARY_SPANS_SQL = f"""WITH {STREAM_TOKENS_CTE},
h AS (SELECT DISTINCT date_trunc('hour', arrived_at) AS hour FROM stream_lines),
t AS (SELECT date_trunc('hour', batch_time) AS hour, word, sum(cnt) AS cnt FROM bc GROUP BY ALL)
SELECT CAST(a.hour AS TIMESTAMP) AS from_hour, CAST(b.hour AS TIMESTAMP) AS to_hour,
       CAST(coalesce(sum(cnt), 0) AS BIGINT) AS n_tokens, count(DISTINCT word) AS n_words
FROM h a JOIN h b ON a.hour <= b.hour LEFT JOIN t ON t.hour BETWEEN a.hour AND b.hour GROUP BY a.hour, b.hour"""

STREAM_TOTAL_CHANGES_SQL = f"""WITH {STREAM_TOKENS_CTE},
s AS (SELECT word, CAST(coalesce(sum(cnt) FILTER (WHERE batch_time < TIMESTAMPTZ '2026-03-02 08:00:00+00'), 0) AS BIGINT) AS old_total,
             CAST(sum(cnt) AS BIGINT) AS new_total
      FROM bc WHERE batch_time < TIMESTAMPTZ '2026-03-02 09:00:00+00' GROUP BY word)
SELECT word, old_total, new_total FROM s WHERE old_total < new_total"""

STREAM_CLOSED_MINUTES_SQL = """
WITH l AS (SELECT date_trunc('minute', coalesce(sent_at, arrived_at)) AS minute, arrived_at, value FROM stream_lines),
t AS (SELECT minute, arrived_at >= minute + INTERVAL 11 MINUTE AS late, unnest(string_split(rtrim(value, ' '), ' ')) AS word
      FROM l WHERE value = '' OR rtrim(value, ' ') <> '')
SELECT CAST(minute AS TIMESTAMP) AS minute, word, count(*) FILTER (WHERE NOT late) AS cnt, count(*) FILTER (WHERE late) AS late_cnt
FROM t GROUP BY minute, word"""

STREAM_PARTITION_WRITER_SQL = STREAM_BATCH_WORD_COUNTS_SQL
