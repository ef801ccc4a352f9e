"""Integer-list and key/value jobs: summaries, per-list firsts, evens, layout, means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.formatting import list_text
from tally.operators import layout
from tally.operators import numbers as N
from tally.plans.reports import header_and_rows, write_report
from tally.session import run_folder
from tally.sinks.text import read_pairs, write_pairs
from tally.sources.tables import read_table
from tally.sources.text import int_range


def _lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_lists")


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "key_values")


def number_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, exact sum, mean and even count over all list values."""
    return N.numeric_summary(_lists(spark, tables_dir).select("value"))


def number_summary_by_list(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per list: first ``k`` values, count, sum, mean, even count, first ``k`` evens."""
    return N.list_summary(_lists(spark, tables_dir), "list_id", "pos", "value", k)


def even_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List rows whose value is even."""
    return N.evens(_lists(spark, tables_dir))


def partition_profile(spark: SparkSession, tables_dir: str, n: int = 16) -> DataFrame:
    """Rows per partition after rebalancing the list rows into ``n`` partitions."""
    return layout.partition_profile(layout.rebalance(_lists(spark, tables_dir), n), n)


def key_value_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: values, nulls, exact sum and mean."""
    return N.keyed_stats(_pairs(spark, tables_dir))


def export_key_means(pairs: DataFrame, path: str) -> None:
    """Write ``(key,mean)`` per key to a new text folder; fails if it exists."""
    write_pairs(N.mean_by_key(pairs), "key", "mean", path)


def read_key_means(spark: SparkSession, path: str) -> DataFrame:
    """Read exported ``(key,mean)`` lines back as ``key, mean``."""
    return read_pairs(spark, path, "key", "mean").select("key", F.col("mean").try_cast("double").alias("mean"))


def key_means_text_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the mean per key as text, and return the means that were written.

    The text has one line per key, so a key that holds a line feed can't be read
    back from it; the returned rows hold every key as it is.
    """
    pairs = _pairs(spark, tables_dir)
    export_key_means(pairs, run_folder(spark, "key-means"))
    return N.mean_by_key(pairs)


def summary_report_lines(summary: DataFrame, group: str = "list_id") -> DataFrame:
    """Five report lines per summarized group: ``group, line_no, value``.

    ``summary`` comes from ``tally.operators.numbers.list_summary``; the lines are
    the first values, the sum, the mean, the even count and the first evens.
    """
    templates = [
        ("head 5 elements are:%s", list_text(F.col("first5"))),
        ("sum is:%d", F.col("total")),
        ("avg is:%s", F.col("mean").cast("string")),
        ("count of even number is:%d", F.col("n_even")),
        ("head 5 of even number is:%s", list_text(F.col("first5_even"))),
    ]
    lines = F.array(*[F.format_string(t, c) for t, c in templates])
    return summary.select(group, F.posexplode(lines).alias("line_no", "value"))


def number_report_lines(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per integer list, the five summary report lines: ``list_id, line_no, value``."""
    return summary_report_lines(number_summary_by_list(spark, tables_dir, k))


def integer_range_job(spark: SparkSession, lo: int = 100, hi: int = 1000, partitions: int = 7, report_path: str | None = None) -> DataFrame:
    """Summarize the integers ``lo..hi`` and optionally write the five report lines."""
    values = int_range(spark, lo, hi, partitions).select(F.lit(0).alias("g"), F.col("value").alias("pos"), "value")
    summary = N.list_summary(values, "g", "pos", "value")
    if report_path:
        lines = summary_report_lines(summary, "g").select(F.col("line_no").alias("ord"), "value")
        write_report(header_and_rows([], lines), report_path)
    return summary.drop("g")


def partition_layout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per partition after a union, a compaction and a rebalancing: ``step, partition_id, n_rows``.

    The rows at even positions lie in three partitions and the others in two;
    the union's five are merged into three and then spread over ten.
    """
    rows = read_table(spark, tables_dir, "number_lists").select("pos")
    even = F.coalesce(F.col("pos") % 2 == 0, F.lit(False))
    union = layout.rebalance(rows.where(even), 3).unionByName(layout.rebalance(rows.where(~even), 2))
    compact = layout.compact(union, 3)
    steps = (("union", union, 5), ("compact", compact, 3), ("rebalance", layout.rebalance(compact, 10), 10))
    profiles = [layout.partition_profile(df, n).select(F.lit(name).alias("step"), "partition_id", "n_rows") for name, df, n in steps]
    return profiles[0].unionByName(profiles[1]).unionByName(profiles[2])


def layout_report_lines(df: DataFrame, name: str, n_partitions: int, values: str = "value") -> DataFrame:
    """``<name> has <n> partitions`` and one ``Partition <i> is:[...]`` line per partition.

    Lists each partition's values, so it is meant for small inputs.
    """
    profile = layout.partition_profile(df, n_partitions, values=values)
    spark = df.sparkSession
    head = spark.createDataFrame([(f"{name} has {n_partitions} partitions", 0)], "value STRING, ord INT")
    rows = profile.select(
        F.format_string("Partition %d is:%s", "partition_id", list_text(F.col("values"))).alias("value"),
        F.col("partition_id").alias("ord"),
    )
    return header_and_rows([head], rows)


# --- reference SQL (DuckDB) -------------------------------------------------------------------

NUMBER_SUMMARY_SQL = """
SELECT count(value) AS n, CAST(sum(value) AS BIGINT) AS total,
       CAST(CAST(sum(value) AS BIGINT) AS DOUBLE) / nullif(count(value), 0) AS mean,
       count(*) FILTER (WHERE value % 2 = 0) AS n_even
FROM number_lists"""

NUMBER_SUMMARY_BY_LIST_SQL = """
WITH v AS (SELECT * FROM number_lists WHERE value IS NOT NULL),
f AS (SELECT list_id, list(value ORDER BY pos) FILTER (WHERE rn <= 5) AS first5
      FROM (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pos) AS rn FROM v) GROUP BY list_id),
e AS (SELECT list_id, list(value ORDER BY pos) FILTER (WHERE rn <= 5) AS first5_even
      FROM (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY pos) AS rn FROM v WHERE value % 2 = 0) GROUP BY list_id),
s AS (SELECT list_id, count(value) AS n, CAST(sum(value) AS BIGINT) AS total,
             CAST(CAST(sum(value) AS BIGINT) AS DOUBLE) / nullif(count(value), 0) AS mean,
             count(*) FILTER (WHERE value % 2 = 0) AS n_even
      FROM number_lists GROUP BY list_id)
SELECT s.list_id, coalesce(first5, []) AS first5, n, total, mean, n_even, coalesce(first5_even, []) AS first5_even
FROM s LEFT JOIN f USING (list_id) LEFT JOIN e USING (list_id)"""

EVEN_VALUES_SQL = "SELECT list_id, pos, value FROM number_lists WHERE value % 2 = 0"

KEY_VALUE_STATS_SQL = """
SELECT key, count(value) AS n, count(*) FILTER (WHERE value IS NULL) AS n_null,
       CAST(sum(value) AS BIGINT) AS total,
       CAST(CAST(sum(value) AS BIGINT) AS DOUBLE) / nullif(count(value), 0) AS mean
FROM key_values GROUP BY key"""

KEY_MEANS_TEXT_EXPORT_SQL = """
SELECT key, CAST(CAST(sum(value) AS BIGINT) AS DOUBLE) / nullif(count(value), 0) AS mean
FROM key_values GROUP BY key"""
