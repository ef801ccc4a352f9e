"""Text writers.

Lines are written with Spark's text writer, which does no quoting or escaping,
and with LF as the only line separator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> None:
    """Write the single string column ``value`` (plus partition columns) as text."""
    writer = lines.write.mode(mode).option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def pair_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key,value)`` text per row, the value in its string form."""
    return df.select(F.format_string("(%s,%s)", F.col(key), F.col(value).cast("string")).alias("value"))


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Save ``(key,value)`` lines to a new folder; fails if the folder exists."""
    write_lines(pair_lines(df, key, value), path, mode="errorifexists")


def read_pairs(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read ``(key,value)`` lines back, splitting at the last comma."""
    raw = spark.read.schema("line STRING").option("lineSep", "\n").text(path)
    body = F.expr("substring(line, 2, length(line) - 2)")
    cut = F.length(body) - F.locate(",", F.reverse(body))
    return raw.select(
        F.substring(body, F.lit(1), cut).alias(key),
        F.substring(body, cut + 2, F.lit(1 << 30)).alias(value),
    )
