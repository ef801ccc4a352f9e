"""Plain-text and generated sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "value STRING"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text file(s) at ``path``; blank lines included.

    Lines end at LF, CR or CRLF; a final terminator adds no line.
    """
    return spark.read.schema(LINE_SCHEMA).text(path)


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word file, one word per line, as a one-column ``word`` table.

    Entries are kept as written (no trimming or case folding); use
    ``tally.operators.words.stopword_set`` to de-duplicate.
    """
    return read_lines(spark, path).withColumnRenamed("value", "word")


def int_range(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Integers ``lo..hi`` inclusive as column ``value``, in ``partitions`` slices."""
    return spark.range(lo, hi + 1, 1, partitions).withColumnRenamed("id", "value")
