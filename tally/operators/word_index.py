"""A look-up index of text files: where each word stands, how often and on which lines.

The stored index is sorted by word over all its files, so the value ranges that
Parquet keeps for each file and row group let a look-up read only the few that can
hold its words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX_SCHEMA = "word STRING, path STRING, cnt BIGINT, line_nos ARRAY<BIGINT>"


def word_places(tokens: DataFrame) -> DataFrame:
    """``word, path, cnt, line_nos`` from one row per token with ``path, line_no, word``.

    ``line_nos`` names each line once, in ascending order.  Each task gathers its
    own lines of a word first, so that one row per word and file is shuffled.
    """
    return tokens.groupBy("word", "path").agg(
        F.count(F.lit(1)).alias("cnt"), F.array_sort(F.collect_set("line_no")).alias("line_nos")
    )


def write_index(places: DataFrame, path: str) -> None:
    """Store the index under ``path``, which must be new."""
    places.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.mode("errorifexists").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored index."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def look_up(spark: SparkSession, path: str, *words: str) -> DataFrame:
    """The places of ``words`` in a stored index; words that no file holds have no row."""
    return read_index(spark, path).where(F.col("word").isin(*words))
