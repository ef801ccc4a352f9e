"""Streaming sources and the arrival-batch columns every stream job uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.tokens import space_tokens
from tally.sources.tables import STREAM_LINES

BATCH_MINUTES = 1


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` (a folder or a glob) with the line schema.

    New files arriving under ``path`` are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(STREAM_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time.

    The socket source cannot replay, so lines received before a failure can be
    lost; use a replayable file source where recovery matters.
    """
    lines = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return lines.select(F.current_timestamp().alias("arrived_at"), "value")


def read_text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files landing under ``path``, stamped with their arrival.

    A line's arrival time is its file's modification time, which a replay reads
    again unchanged, so replays give the same arrival batches (unlike the socket
    source, which stamps lines as they are read).
    """
    reader = spark.readStream.schema("value STRING")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(path)
    return lines.select(F.col("_metadata.file_modification_time").alias("arrived_at"), "value")


def table_stream_path(tables_dir: str, name: str) -> str:
    """A stream path matching exactly one table of a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def with_batch_time(stream: DataFrame, time_col: str = "arrived_at", minutes: int = BATCH_MINUTES) -> DataFrame:
    """Add ``batch_time``: the start of the arrival window holding ``time_col``."""
    return stream.withColumn("batch_time", F.window(time_col, f"{minutes} minutes").start)


def batch_time_ms(col: str = "batch_time"):
    """Epoch milliseconds of a batch time."""
    return F.unix_millis(F.col(col))


def batch_tokens(stream: DataFrame) -> DataFrame:
    """One row per space token of every line: ``batch_time, word``."""
    return with_batch_time(stream).select("batch_time", F.explode(space_tokens(F.col("value"))).alias("word"))
