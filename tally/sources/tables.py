"""Declared schemas of the input tables and a reader for a folder of them.

Every read names its schema, so nothing is inferred and a scan only reads the
columns a job selects (the Parquet reader prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_LINES = "line_id BIGINT, path STRING, line_no BIGINT, value STRING"
STOP_WORDS = "word STRING"
STREAM_LINES = (
    "msg_id BIGINT, source STRING, seq BIGINT, sent_at TIMESTAMP, "
    "arrived_at TIMESTAMP, value STRING"
)
ACCESS_LOG = "entry_id BIGINT, host STRING, value STRING"
MEASURE_LINES = "row_id BIGINT, file STRING, value STRING"
KEY_VALUES = "key STRING, value BIGINT"
NUMBER_LISTS = "list_id BIGINT, pos BIGINT, value BIGINT"
WORD_COUNTERS = "word STRING, total BIGINT, updated_at TIMESTAMP"

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "stop_words": STOP_WORDS,
    "stream_lines": STREAM_LINES,
    "access_log": ACCESS_LOG,
    "measure_lines": MEASURE_LINES,
    "key_values": KEY_VALUES,
    "number_lists": NUMBER_LISTS,
    "word_counters": WORD_COUNTERS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
