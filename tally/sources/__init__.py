"""Readers with declared schemas: text files, project tables and generated ranges."""

from tally.sources.tables import (
    ACCESS_LOG,
    KEY_VALUES,
    MEASURE_LINES,
    NUMBER_LISTS,
    STOP_WORDS,
    STREAM_LINES,
    TEXT_LINES,
    WORD_COUNTERS,
    read_table,
    table_path,
)
from tally.sources.text import int_range, read_lines, read_stopword_file

__all__ = [
    "ACCESS_LOG",
    "KEY_VALUES",
    "MEASURE_LINES",
    "NUMBER_LISTS",
    "STOP_WORDS",
    "STREAM_LINES",
    "TEXT_LINES",
    "WORD_COUNTERS",
    "int_range",
    "read_lines",
    "read_stopword_file",
    "read_table",
    "table_path",
]
