"""Ordered report text: small, rendered results written as one text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.sinks.text import write_lines


def header_and_rows(header: list[DataFrame], rows: DataFrame) -> DataFrame:
    """Report lines in order: each header line, then ``rows``.

    Every input has ``value`` (the text) and ``ord`` (its order within the
    input); the result is ``line_no, value``.  Reports are top-k sized, so they
    are numbered in one partition.
    """
    parts = [h.select(F.lit(i - len(header)).alias("grp"), "ord", "value") for i, h in enumerate(header)]
    parts.append(rows.select(F.lit(0).alias("grp"), "ord", "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.row_number().over(Window.orderBy("grp", "ord")).alias("line_no"), "value")


def write_report(lines: DataFrame, path: str) -> None:
    """Write ``line_no, value`` report lines in order as a single text file."""
    write_lines(lines.repartition(1).sortWithinPartitions("line_no").select("value"), path)
