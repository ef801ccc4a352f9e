"""Typed ingest with a quarantine: one scan, one write, two tables.

Parsed rows are written once, partitioned by ``outcome`` (``valid`` or
``quarantine``), so the input is read a single time however many bad rows it
has; the typed table and the quarantine are the two partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class IngestResult:
    """Where an ingest wrote its tables, and how many rows it quarantined."""

    path: str
    valid: DataFrame
    quarantine: DataFrame
    n_quarantined: int


def split_write(
    spark: SparkSession,
    parsed: DataFrame,
    valid: str,
    typed_cols: list[str],
    typed_schema: str,
    raw_cols: list[str],
    raw_schema: str,
    path: str,
) -> IngestResult:
    """Write ``parsed`` under ``path`` split by the boolean column ``valid``.

    Valid rows keep ``typed_cols``; the others keep ``raw_cols``.  Fails if
    ``path`` already exists.
    """
    is_valid = F.col(valid)
    types = dict(f.split(" ", 1) for f in f"{raw_schema}, {typed_schema}".split(", "))
    columns = list(dict.fromkeys(raw_cols + typed_cols))

    def kept(c: str):
        if c in typed_cols and c in raw_cols:
            return F.col(c)
        return F.when(is_valid if c in typed_cols else ~is_valid, F.col(c)).alias(c)

    outcome = F.when(is_valid, F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome")
    parsed.select(*[kept(c) for c in columns], outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)

    schema = ", ".join(f"{c} {types[c]}" for c in columns)
    stored = spark.read.schema(f"{schema}, outcome STRING").parquet(path)
    valid_rows = stored.where(F.col("outcome") == "valid").select(*typed_cols)
    bad_rows = stored.where(F.col("outcome") == "quarantine").select(*raw_cols)
    return IngestResult(path, valid_rows, bad_rows, bad_rows.count())
