"""Append computed columns to a DataFrame, one bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A slice closes before its values' sizes exceed this sum, or at this many rows.
SLICE_SIZE = 400_000
SLICE_ROWS = 2_000


def slices(sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``SLICE_SIZE`` in sum; a larger value is a range of its own."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and (total + size > SLICE_SIZE or i - start >= SLICE_ROWS):
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def _sizes(column: pa.Array) -> list[int]:
    """Bytes of each text, or elements of each array."""
    nested = pa.types.is_list(column.type) or pa.types.is_large_list(column.type)
    lengths = pc.list_value_length(column) if nested else pc.binary_length(column)
    return lengths.fill_null(0).to_pylist()


def append_columns(
    df: DataFrame, source_col: str, new: str, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns of schema text ``new`` that ``compute`` makes from ``source_col``.

    ``compute`` gets a slice of that text or array column and returns one Arrow
    array per new column.  A column of ``df`` that has a new column's name, in
    either case, is replaced.
    """
    added = StructType.fromDDL(new)
    taken = {f.name.lower() for f in added}
    kept = [c for c in df.columns if c.lower() not in taken]
    if source_col not in kept:
        raise ValueError(f"column {source_col!r} is missing, or would be replaced")
    at = kept.index(source_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(_sizes(batch.column(at))):
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *compute(part.column(at))], names=[*kept, *added.names]
                )

    source = df.select(*[f"`{c}`" for c in kept])
    return source.mapInArrow(run, StructType([*source.schema.fields, *added.fields]))
