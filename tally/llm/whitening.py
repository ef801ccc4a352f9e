"""Vectors projected on their principal components and scaled to unit variance.

Counts, sums and products of the centred vectors are whole numbers, summed
exactly by all tasks.  The covariance is then a small matrix, whatever the number
of vectors, and is taken apart by divide and conquer: the polar factor of the
matrix minus a shift tells the directions of more variance from those of less,
and both halves are split again until single components are left.  The
components go to all tasks, which project their vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.vector_search import whole_numbers
from tally.sources.tables import table_path

SCALE, OFFSET = 64, 1_000_000
# Rows whose products are summed at once.
PART_ROWS = 4_096
# A component with less than this share of the variance has none: it can't be told from rounding.
NO_VARIANCE = 1e-13


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bounded parts of the batches, and their last column as a matrix; missing numbers count as 0."""
    for batch in batches:
        for at in range(0, len(batch), PART_ROWS):
            part = batch.slice(at, PART_ROWS)
            column = part.column(part.num_columns - 1)
            lengths = np.diff(column.offsets.to_numpy())
            matrix = np.zeros((len(part), width), np.int64)
            matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
            yield part, matrix


def _fits(largest: int, terms: int, bits: int) -> bool:
    """Whether sums of so many products of such numbers stay exact in ``bits`` bits."""
    return largest * largest * terms < 1 << bits


def exact_products(a: np.ndarray) -> np.ndarray:
    """``a.T @ a`` of whole numbers, without rounding."""
    largest = int(np.abs(a).max(initial=0))
    if _fits(largest, len(a), 53):
        b = a.astype(np.float64)
        return (b.T @ b).astype(np.int64).astype(object)
    a = a if _fits(largest, len(a), 63) else a.astype(object)
    return (a.T @ a).astype(object)


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all parts of ``vectors``; a task sends one row for each entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in _matrices(batches, width):
            total = measure(matrix) if total is None else total + measure(matrix)
        if total is not None:
            values = [Decimal(int(v)) for v in total.ravel()] if exact else total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(values, arrow)], names=["at", "value"])

    exact = kind.startswith("decimal")
    arrow = pa.decimal128(38, 0) if exact else pa.float64()
    sums = vectors.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    out = np.zeros(len(sums), object if exact else float)
    for at, value in sums:
        out[at] = int(value) if exact else value
    return out


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric, regular matrix, by the weighted Halley iteration with QR steps."""
    x = a / np.linalg.norm(a)
    least, eye = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x))), np.eye(len(a))
    for _ in range(30):
        square = least * least
        d = (4 * max(0.0, 1 - square) / square**2) ** (1 / 3)
        p = sqrt(1 + d) + sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * sqrt(1 + d)))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        upper, lower = np.split(np.linalg.qr(np.vstack([sqrt(r) * x, eye]))[0], 2)
        new = q / r * x + (p - q / r) / sqrt(r) * upper @ lower.T
        moved, x = np.linalg.norm(new - x), (new + new.T) / 2
        least = min(1.0, least * (p + q * square) / (1 + r * square))
        if moved < 1e-14 * len(a) or least == 1.0 and moved < 1e-8:
            break
    return x


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and unit eigenvectors as columns."""
    random = np.random.default_rng(7)
    negligible = 1e-15 * np.linalg.norm(a)

    def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(a)
        middle = np.trace(a) / n
        spread = np.linalg.norm(a - middle * np.eye(n))
        if n == 1 or spread <= negligible:
            return np.diag(a), np.eye(n)
        for turn in range(50):
            # The mean of the eigenvalues has some on either side; next to one of them, try close by.
            shift = middle + (random.uniform(-0.3, 0.3) * spread / n if turn else 0)
            try:
                projector = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
            except np.linalg.LinAlgError:
                continue
            rank = round(np.trace(projector))
            if 0 < rank < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
                break
        else:
            raise ArithmeticError("the covariance could not be split")
        basis = random.standard_normal((n, n))
        for _ in range(3):
            basis = np.hstack([projector @ basis[:, :rank], basis[:, rank:] - projector @ basis[:, rank:]])
            basis = np.linalg.qr(basis)[0]
        halves = [basis[:, :rank], basis[:, rank:]]
        solved = [split((part + part.T) / 2) for part in (h.T @ a @ h for h in halves)]
        return np.concatenate([s[0] for s in solved]), np.hstack([h @ s[1] for h, s in zip(halves, solved)])

    values, vectors = split(a)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whiten(vectors: DataFrame, n_components: int = 32, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``<id>, component, n, deviation, whitened, explained, identity_error``, a row for each vector and component.

    ``vector_col`` holds arrays of whole numbers; rows where it is null take no
    part, and numbers missing at the end of shorter arrays count as 0.
    ``component`` counts from 1 by falling variance.  ``deviation`` is the squared
    length of n times the vector minus the sum of all, ``whitened`` the centred
    vector's part along the component in standard deviations, ``explained`` the
    component's share of the variance.  ``identity_error`` tells how far the
    covariance of the whitened vectors is from the identity, measured on all of
    them.  Components without variance can't be scaled and are left out: a table
    of equal vectors, or an empty one, gives no rows.  Repeated rows and rows
    without an id count and stay; other columns are ignored.
    """
    spark = vectors.sparkSession
    source = vectors.select(id_col, vector_col).where(F.col(vector_col).isNotNull())
    values = source.select(vector_col)
    names = ["component int", "n bigint", "deviation decimal(38,0)", "whitened double", "explained double", "identity_error double"]
    schema = f"`{id_col}` {source.schema[id_col].dataType.simpleString()}, {', '.join(names)}"
    width, n = values.agg(F.max(F.size(vector_col)), F.count(F.lit(1))).first()
    if not width:
        return spark.createDataFrame([], schema)

    sums = _summed(values, width, lambda m: m.sum(axis=0).astype(object), "decimal(38,0)")
    centre = np.array([int(s) // n for s in sums], np.int64)
    # What is left of the mean is a fraction of 1 in each dimension; it is taken off exactly.
    rest = np.array([int(s) - n * int(c) for s, c in zip(sums, centre)], object)
    products = _summed(values, width, lambda m: exact_products(m - centre), "decimal(38,0)").reshape(width, width)
    covariance = ((products * n - np.outer(rest, rest)) / (n * n)).astype(float)
    variance, directions = components(covariance)
    total = float(np.trace(covariance))
    kept = int((variance[:n_components] > NO_VARIANCE * total).sum())
    if not kept:
        return spark.createDataFrame([], schema)
    scaled = directions[:, :kept] / np.sqrt(variance[:kept])
    shift = (rest / n).astype(float)
    projected = lambda m: ((m - centre) - shift) @ scaled

    def second_moments(m: np.ndarray) -> np.ndarray:
        w = np.hstack([projected(m), np.ones((len(m), 1))])
        return w.T @ w

    moments = _summed(values, width, second_moments, "double").reshape(kept + 1, kept + 1) / n
    mean = moments[:kept, kept]
    error = float(np.abs(moments[:kept, :kept] - np.outer(mean, mean) - np.eye(kept)).max())
    explained = variance[:kept] / total

    def deviations(m: np.ndarray) -> list[Decimal]:
        centred = m - centre
        reach = (int(np.abs(centred).max(initial=0)) + 1) * n
        centred = centred.astype(np.int64 if _fits(reach, width, 63) else object)
        own = n * centred - rest.astype(centred.dtype)
        return [Decimal(int(v)) for v in (own * own).sum(axis=1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches, width):
            rows = len(part)
            each = np.repeat(np.arange(rows), kept)
            columns = [
                part.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * kept, n)),
                pa.array(deviations(matrix), pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(projected(matrix).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * kept, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, *(name.split()[0] for name in names)])

    return source.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings on their first 32 principal components, from ``floor(64 * x) + 1000000``."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    shifted = F.transform("embedding", lambda x: x + OFFSET)
    vectors = whole_numbers(table, "embedding", SCALE).withColumn("embedding", shifted)
    return whiten(vectors, 32, "vec_id", "embedding").withColumn("deviation", F.col("deviation").cast("bigint"))
