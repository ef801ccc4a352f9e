"""Exact nearest vectors by inner product, found through score histograms.

Every query is scored against every vector.  Each task only reports how many
scores fall into the bins of a histogram, from the best bin down; summed over
all tasks, these tell which bin holds the query's k-th best score.  That bin is
divided again until it holds a single score.  A last pass keeps the scores at
or above it and breaks ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.tables import table_path

# Queries searched together; their vectors are copied to every task.
BLOCK = 1_024
BINS = 4_096
PART_ROWS = 2_000
SCALE = 1_024


def _rows_to_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : min(len(v), width)] = v[:width]
    return out


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of at most ``PART_ROWS`` rows, which bounds a task's table of scores."""
    for batch in batches:
        for at in range(0, len(batch), PART_ROWS):
            yield batch.iloc[at : at + PART_ROWS]


def _scores(queries: np.ndarray, vectors: pd.Series) -> np.ndarray:
    """Inner products, exact: in floating point where every sum stays below 2^53."""
    matrix = _rows_to_matrix(vectors, queries.shape[1])
    if queries.size and matrix.size:
        largest = float(np.abs(queries).max()) * float(np.abs(matrix).max()) * queries.shape[1]
        if largest < 2**53:
            return (queries.astype(np.float64) @ matrix.T.astype(np.float64)).astype(np.int64)
    return queries @ matrix.T


def _heads(scores: np.ndarray, low: np.ndarray, width: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query, its filled bins and their counts, from the best down to the k-th score.

    Scores above the histogram's range count into its top bin.
    """
    bins = np.clip((scores - low[:, None]) // width[:, None], -1, BINS)
    for i, row in enumerate(bins):
        found, count = np.unique(row[row >= 0], return_counts=True)
        keep = max(0, len(found) - int(np.searchsorted(np.cumsum(count[::-1]), k)) - 1)
        yield i, found[keep:], count[keep:]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` best scores of each query among all vectors but its own row.

    Both tables hold ids and arrays of whole numbers.  ``query_id, rank, <id>,
    score``; ``rank`` counts from 1 by falling score, then by id.  Where arrays
    differ in length, the missing numbers count as 0.  A query's own row is one
    row with its id and vector; further copies of it are ordinary candidates,
    and a repeated query repeats its results.  Queries run in blocks of
    ``BLOCK``, so what is copied to the tasks doesn't grow with the tables.
    """
    spark = vectors.sparkSession
    found = None
    block, ids = [], []

    def search() -> DataFrame:
        width = max(map(len, block))
        matrix = _rows_to_matrix(pd.Series(block), width)
        return _search_block(vectors, np.array(ids), matrix, k, id_col, vector_col)

    for row in queries.select(id_col, vector_col).toLocalIterator():
        ids.append(row[0])
        block.append(row[1])
        if len(ids) == BLOCK:
            found = search() if found is None else found.unionByName(search())
            block, ids = [], []
    if ids:
        found = search() if found is None else found.unionByName(search())
    return found if found is not None else spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score bigint")


def _search_block(vectors: DataFrame, ids: np.ndarray, matrix: np.ndarray, k: int, id_col: str, vector_col: str) -> DataFrame:
    spark = vectors.sparkSession
    candidates = vectors.select(id_col, vector_col)
    shared = spark.sparkContext.broadcast(matrix)
    # One more than k: the query's own row may be among the best.
    wanted = k + 1
    # No product exceeds the sum of a query's absolute numbers times the largest number.
    top = candidates.select(F.max(F.array_max(F.transform(vector_col, lambda x: F.abs(x))))).first()[0] or 0
    reach = np.maximum(1, np.abs(matrix).sum(axis=1) * top)
    low, width = -reach, -(-(2 * reach + 1) // BINS)
    while True:
        edges = spark.sparkContext.broadcast((low, width))

        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in _parts(batches):
                query, bins, n = zip(*_heads(_scores(shared.value, batch[vector_col]), *edges.value, wanted))
                query = np.repeat(query, [len(b) for b in bins])
                yield pd.DataFrame({"query": query, "bin": np.concatenate(bins), "n": np.concatenate(n)})

        counted = candidates.mapInPandas(count, "query int, bin int, n bigint").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        kth = counted.withColumn("above", above).where(F.col("above") >= wanted).groupBy("query").agg(F.max("bin").alias("bin"))
        place = np.full(len(ids), -1)
        for query, at in kth.collect():  # one row per query of the block
            place[query] = at
        # A query with too few vectors keeps its lowest edge, and so all of them.
        low = np.where(place >= 0, low + place * width, low)
        if (width[place >= 0] <= 1).all():
            break
        width = np.where(place >= 0, -(-width // BINS), width)
    least = spark.sparkContext.broadcast(low)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _parts(batches):
            scores = _scores(shared.value, batch[vector_col])
            own = batch[id_col].to_numpy()
            query, at = np.nonzero(scores >= least.value[:, None])
            found = pd.DataFrame({"query": query, id_col: own[at], "score": scores[query, at]})
            # Many vectors can tie at the k-th score; no task needs more than the first k of them.
            found = found.sort_values(["query", "score", id_col], ascending=[True, False, True])
            yield found.groupby("query").head(wanted)

    kept = candidates.mapInPandas(keep, f"query int, {id_col} bigint, score bigint")
    own = [(i, int(q), int(s)) for i, (q, s) in enumerate(zip(ids, (matrix * matrix).sum(axis=1)))]
    selves = F.broadcast(spark.createDataFrame(own, "query int, query_id bigint, own_score bigint"))
    order = [F.desc("score"), F.asc(id_col)]
    best = kept.join(selves, "query").withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
    best = best.where(F.col("place") <= wanted)
    is_self = (F.col(id_col) == F.col("query_id")) & (F.col("score") == F.col("own_score"))
    self_place = F.min(F.when(is_self, F.col("place"))).over(Window.partitionBy("query"))
    others = best.withColumn("self", F.coalesce(self_place, F.lit(wanted + 1))).where("place <> self")
    rank = F.when(F.col("place") > F.col("self"), F.col("place") - 1).otherwise(F.col("place"))
    return others.select("query_id", rank.cast("int").alias("rank"), id_col, "score").where(F.col("rank") <= k)


def whole_numbers(vectors: DataFrame, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``vector_col`` as ``floor(scale * x)``, without rows that are null or hold a null, NaN or infinity."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    return vectors.where(F.col(vector_col).isNotNull()).where(finite).withColumn(vector_col, scaled)


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The ``k`` nearest embeddings of each one whose id is divisible by ``every``.

    ``query_id, rank, vec_id, score``; components count as ``floor(1024 * x)``.
    """
    table = spark.read.parquet(table_path(tables_dir, "embeddings")).select("vec_id", "embedding")
    vectors = whole_numbers(table.where(F.col("vec_id").isNotNull()), "embedding")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0), k, "vec_id", "embedding")
