"""Approximate nearest vectors by cosine, found in proximity graphs.

All distinct vectors are dealt out in shards of bounded size.  A task builds the
graph of its shard, and then answers the queries that stream in behind the
shard's vectors; the best answers of all shards are merged.  Equal vectors are one
node with the smallest of their ids, so a vector with very many copies is as
cheap as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.proximity_graph import ProximityGraph
from tally.session import run_folder
from tally.sources.tables import table_path

# Distinct vectors in one graph, about.
SHARD = 8_000
# Nodes that the search for a query keeps in mind.
BEAM = 160
QUERIES_AT_ONCE = 512


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The arrays as rows of a matrix, divided by a power of two near their largest number."""
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < np.diff(column.offsets.to_numpy())[:, None]] = column.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1])


class _Shard:
    """A shard's vectors with their ids, searchable once all have come."""

    def __init__(self, width: int):
        self.width, self.parts, self.ids, self.graph = width, [], [], None

    def add(self, vectors: pa.Array, ids: pa.Array) -> None:
        self.parts.append(_matrix(vectors, self.width))
        self.ids += ids.to_pylist()

    def nearest(self, queries: pa.Array, query_ids: list[int], k: int, beam: int) -> Iterator[tuple[int, int, float]]:
        """Number of the query, id and cosine of the ``k`` nearest vectors found for each."""
        if not self.ids:
            return
        if self.graph is None:
            self.vectors = np.concatenate(self.parts)
            self.lengths = np.linalg.norm(self.vectors, axis=1)
            self.parts, self.graph = [], ProximityGraph(self.vectors / self.lengths[:, None])
        wanted = _matrix(queries, self.width)
        lengths = np.linalg.norm(wanted, axis=1)
        nodes = self.graph.search(wanted / lengths[:, None], beam)[0][:, : 4 * (k + 1)]
        found = self.vectors[nodes]
        cosine = np.einsum("qnd,qd->qn", found, wanted) / (self.lengths[nodes] * lengths[:, None])
        same = (found == wanted[:, None]).all(axis=2)
        cosine[nodes < 0] = -np.inf
        for i, own_id in enumerate(query_ids):
            best = []
            for j in np.argsort(-cosine[i], kind="stable"):
                if nodes[i, j] < 0 or len(best) > k and cosine[i, j] < best[k][0]:
                    break
                ids = list(self.ids[nodes[i, j]])
                if same[i, j] and own_id in ids:
                    ids.remove(own_id)
                best += [(float(cosine[i, j]), vec_id) for vec_id in ids]
            for score, vec_id in sorted(best, key=lambda x: (-x[0], x[1]))[:k]:
                yield i, vec_id, score


def nearest_by_graph(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector", shard: int = SHARD, beam: int = BEAM
) -> DataFrame:
    """About the ``k`` nearest vectors of each query: ``query_id, rank, <id>, score``.

    ``score`` is the cosine in double precision, and exact; which vectors are
    found is approximate.  Queries are the rows of ``vectors`` where ``is_query``
    holds; their own row is no answer.  Ties go to the smaller id.  Where arrays
    differ in length, missing numbers count as 0.  Rows without an id take no
    part, and neither do vectors that are null, zero or hold a null, NaN or
    infinity.  Of repeated rows, each is an answer, and one is a query.  Shorter
    beams are faster and find less.
    """
    spark = vectors.sparkSession
    # A NaN equals itself here, and counts as larger than infinity.
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    source = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    source = source.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(usable)

    # An own row among the copies leaves k others.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = source.select("vector", "id").withColumn("copy", first).where(F.col("copy") <= k + 1)
    folder = run_folder(spark, "distinct-vectors")
    copies.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).write.parquet(folder)
    nodes = spark.read.parquet(folder)
    n, width = nodes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    shards = max(1, -(-n // shard))

    members = nodes.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("bigint").alias("id"), "ids", "vector")
    asked = source.where("asks").select("id", "vector").distinct()
    sent = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "id", F.lit(None).cast("array<bigint>").alias("ids"), "vector")
    # Nulls come first, so a shard's vectors are all there before its first query.
    dealt = members.unionByName(sent).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, current = None, None
        for batch in batches:
            asks = batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            shard_of = batch.column("shard").to_numpy()
            changes = np.flatnonzero((np.diff(shard_of) != 0) | np.diff(asks)) + 1
            for start, end in zip([0, *changes], [*changes, len(batch)]):
                if start == end:
                    continue
                if shard_of[start] != number:
                    number, current = shard_of[start], _Shard(width)
                if not asks[start]:
                    part = batch.slice(start, end - start)
                    current.add(part.column("vector"), part.column("ids"))
                    continue
                for at in range(start, end, QUERIES_AT_ONCE):
                    part = batch.slice(at, min(QUERIES_AT_ONCE, end - at))
                    found = list(current.nearest(part.column("vector"), part.column("id").to_pylist(), k, beam))
                    place, ids, score = zip(*found) if found else ((), (), ())
                    asked_for = part.select(["id", "vector"]).take(pa.array(place, pa.int64()))
                    yield pa.RecordBatch.from_arrays([*asked_for.columns, pa.array(ids, pa.int64()), pa.array(score, pa.float64())], names=["query_id", "query", "id", "score"])

    found = dealt.mapInArrow(run, "query_id bigint, query array<double>, id bigint, score double").withColumn("query", F.xxhash64("query"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def graph_nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest embeddings found for each one whose id is divisible by ``every``."""
    table = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_by_graph(table, F.col("vec_id") % every == 0, k, "vec_id", "embedding")
