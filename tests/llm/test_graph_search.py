"""Graph search against the cosines of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm.graph_search import nearest_by_graph
from tally.llm.proximity_graph import ProximityGraph

SCHEMA = "vec_id bigint, vector array<double>, score string"


def all_cosines(vectors, query):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    return unit @ unit[query]


def test_graph_finds_most_neighbours():
    random = np.random.default_rng(2)
    points = random.standard_normal((2_000, 24)) + 3 * random.standard_normal((8, 24))[random.integers(0, 8, 2_000)]
    points /= np.linalg.norm(points, axis=1)[:, None]
    found = ProximityGraph(points).search(points[:200], 96)[0][:, :5]
    true = np.argsort(-(points[:200] @ points.T), axis=1)[:, :5]
    assert np.mean([len({*a} & {*b}) / 5 for a, b in zip(found.tolist(), true.tolist())]) > 0.95


@pytest.mark.parametrize("shard", [8_000, 150])
def test_neighbours_and_scores_match_brute_force(spark, shard):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((900, 12))
    vectors[300:600] = vectors[7]  # a third of all rows are copies
    vectors[600:620] = vectors[20:40] * 1.001
    odd = [(901, None), (902, [0.0] * 12), (903, [float("nan")] * 12), (904, [None, 1.0]), (905, [float("inf")]), (None, [1.0] * 12), (906, [])]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*r, "x") for r in odd]
    found = nearest_by_graph(spark.createDataFrame(rows, SCHEMA).repartition(6), F.col("vec_id") % 10 == 0, shard=shard).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query.setdefault(r.query_id, []).append(r)
    assert sorted(by_query) == list(range(0, 900, 10))
    hits = 0
    for query, answers in by_query.items():
        cosines = all_cosines(vectors, query)
        assert [a["rank"] for a in answers] == [1, 2, 3, 4, 5] and query not in [a.vec_id for a in answers]
        assert np.allclose([a.score for a in answers], cosines[[a.vec_id for a in answers]], atol=1e-12)
        best = sorted((i for i in range(900) if i != query), key=lambda i: (-round(cosines[i], 12), i))[:5]
        hits += len({a.vec_id for a in answers} & {*best})
    assert hits > 0.95 * 5 * len(by_query)
    assert [a.vec_id for a in by_query[310]] == [7, 300, 301, 302, 303]


@pytest.mark.parametrize("rows, answers", [([], []), ([(0, [1.0], "")], []), ([(0, [1.0], ""), (0, [1.0], ""), (1, [2.0, 1.0], "")], [0, 1])])
def test_few_vectors_give_all_candidates(spark, rows, answers):
    found = nearest_by_graph(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == answers
