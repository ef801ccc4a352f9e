"""Whitening against numpy's own decomposition."""

import numpy as np
import pytest

from tally.llm.whitening import components, exact_products, whiten


@pytest.mark.parametrize("values", [[3.0], [5, 4, 4, 4, 1e-9], [1, 1, 1], [0, 0, 0], [9, 5, 5 + 1e-9, 2, 0], list(range(60))])
def test_components_rebuild_the_matrix(values):
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))[0]
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = components(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(1, *values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(vectors * found @ vectors.T, matrix, atol=1e-13 * max(1, *values))


def test_products_of_large_numbers_are_exact():
    a = np.array([[2**40, 3], [1 - 2**41, 2**31]])
    assert exact_products(a).tolist() == [[sum(int(r[i]) * int(r[j]) for r in a) for j in (0, 1)] for i in (0, 1)]


def test_whitened_vectors_match_numpy(spark):
    random = np.random.default_rng(3)
    x = (random.standard_normal((500, 6)) @ random.standard_normal((6, 6)) * 40).astype(int) + 10**6
    rows = [(i if i else None, v.tolist(), "x") for i, v in enumerate(x)] + [(500, None, "x")]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, component string").repartition(5)
    found = whiten(table, 4).toPandas().fillna({"vec_id": 0}).sort_values(["vec_id", "component"])
    assert found.vec_id.tolist() == np.repeat(np.arange(500), 4).tolist() and found.component.tolist() == [1, 2, 3, 4] * 500
    value, vector = np.linalg.eigh(np.cov(x.T, bias=True))
    value, vector = value[::-1], vector[:, ::-1]
    expected = np.abs((x - x.mean(axis=0)) @ vector / np.sqrt(value))[:, :4]
    assert np.allclose(np.abs(found.whitened.to_numpy().reshape(500, 4)), expected, atol=1e-9)
    assert np.allclose(found.explained.to_numpy()[:4], value[:4] / value.sum()) and found.identity_error.max() < 1e-9
    assert found.deviation.tolist()[::4] == ((500 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 6]), (2, [5, 6])], [(1, [])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")).isEmpty()


def test_shorter_vectors_are_filled_up(spark):
    rows = [(1, [1, 2]), (2, [3]), (3, [5, 1])]
    filled = [(1, [1, 2]), (2, [3, 0]), (3, [5, 1])]
    short, full = (whiten(spark.createDataFrame(r, "vec_id bigint, vector array<bigint>")).collect() for r in (rows, filled))
    assert len(short) == 6 and sorted(r.deviation for r in short) == sorted(r.deviation for r in full)
