import numpy as np
import pytest

from meterflow.llm import whitening


def table(spark, vectors, ids=None):
    """Vectors with ids, and further columns that carry the names of results."""
    rows = [(i, v, 7, "x") for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, component int, whitened string")


def whitened(spark, vectors, ids=None):
    rows = whitening.whiten(table(spark, vectors, ids), "vec_id", "embedding").collect()
    return sorted(rows, key=lambda r: (r["vec_id"] is None, r["vec_id"] or 0, r["component"]))


def covariance(vectors):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float))
    return x - x.mean(axis=0), np.cov(x.T, bias=True)


@pytest.mark.parametrize("dims, flat", [(80, False), (60, True), (5, False)])
def test_equals_an_eigenvalue_solver(spark, dims, flat):
    draw = np.random.default_rng(dims)
    scales = np.linspace(1, 1.2, dims) if flat else np.geomspace(1, 50, dims)
    vectors = (draw.standard_normal((400, dims)) * scales).tolist()
    rows = whitened(spark, vectors)
    centred, v = covariance(vectors)
    values, directions = np.linalg.eigh(v)
    count = min(dims, 32)
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    expected = centred @ directions / np.sqrt(values)
    got = np.array([r["whitened"] for r in rows]).reshape(-1, count)
    np.testing.assert_allclose(np.abs(got), np.abs(expected), atol=1e-8)
    np.testing.assert_allclose([r["explained"] for r in rows[:count]], values / np.trace(v), rtol=1e-10)
    np.testing.assert_allclose(got.T @ got / 400, np.eye(count), atol=1e-9)
    assert {r["identity_error"] < 1e-9 for r in rows} == {True} and {r["n"] for r in rows} == {400}
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int).astype(object)
    assert [r["deviation"] for r in rows[::count]] == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_unusable_and_repeated_vectors(spark):
    good = [[1.0, 0.0, 2.0], [0.0, 5.0, 1.0], [3.0, 1.0, 1.0], [3.0, 1.0, 1.0], [9.0, 2.0, -4.0]]
    odd = [None, [], [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [1.0, float("-inf"), 1.0], [1.0, 2.0]]
    rows = whitened(spark, good + odd, [1, 2, 3, 3, None, 5, 6, 7, 8, 9, 10])
    assert [r["vec_id"] for r in rows] == [1] * 3 + [2] * 3 + [3] * 6 + [None] * 3
    assert {r["n"] for r in rows} == {5}


def test_no_more_components_than_independent_dimensions(spark):
    along_a_line = [[float(i), 2.0 * i, 0.0, 1.0] for i in range(10)]
    rows = whitened(spark, along_a_line)
    assert [r["component"] for r in rows] == [1] * 10
    np.testing.assert_allclose(rows[0]["explained"], 1)
    assert whitened(spark, [[1.0, 2.0]] * 3) == [] and whitened(spark, [None]) == [] and whitened(spark, []) == []
