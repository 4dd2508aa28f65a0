"""Whitening against a dense eigenvalue solver, and nearest neighbours against brute force; all vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlens.llm import nearest, whitening

SCHEMA = "vec_id long, embedding array<float>, component int"
ODD = [(9_001, None, 1), (9_002, [], 1), (9_003, [1.0], 1), (9_004, [float("nan")] * 6, 1), (9_005, [None] * 6, 1), (9_006, [float("inf")] * 6, 1)]


def frame(spark, values, odd=ODD):
    return spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(values)] + odd, SCHEMA).repartition(3)


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(50, 12)), np.random.default_rng(1).normal(size=(50, 12)) * np.logspace(0, -9, 12),
    np.eye(9), np.zeros((4, 4)), np.ones((3, 7)), np.array([[3.0]]), np.random.default_rng(2).normal(size=(3, 20)),
    np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1)], ids=str)
def test_directions_are_singular_vectors(matrix):
    directions, values = whitening.principal_directions(matrix, 8)
    exact = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(values, exact[:len(values)], rtol=1e-12) and len(values) == min(8, np.linalg.matrix_rank(matrix, tol=exact[0] * 1e-13))
    assert np.abs(directions @ directions.T - np.eye(len(values))).max(initial=0) < 1e-12
    assert all(np.linalg.norm(matrix.T @ (matrix @ d) - v * v * d) < 1e-12 * exact[0] ** 2 for d, v in zip(directions, values, strict=True))


def test_singular_values_keep_small_values_exact():
    diagonal, above = np.logspace(0, -12, 10), np.logspace(-1, -13, 9)
    product = np.prod(whitening.singular_values(diagonal, above))
    assert np.isclose(product, np.prod(diagonal), rtol=1e-12)


def test_whitened_vectors_match_a_dense_solver(spark):
    values = np.random.default_rng(3).normal(size=(300, 6)).astype(np.float32) * np.array([3, 2, 1, 1, 0.5, 0.1], np.float32)
    vectors = frame(spark, values)
    model = whitening.fit(vectors, most=4)
    rows = whitening.whiten(vectors, model).toPandas()
    whole = np.floor(values.astype(float) * 1024) + 100_000
    variance, turn = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(axis=0)) @ turn[:, ::-1][:, :4] / np.sqrt(variance[::-1][:4])
    found = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(rows.explained[:4], variance[::-1][:4] / variance.sum())
    n, whole = 300, whole.astype(np.int64)
    assert (rows[rows.component == 1].set_index("vec_id").deviation.sort_index() == ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert whitening.identity_error(vectors, model) < 1e-10


def test_triangles_are_reduced_in_several_turns(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    values = np.random.default_rng(3).normal(size=(100, 6)).astype(np.float32)
    vectors = frame(spark, values).repartition(9)
    assert whitening.identity_error(vectors, whitening.fit(vectors)) < 1e-10


@pytest.mark.parametrize("values", [np.zeros((0, 6)), np.ones((1, 6)), np.ones((5, 6))], ids=["none", "one", "equal"])
def test_vectors_without_variance_have_no_directions(spark, values):
    vectors = frame(spark, values, ODD[:1])
    model = whitening.fit(vectors)
    assert whitening.whiten(vectors, model).count() == 0 and whitening.identity_error(vectors, model) == 0


def brute(values, asked, count):
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    return {q: sorted((-round(float(units[q] @ units[k]), 9), k) for k in range(len(values)) if k != q)[:count] for q in asked}


def test_nearest_with_one_part_is_exact(spark):
    values = np.random.default_rng(4).normal(size=(200, 6)).astype(np.float32)
    values[50:120] = values[50]  # copies, more than a query wants
    vectors = frame(spark, values, [*ODD, (9_007, [0.0] * 6, 1)])
    found = nearest.find_nearest(vectors, F.col("vec_id") % 10 == 0, nearest.learn_parts(vectors)).orderBy("query_id", "rank").collect()
    expected = brute(values.astype(float), range(0, 200, 10), 5)
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [(q, k, i) for q, best in expected.items() for k, (_, i) in enumerate(best, 1)]


def test_learned_parts_find_most_neighbours(spark, monkeypatch):
    for name, value in {"PART_ROWS": 200, "CELL_ROWS": 150, "CELL_QUERIES": 30, "TRAINING_VECTORS": 2_000}.items():
        monkeypatch.setattr(nearest, name, value)
    draw = np.random.default_rng(6)
    values = (draw.normal(size=(30, 6))[draw.integers(0, 30, 3_000)] + 0.2 * draw.normal(size=(3_000, 6))).astype(np.float32)
    vectors = frame(spark, values)
    parts = nearest.learn_parts(vectors)
    assert 1 <= parts.visits < parts.weights.shape[1]
    found = nearest.find_nearest(vectors, F.col("vec_id") % 20 == 0, parts).collect()
    expected = brute(values.astype(float), range(0, 3_000, 20), 5)
    assert len(found) == 5 * len(expected)
    hits = sum(r.vec_id in {i for _, i in expected[r.query_id]} for r in found)
    assert hits >= 0.93 * len(found)


def test_few_or_no_vectors(spark):
    few = frame(spark, np.eye(6)[:3])
    found = nearest.find_nearest(few, F.col("vec_id") == 0, nearest.learn_parts(few)).collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0)]
    none = few.where("false")
    assert nearest.find_nearest(none, F.lit(True), nearest.learn_parts(none)).count() == 0
