"""Whitening against numpy's dense solvers, over made-up vectors."""

import numpy as np
import pytest

from wardlake.llm.whitening import (bidiagonalise, fit_whitening, leading_directions, singular_values, twisted_vector,
                                    whiten, whole_steps)


def _matrices():
    rng = np.random.default_rng(4)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    yield rng.normal(size=(40, 30))
    yield turn * np.repeat([9.0, 9.0, 9.0, 2.0, 1.0], 6)  # groups of equal singular values
    yield turn @ np.diag(10.0 ** -np.arange(30.0)) @ turn.T
    yield np.outer(np.ones(5), np.arange(7.0))  # a single direction
    yield np.eye(6)
    yield rng.normal(size=(3, 1))


@pytest.mark.parametrize("matrix", list(_matrices()))
def test_directions_are_singular_vectors(matrix):
    triangle = np.linalg.qr(matrix, mode="r")
    exact = np.linalg.svd(matrix, compute_uv=False)
    values, directions = leading_directions(triangle, 4)
    assert len(values) == min(4, int((exact > 1e-14 * exact[0]).sum()))
    assert np.allclose(values, exact[:len(values)], rtol=1e-12)
    assert np.allclose(directions @ directions.T, np.eye(len(values)), atol=1e-13)
    for value, direction in zip(values, directions):
        assert np.linalg.norm(matrix.T @ (matrix @ direction) - value ** 2 * direction) <= 1e-13 * exact[0] ** 2


def test_small_singular_values_keep_their_relative_accuracy():
    diagonal, above = 10.0 ** -np.arange(0, 24, 2.0), 10.0 ** -np.arange(1, 23, 2.0)
    values = singular_values(diagonal, above)
    assert np.prod(values) == pytest.approx(np.prod(diagonal), rel=1e-12)
    assert sum(values ** 2) == pytest.approx(sum(diagonal ** 2) + sum(above ** 2), rel=1e-13)
    b = np.diag(diagonal) + np.diag(above, 1)
    vector = twisted_vector(diagonal, above, values[0])
    assert np.linalg.norm(b.T @ b @ vector - values[0] ** 2 * vector) < 1e-15


def test_bidiagonal_form_keeps_singular_values():
    matrix = np.random.default_rng(6).normal(size=(8, 8))
    diagonal, above, _ = bidiagonalise(matrix)
    assert np.allclose(np.linalg.svd(np.diag(diagonal) + np.diag(above, 1), compute_uv=False),
                       np.linalg.svd(matrix, compute_uv=False))


@pytest.fixture()
def many_partitions(spark):
    """Small tables stay spread over more tasks than triangles are merged at once."""
    before = {name: spark.conf.get(name) for name in
              ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "70")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_whitened_rows_equal_a_dense_solver(spark, many_partitions):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    rows = [*enumerate(vectors), *((1000, vectors[0]) for _ in range(200)), (2000, None), (2001, [1.0, None] * 3),
            (2002, [1.0, float("nan")] * 3), (2003, [float("-inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").withColumn("steps", whole_steps("v"))
    model = fit_whitening(table)
    x = np.unique(np.floor(np.array(vectors) * 256).astype(int), axis=0)
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    assert model.rows == len(x) and model.sums == tuple(x.sum(axis=0))
    assert np.allclose(model.variances, variances[::-1][:4]) and model.identity_error < 1e-10
    assert model.total_variance == pytest.approx(variances.sum())
    found = {r.vec_id: r for r in whiten(table, model).collect()}
    assert all(found[i].whitened.scores is None for i in range(2000, 2004)) and found[1000].whitened == found[0].whitened
    for i, vector in enumerate(np.floor(np.array(vectors) * 256).astype(int)):
        expected = (vector - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.allclose(np.abs(found[i].whitened.scores), np.abs(expected))
        assert found[i].whitened.deviation == sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(vector, x.sum(axis=0)))


def test_vectors_that_do_not_vary(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").withColumn("steps", whole_steps("v"))
    for part, scores in ((table, [[], [], None]), (table.limit(0), [])):
        found = whiten(part, fit_whitening(part)).orderBy("vec_id").collect()
        assert [r.whitened and r.whitened.scores for r in found] == scores


def test_large_and_shorter_vectors(spark):
    rows = [(1, [1e30, 2.0]), (2, [1.0]), (3, []), (4, [-5.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>").withColumn("steps", whole_steps("v"))
    model = fit_whitening(table)
    assert model.sums == (2 ** 63 - 1 + 256 - 1280, 512 + 256) and model.rows == 4
    assert whiten(table, model).filter("whitened is null").count() == 0
