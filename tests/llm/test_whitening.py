"""Whitened embeddings against numpy's own eigenvectors and exact whole numbers."""

from __future__ import annotations

import numpy as np
import pytest

from viewsight.llm.whitening import largest_eigenpairs, whitened


@pytest.mark.parametrize("size, spread", [(1, 1.0), (5, 0.5), (40, 0.01), (90, 0.5), (90, 0.0)])
def test_eigenpairs_of_known_matrices(size, spread):
    random = np.random.default_rng(size)
    axes = np.linalg.qr(random.standard_normal((size, size)))[0]
    values = np.sort(1e4 * np.exp(-spread * np.arange(size)))[::-1]
    found, vectors = largest_eigenpairs(lambda q: axes @ (values[:, None] * (axes.T @ q)), size, 8)
    count = min(size, 8)
    np.testing.assert_allclose(found, values[:count], rtol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(count), atol=1e-13)
    if spread:
        np.testing.assert_allclose(np.abs((axes[:, :count] * vectors).sum(0)), 1, atol=1e-12)


def test_coordinates_equal_those_of_numpy(spark):
    random = np.random.default_rng(3)
    data = np.round(random.standard_normal((300, 12)) * np.arange(40, 400, 30) + 1e5)
    rows = [(i, v.tolist(), "b") for i, v in enumerate(data)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1.0] * 11, [1e300] * 12]
    rows += [(1000 + i, v, "c") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(5)
    got = whitened(table, per_unit=1).toPandas()
    assert len(got) == 300 * 8 and set(got["n"]) == {300}

    whole = data.astype(int)
    exact = [sum((300 * int(x) - int(s)) ** 2 for x, s in zip(v, whole.sum(0))) for v in whole]
    centred = data - data.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        assert part["deviation"].tolist() == exact
        want = centred @ axes[:, -component] / np.sqrt(values[-component])
        sign = np.sign(want @ part["whitened"])
        np.testing.assert_allclose(sign * part["whitened"], want, atol=1e-9)
        np.testing.assert_allclose(part["explained"], values[-component] / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-12


def test_few_rows_and_equal_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitened(spark.createDataFrame([], schema)).collect() == []
    assert whitened(spark.createDataFrame([(1, [0.5, 1.0])] * 3, schema)).collect() == []
    # Two points lie on one line, so there is one component; the repeated one counts twice.
    two = whitened(spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 6)) for r in two) == [
        (1, 1, 0.707107), (1, 1, 0.707107), (2, 1, 1.414214)
    ]
