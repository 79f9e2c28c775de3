"""Spectral divide and conquer against numpy's solver, and whitening of small tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import queries
from tillroll.llm.spectral import eigen_decomposition, polar_factor
from tillroll.llm.whitening import fit_whitening, identity_error, is_finite_vector, whiten


def spectra():
    rng = np.random.default_rng(1)
    yield "random", rng.standard_normal(40)
    yield "one value", np.ones(7)
    yield "repeated values", np.repeat([5.0, 2.0, 2.0, 0.0], 3)
    yield "a value at the mean", np.array([1.0, 2.0, 3.0])
    yield "close values", 1 + np.arange(12) * 1e-9
    yield "far apart", 10.0 ** np.arange(-9, 6)
    yield "single", np.array([4.0])
    yield "zero", np.zeros(5)


@pytest.mark.parametrize(("name", "values"), list(spectra()))
@pytest.mark.parametrize("rotated", [False, True])
def test_eigenvectors_of_known_spectra(name, values, rotated):
    size = len(values)
    basis = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0] if rotated else np.eye(size)
    matrix = basis * values @ basis.T
    found, vectors = eigen_decomposition(matrix)
    scale = max(1.0, np.abs(values).max())
    assert np.allclose(found, np.linalg.eigvalsh((matrix + matrix.T) / 2)[::-1], rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(size), rtol=0, atol=1e-13)
    assert np.allclose(vectors * found @ vectors.T, matrix, rtol=0, atol=1e-12 * scale)


def test_polar_factor_equals_the_one_by_singular_values():
    matrix = np.random.default_rng(3).standard_normal((20, 20))
    u, _, v = np.linalg.svd(matrix)
    assert np.allclose(polar_factor(matrix), u @ v, rtol=0, atol=1e-11)


def vectors_of(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, x array<long>")


def test_whitened_vectors_against_numpy(spark):
    rng = np.random.default_rng(4)
    x = np.floor(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 64).astype(int) + 1_000_000
    x[100:200] = x[7]  # many copies of one vector
    rows = vectors_of(spark, x.tolist()).repartition(5)
    fitted = fit_whitening(rows, "x", most=4)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == 300 and fitted.sums == x.sum(axis=0).tolist()
    assert np.allclose(fitted.variances, values[::-1][:4])
    placed = whiten(rows, "x", fitted)
    got = np.array([r["whitened"] for r in placed.orderBy("vec_id").collect()])
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert identity_error(placed, fitted) < 1e-12


def test_directions_without_variance_and_odd_tables(spark):
    rows = vectors_of(spark, [[1, 5, 2], [3, 5, 6], [2, 5, 4]])
    fitted = fit_whitening(rows, "x")
    assert fitted.components.shape == (3, 1) and [len(r["whitened"]) for r in whiten(rows, "x", fitted).collect()] == [1, 1, 1]
    same = fit_whitening(vectors_of(spark, [[1, 2], [1, 2]]), "x")
    assert len(same.variances) == 0
    assert fit_whitening(rows.limit(0), "x") is None
    with pytest.raises(ValueError, match="one length"):
        fit_whitening(vectors_of(spark, [[1], [1, 2]]), "x")


def test_only_finite_vectors_count(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([[1.0], None, [nan], [inf], [-inf], [None], [2.0, 1e300]])],
                                 "id int, v array<double>")
    assert [r["id"] for r in rows.where(is_finite_vector(F.col("v"))).orderBy("id").collect()] == [0, 6]


def test_embeddings_of_a_folder(spark, data_root):
    rows = queries.whitened_embeddings(spark, f"{data_root}/odd").toPandas()
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").toPandas()
    good = [v for v in table["embedding"] if v is not None and np.isfinite(np.array(v, float)).all()]
    x = np.floor(np.array(good, float) * 64).astype(np.int64) + 1_000_000
    n = len(x)
    assert len(rows) == n * 32 and set(rows["n"]) == {n} and rows["identity_error"].iloc[0] < 1e-10
    assert sorted(rows[rows["component"] == 1]["deviation"]) == sorted(((n * x - x.sum(axis=0)) ** 2).sum(axis=1))
    assert np.isclose(rows.groupby("component")["explained"].first().sum(),
                      np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1][:32].sum() / np.trace(np.cov(x.T, bias=True)))
