"""Whitening against a plain eigendecomposition."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxsupply.llm import jobs, whitening

SCHEMA = "id bigint, vector array<double>, whitened string"


def plain(rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    return np.sqrt(values[::-1][:k]), vectors[:, ::-1][:, :k]


@pytest.mark.parametrize(("dimension", "components"), [(5, 16), (40, 3), (300, 8)])
def test_components_equal_eigenvectors(dimension, components):
    rng = np.random.default_rng(dimension)
    rows = rng.standard_normal((900, dimension)) * np.linspace(9, 1, dimension) ** 2 @ np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
    centred, passes = rows - rows.mean(axis=0), []

    def product(p):
        passes.append(p.shape[1])
        return centred.T @ (centred @ p) / len(rows)

    found, deviations = whitening.bidiagonalize(product, dimension, components)
    want, vectors = plain(rows, components)
    assert np.allclose(deviations, want, rtol=1e-12)
    assert np.allclose(np.abs(np.einsum("ij,ij->j", found, vectors)), 1, atol=1e-12)
    assert sum(passes) <= dimension or dimension == 300


def test_directions_without_variance_are_left_out(spark):
    rows = [(i, [float(i % 7), 2.0 * (i % 7), 5.0, float(i % 3)], "clash") for i in range(40)]
    model, different = whitening.fit(spark.createDataFrame(rows, SCHEMA), 16)
    assert model.count == 21 and len(model.deviations) == 2 and abs(model.explained.sum() - 1) < 1e-12
    assert model.identity_error(different) < 1e-12


def test_odd_vectors_go(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], "x"), (2, None, "x"), (3, [], "x"), (4, [1.0, None], "x"), (5, [nan, 1.0], "x"), (6, [inf, 1.0], "x"), (7, [1.0, 2.0, 3.0], "x"), (8, [4.0, 2.5], "x"), (8, [4.0, 2.5], "x")]
    kept = whitening.sound_vectors(spark.createDataFrame(rows, SCHEMA), "vector")
    assert sorted(r.id for r in kept.collect()) == [1, 8, 8]
    model, _ = whitening.fit(kept)
    values = {r.id: r.whitened for r in model.apply(kept.drop("whitened")).collect()}
    assert model.count == 2 and [abs(v) for v in values[1] + values[8]] == pytest.approx([1, 1])
    for few in (kept.where("id = 1"), kept.limit(0)):
        model, different = whitening.fit(whitening.sound_vectors(few, "vector"))
        assert not len(model.deviations) and model.identity_error(different) == 0


def test_embeddings_equal_plain_whitening(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = jobs.whitened_embeddings(spark, folder).toPandas()
    known = jobs.table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>")).toPandas()
    grid = np.floor(np.array(known.embedding.tolist()) * 64).astype(np.int64) + 1_000_000
    fitted = np.unique(grid, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    deviations, vectors = plain(fitted.astype(float), 16)
    want = (grid - sums / n) @ vectors / deviations
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[known.vec_id].to_numpy()
    signs = np.sign((wide * want).sum(axis=0))
    assert np.allclose(wide, want * signs, atol=1e-8)
    exact = dict(zip(known.vec_id, ((n * grid - sums) ** 2).sum(axis=1), strict=True))
    assert (got.n == n).all() and (got.deviation == got.vec_id.map(exact)).all() and got.identity_error.max() < 1e-10
