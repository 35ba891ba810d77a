"""Whitening against a dense eigen-decomposition of the covariance."""

import numpy as np
import pytest

from tillstar.llm import whitening
from tillstar.llm.whitening import Centre, bidiagonalise, fit_whitening


def frame(spark, x):
    return spark.createDataFrame([(i, [int(c) for c in row]) for i, row in enumerate(x)], "vec_id long, x array<long>")


def dense(x):
    x = np.unique(x, axis=0)
    centred = x - x.mean(axis=0)
    return np.linalg.eigh(centred.T @ centred / len(x))


def test_components_of_repeated_vectors(spark):
    x = np.random.default_rng(1).integers(-40, 40, (300, 12)) * np.arange(1, 13) + 1_000_000
    x = np.vstack([x, x[:1].repeat(200, axis=0)])
    model = fit_whitening(frame(spark, x), 5)
    values, vectors = dense(x)
    assert model.centre.n == 300
    assert model.variances == pytest.approx(values[::-1][:5], rel=1e-12)
    assert np.abs(np.abs((model.components * vectors[:, ::-1][:, :5]).sum(axis=0)) - 1).max() < 1e-12
    assert model.total_variance == pytest.approx(values.sum()) and model.identity_error < 1e-12
    got = {r["vec_id"]: r for r in model.apply(frame(spark, x)).collect()}
    assert len(got) == 500 and got[300]["whitened"] == got[0]["whitened"]
    sums = np.unique(x, axis=0).sum(axis=0)
    assert all(got[i]["deviation"] == ((300 * x[i] - sums) ** 2).sum() for i in range(500))


@pytest.mark.parametrize("block", [1, 3, 16])
def test_blocks_of_any_size_and_equal_variances(spark, block):
    corners = np.vstack([np.eye(6, dtype=int) * 7, -np.eye(6, dtype=int) * 7])  # six equal variances
    centre = Centre(12, [0] * 6)
    values, vectors, squares = bidiagonalise(frame(spark, corners), centre, 6, block)
    assert values == pytest.approx([98 ** 0.5] * 6) and squares == 12 * 49
    assert vectors.T @ vectors == pytest.approx(np.eye(6), abs=1e-12)


def test_fewer_directions_than_components(spark):
    line = np.outer(np.arange(9), [3, 0, -1])
    assert len(fit_whitening(frame(spark, line), 3).variances) == 1
    assert len(fit_whitening(frame(spark, line[:1]), 3).variances) == 0
    assert fit_whitening(frame(spark, line).limit(0), 3) is None


def test_embeddings_with_odd_rows(spark, tmp_path):
    rows = [(1, [0.5, 1.0], "a"), (1, [0.5, 1.0], "a"), (2, [-0.25, 3.0], None), (None, [2.0, 0.0], "b"), (3, None, "c"),
            (4, [None, 1.0], "d"), (5, [float("nan"), 1.0], "d"), (6, [float("inf"), 1.0], "d"), (7, [], "e"), (8, [1.0], "f")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    out = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in out) == sorted([(0, 1), (0, 2), (1, 1), (1, 2), (1, 1), (1, 2), (2, 1), (2, 2)])
    assert {r["n"] for r in out} == {3} and sum({r["explained"] for r in out}) == pytest.approx(1)
    table.limit(0).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
