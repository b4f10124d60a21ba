"""Whitening against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from adtrail.llm import whitening

SCHEMA = "vec_id long, vector array<double>, component string"


def made_up_vectors(seed: int, n: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.standard_normal((n, dimension)) @ rng.standard_normal((dimension, dimension)) + 1e6


def test_updates_follow_the_scatter():
    rng = np.random.default_rng(0)
    for rows in (made_up_vectors(1, 300, 9), np.ones((20, 5)), rng.integers(0, 3, (40, 6)).astype(float),
                 np.eye(7), np.repeat(made_up_vectors(2, 4, 8), 9, axis=0)):
        parts = [whitening.Spectrum.empty(rows.shape[1]) for _ in range(2)]
        for i in range(0, len(rows), 7):
            parts[i % 2].add_rows(rows[i:i + 7])
        for row in rows[:3]:
            parts[0].add_rows(row[None])
        parts[0].merge(parts[1])
        every = np.concatenate([rows, rows[:3]])
        centred = every - every.mean(axis=0)
        found, size = parts[0], (centred**2).sum()
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(rows.shape[1]), atol=1e-10)
        assert np.allclose((found.vectors * found.values) @ found.vectors.T, centred.T @ centred,
                           atol=1e-7 * max(size, 1e-3))


def test_components_match_a_direct_solution(spark, monkeypatch):
    monkeypatch.setattr(whitening, "AT_ONCE", 2)
    rows = made_up_vectors(3, 700, 12)
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1.0, 2.0]]
    table = spark.createDataFrame(
        [(i, v, "x") for i, v in enumerate(rows.tolist() + odd)], SCHEMA).repartition(7)
    model = whitening.fit(table, components=10)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    values, vectors = values[::-1][:10], vectors[:, ::-1][:, :10]
    assert model.n == len(rows) and np.allclose(model.variances, values, rtol=1e-9)
    assert np.allclose(np.abs((model.components * vectors).sum(axis=0)), 1, atol=1e-9)
    got = whitening.whiten(table, model).toPandas().pivot(index="vec_id", columns="component", values="whitened")
    assert got.index.tolist() == list(range(len(rows))) and got.columns.tolist() == list(range(1, 11))
    assert np.allclose(np.cov(got.to_numpy().T, bias=True), np.eye(10), atol=1e-8)
    assert model.identity_error < 1e-8


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[3.0, 3.0]] * 4])
def test_nothing_to_whiten(spark, vectors):
    table = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], SCHEMA)
    assert whitening.whiten(table, whitening.fit(table)).count() == 0


def test_missing_directions_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, [float(i), 2.0 * i, 5.0], "") for i in (0, 1, 1, 4)], SCHEMA)
    rows = whitening.whiten(table, whitening.fit(table)).collect()
    assert len(rows) == 4 and {(r.component, round(r.explained, 9)) for r in rows} == {(1, 1.0)}
