"""Whitened vectors against the same computation on one machine."""

from __future__ import annotations

import numpy as np

from edgewright.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def test_whitening_equals_a_local_computation(spark):
    draw = np.random.RandomState(2)
    vectors = (draw.standard_normal((2500, 6)) @ draw.standard_normal((6, 6))).astype(np.float32).astype(float)
    odd = [(None, None, None), (-1, [float("nan")] * 6, None), (-2, [None] * 6, None), (-3, [1.0], None), (-4, [], None),
           (-5, [float("inf")] * 6, None)]
    table = spark.createDataFrame([*((i, v.tolist(), "x") for i, v in enumerate(vectors)), *odd], SCHEMA).repartition(3)
    rows = sorted(whitening.whiten(table, components=4).collect())
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(2500) for c in range(1, 5)]

    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    total, count = x.sum(axis=0), len(x)
    assert [r.deviation for r in rows[::4]] == ((count * x - total) ** 2).sum(axis=1).tolist()
    centred = (count * x - total) / count
    variances, axes = np.linalg.eigh(centred.T @ centred / count)
    expected = centred @ axes[:, :1:-1] / np.sqrt(variances[:1:-1])
    found = np.array([r.whitened for r in rows]).reshape(-1, 4)
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose([r.explained for r in rows[:4]], variances[:1:-1] / variances.sum())
    assert {r.n for r in rows} == {count} and max(r.identity_error for r in rows) < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [0.5, 2.0], None), (1, [0.5, 2.0], None), (None, [0.5, 2.0], None)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i % 3, [float(i), 2.0 * i], None) for i in range(5)], SCHEMA)
    assert {(r.component, round(r.explained, 9)) for r in whitening.whiten(line).collect()} == {(1, 1.0)}
