"""Near vectors against a comparison of all pairs; the vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from airshed.llm import vectors


def brute(rows, least):
    """{vec_id: (links, component)} from the matrix of all cosines."""
    width = max(len(v) for _, v in rows if v is not None)
    fit = [(i, np.array(v + [0.0] * (width - len(v)), float)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.stack([v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for _, v in fit])
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    label = np.array([i for i, _ in fit])
    for _ in fit:
        label = np.array([min([own, *label[near[k]]]) for k, own in enumerate(label)])
    found = {i: (int(n), int(c)) for (i, _), n, c in zip(fit, near.sum(1), label, strict=True)}
    return {i: found.get(i, (0, i)) for i, _ in rows}


def made_up_vectors():
    rnd = np.random.default_rng(6)
    centres = rnd.normal(size=(30, 12))
    rows = [centres[rnd.integers(30)] + rnd.normal(size=12) * rnd.choice([0, 0.1, 0.3, 1]) for _ in range(900)]
    rows = [r.tolist() for r in rows] + [[1.0] * 12] * 80 + [[3.0] * 12, [1e-200] * 12, [1e200] * 12, [-1.0] * 12]
    odd = [None, [], [0.0] * 12, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0], [2.0], [1.0, 0.0]]
    return [(i * 7 % 5003, v) for i, v in enumerate(rows + odd)]


@pytest.mark.parametrize("tile, block, least", [(4096, 1024, 0.95), (100, 32, 0.95), (64, 1024, 0.8)])
def test_matches_all_pairs(spark, monkeypatch, tile, block, least):
    monkeypatch.setattr(vectors, "TILE", tile)
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS copies", "2 AS one").repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_vectors(frame, least).collect()}
    assert got == brute(rows, least)


def test_nothing_to_compare(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vectors.near_vectors(frame).orderBy("vec_id").collect()] == [(1, 0, 1, True), (2, 0, 2, True)]
    assert vectors.near_vectors(frame.limit(0)).count() == 0
