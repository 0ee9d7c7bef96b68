"""Whitening against plain integer arithmetic and the definition of a covariance."""

import math
from fractions import Fraction

import numpy as np
import pytest

from sojourn.llm.whitening import cross_products, fit_whitening, whiten, whole_vectors

KIND = "vec_id long, embedding array<float>, x string"


def run(spark, rows, components=16):
    vectors = whole_vectors(spark.createDataFrame([(i, v, "clash") for i, v in enumerate(rows)], KIND))
    return whiten(vectors, fit_whitening(vectors, components)).collect()


@pytest.mark.parametrize("largest", [1, 90, 1 << 35])
def test_cross_products_are_exact(largest):
    x = np.random.default_rng(largest).integers(-largest, largest, (130, 5)) + 1_000_000
    sums, products = cross_products(x)
    exact = x.astype(object)
    assert list(sums) == list(exact.sum(axis=0))
    assert (products == exact.T @ exact).all()


def test_whitened_vectors_have_unit_covariance(spark):
    draw = np.random.default_rng(3)
    rows = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    found = run(spark, [*rows, *rows[:40], *[rows[7]] * 60, *odd], 4)
    assert len(found) == 400 * 4
    x = [tuple(math.floor(64 * c) + 1_000_000 for c in r) for r in rows]
    fit = sorted(set(x))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    assert {r.n for r in found} == {n}
    for r in found:
        if r.vec_id < 300:
            assert r.deviation == sum((n * c - s) ** 2 for c, s in zip(x[r.vec_id], sums))
    first = {v: i for i, v in reversed(list(enumerate(x)))}
    at = {(r.vec_id, r.component): r.whitened for r in found}
    white = np.array([[at[first[v], k] for k in range(1, 5)] for v in fit])
    assert np.abs(white.T @ white / n - np.eye(4)).max() < 1e-9
    assert found[0].identity_error < 1e-9
    centred = np.array([[float(Fraction(c) - Fraction(s, n)) for c, s in zip(v, sums)] for v in fit])
    share = np.linalg.svd(centred, compute_uv=False) ** 2
    assert [next(r.explained for r in found if r.component == k) for k in range(1, 5)] == pytest.approx(
        (share / share.sum())[:4])


def test_no_variance_and_no_rows(spark):
    assert run(spark, [None, []]) == []
    same = run(spark, [[1.0, 2.0]] * 3)
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, 0), (2, 0, None, 0)] * 3


def test_far_values_stay_exact(spark):
    found = run(spark, [[1e9, 0.0], [-1e9, 1.0], [3e38, 2.0]])
    x = [[math.floor(max(-2.0**40, min(2.0**40, 64 * float(np.float32(c))))) + 1_000_000 for c in v]
         for v in ([1e9, 0.0], [-1e9, 1.0], [3e38, 2.0])]
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in found} == {
        i: sum((3 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
