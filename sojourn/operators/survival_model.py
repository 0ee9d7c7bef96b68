"""Logistic-exposure survival model fitted by maximum likelihood (Newton's method).

Daily survival is ``s = 1 / (1 + exp(-x b))``; an interval of ``t`` days
survives with probability ``s**t`` and fails with ``1 - s**t``. Spark first
reduces the data to the days survived per covariate pattern and the failures per
pattern and number of days, which give the same likelihood. With 0/1 covariates
that is at most 2^k patterns x (days of the study span + 1) rows, whatever the
size of the log. Newton's method runs on them in numpy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _local_terms(x: np.ndarray, t: np.ndarray, y: np.ndarray, n: np.ndarray, beta: np.ndarray):
    """Log-likelihood, gradient and Hessian over a collected grid."""
    eta = x @ beta
    log_s = -np.logaddexp(0.0, -eta)
    one_minus_s = np.exp(-np.logaddexp(0.0, eta))
    s = 1.0 - one_minus_s
    log_q = t * log_s
    one_minus_q = -np.expm1(log_q)
    with np.errstate(divide="ignore", invalid="ignore"):
        q_ratio = np.exp(log_q) / one_minus_q
        ll = np.where(y == 1, np.log(one_minus_q), t * log_s)
        g = np.where(y == 1, -t * one_minus_s * q_ratio, t * one_minus_s)
        h = np.where(y == 1, t * one_minus_s * q_ratio * (s - t * one_minus_s / one_minus_q),
                     -t * s * one_minus_s)
    return float(np.sum(n * ll)), x.T @ (n * g), (x * (n * h)[:, None]).T @ x


def _newton(evaluate, beta: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Newton's method with step halving; ``evaluate`` returns (ll, gradient, Hessian)."""
    ll, grad, hess = evaluate(beta)
    for _ in range(max_iter):
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        scale = 1.0
        while True:
            candidate = beta - scale * step
            new_ll, new_grad, new_hess = evaluate(candidate)
            if np.isfinite(new_ll) and new_ll >= ll - 1e-12 or scale < 1e-6:
                break
            scale /= 2
        converged = np.max(np.abs(candidate - beta)) < tol * (1 + np.max(np.abs(beta)))
        beta, ll, grad, hess = candidate, new_ll, new_grad, new_hess
        if converged:
            break
    return beta


def fit_logistic_exposure(intervals: DataFrame, covariates: Sequence[str], failed: F.Column,
                          by: str | None = None, max_iter: int = 100, tol: float = 1e-12) -> dict:
    """Maximum-likelihood coefficients: ``intercept`` and one per covariate.

    With ``by``, one fit per value of that column, from a single pass over
    ``intervals``; the result maps each value to its coefficients. A covariate
    that is constant over a fit's data gets ``None`` and is left out of it.
    A fit with no interval of positive exposure is an empty mapping.
    """
    covariates = list(covariates)
    keys = [by] if by else []
    y = failed.cast("int")
    grid = (intervals.where(F.col("exposure") > 0)
            .groupBy(*keys, *covariates, y.alias("y"), F.when(y == 1, F.col("exposure")).alias("_days"))
            .agg(F.count("*").cast("double").alias("_count"), F.sum("exposure").alias("_all"))
            .select(*keys, *covariates, "y", F.coalesce("_days", "_all").alias("t"),
                    F.when(F.col("y") == 1, F.col("_count")).otherwise(1.0).alias("n")))
    rows = grid.collect()
    groups = sorted({r[by] for r in rows}, key=str) if by else [None]
    fits = {}
    for g in groups:
        part = [r for r in rows if not by or r[by] == g]
        fits[g] = _fit_local(part, covariates, max_iter, tol) if part else {}
    return fits if by else fits[None]


def _estimates(beta: np.ndarray, covariates: list[str], used: list[str]) -> dict:
    out: dict[str, float | None] = {"intercept": float(beta[0])}
    for c in covariates:
        out[c] = float(beta[1 + used.index(c)]) if c in used else None
    return out


def _fit_local(rows, covariates: list[str], max_iter: int, tol: float) -> dict:
    data = np.array([[r[c] for c in covariates] + [r["t"], r["y"], r["n"]] for r in rows],
                    dtype=float)
    cov, t, y, n = data[:, :len(covariates)], data[:, -3], data[:, -2], data[:, -1]
    used = [c for i, c in enumerate(covariates) if np.ptp(cov[:, i]) > 0]
    x = np.column_stack([np.ones(len(data))] + [cov[:, covariates.index(c)] for c in used])
    beta = _newton(lambda b: _local_terms(x, t, y, n, b),
                   _start(float(np.sum(n * t)), float(np.sum(n * y)), len(used)), max_iter, tol)
    return _estimates(beta, covariates, used)


def _start(days: float, fails: float, k: int) -> np.ndarray:
    """Starting point: the intercept of the constant (Mayfield) daily survival."""
    survival = min(max(1.0 - fails / days, 1e-6), 1 - 1e-9)
    beta = np.zeros(k + 1)
    beta[0] = np.log(survival / (1 - survival))
    return beta
