"""Posterior sampling on bounded sufficient statistics.

The models are fitted on summaries that Spark has already reduced to a size
bounded by the study design (site-years, treatment patterns, days at risk).
On such a summary the posterior is sampled with Hamiltonian Monte Carlo: the
posterior mode and the curvature there (Newton's method) give a linear change
of variables in which the posterior is close to a standard normal, and the
chain runs in those coordinates with a step size tuned during warm-up. The
smallest effective sample size over the parameters is reported with every fit.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np


def numeric_gradient(f: Callable[[np.ndarray], float], x: np.ndarray, h: float = 1e-5) -> np.ndarray:
    g = np.zeros_like(x)
    for i in range(len(x)):
        e = np.zeros_like(x)
        e[i] = h
        g[i] = (f(x + e) - f(x - e)) / (2 * h)
    return g


def numeric_hessian(grad: Callable[[np.ndarray], np.ndarray], x: np.ndarray,
                    h: float = 1e-5) -> np.ndarray:
    k = len(x)
    hess = np.zeros((k, k))
    for i in range(k):
        e = np.zeros(k)
        e[i] = h
        hess[:, i] = (grad(x + e) - grad(x - e)) / (2 * h)
    return (hess + hess.T) / 2


def posterior_mode(logpost: Callable[[np.ndarray], float], grad: Callable[[np.ndarray], np.ndarray],
                   x0: np.ndarray, max_iter: int = 100, tol: float = 1e-8):
    """Newton's method with step halving; returns the mode and the Hessian there."""
    x = np.array(x0, dtype=float)
    value = logpost(x)
    for _ in range(max_iter):
        g = grad(x)
        hess = numeric_hessian(grad, x)
        try:
            step = np.linalg.solve(hess, g)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, g, rcond=None)[0]
        if g @ step > 0:   # not an ascent direction: fall back to a gradient step
            step = -g / max(1.0, np.abs(g).max())
        scale = 1.0
        while scale > 1e-8:
            candidate = x - scale * step
            new = logpost(candidate)
            if np.isfinite(new) and new >= value:
                break
            scale /= 2
        moved = np.max(np.abs(candidate - x))
        x, value = candidate, new
        if moved < tol:
            break
    return x, numeric_hessian(grad, x)


def effective_sample_size(chain: np.ndarray) -> float:
    """Smallest effective sample size over the columns of ``chain`` (Geyer's initial positive sequence)."""
    n = chain.shape[0]
    if n < 4:
        return float(n)
    best = float(n)
    for j in range(chain.shape[1]):
        x = chain[:, j] - chain[:, j].mean()
        var = float(np.dot(x, x) / n)
        if var == 0:
            continue
        spectrum = np.fft.rfft(x, 2 * n)
        acf = np.fft.irfft(spectrum * np.conj(spectrum))[:n] / (n * var)
        tau = -1.0
        for k in range(0, n - 1, 2):
            pair = acf[k] + acf[k + 1]
            if pair < 0:
                break
            tau += 2 * pair
        best = min(best, n / max(tau, 1e-9))
    return float(best)


def sample_posterior(logpost: Callable[[np.ndarray], float], grad: Callable[[np.ndarray], np.ndarray],
                     x0: np.ndarray, draws: int = 1000, warmup: int = 300, steps: int = 12,
                     seed: int = 7):
    """Posterior draws (``draws`` x dim) by preconditioned HMC, and their effective sample size."""
    mode, hess = posterior_mode(logpost, grad, x0)
    cov = np.linalg.pinv(-hess)
    cov = (cov + cov.T) / 2
    vals, vecs = np.linalg.eigh(cov)
    root = vecs * np.sqrt(np.clip(vals, 1e-12, None))
    dim = len(mode)

    def f(z):
        return logpost(mode + root @ z)

    def g(z):
        return root.T @ grad(mode + root @ z)

    rng = np.random.default_rng(seed)
    z = np.zeros(dim)
    value, gradient = f(z), g(z)
    eps = 1.0 / dim ** 0.25
    chain = np.zeros((draws, dim))
    for i in range(warmup + draws):
        momentum = rng.standard_normal(dim)
        n_steps = int(rng.integers(max(1, steps // 2), 2 * steps))   # jitter breaks periodic orbits
        z_new, p_new, g_new = z.copy(), momentum + 0.5 * eps * gradient, gradient
        for step in range(n_steps):
            z_new = z_new + eps * p_new
            g_new = g(z_new)
            if step < n_steps - 1:
                p_new = p_new + eps * g_new
        p_new = p_new + 0.5 * eps * g_new
        new_value = f(z_new)
        log_accept = (new_value - 0.5 * p_new @ p_new) - (value - 0.5 * momentum @ momentum)
        accept = math.exp(min(0.0, log_accept)) if np.isfinite(log_accept) else 0.0
        if rng.random() < accept:
            z, value, gradient = z_new, new_value, g_new
        if i < warmup:
            eps *= math.exp(0.05 * (accept - 0.75))
        else:
            chain[i - warmup] = z
    draws_out = mode + chain @ root.T
    return draws_out, effective_sample_size(draws_out)


def summarize_draws(draws: np.ndarray) -> list[tuple[float, float, float, float]]:
    """Per column: posterior mean, standard deviation, 2.5% and 97.5% quantiles."""
    out = []
    for j in range(draws.shape[1]):
        col = draws[:, j]
        out.append((float(col.mean()), float(col.std(ddof=1)),
                    float(np.quantile(col, 0.025)), float(np.quantile(col, 0.975))))
    return out
