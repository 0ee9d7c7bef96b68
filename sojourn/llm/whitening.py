"""Whitening of embeddings from exact integer cross-products.

Each vector is scaled to whole numbers. Within a batch every dimension is shifted
to start at 0 and cut into bit planes, with the rows' bits packed into words. The
cross-product of two dimensions is then the number of common bits of each pair of
their planes, weighted by the planes' places, so no rounding takes place before
the covariance is centred, however far the values lie from 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 64, 1_000_000
# Scaled entries beyond this are set to it, so that every sum stays exact.
LARGEST = 1 << 40
BATCH = 1 << 13


def whole_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """``embeddings`` with x, the vector as whole numbers: floor(64 * entry) + 1,000,000.

    Rows are left out whose vector is null or empty, holds null or non-finite
    entries, or differs in length from most others (from the longest, in a tie). An
    existing column x is replaced.
    """
    entry = F.col(column)
    usable = embeddings.where(entry.isNotNull() & (F.size(entry) > 0)).where(
        F.forall(entry, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))))
    lengths = usable.groupBy(F.size(entry).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).take(1)
    largest = F.lit(float(LARGEST))
    return usable.where(F.size(entry) == (lengths[0]["d"] if lengths else 0)).withColumn("x", F.transform(
        entry, lambda c: F.floor(F.greatest(-largest, F.least(largest, c.cast("double") * SCALE))) + OFFSET))


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and cross-products of the columns of ``x`` (whole numbers), as Python integers."""
    n, d = x.shape
    low = x.min(axis=0)
    y = (x - low).astype(np.uint64)
    places = max(1, int(y.max()).bit_length())
    # bits[p, i]: bit p of dimension i, 64 rows to a word.
    bits = np.zeros((places, d, -(-n // 64) * 64), bool)
    for p in range(places):
        bits[p, :, :n] = ((y >> np.uint64(p)) & np.uint64(1)).T
    planes = np.packbits(bits, axis=2).view(np.uint64)
    counts = planes_in_common(planes)
    sums = sum(np.bitwise_count(planes[p]).sum(axis=1).astype(object) << p for p in range(places))
    products = sum(c.astype(object) << k for k, c in enumerate(counts))
    low = low.astype(object)
    return sums + n * low, products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def planes_in_common(planes: np.ndarray) -> np.ndarray:
    """For each sum of two places, the common bits of every pair of dimensions."""
    places, d, _ = planes.shape
    counts = np.zeros((2 * places - 1, d, d), np.int64)
    for p in range(places):
        for q in range(places):
            for i in range(d):
                counts[p + q, i] += np.bitwise_count(planes[p, i] & planes[q]).sum(axis=1, dtype=np.int64)
    return counts


@dataclass
class Whitening:
    """A fitted whitening: exact sums of the distinct vectors, and their principal components."""

    n: int
    sums: list[int]
    components: np.ndarray   # one row for each
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Principal components of the distinct ``x`` of ``vectors``, each counted once; None without rows.

    Spark adds up one small matrix for each task; the sums that reach the driver
    are as many as pairs of dimensions, whatever the number of rows.
    """
    distinct = vectors.select("x").distinct()

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            for k in range(0, len(batch), BATCH):
                x = np.stack(batch["x"].iloc[k:k + BATCH].to_numpy())
                s, p = cross_products(x)
                n, sums, products = n + len(x), sums + s, products + p
        if n:
            i, j = np.triu_indices(len(sums))
            # Row (-1, -1) is the number of vectors, rows (-1, j) are the sums.
            yield pd.DataFrame({"i": np.r_[-1, np.full(len(sums), -1), i], "j": np.r_[-1, np.arange(len(sums)), j],
                                "value": [Decimal(int(v)) for v in (n, *sums, *products[i, j])]})

    rows = (distinct.mapInPandas(partial, "i int, j int, value decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("value").cast("string").alias("value")).collect())
    total = {(r["i"], r["j"]): int(r["value"]) for r in rows}
    if not total:
        return None
    n = total.pop((-1, -1))
    d = sum(i < 0 for i, _ in total)
    sums = [total[-1, j] for j in range(d)]
    covariance = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            # Centred as whole numbers; the division rounds once.
            covariance[i, j] = covariance[j, i] = (n * total[i, j] - sums[i] * sums[j]) / (n * n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes.T[::-1][:components]
    spread = variances > d * np.finfo(float).eps * max(variances[0], 0)
    variances = np.where(spread, variances, 0.0)
    scaled = axes[spread] / np.sqrt(variances[spread])[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(scaled))).max(initial=0.0)
    trace = covariance.trace()
    return Whitening(n, sums, axes, variances, variances / trace if trace else variances, float(error))


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """For each row of ``x``, the exact sum over its entries of (n * x - sum) squared."""
    mean = sums // n
    rest = sums - n * mean
    y = x - mean.astype(np.int64)
    largest = int(np.abs(y).max(initial=0))
    if y.shape[1] * largest * max(largest, n) < 1 << 62:   # the sums below fit into 64 bits
        rest = rest.astype(np.int64)
    else:
        y = y.astype(object)
    squares, mixed = (y * y).sum(axis=1), (y * rest).sum(axis=1)
    constant = sum(int(r) ** 2 for r in rest)
    return [n * n * int(s) - 2 * n * int(m) + constant for s, m in zip(squares, mixed, strict=True)]


def whiten(vectors: DataFrame, fitted: Whitening | None, key: str = "vec_id") -> DataFrame:
    """A row for each vector and component: key, component (from 1), n, deviation, whitened, explained, identity_error.

    ``deviation`` is exact. ``whitened`` is null for components without variance. No
    rows come from no vectors.
    """
    kind = ("component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")
    if fitted is None:
        return vectors.select(key, F.explode(F.from_json(F.lit("[]"), f"array<struct<{kind}>>"))).select(key, "col.*")
    sums = np.array(fitted.sums, object)

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        near = (sums // fitted.n).astype(np.int64)
        rest = np.array([int(s) / fitted.n for s in sums - fitted.n * near.astype(object)])
        spread = np.where(fitted.variances > 0, np.sqrt(fitted.variances), np.nan)
        for rows in batches:
            x = np.stack(rows.to_numpy())
            projected = ((x - near) - rest) @ fitted.components.T / spread
            yield pd.DataFrame({"deviation": list(map(Decimal, squared_deviation(x, fitted.n, sums))),
                                "whitened": list(projected)})

    found = vectors.select(key, F.pandas_udf(project, "deviation decimal(38,0), whitened array<double>")("x").alias("f"))
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained])
    return found.select(key, "f.deviation", F.posexplode("f.whitened").alias("k", "value")).select(
        key, (F.col("k") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        F.nanvl("value", F.lit(None)).alias("whitened"), F.get(explained, "k").alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"))
