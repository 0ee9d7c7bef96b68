"""The study's three models, fitted by posterior sampling on Spark-reduced data.

Each model first reduces its input with Spark to a summary that is exact for
its likelihood and bounded by the study design, then samples the posterior
with ``sojourn.operators.bayes.sample_posterior``. Priors are independent normals
with standard deviation ``prior_sd`` on every coefficient.

* Competing-risk survival: interval rows become counts per (stage, site-year,
  days at risk, outcome); treatments and climate are constant in a site-year.
* Zero-one-inflated beta: broods become, per treatment pattern, the counts of
  zeros, ones and proportions in between and the sums of log y and log(1 - y).
* Dynamic abundance: nests per site-year with the previous year's count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.operators.bayes import sample_posterior, summarize_draws
from sojourn.spec import FAILURE_FLAG_LETTERS

_LGAMMA = np.vectorize(math.lgamma)


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma for positive arguments: shift above 6, then the asymptotic series."""
    x = np.array(x, dtype=float)
    shift = np.zeros_like(x)
    while np.any(x < 6):
        small = x < 6
        shift[small] -= 1.0 / x[small]
        x = np.where(small, x + 1, x)
    inv2 = 1.0 / (x * x)
    series = np.log(x) - 0.5 / x - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 / 252))
    return series + shift

POSTERIOR_FIELDS = [
    T.StructField("mean", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
    T.StructField("q2_5", T.DoubleType()),
    T.StructField("q97_5", T.DoubleType()),
    T.StructField("ess", T.DoubleType()),
]


def _design(rows, names: Sequence[str], weights: np.ndarray, standardize: Sequence[str]):
    """Intercept plus the non-constant columns; ``standardize`` columns are centred and scaled."""
    cols, used = [np.ones(len(rows))], []
    for name in names:
        v = np.array([float(r[name] or 0.0) for r in rows])
        if np.ptp(v) == 0:
            continue
        if name in standardize:
            mean = np.average(v, weights=weights)
            sd = math.sqrt(np.average((v - mean) ** 2, weights=weights)) or 1.0
            v = (v - mean) / sd
        cols.append(v)
        used.append(name)
    return np.column_stack(cols), ["intercept", *used]


# --- competing-risk survival -------------------------------------------------------------

def competing_risk_grid(intervals: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """The likelihood's data per (stage, site, year, covariates): failures and survived days.

    ``outcome`` is the failure cause letter or ``none``. Failures are counted per
    number ``t`` of days at risk; intervals survived are one row with their days
    summed, which gives the same likelihood. ``intervals`` counts the intervals of
    a row, with exposure above 0.
    """
    outcome = F.lit("none")
    for letter in reversed(FAILURE_FLAG_LETTERS):
        outcome = F.when(F.col(letter) == 1, F.lit(letter)).otherwise(outcome)
    return (intervals.where(F.col("exposure") > 0)
            .groupBy("stage", "site", "year", *covariates,
                     outcome.alias("outcome"),
                     F.when(outcome != "none", F.col("exposure")).alias("_days"))
            .agg(F.count("*").cast("double").alias("intervals"), F.sum("exposure").alias("_all"))
            .withColumn("t", F.coalesce("_days", "_all"))
            .withColumn("n", F.when(F.col("outcome") == "none", 1.0).otherwise(F.col("intervals")))
            .drop("_days", "_all"))


def _competing_risk_fit(rows, covariates, standardize, prior_sd, seed):
    n = np.array([r["n"] for r in rows])
    t = np.array([float(r["t"]) for r in rows])
    causes = [c for c in FAILURE_FLAG_LETTERS if any(r["outcome"] == c for r in rows)]
    if not causes:
        return [], [], 0.0
    x, terms = _design(rows, covariates, np.array([r["intervals"] for r in rows]), standardize)
    k, p = len(causes), x.shape[1]
    idx = np.array([causes.index(r["outcome"]) if r["outcome"] in causes else -1 for r in rows])
    failed = idx >= 0
    onehot = np.zeros((len(rows), k))
    onehot[failed, idx[failed]] = 1.0

    def parts(theta):
        beta = theta.reshape(k, p)
        eta = x @ beta.T
        a = np.logaddexp.reduce(eta, axis=1) if k > 1 else eta[:, 0]
        lp0 = -np.logaddexp(0.0, a)
        return beta, eta, a, lp0

    def logpost(theta):
        beta, eta, a, lp0 = parts(theta)
        fail_ll = np.log(-np.expm1(t * lp0)) + np.sum(onehot * eta, axis=1) - a
        ll = np.where(failed, fail_ll, t * lp0)
        return float(np.sum(n * ll) - np.sum(beta ** 2) / (2 * prior_sd ** 2))

    def grad(theta):
        beta, eta, a, lp0 = parts(theta)
        w = np.exp(eta - a[:, None])
        one_minus_p0 = np.exp(a + lp0)
        q = np.exp(t * lp0)
        ratio = t * q / (-np.expm1(t * lp0))
        g_fail = (ratio * one_minus_p0)[:, None] * w + onehot - w
        g_surv = -(t * one_minus_p0)[:, None] * w
        g = np.where(failed[:, None], g_fail, g_surv)
        return (((n[:, None] * g).T @ x) - beta / prior_sd ** 2).ravel()

    draws, ess = sample_posterior(logpost, grad, np.zeros(k * p), seed=seed)
    labels = [(cause, term) for cause in causes for term in terms]
    return labels, summarize_draws(draws), ess


COMPETING_RISK_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("cause", T.StringType()),
    T.StructField("term", T.StringType()),
    *POSTERIOR_FIELDS,
    T.StructField("intervals_left_out", T.LongType()),
])


def fit_competing_risks(intervals: DataFrame, treatments: Sequence[str], climate: Sequence[str],
                        prior_sd: float = 5.0, seed: int = 7) -> DataFrame:
    """Posterior of the multinomial logistic-exposure model, per stage and failure cause.

    Daily cause-specific failure odds are ``exp(x b_cause)`` against survival;
    an interval of ``t`` days is survived with probability ``S**t`` or lost to
    cause ``k`` with ``(1 - S**t) * share_k``. Climate terms are standardised.
    Intervals with a missing covariate are left out and counted per stage.
    """
    covariates = [*treatments, *climate]
    everything = competing_risk_grid(intervals, covariates).collect()
    rows = [r for r in everything if all(r[c] is not None for c in covariates)]
    out = []
    for stage in sorted({r["stage"] for r in rows}):
        part = [r for r in rows if r["stage"] == stage]
        left_out = int(sum(r["intervals"] for r in everything if r["stage"] == stage)
                       - sum(r["intervals"] for r in part))
        labels, stats, ess = _competing_risk_fit(part, covariates, set(climate), prior_sd, seed)
        out += [(stage, cause, term, *s, ess, left_out)
                for (cause, term), s in zip(labels, stats)]
    return intervals.sparkSession.createDataFrame(out, COMPETING_RISK_SCHEMA)


# --- zero-one-inflated beta -------------------------------------------------------------

def zero_one_statistics(broods: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Exact sufficient statistics of the zero-one-inflated beta likelihood per covariate pattern."""
    y = F.col("proportion")
    middle = (y > 0) & (y < 1)
    return (broods.groupBy(*covariates)
            .agg(F.sum((y == 0).cast("double")).alias("n0"),
                 F.sum((y == 1).cast("double")).alias("n1"),
                 F.sum(middle.cast("double")).alias("nm"),
                 F.coalesce(F.sum(F.when(middle, F.log(y))), F.lit(0.0)).alias("s1"),
                 F.coalesce(F.sum(F.when(middle, F.log1p(-y))), F.lit(0.0)).alias("s2")))


ZOIB_SCHEMA = T.StructType([
    T.StructField("component", T.StringType()),
    T.StructField("term", T.StringType()),
    *POSTERIOR_FIELDS,
])


def fit_zero_one_beta(broods: DataFrame, covariates: Sequence[str], prior_sd: float = 5.0,
                      seed: int = 7) -> DataFrame:
    """Posterior of the zero-one-inflated beta regression of brood proportion.

    Components: ``zero`` (logit of P(y = 0)), ``one`` (logit of P(y = 1 | y > 0)),
    ``mean`` (logit of the beta mean) and ``precision`` (log of the beta precision).
    """
    rows = zero_one_statistics(broods, covariates).collect()
    spark = broods.sparkSession
    if not rows:
        return spark.createDataFrame([], ZOIB_SCHEMA)
    n0, n1, nm, s1, s2 = (np.array([r[c] for r in rows]) for c in ("n0", "n1", "nm", "s1", "s2"))
    x, terms = _design(rows, covariates, n0 + n1 + nm, ())
    p = x.shape[1]

    def logpost(theta):
        a, c, b, d = theta[:p], theta[p:2 * p], theta[2 * p:3 * p], theta[3 * p]
        za, zc, zb = x @ a, x @ c, x @ b
        log_p0, log_not0 = -np.logaddexp(0, -za), -np.logaddexp(0, za)
        log_p1, log_not1 = -np.logaddexp(0, -zc), -np.logaddexp(0, zc)
        mu = 1 / (1 + np.exp(-zb))
        phi = math.exp(d)
        beta_ll = nm * (math.lgamma(phi) - _LGAMMA(mu * phi) - _LGAMMA((1 - mu) * phi)) \
            + (mu * phi - 1) * s1 + ((1 - mu) * phi - 1) * s2
        ll = n0 * log_p0 + (n1 + nm) * log_not0 + n1 * log_p1 + nm * log_not1 + np.where(nm > 0, beta_ll, 0)
        return float(np.sum(ll) - np.sum(theta ** 2) / (2 * prior_sd ** 2))

    def grad(theta):
        a, c, b, d = theta[:p], theta[p:2 * p], theta[2 * p:3 * p], theta[3 * p]
        mu = 1 / (1 + np.exp(-(x @ b)))
        phi = math.exp(d)
        ga = n0 - (n0 + n1 + nm) / (1 + np.exp(-(x @ a)))
        gc = n1 - (n1 + nm) / (1 + np.exp(-(x @ c)))
        live = nm > 0
        psi_a, psi_b = digamma(np.where(live, mu * phi, 1.0)), digamma(np.where(live, (1 - mu) * phi, 1.0))
        d_mu = np.where(live, nm * phi * (psi_b - psi_a) + phi * (s1 - s2), 0.0)
        d_phi = np.where(live, nm * (digamma(np.array([phi]))[0] - mu * psi_a - (1 - mu) * psi_b)
                         + mu * s1 + (1 - mu) * s2, 0.0)
        gb = d_mu * mu * (1 - mu)
        g = np.concatenate([x.T @ ga, x.T @ gc, x.T @ gb, [np.sum(d_phi) * phi]])
        return g - theta / prior_sd ** 2

    draws, ess = sample_posterior(logpost, grad, np.zeros(3 * p + 1), seed=seed)
    labels = ([("zero", t) for t in terms] + [("one", t) for t in terms]
              + [("mean", t) for t in terms] + [("precision", "intercept")])
    stats = summarize_draws(draws)
    return spark.createDataFrame([(c, t, *s, ess) for (c, t), s in zip(labels, stats)], ZOIB_SCHEMA)


# --- dynamic abundance --------------------------------------------------------------------

def abundance_series(cohort: DataFrame, panel: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Nests per site-year of the panel (0 when none) with the previous year's count.

    The lag runs over each site's years, a window bounded by the study period.
    """
    nests = cohort.groupBy("site", "year").agg(F.count_distinct("entity_id").alias("nests"))
    frame = (panel.select("site", "year", *covariates)
             .join(nests, ["site", "year"], "left")
             .withColumn("nests", F.coalesce("nests", F.lit(0)).cast("double")))
    by_site = Window.partitionBy("site").orderBy("year")
    return (frame.withColumn("prev_nests", F.lag("nests").over(by_site))
            .withColumn("prev_year", F.lag("year").over(by_site)))


ABUNDANCE_SCHEMA = T.StructType([T.StructField("term", T.StringType()), *POSTERIOR_FIELDS])


def fit_dynamic_abundance(cohort: DataFrame, panel: DataFrame, covariates: Sequence[str],
                          prior_sd: float = 5.0, seed: int = 7) -> DataFrame:
    """Posterior of a Gompertz-type Poisson model of nests per site and year.

    ``nests[s, y] ~ Poisson(exp(a_s + r log(nests[s, y-1] + 1) + x b))``: a
    site level, density dependence ``r`` on last year's count and the
    treatment effects. Years without a preceding year in the panel are skipped.
    """
    series = abundance_series(cohort, panel, covariates)
    usable = series.where(F.col("prev_year") == F.col("year") - 1)
    rows = usable.collect()
    spark = cohort.sparkSession
    if not rows:
        return spark.createDataFrame([], ABUNDANCE_SCHEMA)
    sites = sorted({r["site"] for r in rows})
    counts = np.array([r["nests"] for r in rows])
    site_x = np.array([[1.0 if r["site"] == s else 0.0 for s in sites] for r in rows])
    density = np.log1p(np.array([r["prev_nests"] for r in rows]))
    treat, names = _design(rows, covariates, np.ones(len(rows)), ())
    x = np.column_stack([site_x, density, treat[:, 1:]])
    terms = [f"site:{s}" for s in sites] + ["density"] + names[1:]
    log_fact = _LGAMMA(counts + 1)

    def logpost(theta):
        eta = x @ theta
        return float(np.sum(counts * eta - np.exp(eta) - log_fact) - np.sum(theta ** 2) / (2 * prior_sd ** 2))

    def grad(theta):
        return x.T @ (counts - np.exp(x @ theta)) - theta / prior_sd ** 2

    start = np.zeros(x.shape[1])
    start[:len(sites)] = math.log(max(counts.mean(), 1e-3))
    draws, ess = sample_posterior(logpost, grad, start, seed=seed)
    stats = summarize_draws(draws)
    return spark.createDataFrame([(t, *s, ess) for t, s in zip(terms, stats)], ABUNDANCE_SCHEMA)
