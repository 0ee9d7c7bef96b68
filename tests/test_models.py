"""Model fits on made-up data whose answer is known in closed form."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from sojourn.operators.bayes import effective_sample_size
from sojourn.operators.models import (
    digamma,
    fit_competing_risks,
    fit_dynamic_abundance,
    fit_zero_one_beta,
)


def test_digamma_matches_known_values():
    got = digamma(np.array([0.5, 1.0, 10.0]))
    assert np.allclose(got, [-1.9635100260214235, -0.5772156649015329, 2.251752589066721], atol=1e-9)


def test_zero_one_shares_are_recovered(spark):
    # Made-up broods: 30 zeros, 10 ones and 60 proportions spread around 0.4.
    values = [0.0] * 30 + [1.0] * 10 + [0.2 + 0.4 * i / 59 for i in range(60)]
    broods = spark.createDataFrame([(v, 0) for v in values], "proportion double, lights int")
    fit = {(r["component"], r["term"]): r for r in fit_zero_one_beta(broods, ["lights"]).collect()}
    assert set(fit) == {("zero", "intercept"), ("one", "intercept"), ("mean", "intercept"),
                        ("precision", "intercept")}
    zero, one = fit[("zero", "intercept")], fit[("one", "intercept")]
    assert abs(zero["mean"] - math.log(30 / 70)) < 2 * zero["sd"]
    assert abs(one["mean"] - math.log(10 / 60)) < 2 * one["sd"]
    assert abs(1 / (1 + math.exp(-fit[("mean", "intercept")]["mean"])) - 0.4) < 0.05


def test_abundance_level_is_recovered(spark):
    # Made-up counts: two sites with steady counts of 20 and 5 nests a year.
    panel = spark.createDataFrame([(s, y, 0) for s in ("A", "B") for y in range(2010, 2020)],
                                  "site string, year int, lights int")
    rows = [(f"{s}-{y}-{i}", s, y) for s, n in (("A", 20), ("B", 5)) for y in range(2010, 2020)
            for i in range(n)]
    cohort = spark.createDataFrame(rows, "entity_id string, site string, year int")
    fit = {r["term"]: r for r in fit_dynamic_abundance(cohort, panel, ["lights"]).collect()}
    level_a = fit["site:A"]["mean"] + fit["density"]["mean"] * math.log(21)
    level_b = fit["site:B"]["mean"] + fit["density"]["mean"] * math.log(6)
    assert abs(level_a - math.log(20)) < 0.2 and abs(level_b - math.log(5)) < 0.3


def test_effective_sample_size_of_independent_draws():
    draws = np.random.default_rng(1).standard_normal((2000, 2))
    assert effective_sample_size(draws) > 1000
    assert effective_sample_size(np.cumsum(draws, axis=0)) < 200


def test_models_run_on_the_small_tables(spark, small_dir):
    from sojourn.plans import models
    fit = models.multinomial_survival_fit(spark, small_dir)
    assert fit.where(F.col("sd").isNull()).count() == 0
    assert {r["stage"] for r in fit.collect()} <= {"nest", "chick"}


def test_competing_risks_recover_known_odds_despite_missing_climate(spark):
    # Made-up one-day intervals: daily odds of predation are 0.1, and 0.3 with lights.
    rows = []
    for site, lights, lost in (("A", 0, 100), ("B", 1, 300)):
        rows += [("nest", site, 2020, lights, None if i % 10 == 0 else 1.0 * (i % 10), 1,
                  int(i // 10 < lost // 10)) for i in range(1000 + lost)]
    flags = ["p", "a", "w", "f", "u"]
    intervals = spark.createDataFrame(
        rows, "stage string, site string, year int, lights int, tmean double, exposure int, p int")
    intervals = intervals.withColumns({f: F.lit(0) for f in flags[1:]})
    fit = {r["term"]: r for r in fit_competing_risks(intervals, ["lights"], ["tmean"]).collect()}
    assert abs(fit["intercept"]["mean"] - math.log(0.1)) < 3 * fit["intercept"]["sd"]
    assert abs(fit["lights"]["mean"] - math.log(3)) < 3 * fit["lights"]["sd"]
    assert abs(fit["tmean"]["mean"]) < 3 * fit["tmean"]["sd"]
    assert fit["lights"]["intervals_left_out"] == 240
