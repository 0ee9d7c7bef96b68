"""Generated logs: the Spark tables equal the brute-force SQL, whatever the copies and ties."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sojourn.functions.outcomes import fate_sum
from sojourn.operators.rates import failures
from sojourn.operators.survival_model import fit_logistic_exposure
from sojourn.plans import core
from sojourn.plans.inputs import StudyInputs
from sojourn.sources.schemas import RAW_VISIT_SCHEMA
from sojourn.spec import CHICK_STATUSES
from tests.compare import assert_same_rows
from tests.fixtures import panel_frames, raw_rows

NEST_STATUSES = ["Active", "Hatched", "Failed-Predation", "Failed-Flooded", "Unknown Outcome",
                 "failed-predation", "", None]
CHICK = list(CHICK_STATUSES) + ["", None, "Live chicks"]
DATES = ["2020-05-01", "2020-05-03", "2020-05-03", "2020/05/20", "2020-06-10 07:30:00",
         "2020-06-29", "2009-05-01", "05/01/2020", "", None, "2021-02-30", "2026-06-01"]

visit = st.tuples(
    st.sampled_from(["I-1", "O-2", "N3", "I-00-000000"]),
    st.sampled_from(["S1", "S2", "S1 ", "SX"]),
    st.sampled_from(["PIPL", "LETE", None, "LEBI"]),
    st.sampled_from(DATES),
    st.sampled_from(NEST_STATUSES),
    st.sampled_from(CHICK),
    st.one_of(st.none(), st.integers(-1, 4)),
    st.one_of(st.none(), st.integers(0, 5)),
    st.integers(1, 3),
)


def write_inputs(spark, visits) -> str:
    """Write a generated log (with exact copies) and the two-site panels as a data folder."""
    rows = []
    for seq, (nest, site, species, date, ns, cs, young, fledged, copies) in enumerate(visits, 1):
        rows += [(seq, nest, site, species, date, ns, cs, young, fledged)] * copies
    folder = tempfile.mkdtemp(prefix="gen-", dir=_scratch())
    spark.createDataFrame(raw_rows(rows), RAW_VISIT_SCHEMA).repartition(3).write.parquet(
        f"{folder}/nest_visits.parquet")
    treatments, climate = panel_frames(spark)
    treatments.write.parquet(f"{folder}/site_treatments.parquet")
    climate.write.parquet(f"{folder}/site_climate.parquet")
    return folder


def _scratch() -> str:
    path = os.path.join(tempfile.gettempdir(), "sojourn-test-generated")
    os.makedirs(path, exist_ok=True)
    return path


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(visit, min_size=1, max_size=25))
def test_generated_logs_match_sql(spark, visits):
    folder = write_inputs(spark, visits)
    for query, sql in ((core.nest_interval_table, core.NEST_INTERVAL_TABLE_SQL),
                       (core.chick_interval_table, core.CHICK_INTERVAL_TABLE_SQL),
                       (core.brood_success_table, core.BROOD_SUCCESS_TABLE_SQL)):
        assert_same_rows(query(spark, folder), sql, folder)


def test_interval_invariants(spark, small_dir):
    inputs = StudyInputs.load(spark, small_dir)
    both = inputs.all_intervals()
    per_entity = (both.groupBy("stage", "entity_id")
                  .agg(F.sum("exposure").alias("exposure"),
                       F.datediff(F.max("visit_date"), F.min("visit_date")).alias("span"),
                       F.sum((fate_sum() >= 1).cast("int")).alias("flagged"),
                       F.max(fate_sum()).alias("max_fate")))
    assert per_entity.where("exposure != span").count() == 0
    assert per_entity.where("flagged > 1 OR max_fate > 1").count() == 0
    assert both.count() == inputs.cohort.count()
    broods = inputs.broods()
    assert broods.where("proportion < 0 OR proportion > 1 OR proportion IS NULL").count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    inputs = StudyInputs.load(spark, small_dir)
    shuffled = inputs.with_raw(inputs.raw.repartition(7, "site"))
    a = sorted(repr(tuple(r)) for r in inputs.nest_intervals().collect())
    b = sorted(repr(tuple(r)) for r in shuffled.nest_intervals().collect())
    assert a == b


def test_logistic_fit_is_a_maximum(spark, small_dir):
    intervals = StudyInputs.load(spark, small_dir).nest_intervals()
    covariates = ["exterior_fence", "entry_fence", "interior_fence", "lights"]
    estimates = fit_logistic_exposure(intervals, covariates, failures() == 1)
    rows = intervals.where("exposure > 0").select(*covariates, "exposure",
                                                   (failures() == 1).cast("int").alias("y")).collect()
    used = [c for c in covariates if estimates[c] is not None]
    x = np.array([[1.0] + [r[c] for c in used] for r in rows])
    t = np.array([r["exposure"] for r in rows], dtype=float)
    y = np.array([r["y"] for r in rows], dtype=float)
    beta = np.array([estimates["intercept"]] + [estimates[c] for c in used])

    def loglik(b):
        s = 1 / (1 + np.exp(-(x @ b)))
        return float(np.sum(np.where(y == 1, np.log1p(-s ** t), t * np.log(s))))

    best = loglik(beta)
    for i in range(len(beta)):
        for h in (1e-3, -1e-3):
            step = beta.copy()
            step[i] += h
            assert loglik(step) <= best + 1e-9
