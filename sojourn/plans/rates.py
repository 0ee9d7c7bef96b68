"""Survival and failure rates, the BACI contrast and the logistic-exposure fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sojourn.operators import rates as rt
from sojourn.operators.survival_model import fit_logistic_exposure
from sojourn.plans.inputs import StudyInputs
from sojourn.plans.sqlbase import STUDY_CTES


def site_year_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals, entities, days at risk and events by cause per stage, site and year."""
    return rt.stage_site_year_summary(StudyInputs.load(spark, data_dir).all_intervals())


def daily_failure_rate_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mayfield daily failure rates by cause, stage, site and year, before cleaning."""
    return rt.failure_rates_by_cause(StudyInputs.load(spark, data_dir).all_intervals())


def treatment_daily_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily survival with each predator treatment on and off, per stage."""
    inputs = StudyInputs.load(spark, data_dir)
    return rt.survival_by_treatment(inputs.all_intervals(), inputs.spec)


def technique_daily_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily survival by stage, species and monitoring technique."""
    intervals = StudyInputs.load(spark, data_dir).all_intervals()
    return rt.survival_by(intervals, ["stage", "species", "technique"])


def seasonal_daily_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily failure rate by stage, species and week of the year."""
    return rt.seasonal_failure(StudyInputs.load(spark, data_dir).all_intervals())


def before_after_lights_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """BACI contrast of nest daily failure for predator lights (2010-2015 vs 2020-2025)."""
    inputs = StudyInputs.load(spark, data_dir)
    return rt.baci_contrast(inputs.nest_intervals(), inputs.treatments, "lights",
                            (2010, 2015), (2020, 2025), inputs.spec)


def site_year_daily_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily survival per stage, site and year with the site-year's treatment flags: the BACI panel."""
    inputs = StudyInputs.load(spark, data_dir)
    return rt.survival_by(inputs.all_intervals(), ["stage", "site", "year", *inputs.spec.treatments])


def apparent_vs_mayfield_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apparent success of known-fate entities beside Mayfield daily survival, per stage and species."""
    return rt.apparent_and_mayfield(StudyInputs.load(spark, data_dir).all_intervals())


LOGISTIC_SCHEMA = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()),
])


def logistic_exposure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic-exposure fit of daily survival on the four treatments, per stage."""
    inputs = StudyInputs.load(spark, data_dir)
    intervals = inputs.all_intervals()
    covariates = list(inputs.spec.treatments)
    fits = fit_logistic_exposure(intervals, covariates, rt.failures() == 1, by="stage")
    rows = [(stage, term, fits.get(stage, {}).get(term))
            for stage in ("nest", "chick") for term in ["intercept", *covariates]]
    return spark.createDataFrame(rows, LOGISTIC_SCHEMA)


SITE_YEAR_STAGE_SUMMARY_SQL = STUDY_CTES + """
SELECT stage, site, year, CAST(count(*) AS BIGINT) AS intervals, CAST(count(DISTINCT entity_id) AS BIGINT) AS entities,
       CAST(sum(exposure) AS BIGINT) AS exposure_days,
       CAST(sum(s) AS BIGINT) AS s, CAST(sum(p) AS BIGINT) AS p, CAST(sum(a) AS BIGINT) AS a,
       CAST(sum(w) AS BIGINT) AS w, CAST(sum(f) AS BIGINT) AS f, CAST(sum(u) AS BIGINT) AS u
FROM intervals GROUP BY stage, site, year
"""
DAILY_FAILURE_RATE_BY_CAUSE_SQL = STUDY_CTES + """
, g AS (
    SELECT stage, site, year, sum(exposure) AS x, sum(p) AS p, sum(a) AS a, sum(w) AS w, sum(f) AS f, sum(u) AS u
    FROM intervals GROUP BY stage, site, year
), c AS (
    SELECT stage, site, year, x, 'p' AS cause, p AS events FROM g
    UNION ALL SELECT stage, site, year, x, 'a', a FROM g
    UNION ALL SELECT stage, site, year, x, 'w', w FROM g
    UNION ALL SELECT stage, site, year, x, 'f', f FROM g
    UNION ALL SELECT stage, site, year, x, 'u', u FROM g
    UNION ALL SELECT stage, site, year, x, 'all', p + a + w + f + u FROM g
)
SELECT stage, site, year, cause, CAST(events AS BIGINT) AS events, CAST(x AS BIGINT) AS exposure_days,
       CASE WHEN x > 0 THEN events::DOUBLE / x END AS daily_rate
FROM c
"""
TREATMENT_DAILY_SURVIVAL_SQL = STUDY_CTES + """
, t AS (
    SELECT stage, 'exterior_fence' AS treatment, exterior_fence AS value, exposure, p + a + w + f + u AS fl, s FROM intervals
    UNION ALL SELECT stage, 'entry_fence', entry_fence, exposure, p + a + w + f + u, s FROM intervals
    UNION ALL SELECT stage, 'interior_fence', interior_fence, exposure, p + a + w + f + u, s FROM intervals
    UNION ALL SELECT stage, 'lights', lights, exposure, p + a + w + f + u, s FROM intervals
)
SELECT stage, treatment, value, CAST(sum(exposure) AS BIGINT) AS exposure_days,
       CAST(sum(fl) AS BIGINT) AS failures, CAST(sum(s) AS BIGINT) AS successes,
       CASE WHEN sum(exposure) > 0 THEN 1 - sum(fl)::DOUBLE / sum(exposure) END AS daily_survival
FROM t GROUP BY stage, treatment, value
"""
TECHNIQUE_DAILY_SURVIVAL_SQL = STUDY_CTES + """
SELECT stage, species, technique, CAST(sum(exposure) AS BIGINT) AS exposure_days,
       CAST(sum(p + a + w + f + u) AS BIGINT) AS failures, CAST(sum(s) AS BIGINT) AS successes,
       CASE WHEN sum(exposure) > 0 THEN 1 - sum(p + a + w + f + u)::DOUBLE / sum(exposure) END AS daily_survival
FROM intervals GROUP BY stage, species, technique
"""
SEASONAL_DAILY_FAILURE_SQL = STUDY_CTES + """
SELECT stage, species, CAST((julian_day - 1) // 7 + 1 AS INTEGER) AS week,
       CAST(sum(exposure) AS BIGINT) AS exposure_days, CAST(sum(p + a + w + f + u) AS BIGINT) AS failures,
       CASE WHEN sum(exposure) > 0 THEN sum(p + a + w + f + u)::DOUBLE / sum(exposure) END AS daily_rate
FROM intervals GROUP BY stage, species, 3
"""
BEFORE_AFTER_LIGHTS_CONTRAST_SQL = STUDY_CTES + """
, treated AS (
    SELECT site, COALESCE(bool_or(lights = 1 AND year BETWEEN 2020 AND 2025), false) AS treated
    FROM site_treatments GROUP BY site
), cells AS (
    SELECT t.treated, CASE WHEN n.year BETWEEN 2010 AND 2015 THEN 'before'
                           WHEN n.year BETWEEN 2020 AND 2025 THEN 'after' END AS period,
           sum(n.p + n.a + n.w + n.f + n.u) AS e, sum(n.exposure) AS x
    FROM nest_intervals n JOIN treated t ON n.site = t.site GROUP BY 1, 2
), r AS (
    SELECT
      (SELECT CASE WHEN x > 0 THEN e::DOUBLE / x END FROM cells WHERE treated AND period = 'before') AS treated_before,
      (SELECT CASE WHEN x > 0 THEN e::DOUBLE / x END FROM cells WHERE treated AND period = 'after') AS treated_after,
      (SELECT CASE WHEN x > 0 THEN e::DOUBLE / x END FROM cells WHERE NOT treated AND period = 'before') AS control_before,
      (SELECT CASE WHEN x > 0 THEN e::DOUBLE / x END FROM cells WHERE NOT treated AND period = 'after') AS control_after
)
SELECT *, (treated_after - treated_before) - (control_after - control_before) AS contrast FROM r
"""
APPARENT_VS_MAYFIELD_SUCCESS_SQL = STUDY_CTES + """
, per_entity AS (
    SELECT stage, entity_id, arg_max_null(species, (visit_date, visit_seq)) AS species,
           max(s) AS success, max(p + a + w + f + u) AS failed,
           sum(exposure) AS exposure, sum(p + a + w + f + u) AS failures
    FROM intervals GROUP BY stage, entity_id
)
SELECT stage, species, CAST(count(*) AS BIGINT) AS entities,
       CAST(sum(CASE WHEN success = 1 OR failed >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS known_fate,
       CASE WHEN sum(CASE WHEN success = 1 OR failed >= 1 THEN 1 ELSE 0 END) > 0
            THEN sum(success)::DOUBLE / sum(CASE WHEN success = 1 OR failed >= 1 THEN 1 ELSE 0 END) END
            AS apparent_success,
       CAST(sum(exposure) AS BIGINT) AS exposure_days, CAST(sum(failures) AS BIGINT) AS failures,
       CASE WHEN sum(exposure) > 0 THEN 1 - sum(failures)::DOUBLE / sum(exposure) END AS daily_survival
FROM per_entity GROUP BY stage, species
"""
SITE_YEAR_DAILY_SURVIVAL_SQL = STUDY_CTES + """
SELECT stage, site, year, exterior_fence, entry_fence, interior_fence, lights,
       CAST(sum(exposure) AS BIGINT) AS exposure_days, CAST(sum(p + a + w + f + u) AS BIGINT) AS failures,
       CAST(sum(s) AS BIGINT) AS successes,
       CASE WHEN sum(exposure) > 0 THEN 1 - sum(p + a + w + f + u)::DOUBLE / sum(exposure) END AS daily_survival
FROM intervals GROUP BY stage, site, year, exterior_fence, entry_fence, interior_fence, lights
"""
