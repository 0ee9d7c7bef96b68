"""Stage assignment, running exposure and per-entity outcomes over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators import stages as st
from sojourn.operators.intervals import assign_stage
from sojourn.plans.inputs import StudyInputs
from sojourn.plans.sqlbase import STUDY_CTES


def visit_stage_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort visit with its life stage and whether its nest ever reached chicks."""
    staged = StudyInputs.load(spark, data_dir).staged
    return staged.select("visit_seq", "entity_id", "visit_date", "stage", "ever_chick")


def stage_exposure_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit and stage: days since the previous visit, running total and last-visit mark."""
    staged = StudyInputs.load(spark, data_dir).staged
    return staged.select("visit_seq", "entity_id", "stage", "visit_date", "exposure",
                         "cumulative_exposure", "is_last")


def nest_stage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nest-stage outcome per nest with its rows and days at risk."""
    nest = StudyInputs.load(spark, data_dir).nest_intervals()
    return st.stage_outcomes(nest, "hatch", "nest_rows")


def chick_stage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chick-stage outcome per brood, before and after the long-unknown rule."""
    inputs = StudyInputs.load(spark, data_dir)
    return st.chick_outcomes(inputs.staged, inputs.spec).drop("last_species")


def unknown_rescue_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broods whose unknown final status counts as success because they were followed long enough."""
    inputs = StudyInputs.load(spark, data_dir)
    outcomes = st.chick_outcomes(inputs.staged, inputs.spec)
    return (outcomes.where((F.col("raw_outcome") == "unknown") & (F.col("outcome") == "success"))
            .select("entity_id", F.col("last_species").alias("species"), "exposure_days"))


def stage_reversion_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nests with a nest-stage row after a chick-stage row."""
    return st.stage_reversions(StudyInputs.load(spark, data_dir).staged)


def chick_only_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nests first seen with chicks: chick rows only, no nest-stage history."""
    return st.chick_only(assign_stage(StudyInputs.load(spark, data_dir).cohort))


def fully_censored_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities per stage with no terminal event, and their days at risk."""
    return st.censored_by_stage(StudyInputs.load(spark, data_dir).all_intervals())


def flag_placement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage-entities with misplaced outcome flags; empty on well-formed tables."""
    return st.misplaced_flags(StudyInputs.load(spark, data_dir).all_intervals())


VISIT_STAGE_ASSIGNMENT_SQL = STUDY_CTES + """
SELECT visit_seq, entity_id, visit_date, stage, ever_chick FROM timed
"""
STAGE_EXPOSURE_RUNNING_SQL = STUDY_CTES + """
SELECT visit_seq, entity_id, stage, visit_date, CAST(exposure AS INTEGER) AS exposure,
       CAST(visit_date - min(visit_date) OVER (PARTITION BY entity_id, stage) AS BIGINT) AS cumulative_exposure,
       is_last
FROM timed
"""
_OUTCOME_CASE = """CASE WHEN max(s) = 1 THEN '{success}' WHEN max(p) = 1 THEN 'predation'
            WHEN max(a) = 1 THEN 'abandoned' WHEN max(w) = 1 THEN 'weather'
            WHEN max(f) = 1 THEN 'flooded' WHEN max(u) = 1 THEN 'unknown' ELSE 'censored' END"""
NEST_STAGE_OUTCOMES_SQL = STUDY_CTES + f"""
SELECT entity_id, {_OUTCOME_CASE.format(success='hatch')} AS outcome,
       CAST(count(*) AS BIGINT) AS nest_rows, CAST(sum(exposure) AS BIGINT) AS exposure_days
FROM nest_intervals GROUP BY entity_id
"""
CHICK_STAGE_OUTCOMES_SQL = STUDY_CTES + """
, raw AS (
    SELECT entity_id, exposure, flag,
        CASE WHEN NOT is_last THEN NULL WHEN chick_status = 'Fledged' THEN 's'
             WHEN chick_status = 'Failed-Predation' THEN 'p' WHEN chick_status = 'Failed-Abandoned' THEN 'a'
             WHEN chick_status = 'Failed-Weather' THEN 'w' WHEN chick_status = 'Failed-Flooded' THEN 'f'
             WHEN chick_status IN ('Failed-Unknown', 'Unknown Outcome') THEN 'u' END AS raw_flag
    FROM flagged WHERE stage = 'chick'
), named AS (
    SELECT entity_id, exposure,
        CASE flag WHEN 's' THEN 'success' WHEN 'p' THEN 'predation' WHEN 'a' THEN 'abandoned'
                  WHEN 'w' THEN 'weather' WHEN 'f' THEN 'flooded' WHEN 'u' THEN 'unknown' END AS o,
        CASE raw_flag WHEN 's' THEN 'success' WHEN 'p' THEN 'predation' WHEN 'a' THEN 'abandoned'
                  WHEN 'w' THEN 'weather' WHEN 'f' THEN 'flooded' WHEN 'u' THEN 'unknown' END AS ro
    FROM raw
)
SELECT entity_id, COALESCE(max(o), 'censored') AS outcome, COALESCE(max(ro), 'censored') AS raw_outcome,
       CAST(count(*) AS BIGINT) AS chick_rows, CAST(sum(exposure) AS BIGINT) AS exposure_days
FROM named GROUP BY entity_id
"""
UNKNOWN_RESCUE_CASES_SQL = STUDY_CTES + """
SELECT entity_id, species, CAST(stage_days AS BIGINT) AS exposure_days
FROM flagged
WHERE stage = 'chick' AND is_last AND flag = 's'
  AND chick_status IN ('Failed-Unknown', 'Unknown Outcome')
"""
STAGE_REVERSION_ENTITIES_SQL = STUDY_CTES + """
, firsts AS (
    SELECT entity_id, min((visit_date, visit_seq)) AS fc, count(*) AS chick_rows
    FROM staged WHERE stage = 'chick' GROUP BY entity_id
)
SELECT f.entity_id, CAST(f.chick_rows AS BIGINT) AS chick_rows, CAST(count(*) AS BIGINT) AS reverted_rows
FROM staged s JOIN firsts f ON s.entity_id = f.entity_id
WHERE s.stage = 'nest' AND (s.visit_date, s.visit_seq) > f.fc
GROUP BY f.entity_id, f.chick_rows
"""
CHICK_ONLY_ENTITIES_SQL = STUDY_CTES + """
SELECT entity_id, CAST(count(*) AS BIGINT) AS chick_rows FROM staged GROUP BY entity_id
HAVING bool_and(stage = 'chick')
"""
FULLY_CENSORED_ENTITIES_SQL = STUDY_CTES + """
SELECT stage, entity_id, CAST(count(*) AS BIGINT) AS rows, CAST(sum(exposure) AS BIGINT) AS exposure_days
FROM intervals GROUP BY stage, entity_id HAVING NOT bool_or(s + p + a + w + f + u = 1)
"""
FLAG_PLACEMENT_CHECK_SQL = STUDY_CTES + """
SELECT stage, entity_id, CAST(sum(CASE WHEN s + p + a + w + f + u >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS flagged_rows
FROM intervals GROUP BY stage, entity_id
HAVING max(s + p + a + w + f + u) > 1
    OR sum(CASE WHEN s + p + a + w + f + u = 1 THEN 1 ELSE 0 END) >= 2
    OR min(CASE WHEN s + p + a + w + f + u = 1 THEN (visit_date, visit_seq) END) < max((visit_date, visit_seq))
"""
