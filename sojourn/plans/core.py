"""The model-ready tables and the log reading behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators.cohort import drop_accounting, quarantine_bad_dates
from sojourn.plans.inputs import StudyInputs
from sojourn.plans.sqlbase import STUDY_CTES
from sojourn.sources.schemas import BROOD_SCHEMA, INTERVAL_SCHEMA
from sojourn.sources.store import TableStore


def written(spark: SparkSession, data_dir: str, df: DataFrame, table: str, schema=None) -> DataFrame:
    """Write ``df`` as the new version of ``table`` and return what was written."""
    store = TableStore.for_input(spark, data_dir, "tables")
    store.write(df, table)
    return store.read(table, schema)

TYPED_COLUMNS = ("visit_seq", "entity_id", "site", "species", "visit_date", "nest_status",
                 "chick_status", "young_count", "fledged_count", "entered_at")


def typed_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log with engine column names and a typed visit date; text left as stored."""
    return StudyInputs.load(spark, data_dir).typed.select(*TYPED_COLUMNS)


def cohort_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits from the first study year on, at exact study sites, with year and technique."""
    return StudyInputs.load(spark, data_dir).cohort_rows()


def cohort_drop_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cohort rule (bad date, early year, other site) and rows kept."""
    inputs = StudyInputs.load(spark, data_dir)
    return drop_accounting(inputs.typed, inputs.treatments, inputs.spec)


def unparseable_visit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows whose visit date cannot be read, written to a side table for correction at the source."""
    return written(spark, data_dir, quarantine_bad_dates(StudyInputs.load(spark, data_dir).raw),
                   "unparseable_visit_dates")


def nest_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest-stage intervals: days at risk, terminal flag and covariates per nest visit; written."""
    return written(spark, data_dir, StudyInputs.load(spark, data_dir).nest_intervals(),
                   "nest_intervals", INTERVAL_SCHEMA)


def chick_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chick-stage intervals, with the species rule that rescues long unknown outcomes; written."""
    return written(spark, data_dir, StudyInputs.load(spark, data_dir).chick_intervals(),
                   "chick_intervals", INTERVAL_SCHEMA)


def brood_success_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per successful brood with its fledging proportion and treatment flags; written."""
    return written(spark, data_dir, StudyInputs.load(spark, data_dir).broods(), "broods",
                   BROOD_SCHEMA)


def brood_table_blank_as_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brood table where a blank chick status counts as missing."""
    return StudyInputs.load(spark, data_dir).broods(blank_as_missing=True)


def site_year_hatch_predation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hatched and predated nests and exposure days by site, year and predator lights."""
    nest = StudyInputs.load(spark, data_dir).nest_intervals()
    return hatch_predation_by_site_year(nest)


def hatch_predation_by_site_year(nest: DataFrame) -> DataFrame:
    """Sum hatch and predation flags and exposure by site, year and lights."""
    return (nest.groupBy("site", "year", "lights")
            .agg(F.sum("s").cast("bigint").alias("hatched"),
                 F.sum("p").cast("bigint").alias("predated"),
                 F.sum("exposure").cast("bigint").alias("exposure_days")))


TYPED_VISIT_LOG_SQL = STUDY_CTES + """
SELECT visit_seq, nest_id AS entity_id, site, species, vdate AS visit_date, nest_status,
       chick_status, young_count, fledged_count, entered_at
FROM parsed
"""
COHORT_VISITS_SQL = STUDY_CTES + """
SELECT visit_seq, entity_id, site, species, visit_date, year, technique, nest_status,
       chick_status, young_count, fledged_count
FROM cohort
"""
COHORT_DROP_ACCOUNTING_SQL = STUDY_CTES + """
, labelled AS (
    SELECT CASE WHEN vdate IS NULL THEN 'bad_date'
                WHEN year(vdate) < 2010 THEN 'before_2010'
                WHEN site IS NULL OR site NOT IN (SELECT site FROM site_treatments) THEN 'other_site'
                ELSE 'kept' END AS reason
    FROM parsed
), reasons(reason) AS (VALUES ('bad_date'), ('before_2010'), ('other_site'), ('kept'))
SELECT r.reason, CAST(count(l.reason) AS BIGINT) AS rows
FROM reasons r LEFT JOIN labelled l ON l.reason = r.reason
GROUP BY r.reason
"""
UNPARSEABLE_VISIT_DATES_SQL = STUDY_CTES + """
SELECT visit_seq, nest_id, site, visit_date AS raw_date, entered_at FROM parsed WHERE vdate IS NULL
"""
NEST_INTERVAL_TABLE_SQL = STUDY_CTES + "SELECT * FROM nest_intervals"
CHICK_INTERVAL_TABLE_SQL = STUDY_CTES + "SELECT * FROM chick_intervals"
BROOD_SUCCESS_TABLE_SQL = STUDY_CTES + "SELECT * FROM broods"
BROOD_TABLE_BLANK_AS_MISSING_SQL = STUDY_CTES.replace(
    "FROM cohort WHERE chick_status IS NOT NULL",
    "FROM cohort WHERE chick_status IS NOT NULL AND chick_status <> ''",
) + "SELECT * FROM broods"
SITE_YEAR_HATCH_PREDATION_SQL = STUDY_CTES + """
SELECT site, year, lights, CAST(sum(s) AS BIGINT) AS hatched, CAST(sum(p) AS BIGINT) AS predated,
       CAST(sum(exposure) AS BIGINT) AS exposure_days
FROM nest_intervals GROUP BY site, year, lights
"""
