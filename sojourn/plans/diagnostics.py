"""Log and panel diagnostics over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators import diagnostics as dx
from sojourn.plans.inputs import StudyInputs
from sojourn.plans.sqlbase import STUDY_CTES


def repeated_visit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids stored more than once in the log, with their number of copies."""
    return dx.repeated_records(StudyInputs.load(spark, data_dir).raw)


def same_day_repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest-days with several distinct records; the largest record id decides the last status."""
    return dx.same_day_repeats(StudyInputs.load(spark, data_dir).cohort)


def unrecognized_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status texts no outcome rule matches exactly, with the recognised text they resemble."""
    inputs = StudyInputs.load(spark, data_dir)
    return dx.unrecognized_statuses(inputs.raw, inputs.spec)


def near_miss_site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site names that are not exact study sites, and the study site each resembles."""
    inputs = StudyInputs.load(spark, data_dir)
    return dx.near_miss_sites(inputs.raw, inputs.treatments, inputs.spec)


def nest_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest codes typed several ways by case or surrounding white space."""
    return dx.id_variants(StudyInputs.load(spark, data_dir).raw)


def reused_nest_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest codes used at several sites or in several years."""
    return dx.reused_ids(StudyInputs.load(spark, data_dir).cohort)


def panel_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel keys that are doubled or missing from the other panel; empty when consistent."""
    inputs = StudyInputs.load(spark, data_dir)
    return dx.panel_key_problems(inputs.treatments, inputs.climate)


def uncovered_site_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort site-years with no treatment or climate row."""
    inputs = StudyInputs.load(spark, data_dir)
    return dx.uncovered_site_years(inputs.cohort, inputs.treatments, inputs.climate, inputs.spec)


def monitoring_effort_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows, records, nests and observers per site and year of the cohort."""
    return dx.monitoring_effort(StudyInputs.load(spark, data_dir).cohort)


def largest_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty entities with the most cohort visits."""
    return dx.largest_histories(StudyInputs.load(spark, data_dir).cohort, 20)


def visits_per_entity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many entities have each number of cohort visits."""
    return dx.visits_histogram(StudyInputs.load(spark, data_dir).cohort)


def entry_lag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late records are keyed in, per visit year."""
    return dx.entry_lags(StudyInputs.load(spark, data_dir).typed)


def entity_span_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, first and last date, span and first species and site per cohort entity."""
    return dx.entity_spans(StudyInputs.load(spark, data_dir).cohort)


def observer_effort_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit rows, distinct records and nests per observer and visit year, over the whole log."""
    return dx.observer_effort(StudyInputs.load(spark, data_dir).typed)


def approx_distinct_nests_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and an approximate distinct-nest count (about 1% standard error) per site and year."""
    cohort = StudyInputs.load(spark, data_dir).cohort
    return (cohort.groupBy("site", "year")
            .agg(F.count("*").alias("visits"),
                 F.approx_count_distinct("entity_id", rsd=0.01).cast("double").alias("nests_estimate")))


REPEATED_VISIT_RECORDS_SQL = """
SELECT visit_seq, CAST(count(*) AS BIGINT) AS copies FROM nest_visits GROUP BY visit_seq HAVING count(*) >= 2
"""
SAME_DAY_REPEAT_VISITS_SQL = STUDY_CTES + """
SELECT entity_id, visit_date, CAST(count(DISTINCT visit_seq) AS BIGINT) AS visits,
       max(visit_seq) AS last_visit_seq
FROM cohort GROUP BY entity_id, visit_date HAVING count(DISTINCT visit_seq) >= 2
"""
UNRECOGNIZED_STATUS_VALUES_SQL = r"""
WITH pairs AS (
    SELECT 'nest_status' AS "column", nest_status AS value FROM nest_visits
    UNION ALL SELECT 'chick_status', chick_status FROM nest_visits
), vocab("column", text) AS (VALUES
    ('chick_status', 'Live Chicks'), ('chick_status', 'Fledged'),
    ('chick_status', 'Failed-Predation'), ('chick_status', 'Failed-Abandoned'),
    ('chick_status', 'Failed-Weather'), ('chick_status', 'Failed-Flooded'),
    ('chick_status', 'Failed-Unknown'), ('chick_status', 'Unknown Outcome'),
    ('nest_status', 'Failed-Predation'), ('nest_status', 'Failed-Abandoned'),
    ('nest_status', 'Failed-Weather'), ('nest_status', 'Failed-Flooded'),
    ('nest_status', 'Failed-Unknown'), ('nest_status', 'Unknown Outcome')
), counted AS (
    SELECT p."column", p.value, CAST(count(*) AS BIGINT) AS rows FROM pairs p
    WHERE p.value IS NOT NULL AND p.value <> ''
      AND NOT EXISTS (SELECT 1 FROM vocab v WHERE v."column" = p."column" AND v.text = p.value)
    GROUP BY p."column", p.value
)
SELECT c."column", c.value, c.rows,
       (SELECT min(v.text) FROM vocab v WHERE v."column" = c."column"
          AND lower(regexp_replace(v.text, '[\s\p{Z}\x{FEFF}]+', '', 'g'))
            = lower(regexp_replace(c.value, '[\s\p{Z}\x{FEFF}]+', '', 'g'))) AS matches
FROM counted c
"""
NEAR_MISS_SITE_NAMES_SQL = r"""
WITH counted AS (
    SELECT site, CAST(count(*) AS BIGINT) AS rows FROM nest_visits
    WHERE site NOT IN (SELECT site FROM site_treatments) GROUP BY site
), sites AS (SELECT DISTINCT site FROM site_treatments)
SELECT c.site, c.rows,
       (SELECT min(s.site) FROM sites s
        WHERE lower(regexp_replace(s.site, '[\s\p{Z}\x{FEFF}]+', '', 'g'))
            = lower(regexp_replace(c.site, '[\s\p{Z}\x{FEFF}]+', '', 'g'))) AS matches
FROM counted c
"""
NEST_ID_VARIANTS_SQL = r"""
SELECT upper(regexp_replace(nest_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS normal_id,
       CAST(count(DISTINCT nest_id) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM nest_visits GROUP BY 1 HAVING count(DISTINCT nest_id) >= 2
"""
REUSED_NEST_IDS_SQL = STUDY_CTES + """
SELECT entity_id, CAST(count(DISTINCT site) AS BIGINT) AS sites,
       CAST(count(DISTINCT year) AS BIGINT) AS years, CAST(count(*) AS BIGINT) AS rows
FROM cohort GROUP BY entity_id HAVING count(DISTINCT site) >= 2 OR count(DISTINCT year) >= 2
"""
PANEL_KEY_CHECK_SQL = """
WITH t AS (SELECT site, year, count(*) AS n FROM site_treatments GROUP BY site, year),
     c AS (SELECT site, year, count(*) AS n FROM site_climate GROUP BY site, year),
     k AS (SELECT COALESCE(t.site, c.site) AS site, COALESCE(t.year, c.year) AS year,
                  COALESCE(t.n, 0) AS tn, COALESCE(c.n, 0) AS cn
           FROM t FULL OUTER JOIN c ON t.site = c.site AND t.year = c.year)
SELECT 'treatments' AS panel, site, year, CAST(tn AS BIGINT) AS rows FROM k WHERE tn > 1 OR (tn = 0 AND cn > 0)
UNION ALL
SELECT 'climate', site, year, CAST(cn AS BIGINT) FROM k WHERE cn > 1 OR (cn = 0 AND tn > 0)
"""
UNCOVERED_SITE_YEARS_SQL = STUDY_CTES + """
SELECT c.site, c.year, CAST(count(*) AS BIGINT) AS visits,
       NOT EXISTS (SELECT 1 FROM site_treatments t WHERE t.site = c.site AND t.year = c.year) AS no_treatment,
       NOT EXISTS (SELECT 1 FROM site_climate k WHERE k.site = c.site AND k.year = c.year) AS no_climate
FROM cohort c GROUP BY c.site, c.year
HAVING NOT EXISTS (SELECT 1 FROM site_treatments t WHERE t.site = c.site AND t.year = c.year)
    OR NOT EXISTS (SELECT 1 FROM site_climate k WHERE k.site = c.site AND k.year = c.year)
"""
MONITORING_EFFORT_BY_SITE_YEAR_SQL = STUDY_CTES + """
SELECT site, year, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT visit_seq) AS BIGINT) AS records,
       CAST(count(DISTINCT entity_id) AS BIGINT) AS nests, CAST(count(DISTINCT observer) AS BIGINT) AS observers
FROM cohort GROUP BY site, year
"""
LARGEST_HISTORIES_SQL = STUDY_CTES + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, entity_id) AS INTEGER) AS rank, entity_id,
       CAST(count(*) AS BIGINT) AS rows
FROM cohort GROUP BY entity_id ORDER BY rank LIMIT 20
"""
VISITS_PER_ENTITY_HISTOGRAM_SQL = STUDY_CTES + """
SELECT visits, CAST(count(*) AS BIGINT) AS entities
FROM (SELECT CAST(count(*) AS BIGINT) AS visits FROM cohort GROUP BY entity_id) GROUP BY visits
"""
ENTRY_LAG_SUMMARY_SQL = STUDY_CTES + """
, lags AS (
    SELECT CAST(year(vdate) AS INTEGER) AS year,
           CAST(CAST(timezone('UTC', entered_at) AS DATE) - vdate AS INTEGER) AS lag_days
    FROM parsed WHERE vdate IS NOT NULL
)
SELECT year, CAST(count(*) AS BIGINT) AS rows, CAST(sum(CASE WHEN lag_days > 30 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       max(lag_days) AS max_lag, CAST(median(lag_days) AS DOUBLE) AS median_lag
FROM lags GROUP BY year
"""
ENTITY_SPAN_SUMMARY_SQL = STUDY_CTES + """
SELECT entity_id, CAST(count(*) AS BIGINT) AS visits, min(visit_date) AS first_date, max(visit_date) AS last_date,
       CAST(max(visit_date) - min(visit_date) AS INTEGER) AS span_days,
       arg_min_null(species, (visit_date, visit_seq)) AS species, arg_min_null(site, (visit_date, visit_seq)) AS site
FROM cohort GROUP BY entity_id
"""
OBSERVER_EFFORT_BY_YEAR_SQL = STUDY_CTES + """
SELECT observer, CAST(year(vdate) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS visits,
       CAST(count(DISTINCT visit_seq) AS BIGINT) AS records, CAST(count(DISTINCT nest_id) AS BIGINT) AS nests
FROM parsed GROUP BY observer, year(vdate)
"""
