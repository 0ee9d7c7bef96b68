"""Questions about nests, pairs and sites that the model tables don't answer by themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators import nests
from sojourn.plans.inputs import StudyInputs
from sojourn.plans.sqlbase import STUDY_CTES


def productivity_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breeding pairs, fledged chicks and chicks fledged per pair, by site, year and species."""
    return nests.productivity(StudyInputs.load(spark, data_dir).cohort)


def double_coded_nests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nests that stand within 10 m of another active nest code, and so may be counted twice."""
    return nests.double_coded(nests.nest_positions(StudyInputs.load(spark, data_dir).cohort))


def lights_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest failure at lit sites against unlit ones, by years before and after the lights came."""
    inputs = StudyInputs.load(spark, data_dir)
    return nests.lights_event_study(inputs.nest_intervals(), inputs.treatments)


PRODUCTIVITY_BY_SITE_YEAR_SQL = STUDY_CTES + """, nests AS (
    SELECT site, year, species, entity_id, min(visit_date) AS first, max(visit_date) AS last,
           COALESCE(max(CASE WHEN fledged_count >= 0 THEN fledged_count END), 0) AS fledged
    FROM cohort GROUP BY ALL
), daily AS (
    SELECT site, year, species, CAST(day AS DATE) AS day, count(*) AS active
    FROM nests, LATERAL (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY)) AS day) GROUP BY ALL
), peaks AS (
    SELECT site, year, species, max(active) AS pairs, arg_min(day, (-active, day)) AS peak_date FROM daily GROUP BY ALL
), totals AS (
    SELECT site, year, species, count(*) AS nests, CAST(sum(fledged) AS BIGINT) AS fledged FROM nests GROUP BY ALL
)
SELECT p.site, p.year, p.species, pairs, peak_date, nests, fledged, fledged / pairs AS fledge_ratio
FROM peaks p JOIN totals t ON p.site = t.site AND p.year = t.year AND p.species IS NOT DISTINCT FROM t.species
"""
DOUBLE_CODED_NESTS_SQL = STUDY_CTES.replace("observer, entered_at", "observer, entered_at, gps_lat, gps_lon") + """, placed AS (
    SELECT entity_id AS nest_id, site, year, min(visit_date) AS first, max(visit_date) AS last,
           arg_min({'lat': gps_lat, 'lon': gps_lon}, (visit_date, visit_seq))
               FILTER (gps_lat BETWEEN -90 AND 90 AND gps_lon BETWEEN -180 AND 180) AS at
    FROM cohort GROUP BY ALL
), pairs AS (
    SELECT a.nest_id, a.site, a.year, b.nest_id AS other_id,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.at.lat - a.at.lat) / 2), 2)
               + cos(radians(a.at.lat)) * cos(radians(b.at.lat)) * pow(sin(radians(b.at.lon - a.at.lon) / 2), 2)))) AS m
    FROM placed a JOIN placed b ON a.site = b.site AND a.year = b.year AND a.nest_id <> b.nest_id
         AND a.first <= b.last AND b.first <= a.last
    WHERE a.at IS NOT NULL AND b.at IS NOT NULL
)
SELECT nest_id, site, year, arg_min(other_id, (m, other_id)) AS other_id, min(m) AS distance_m
FROM pairs WHERE m <= 10 GROUP BY ALL
"""
LIGHTS_EVENT_STUDY_SQL = STUDY_CTES + """, starts AS (
    SELECT site, min(CASE WHEN lights = 1 THEN year END) AS start FROM site_treatments GROUP BY site
), rates AS (
    SELECT CASE WHEN start IS NULL THEN 'all unlit' ELSE i.site END AS place, i.year, start,
           sum(p + a + w + f + u) / NULLIF(sum(exposure), 0) AS rate
    FROM nest_intervals i JOIN starts USING (site) GROUP BY ALL
)
SELECT l.year - l.start AS "offset", count(*) AS sites, avg(l.rate - c.rate) AS mean_difference
FROM rates l JOIN rates c ON l.year = c.year AND l.start IS NOT NULL AND c.start IS NULL
WHERE l.rate - c.rate IS NOT NULL GROUP BY ALL
"""
