"""Shared SQL (DuckDB dialect) stating the study tables in the plainest way.

The SQL constants of the plan modules start with ``STUDY_CTES`` and add one
final ``SELECT``. They are written as direct per-entity window queries, the
brute-force reading of the rules, and serve as an independent statement of
what the Spark plans must return over the same input tables.
"""

from __future__ import annotations

STUDY_CTES = r"""
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(split_part(visit_date, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
               OR regexp_full_match(split_part(visit_date, ' ', 1), '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
             THEN try_strptime(replace(split_part(visit_date, ' ', 1), '/', '-'), '%Y-%m-%d')::DATE
        END AS vdate
    FROM nest_visits
),
cohort AS (
    SELECT visit_seq, nest_id AS entity_id, site, species, vdate AS visit_date,
           CAST(year(vdate) AS INTEGER) AS year,
           CASE WHEN starts_with(nest_id, 'I-') THEN 'inside' ELSE 'outside' END AS technique,
           nest_status, chick_status, young_count, fledged_count, observer, entered_at
    FROM parsed
    WHERE vdate >= DATE '2010-01-01'
      AND site IN (SELECT site FROM site_treatments)
),
staged AS (
    SELECT *,
        CASE WHEN chick_status IN ('Live Chicks', 'Fledged', 'Failed-Predation', 'Failed-Abandoned',
                                   'Failed-Weather', 'Failed-Flooded', 'Failed-Unknown', 'Unknown Outcome')
             THEN 'chick' ELSE 'nest' END AS stage
    FROM cohort
),
timed AS (
    SELECT *,
        bool_or(stage = 'chick') OVER (PARTITION BY entity_id) AS ever_chick,
        COALESCE(visit_date - lag(visit_date) OVER w, 0) AS exposure,
        row_number() OVER w = count(*) OVER (PARTITION BY entity_id, stage) AS is_last,
        max(visit_date) OVER (PARTITION BY entity_id, stage)
          - min(visit_date) OVER (PARTITION BY entity_id, stage) AS stage_days
    FROM staged
    WINDOW w AS (PARTITION BY entity_id, stage ORDER BY visit_date, visit_seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
flagged AS (
    SELECT *,
        CASE WHEN NOT is_last THEN NULL
             WHEN stage = 'nest' AND ever_chick THEN 's'
             WHEN stage = 'chick' AND chick_status = 'Fledged' THEN 's'
             WHEN stage = 'chick' AND chick_status IN ('Failed-Unknown', 'Unknown Outcome')
                  AND ((species = 'PIPL' AND stage_days > 27) OR (species = 'LETE' AND stage_days > 20))
                  THEN 's'
             ELSE CASE (CASE WHEN stage = 'nest' THEN nest_status ELSE chick_status END)
                      WHEN 'Failed-Predation' THEN 'p' WHEN 'Failed-Abandoned' THEN 'a'
                      WHEN 'Failed-Weather' THEN 'w' WHEN 'Failed-Flooded' THEN 'f'
                      WHEN 'Failed-Unknown' THEN 'u' WHEN 'Unknown Outcome' THEN 'u' END
        END AS flag
    FROM timed
),
intervals AS (
    SELECT f.stage, f.entity_id, f.species, f.site, f.year, f.technique, f.visit_date,
           CAST(dayofyear(f.visit_date) AS INTEGER) AS julian_day,
           CAST(f.exposure AS INTEGER) AS exposure,
           COALESCE(t.exterior_fence, 0) AS exterior_fence, COALESCE(t.entry_fence, 0) AS entry_fence,
           COALESCE(t.interior_fence, 0) AS interior_fence, COALESCE(t.lights, 0) AS lights,
           CAST(COALESCE(f.flag = 's', false) AS INTEGER) AS s,
           CAST(COALESCE(f.flag = 'p', false) AS INTEGER) AS p,
           CAST(COALESCE(f.flag = 'a', false) AS INTEGER) AS a,
           CAST(COALESCE(f.flag = 'w', false) AS INTEGER) AS w,
           CAST(COALESCE(f.flag = 'f', false) AS INTEGER) AS f,
           CAST(COALESCE(f.flag = 'u', false) AS INTEGER) AS u,
           COALESCE(c.ppt, 0) AS ppt, COALESCE(c.tmin, 0) AS tmin, COALESCE(c.tmean, 0) AS tmean,
           COALESCE(c.tmax, 0) AS tmax, COALESCE(c.dew, 0) AS dew,
           COALESCE(c.vpdmin, 0) AS vpdmin, COALESCE(c.vpdmax, 0) AS vpdmax,
           f.visit_seq
    FROM flagged f
    LEFT JOIN site_treatments t ON t.site = f.site AND t.year = f.year
    LEFT JOIN site_climate c ON c.site = f.site AND c.year = f.year
),
nest_intervals AS (SELECT * EXCLUDE (stage) FROM intervals WHERE stage = 'nest'),
chick_intervals AS (SELECT * EXCLUDE (stage) FROM intervals WHERE stage = 'chick'),
brood_ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY entity_id ORDER BY visit_date, visit_seq) AS rn,
        count(*) OVER (PARTITION BY entity_id) AS n
    FROM cohort WHERE chick_status IS NOT NULL
),
brood_groups AS (
    SELECT entity_id,
        max(CASE WHEN rn = 1 THEN species END) AS species,
        max(CASE WHEN rn = 1 THEN site END) AS site,
        max(CASE WHEN rn = 1 THEN technique END) AS technique,
        min(visit_date) AS first_date, max(visit_date) AS last_date,
        CAST(max(visit_date) - min(visit_date) AS INTEGER) AS exposure,
        max(CASE WHEN rn = n THEN chick_status END) AS raw_status,
        max(young_count) AS y, max(fledged_count) AS fl
    FROM brood_ranked GROUP BY entity_id
),
brood_status AS (
    SELECT *,
        (species = 'PIPL' AND exposure > 27) OR (species = 'LETE' AND exposure > 20) AS over,
        CASE WHEN (species = 'PIPL' AND exposure > 27) OR (species = 'LETE' AND exposure > 20)
             THEN 'Fledged' ELSE raw_status END AS status
    FROM brood_groups
),
brood_ratio AS (
    SELECT *,
        -- IEEE ratio with a missing maximum standing for minus infinity
        CASE
            WHEN y IS NULL AND fl IS NULL THEN 'nan'::DOUBLE
            WHEN y IS NULL THEN CASE WHEN fl >= 0 THEN -0.0 ELSE 0.0 END
            WHEN fl IS NULL THEN CASE WHEN y > 0 THEN '-inf'::DOUBLE WHEN y < 0 THEN 'inf'::DOUBLE
                                      ELSE '-inf'::DOUBLE END
            WHEN y = 0 THEN CASE WHEN fl > 0 THEN 'inf'::DOUBLE WHEN fl < 0 THEN '-inf'::DOUBLE
                                 ELSE 'nan'::DOUBLE END
            ELSE fl::DOUBLE / y::DOUBLE
        END AS r
    FROM brood_status WHERE status = 'Fledged'
),
broods AS (
    SELECT b.entity_id, b.species, b.site, b.technique, b.first_date, b.last_date,
        CAST(dayofyear(b.first_date) AS INTEGER) AS julian_day, b.exposure,
        b.y AS max_chicks,
        CASE WHEN isnan(r) THEN 0.0 WHEN r >= 1 THEN 1.0 WHEN r <= 0 THEN 0.0 ELSE r END AS proportion,
        CASE WHEN isnan(r) THEN 'Good' WHEN r > 1 THEN 'Above 1' WHEN r < 0 THEN 'Negative'
             ELSE 'Good' END AS prop_flag,
        CAST(year(b.first_date) AS INTEGER) AS year,
        COALESCE(t.exterior_fence, 0) AS exterior_fence, COALESCE(t.entry_fence, 0) AS entry_fence,
        COALESCE(t.interior_fence, 0) AS interior_fence, COALESCE(t.lights, 0) AS lights
    FROM brood_ratio b
    LEFT JOIN site_treatments t ON t.site = b.site AND t.year = year(b.first_date)
),
clean_nest_intervals AS (
    SELECT * FROM nest_intervals WHERE entity_id IN (
        SELECT entity_id FROM nest_intervals GROUP BY entity_id HAVING bool_or(s + p + a + w + f + u = 1))
),
clean_chick_intervals AS (
    SELECT * FROM chick_intervals WHERE entity_id IN (
        SELECT entity_id FROM chick_intervals GROUP BY entity_id HAVING bool_or(s + p + a + w + f + u = 1))
),
nest_audit AS (
    SELECT entity_id,
        CAST(arg_max_null(s + p + a + w + f + u, (visit_date, visit_seq, s + p + a + w + f + u)) AS INTEGER) AS last_fate,
        CAST(sum(s + p + a + w + f + u)
             - arg_max_null(s + p + a + w + f + u, (visit_date, visit_seq, s + p + a + w + f + u)) AS BIGINT) AS prev_fate_sum
    FROM clean_nest_intervals GROUP BY entity_id
)
"""
