"""A corrected copy of the study's inputs, with what can't be corrected set aside."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sojourn.operators.repair import repair_visits, unrepairable_visits
from sojourn.plans.inputs import CLIMATE, TREATMENTS, VISITS, StudyInputs, table_path
from sojourn.sources.schemas import RAW_VISIT_SCHEMA
from sojourn.sources.store import work_root

QUARANTINE = "unreadable_visits"


def repair_inputs(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the repaired log, both panels and the quarantined records to the new folder ``out_dir``.

    The preparation jobs take ``out_dir`` as their input folder.
    """
    inputs = StudyInputs.load(spark, data_dir)
    raw = inputs.raw.select(*RAW_VISIT_SCHEMA.fieldNames())
    for name, rows in ((VISITS, repair_visits(raw, inputs.treatments, inputs.spec)),
                       (QUARANTINE, unrepairable_visits(raw)),
                       (TREATMENTS, inputs.treatments), (CLIMATE, inputs.climate)):
        rows.write.parquet(table_path(out_dir, name))


def repaired_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the inputs into a new folder and return the repaired log as stored there."""
    out_dir = f"{work_root(spark)}/repaired-{uuid.uuid4().hex[:12]}"
    repair_inputs(spark, data_dir, out_dir)
    return spark.read.schema(RAW_VISIT_SCHEMA).parquet(table_path(out_dir, VISITS))


_SQUASHED = r"lower(regexp_replace({}, '[\s\p{{Z}}\x{{FEFF}}]+', '', 'g'))"
REPAIRED_VISIT_LOG_SQL = r"""
WITH texts(kind, text) AS (VALUES
    ('species', 'PIPL'), ('species', 'LETE'), ('chick', 'Live Chicks'), ('chick', 'Fledged'),
    ('both', 'Failed-Predation'), ('both', 'Failed-Abandoned'), ('both', 'Failed-Weather'),
    ('both', 'Failed-Flooded'), ('both', 'Failed-Unknown'), ('both', 'Unknown Outcome')
), cut AS (
    SELECT DISTINCT *, split_part(visit_date, ' ', 1) AS part FROM nest_visits
), dated AS (
    SELECT *, CASE WHEN regexp_full_match(part, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(part, '%Y-%m-%d')
                   WHEN regexp_full_match(part, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(part, '%Y/%m/%d')
                   WHEN regexp_full_match(part, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(part, '%m/%d/%Y')
              END AS day
    FROM cut
)
SELECT visit_seq, upper(regexp_replace(nest_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS nest_id,
       CASE WHEN site IN (SELECT site FROM site_treatments) THEN site
            ELSE COALESCE((SELECT min(t.site) FROM site_treatments t WHERE SQUASHED(t.site) = SQUASHED(d.site)), site)
       END AS site,
       COALESCE((SELECT min(text) FROM texts WHERE kind = 'species' AND SQUASHED(text) = SQUASHED(d.species)),
                species) AS species,
       strftime(day, '%Y-%m-%d') AS visit_date,
       COALESCE((SELECT min(text) FROM texts WHERE kind = 'both' AND SQUASHED(text) = SQUASHED(d.nest_status)),
                nest_status) AS nest_status,
       COALESCE((SELECT min(text) FROM texts WHERE kind IN ('both', 'chick')
                 AND SQUASHED(text) = SQUASHED(d.chick_status)), chick_status) AS chick_status,
       egg_count, young_count, fledged_count, gps_lat, gps_lon, observer, notes, entered_at
FROM dated d WHERE day IS NOT NULL
"""
for _name in ("t.site", "d.site", "text", "d.species", "d.nest_status", "d.chick_status"):
    REPAIRED_VISIT_LOG_SQL = REPAIRED_VISIT_LOG_SQL.replace(f"SQUASHED({_name})", _SQUASHED.format(_name))
