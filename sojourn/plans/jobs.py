"""Preparation jobs that write the model tables, and updates of what they wrote.

All of them share one set of stored tables (``sojourn.sources.study_tables``): the
tables of a job change together once all are written, so a stopped run leaves the
previous ones in place and a rerun completes them without doubling anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.functions.outcomes import fate_sum
from sojourn.operators.broods import brood_table
from sojourn.operators.cleaning import (
    HAS_EVENT,
    audit_failures,
    audit_terminal_events,
    drop_fully_censored,
    summarize_columns,
)
from sojourn.operators.cohort import COHORT_COLUMNS
from sojourn.operators.intervals import CHICK, NEST, all_intervals
from sojourn.operators.merge import merge_new_records
from sojourn.plans.inputs import StudyInputs
from sojourn.plans.sqlbase import STUDY_CTES
from sojourn.sources.csv_files import read_csv, write_csv
from sojourn.sources.schemas import BROOD_SCHEMA, INTERVAL_SCHEMA, RAW_VISIT_SCHEMA
from sojourn.sources.store import TableStore, work_root
from sojourn.sources.study_tables import StudyTables
from sojourn.sources.visits import ROW_ID
from sojourn.spec import ENTITY

# Both stages are stored in one table, told apart by its first column.
INTERVALS, INTERVALS_CLEAN, BROODS = "intervals", "intervals_clean", "broods"
STAGED_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), *INTERVAL_SCHEMA.fields])
SCHEMAS = {INTERVALS: STAGED_SCHEMA, INTERVALS_CLEAN: STAGED_SCHEMA, BROODS: BROOD_SCHEMA}
# The five outputs: the table that holds each and its stage.
OUTPUTS = {
    "nest_intervals": (INTERVALS, NEST),
    "chick_intervals": (INTERVALS, CHICK),
    "nest_intervals_clean": (INTERVALS_CLEAN, NEST),
    "chick_intervals_clean": (INTERVALS_CLEAN, CHICK),
    "broods": (BROODS, None),
}
DEFAULT_CUT = datetime(2020, 1, 1, tzinfo=timezone.utc)


def stored_output(tables: StudyTables, output: str) -> DataFrame:
    """One of the five model tables as it is stored now."""
    table, stage = OUTPUTS[output]
    rows = tables.read(table, SCHEMAS[table])
    return rows if stage is None else rows.where(F.col("stage") == stage).drop("stage")


def clean_both(intervals: DataFrame) -> DataFrame:
    """Intervals of both stages without the entities that are fully censored in their stage."""
    return reduce(DataFrame.unionByName, [
        drop_fully_censored(intervals.where(F.col("stage") == stage)) for stage in (NEST, CHICK)])


def write_intervals(inputs: StudyInputs, tables: StudyTables) -> None:
    """Build both interval tables in one pass over the input and store them."""
    edition = tables.new_edition()
    tables.write(edition, INTERVALS, inputs.all_intervals())
    tables.publish(edition, [INTERVALS])


def write_tables(inputs: StudyInputs, cohort: DataFrame, tables: StudyTables, edition: int, names: Iterable[str]) -> None:
    """Write the tables ``names`` of ``cohort`` as part of an edition."""
    if INTERVALS in names or INTERVALS_CLEAN in names:
        intervals = tables.write(edition, INTERVALS, all_intervals(
            cohort, inputs.treatments, inputs.climate, inputs.spec, keep=(HAS_EVENT,), place=tables.place), placed=True)
        if INTERVALS_CLEAN in names:
            tables.write(edition, INTERVALS_CLEAN, clean_both(intervals).drop(HAS_EVENT), placed=True)
    if BROODS in names:
        tables.write(edition, BROODS, brood_table(cohort, inputs.treatments, inputs.spec))


def write_study_tables(inputs: StudyInputs, tables: StudyTables) -> None:
    """Store all five model tables, from one reading of the log."""
    edition = tables.new_edition()
    cohort = tables.keep(edition, "cohort", inputs.cohort.select(*COHORT_COLUMNS, ROW_ID))
    write_tables(inputs, cohort, tables, edition, SCHEMAS)
    tables.publish(edition, SCHEMAS)


def update_study_tables(inputs: StudyInputs, arrived: DataFrame, tables: StudyTables) -> DataFrame:
    """Bring the stored tables up to date with ``arrived``, rows that ``inputs.raw`` holds already.

    Only nests with arrived cohort rows are built again, from all their rows. All
    other stored rows stay where they are. Updating again with the same rows changes nothing.
    Returns the codes of the nests built again.
    """
    edition = tables.new_edition()
    touched = tables.keep(edition, "touched", inputs.with_raw(arrived).cohort.select(ENTITY).distinct())
    # At most as many numbers as there are buckets.
    buckets = [r[0] for r in touched.select(tables.bucket_of()).distinct().collect()]
    if not buckets:
        return touched
    own = inputs.raw.join(touched, F.col("nest_id") == F.col(ENTITY), "left_semi")
    cohort = tables.keep(edition, "cohort", inputs.with_raw(own).cohort.select(*COHORT_COLUMNS, ROW_ID))
    stored = [table for table in SCHEMAS if tables.exists(table)]
    write_tables(inputs, cohort, tables, edition, stored)
    tables.publish(edition, stored, buckets, "touched")
    return touched


def interval_stats(table: DataFrame, stage: str) -> DataFrame:
    """One row: the stage, its intervals, entities, events and days at risk."""
    return table.agg(
        F.lit(stage).alias("stage"),
        F.count("*").alias("intervals"),
        F.count_distinct("entity_id").alias("entities"),
        F.coalesce(F.sum(fate_sum()), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum("exposure"), F.lit(0)).cast("bigint").alias("exposure_days"))


def multinomial_prep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log and both panels, write the nest and chick interval tables, report them.

    One row per stage: intervals, entities, events and exposure days of the
    written table.
    """
    tables = StudyTables.for_input(spark, data_dir)
    write_intervals(StudyInputs.load(spark, data_dir), tables)
    return interval_stats(stored_output(tables, "nest_intervals"), NEST).unionByName(
        interval_stats(stored_output(tables, "chick_intervals"), CHICK))


def clean_and_audit(tables: StudyTables) -> DataFrame:
    """Clean the stored interval tables, write the clean tables and the nest audit; report counts.

    The audit is written for review and never stops the clean tables from
    being written.
    """
    edition = tables.new_edition()
    before = tables.read(INTERVALS, STAGED_SCHEMA)
    after = tables.write(edition, INTERVALS_CLEAN, clean_both(before))
    audit = tables.write(edition, "nest_audit", audit_terminal_events(after.where(F.col("stage") == NEST)))
    tables.write(edition, "nest_audit_summary", summarize_columns(audit, ["last_fate", "prev_fate_sum"]))
    tables.write(edition, "nest_audit_failures", audit_failures(audit))
    tables.publish(edition, [INTERVALS_CLEAN, "nest_audit", "nest_audit_summary", "nest_audit_failures"])

    def counted(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.groupBy("stage").agg(F.count("*").alias(f"rows_{suffix}"),
                                         F.count_distinct(ENTITY).alias(f"entities_{suffix}"))

    stages = tables.spark.createDataFrame([(NEST,), (CHICK,)], "stage string")
    return (stages.join(counted(before, "before"), "stage", "left").join(counted(after, "after"), "stage", "left")
            .fillna(0).select("stage", "rows_before", "rows_after",
                              (F.col("entities_before") - F.col("entities_after")).alias("entities_dropped")))


def clean_and_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and audit the stored interval tables; they are prepared first only if there are none."""
    tables = StudyTables.for_input(spark, data_dir)
    if not tables.exists(INTERVALS):
        write_intervals(StudyInputs.load(spark, data_dir), tables)
    return clean_and_audit(tables)


def output_counts(tables: StudyTables, without: DataFrame | None = None) -> dict[str, int]:
    """Rows of each stored output, leaving out the nests of ``without``."""
    counts = {}
    for table, schema in SCHEMAS.items():
        rows = tables.read(table, schema)
        if without is not None:
            rows = rows.join(without, ENTITY, "left_anti")
        stage = "stage" if "stage" in rows.columns else F.lit(None).cast("string").alias("stage")
        counts |= {(table, r["stage"]): r["count"] for r in rows.select(stage).groupBy("stage").count().collect()}
    return {output: counts.get(place, 0) for output, place in OUTPUTS.items()}


def prep_outputs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five model-ready tables from one reading of the input; report their row counts."""
    tables = StudyTables.for_input(spark, data_dir)
    write_study_tables(StudyInputs.load(spark, data_dir), tables)
    return spark.createDataFrame([*output_counts(tables).items()], "output string, rows bigint")


def keyed_since(inputs: StudyInputs, cut: datetime) -> DataFrame:
    return inputs.raw.where(F.col("entered_at") >= F.lit(cut))


def stored_before(spark: SparkSession, inputs: StudyInputs, cut: datetime) -> StudyTables:
    """A new set of stored tables, made from the records keyed before ``cut``."""
    tables = StudyTables(spark, f"{work_root(spark)}/season-{uuid.uuid4().hex[:12]}")
    write_study_tables(inputs.with_raw(inputs.raw.where(F.col("entered_at") < F.lit(cut))), tables)
    return tables


def season_update_run(spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Store the model tables of the records keyed before ``cut``, then update them with the later ones.

    One row per output: its rows before and after the update, and how many of them
    belong to nests that got no new cohort rows and so stayed as they were.
    """
    inputs = StudyInputs.load(spark, data_dir)
    tables = stored_before(spark, inputs, cut)
    before = output_counts(tables)
    touched = update_study_tables(inputs, keyed_since(inputs, cut), tables)
    after, kept = output_counts(tables), output_counts(tables, without=touched)
    return spark.createDataFrame([(k, before[k], after[k], kept[k]) for k in OUTPUTS],
                                 "output string, rows_before bigint, rows_after bigint, rows_kept bigint")


def incremental_interval_refresh(spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Build the tables from records keyed before ``cut``, update them with the later ones; return the nest table."""
    inputs = StudyInputs.load(spark, data_dir)
    tables = stored_before(spark, inputs, cut)
    update_study_tables(inputs, keyed_since(inputs, cut), tables)
    return stored_output(tables, "nest_intervals")


def update_job(spark: SparkSession, data_dir: str, cut: datetime = DEFAULT_CUT) -> DataFrame:
    """Update what ``prep_outputs_run`` stored for this folder with records keyed since ``cut``; report row counts."""
    inputs, tables = StudyInputs.load(spark, data_dir), StudyTables.for_input(spark, data_dir)
    update_study_tables(inputs, keyed_since(inputs, cut), tables)
    return spark.createDataFrame([*output_counts(tables).items()], "output string, rows bigint")


def csv_study_job(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole preparation from CSV exports to CSV tables; one row of totals for each output.

    ``csv_dir`` holds ``nest_visits.csv``, ``site_treatments.csv`` and ``site_climate.csv``.
    The tables go to ``<output>.csv`` in ``out_dir``, by default a new folder for each run
    whose name sorts after all earlier ones. Totals are taken from the files as read back.
    """
    out_dir = (out_dir or f"{work_root(spark)}/csv/{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}").rstrip("/")
    tables = StudyTables(spark, f"{out_dir}/_tables")
    write_study_tables(StudyInputs.load_csv(spark, csv_dir), tables)
    totals = []
    for output, (table, _) in OUTPUTS.items():
        write_csv(stored_output(tables, output), f"{out_dir}/{output}.csv")
        schema = BROOD_SCHEMA if table == BROODS else INTERVAL_SCHEMA
        rows = read_csv(spark, f"{out_dir}/{output}.csv", schema, headers={})
        successes = F.count("*") if table == BROODS else F.sum("s")
        totals.append(rows.agg(
            F.lit(output).alias("output"), F.count("*").alias("rows"), F.count_distinct(ENTITY).alias("entities"),
            F.coalesce(F.sum("exposure"), F.lit(0)).cast("bigint").alias("exposure_days"),
            F.coalesce(successes, F.lit(0)).cast("bigint").alias("successes")))
    return reduce(DataFrame.unionByName, totals)


def visit_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into an empty visit table keyed by record id; copies never double a visit."""
    store = TableStore.default(spark, f"upsert-{uuid.uuid4().hex[:12]}")
    raw = StudyInputs.load(spark, data_dir).raw
    merge_new_records(store, "visits", raw, RAW_VISIT_SCHEMA)
    return store.read_parts("visits", RAW_VISIT_SCHEMA)


MULTINOMIAL_PREP_JOB_SQL = STUDY_CTES + """
SELECT stage, CAST(count(*) AS BIGINT) AS intervals, CAST(count(DISTINCT entity_id) AS BIGINT) AS entities,
       CAST(COALESCE(sum(s + p + a + w + f + u), 0) AS BIGINT) AS events,
       CAST(COALESCE(sum(exposure), 0) AS BIGINT) AS exposure_days
FROM intervals GROUP BY stage
"""
CLEAN_AND_AUDIT_JOB_SQL = STUDY_CTES + """
SELECT 'nest' AS stage, (SELECT CAST(count(*) AS BIGINT) FROM nest_intervals) AS rows_before,
       (SELECT CAST(count(*) AS BIGINT) FROM clean_nest_intervals) AS rows_after,
       (SELECT CAST(count(DISTINCT entity_id) AS BIGINT) FROM nest_intervals)
         - (SELECT CAST(count(DISTINCT entity_id) AS BIGINT) FROM clean_nest_intervals) AS entities_dropped
UNION ALL
SELECT 'chick', (SELECT CAST(count(*) AS BIGINT) FROM chick_intervals),
       (SELECT CAST(count(*) AS BIGINT) FROM clean_chick_intervals),
       (SELECT CAST(count(DISTINCT entity_id) AS BIGINT) FROM chick_intervals)
         - (SELECT CAST(count(DISTINCT entity_id) AS BIGINT) FROM clean_chick_intervals)
"""
PREP_OUTPUTS_RUN_SQL = STUDY_CTES + """
SELECT 'nest_intervals' AS output, CAST(count(*) AS BIGINT) AS rows FROM nest_intervals
UNION ALL SELECT 'chick_intervals', CAST(count(*) AS BIGINT) FROM chick_intervals
UNION ALL SELECT 'nest_intervals_clean', CAST(count(*) AS BIGINT) FROM clean_nest_intervals
UNION ALL SELECT 'chick_intervals_clean', CAST(count(*) AS BIGINT) FROM clean_chick_intervals
UNION ALL SELECT 'broods', CAST(count(*) AS BIGINT) FROM broods
"""
VISIT_LOG_UPSERT_SQL = "SELECT DISTINCT * FROM nest_visits"
INCREMENTAL_INTERVAL_REFRESH_SQL = STUDY_CTES + "SELECT * FROM nest_intervals"

_COUNTED = """
SELECT 'nest_intervals' AS output, entity_id FROM nest_intervals
UNION ALL SELECT 'chick_intervals', entity_id FROM chick_intervals
UNION ALL SELECT 'nest_intervals_clean', entity_id FROM clean_nest_intervals
UNION ALL SELECT 'chick_intervals_clean', entity_id FROM clean_chick_intervals
UNION ALL SELECT 'broods', entity_id FROM broods
"""
_EARLY = "FROM (SELECT * FROM nest_visits WHERE entered_at < TIMESTAMPTZ '2020-01-01 00:00:00+00') nest_visits\n"
SEASON_UPDATE_RUN_SQL = f"""
WITH early AS ({STUDY_CTES.replace("FROM nest_visits" + chr(10), _EARLY)} {_COUNTED}),
whole AS ({STUDY_CTES} {_COUNTED}),
touched AS ({STUDY_CTES} SELECT DISTINCT entity_id FROM cohort
            WHERE entered_at >= TIMESTAMPTZ '2020-01-01 00:00:00+00')
SELECT output, (SELECT count(*) FROM early WHERE early.output = o.output) AS rows_before,
       (SELECT count(*) FROM whole WHERE whole.output = o.output) AS rows_after,
       (SELECT count(*) FROM whole WHERE whole.output = o.output
        AND entity_id NOT IN (SELECT entity_id FROM touched)) AS rows_kept
FROM (VALUES ('nest_intervals'), ('chick_intervals'), ('nest_intervals_clean'), ('chick_intervals_clean'),
             ('broods')) o(output)
"""
CSV_STUDY_JOB_SQL = STUDY_CTES + """, outputs AS (
    SELECT 'nest_intervals' AS output, entity_id, exposure, s FROM nest_intervals
    UNION ALL SELECT 'chick_intervals', entity_id, exposure, s FROM chick_intervals
    UNION ALL SELECT 'nest_intervals_clean', entity_id, exposure, s FROM clean_nest_intervals
    UNION ALL SELECT 'chick_intervals_clean', entity_id, exposure, s FROM clean_chick_intervals
    UNION ALL SELECT 'broods', entity_id, exposure, 1 FROM broods
)
SELECT output, count(*) AS rows, count(DISTINCT entity_id) AS entities, CAST(sum(exposure) AS BIGINT) AS exposure_days,
       CAST(sum(s) AS BIGINT) AS successes
FROM outputs GROUP BY output
"""
