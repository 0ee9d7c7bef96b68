"""Cleaned interval tables, their audit and the inspection views behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators.cleaning import (
    audit_failures,
    audit_terminal_events,
    drop_fully_censored,
    entity_history,
    summarize_columns,
)
from sojourn.plans.inputs import StudyInputs
from sojourn.plans.sqlbase import STUDY_CTES
from sojourn.sources.schemas import INTERVAL_SCHEMA
from sojourn.sources.store import TableStore

CLEAN_NEST_INTERVAL_TABLE_SQL = STUDY_CTES + "SELECT * FROM clean_nest_intervals"
CLEAN_CHICK_INTERVAL_TABLE_SQL = STUDY_CTES + "SELECT * FROM clean_chick_intervals"
NEST_TERMINAL_AUDIT_SQL = STUDY_CTES + "SELECT * FROM nest_audit"
NEST_AUDIT_FAILURES_SQL = STUDY_CTES + "SELECT * FROM nest_audit WHERE last_fate = 0"
CHICK_TERMINAL_AUDIT_SQL = STUDY_CTES + """
SELECT entity_id,
    CAST(arg_max_null(s + p + a + w + f + u, (visit_date, visit_seq, s + p + a + w + f + u)) AS INTEGER) AS last_fate,
    CAST(sum(s + p + a + w + f + u)
         - arg_max_null(s + p + a + w + f + u, (visit_date, visit_seq, s + p + a + w + f + u)) AS BIGINT) AS prev_fate_sum
FROM clean_chick_intervals GROUP BY entity_id
"""
NEST_AUDIT_SUMMARY_SQL = STUDY_CTES + """
SELECT 'last_fate' AS "column", min(last_fate)::DOUBLE AS min,
       quantile_cont(last_fate, 0.25) AS q1, quantile_cont(last_fate, 0.5) AS median,
       avg(last_fate) AS mean, quantile_cont(last_fate, 0.75) AS q3, max(last_fate)::DOUBLE AS max
FROM nest_audit
UNION ALL
SELECT 'prev_fate_sum', min(prev_fate_sum)::DOUBLE, quantile_cont(prev_fate_sum, 0.25),
       quantile_cont(prev_fate_sum, 0.5), avg(prev_fate_sum), quantile_cont(prev_fate_sum, 0.75),
       max(prev_fate_sum)::DOUBLE
FROM nest_audit
"""
NEST_ENTITY_HISTORY_SQL = STUDY_CTES + """
SELECT * FROM clean_nest_intervals WHERE entity_id = 'I-00-000000' ORDER BY visit_date, visit_seq
"""

DEFAULT_INSPECTED_ENTITY = "I-00-000000"


def write_and_reread(df: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Write ``df`` as the current version of ``table`` and read it back with its schema."""
    store.write(df, table)
    return store.read(table, INTERVAL_SCHEMA)


def clean_intervals(spark: SparkSession, data_dir: str, stage: str,
                    store: TableStore | None = None) -> DataFrame:
    """Write a stage's interval table, re-read it, drop fully censored entities, write the result."""
    store = store or TableStore.default(spark)
    inputs = StudyInputs.load(spark, data_dir)
    built = inputs.nest_intervals() if stage == "nest" else inputs.chick_intervals()
    written = write_and_reread(built, store, f"{stage}_intervals")
    return write_and_reread(drop_fully_censored(written), store, f"{stage}_intervals_clean")


def clean_nest_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest interval table without fully censored nests, read back from its written version."""
    return clean_intervals(spark, data_dir, "nest")


def clean_chick_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chick interval table without fully censored broods, read back from its written version."""
    return clean_intervals(spark, data_dir, "chick")


def nest_terminal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned nest: flags on the last interval and on all earlier intervals."""
    return audit_terminal_events(StudyInputs.load(spark, data_dir).nest_intervals())


def nest_audit_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned nests whose last interval has no terminal flag."""
    return audit_failures(nest_terminal_audit(spark, data_dir))


def nest_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, quartiles, mean and max of both audit columns."""
    return summarize_columns(nest_terminal_audit(spark, data_dir), ["last_fate", "prev_fate_sum"])


def chick_terminal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terminal-event audit over the cleaned chick table."""
    return audit_terminal_events(StudyInputs.load(spark, data_dir).chick_intervals())


def nest_entity_history(spark: SparkSession, data_dir: str,
                        entity_id: str = DEFAULT_INSPECTED_ENTITY) -> DataFrame:
    """One nest's cleaned nest-stage intervals in visit order.

    Every rule works within one nest, so the log is filtered before anything is built.
    """
    inputs = StudyInputs.load(spark, data_dir)
    own = inputs.with_raw(inputs.raw.where(F.col("nest_id") == entity_id))
    return entity_history(drop_fully_censored(own.nest_intervals()), entity_id)
