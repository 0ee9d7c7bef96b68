"""Cleaning and auditing the interval tables.

Cleaning drops entities with no terminal event, which discards their time at
risk; the audit checks that the event sits on each history's last interval.
The audit is an aggregation by entity (partial aggregation absorbs hot
entities). Cleaning must keep or drop every row of an entity, so it works on
(entity, day) rows: whether the entity has an event is spread to its days by a
window over day rows (bounded by the calendar), and the rows are kept by a
semi-join on (entity, day), which spreads a hot entity over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.ordering import visit_order_key
from sojourn.functions.outcomes import fate_sum

ENTITY = "entity_id"
HAS_EVENT = "has_event"      # on every row: whether its entity has a terminal event in the row's stage


def drop_fully_censored(intervals: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Keep every row of each entity that has a terminal event; drop the other entities whole.

    Rows that carry ``has_event`` from the interval builder need no look at the entity's other rows.
    """
    if HAS_EVENT in intervals.columns:
        return intervals.where(HAS_EVENT)
    days = (intervals.groupBy(entity, "visit_date")
            .agg(F.max((fate_sum() == 1).cast("int")).alias("_event")))
    kept_days = (days.withColumn("_keep", F.max("_event").over(Window.partitionBy(entity)))
                 .where(F.col("_keep") == 1)
                 .select(entity, "visit_date"))
    return intervals.join(kept_days, [entity, "visit_date"], "left_semi").select(*intervals.columns)


def fully_censored(intervals: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Per entity with no terminal event: its rows and days at risk."""
    return (intervals.groupBy(entity)
            .agg(F.max((fate_sum() == 1).cast("int")).alias("_event"),
                 F.count("*").alias("rows"),
                 F.sum("exposure").cast("bigint").alias("exposure_days"))
            .where(F.col("_event") == 0)
            .select(entity, "rows", "exposure_days"))


def audit_terminal_events(intervals: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Per entity: flags on its last row (``last_fate``) and on all other rows (``prev_fate_sum``).

    Entities without a terminal event, which cleaning drops, are not audited, so
    the result is the same for a cleaned table and the one it was made from.

    The last row is the largest (visit_date, visit_seq); among tied copies the
    one with the largest flag sum counts as last.
    """
    fate = fate_sum()
    key = visit_order_key(F.col("visit_date"), F.col("visit_seq"), F.least(fate, F.lit(9)))
    return (intervals.groupBy(entity)
            .agg(F.max_by(fate, key).alias("_last"), F.sum(fate).alias("_total"),
                 F.max(fate == 1).alias("_event"))
            .where("_event")
            .select(entity,
                    F.col("_last").cast("int").alias("last_fate"),
                    (F.col("_total") - F.col("_last")).cast("bigint").alias("prev_fate_sum")))


def audit_failures(audit: DataFrame) -> DataFrame:
    """Audit rows whose last interval carries no flag."""
    return audit.where(F.col("last_fate") == 0)


def entity_history(intervals: DataFrame, entity_id: str, entity: str = ENTITY) -> DataFrame:
    """One entity's rows in visit order."""
    return intervals.where(F.col(entity) == entity_id).orderBy("visit_date", "visit_seq")


def summarize_columns(df: DataFrame, columns) -> DataFrame:
    """Min, interpolated quartiles, mean and max of numeric columns, one row per column.

    One pass over ``df``. Quartiles interpolate linearly between order
    statistics (h = q (n - 1)) with Spark's exact ``percentile``, whose buffer
    is a count per distinct value, small for the low-cardinality columns it
    summarises here.
    """
    aggs, stats = [], []
    for i, name in enumerate(columns):
        c = F.col(name).cast("double")
        aggs += [F.min(c).alias(f"_min{i}"),
                 F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"_q{i}"),
                 F.avg(c).alias(f"_mean{i}"),
                 F.max(c).alias(f"_max{i}")]
        stats.append(F.struct(
            F.lit(name).alias("column"),
            F.col(f"_min{i}").alias("min"),
            F.col(f"_q{i}")[0].alias("q1"),
            F.col(f"_q{i}")[1].alias("median"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_q{i}")[2].alias("q3"),
            F.col(f"_max{i}").alias("max"),
        ))
    return df.agg(*aggs).select(F.explode(F.array(*stats)).alias("_s")).select("_s.*")
