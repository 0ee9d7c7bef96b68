"""Per-entity views of stages and outcomes, built on the staged visits and interval tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.ordering import visit_order_key
from sojourn.functions.outcomes import fate_sum
from sojourn.operators.cleaning import fully_censored
from sojourn.operators.intervals import CHICK, NEST, chick_flag, raw_chick_flag
from sojourn.spec import DEFAULT_SPEC, StudySpec

ENTITY = "entity_id"

OUTCOME_NAMES = (("p", "predation"), ("a", "abandoned"), ("w", "weather"),
                 ("f", "flooded"), ("u", "unknown"))


def outcome_from_flags(success_name: str, prefix: str = "") -> F.Column:
    """Outcome name from per-entity flag maxima ``<prefix>s`` ... ``<prefix>u``."""
    expr = F.when(F.col(prefix + "s") == 1, success_name)
    for letter, name in OUTCOME_NAMES:
        expr = expr.when(F.col(prefix + letter) == 1, name)
    return expr.otherwise("censored")


def stage_outcomes(intervals: DataFrame, success_name: str, rows_name: str) -> DataFrame:
    """One outcome per entity of an interval table, with its row count and days at risk."""
    flags = [F.max(x).alias(x) for x in ("s", "p", "a", "w", "f", "u")]
    return (intervals.groupBy(ENTITY)
            .agg(*flags, F.count("*").alias(rows_name),
                 F.sum("exposure").cast("bigint").alias("exposure_days"))
            .select(ENTITY, outcome_from_flags(success_name).alias("outcome"),
                    rows_name, "exposure_days"))


def chick_outcomes(staged: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Chick-stage outcome per brood with and without the long-unknown rule.

    Also returns the species of the brood's last chick row.
    """
    chick = staged.where(F.col("stage") == CHICK).select(
        ENTITY, "exposure", "is_last", "species",
        chick_flag(spec).alias("_flag"), raw_chick_flag(spec).alias("_raw"))
    aggs = []
    for x in ("s", "p", "a", "w", "f", "u"):
        aggs.append(F.max((F.col("_flag") == x).cast("int")).alias(x))
        aggs.append(F.max((F.col("_raw") == x).cast("int")).alias("raw_" + x))
    grouped = chick.groupBy(ENTITY).agg(
        *aggs, F.count("*").alias("chick_rows"),
        F.sum("exposure").cast("bigint").alias("exposure_days"),
        F.max(F.when(F.col("is_last"), F.struct("species"))).alias("_last"))
    return grouped.select(
        ENTITY,
        F.coalesce(outcome_from_flags("success"), F.lit("censored")).alias("outcome"),
        F.coalesce(outcome_from_flags("success", "raw_"), F.lit("censored")).alias("raw_outcome"),
        "chick_rows", "exposure_days", F.col("_last.species").alias("last_species"))


def stage_reversions(staged: DataFrame) -> DataFrame:
    """Entities with nest-stage rows after their first chick-stage row, by (date, record) order.

    Counted in two parts so that no join is keyed by the entity alone: nest rows
    on days after the first chick day come from day-level counts (bounded per
    entity by the calendar); nest rows on the first chick day itself are joined
    on (entity, day) and compared by record order.
    """
    order = visit_order_key(F.col("visit_date"), F.col("visit_seq"))
    first = (staged.where(F.col("stage") == CHICK).groupBy(ENTITY)
             .agg(F.min(order).alias("_first_key"), F.min("visit_date").alias("_first_day"),
                  F.count("*").alias("chick_rows")))
    nest = staged.where(F.col("stage") == NEST)
    later_days = (nest.groupBy(ENTITY, "visit_date").agg(F.count("*").alias("_n"))
                  .join(first.select(ENTITY, "_first_day"), ENTITY, "inner")
                  .where(F.col("visit_date") > F.col("_first_day"))
                  .groupBy(ENTITY).agg(F.sum("_n").alias("_later")))
    same_day = (nest.withColumn("_key", order)
                .join(first.select(ENTITY, F.col("_first_day").alias("visit_date"), "_first_key"),
                      [ENTITY, "visit_date"], "inner")
                .where(F.col("_key") > F.col("_first_key"))
                .groupBy(ENTITY).agg(F.count("*").alias("_same")))
    reverted = (later_days.join(same_day, ENTITY, "full_outer")
                .select(ENTITY, (F.coalesce("_later", F.lit(0)) + F.coalesce("_same", F.lit(0)))
                        .cast("bigint").alias("reverted_rows")))
    return (first.join(reverted, ENTITY, "inner").where(F.col("reverted_rows") > 0)
            .select(ENTITY, "chick_rows", "reverted_rows"))


def chick_only(staged: DataFrame) -> DataFrame:
    """Entities all of whose rows are chick rows."""
    return (staged.groupBy(ENTITY)
            .agg(F.count("*").alias("chick_rows"),
                 F.sum((F.col("stage") == NEST).cast("int")).alias("_nest_rows"))
            .where(F.col("_nest_rows") == 0)
            .select(ENTITY, "chick_rows"))


def censored_by_stage(intervals: DataFrame) -> DataFrame:
    """Fully censored entities per stage of a both-stage interval table."""
    return (intervals.groupBy("stage", ENTITY)
            .agg(F.max((fate_sum() == 1).cast("int")).alias("_event"),
                 F.count("*").alias("rows"),
                 F.sum("exposure").cast("bigint").alias("exposure_days"))
            .where(F.col("_event") == 0)
            .select("stage", ENTITY, "rows", "exposure_days"))


def misplaced_flags(intervals: DataFrame) -> DataFrame:
    """Stage-entities with a multi-flag row, several flagged rows, or a flag before the last row."""
    fate = fate_sum()
    order = visit_order_key(F.col("visit_date"), F.col("visit_seq"))
    grouped = (intervals.groupBy("stage", ENTITY)
               .agg(F.max(fate).alias("_max_fate"),
                    F.sum((fate == 1).cast("int")).alias("_ones"),
                    F.sum((fate >= 1).cast("int")).cast("bigint").alias("flagged_rows"),
                    F.max(order).alias("_last"),
                    F.min(F.when(fate == 1, order)).alias("_first_flag")))
    bad = ((F.col("_max_fate") > 1) | (F.col("_ones") >= 2)
           | (F.col("_first_flag") < F.col("_last")))
    return grouped.where(bad).select("stage", ENTITY, "flagged_rows")


__all__ = ["stage_outcomes", "chick_outcomes", "stage_reversions", "chick_only",
           "censored_by_stage", "misplaced_flags", "fully_censored"]
