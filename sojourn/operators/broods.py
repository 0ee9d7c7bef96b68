"""Brood table: one row per successful brood with a fledging proportion in [0, 1].

A brood is the set of cohort rows of an entity with a chick status (blank
counts as a status). It collapses in a single aggregation; ``min_by`` and
``max_by`` over (date, record) take the first and last rows without sorting
a history, and partial aggregation keeps a hot entity from loading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.outcomes import clamp_unit, ieee_ratio, over_threshold, range_flag
from sojourn.operators.panels import attach_panel
from sojourn.sources.schemas import BROOD_COLUMNS
from sojourn.spec import DEFAULT_SPEC, ENTITY, StudySpec


def brood_rows(cohort: DataFrame, blank_as_missing: bool = False) -> DataFrame:
    """Cohort rows that belong to a brood: chick status present (blank too, unless told otherwise)."""
    keep = F.col("chick_status").isNotNull()
    if blank_as_missing:
        keep = keep & (F.col("chick_status") != "")
    return cohort.where(keep)


def brood_groups(cohort: DataFrame, spec: StudySpec = DEFAULT_SPEC,
                 blank_as_missing: bool = False) -> DataFrame:
    """One row per entity before the success filter.

    Columns: ``species``, ``site``, ``technique`` of the first row, first and
    last date, ``julian_day``, ``exposure`` (last minus first date; the gaps
    between visits telescope), ``raw_status`` of the last row, ``over_threshold``,
    ``status`` and the peak counts ``max_young`` and ``max_fledged``.
    """
    order = F.struct("visit_date", "visit_seq")
    grouped = brood_rows(cohort, blank_as_missing).groupBy(ENTITY).agg(
        F.min_by(F.struct("species", "site", "technique"), order).alias("_first"),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
        F.max_by(F.struct("chick_status"), order).alias("_last"),
        F.max("young_count").alias("max_young"),
        F.max("fledged_count").alias("max_fledged"),
    )
    exposure = F.datediff("last_date", "first_date")
    shaped = grouped.select(
        ENTITY,
        F.col("_first.species").alias("species"),
        F.col("_first.site").alias("site"),
        F.col("_first.technique").alias("technique"),
        "first_date",
        "last_date",
        F.dayofyear("first_date").alias("julian_day"),
        exposure.alias("exposure"),
        F.col("_last.chick_status").alias("raw_status"),
        "max_young",
        "max_fledged",
    )
    over = over_threshold(F.col("species"), F.col("exposure"), spec.thresholds)
    return shaped.withColumns({
        "over_threshold": over,
        "status": F.when(over, F.lit(spec.success_status)).otherwise(F.col("raw_status")),
    })


def score_broods(groups: DataFrame) -> DataFrame:
    """Add ``ratio`` (IEEE), ``prop_flag``, ``proportion`` (clamped) and ``max_chicks``."""
    ratio = ieee_ratio(F.col("max_fledged"), F.col("max_young"))
    return (groups.withColumn("ratio", ratio)
            .withColumns({
                "prop_flag": range_flag(F.col("ratio")),
                "proportion": clamp_unit(F.col("ratio")),
                "max_chicks": F.col("max_young"),
            }))


def brood_table(cohort: DataFrame, treatments: DataFrame, spec: StudySpec = DEFAULT_SPEC,
                blank_as_missing: bool = False) -> DataFrame:
    """Successful broods with proportion, range flag and the treatment flags of their first year."""
    groups = brood_groups(cohort, spec, blank_as_missing)
    successful = groups.where(F.col("status") == spec.success_status)
    scored = score_broods(successful).withColumn("year", F.year("first_date"))
    joined = attach_panel(scored, treatments, spec.treatments, fill=spec.fill_value)
    return joined.select(*BROOD_COLUMNS)
