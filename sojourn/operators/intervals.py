"""Interval tables: one row per visit and life stage, with days at risk and a terminal flag.

Ordering visits inside a history is the core of the job. The obvious plan, a
window partitioned by entity, sends a whole history to one task; a placeholder
code shared by a tenth of the log would then make one task do a tenth of the
work. Instead the position facts are computed in three steps that never gather
an entity's rows:

1. aggregate rows to one row per (entity, stage, day), keeping the first and
   last record of the day (partial aggregation combines hot keys map-side);
2. run the ordered windows over those day rows, whose number per entity is
   bounded by the calendar span of the study, not by the log size;
3. join the day facts back to every row on (entity, stage, day), a join that
   adaptive execution can split when one key is hot.

Same-day records follow record order (``visit_seq``); exact copies of a
record are told apart by a row id assigned at the scan, so exactly one copy
takes the gap from the previous visit and exactly one can carry the flag.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.outcomes import failure_flag, one_hot_flags, over_threshold
from sojourn.operators.cleaning import HAS_EVENT
from sojourn.operators.panels import attach_panel
from sojourn.sources.schemas import INTERVAL_COLUMNS
from sojourn.sources.visits import ROW_ID, with_row_id
from sojourn.spec import DEFAULT_SPEC, ENTITY, StudySpec

NEST, CHICK = "nest", "chick"


def assign_stage(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """``stage`` is ``chick`` when the chick status is a chick-stage text, else ``nest``.

    Decided per row: a blank status after chick visits puts the row back in
    the nest stage.
    """
    is_chick = F.coalesce(F.col("chick_status").isin(list(spec.chick_statuses)), F.lit(False))
    return df.withColumn("stage", F.when(is_chick, CHICK).otherwise(NEST))


def stage_timeline(rows: DataFrame, entity: str = "entity_id", stage: str = "stage",
                   date: str = "visit_date", seq: str = "visit_seq", final: Column | None = None) -> DataFrame:
    """Add per-row position facts within each (entity, stage) history.

    Adds ``exposure`` (days since the previous row, 0 for the first),
    ``cumulative_exposure`` (days since the stage's first row), ``is_last``,
    ``stage_days`` (days from first to last row of the stage) and
    ``ever_chick`` (the entity has a chick row in any stage). ``rows`` must
    carry a ``_row_id`` unique per row. Each day keeps the id of one row with
    its smallest and one with its largest record number: those two rows take
    the gap from the previous day and the last-row mark. With ``final``, a
    condition on a row, adds ``ends_so``: whether the stage's last row meets it.
    """
    final = F.lit(False) if final is None else F.coalesce(final, F.lit(False))
    # All buffers are fixed-width longs, so this stays a hash aggregation.
    # When the day holds copies of a single record, min_by and max_by could
    # both return the same copy; the smallest and largest row ids pick two.
    days = rows.groupBy(entity, stage, date).agg(
        F.min(seq).alias("_min_seq"), F.max(seq).alias("_max_seq"),
        F.min_by(ROW_ID, seq).alias("_min_by_seq"), F.max_by(ROW_ID, seq).alias("_max_by_seq"),
        F.min(ROW_ID).alias("_min_id"), F.max(ROW_ID).alias("_max_id"), F.max_by(final, seq).alias("_final"))
    one_record = F.col("_min_seq") == F.col("_max_seq")
    days = days.select(
        entity, stage, date, "_final",
        F.when(one_record, F.col("_min_id")).otherwise(F.col("_min_by_seq")).alias("_first_row"),
        F.when(one_record, F.col("_max_id")).otherwise(F.col("_max_by_seq")).alias("_last_row"))
    whole_entity = Window.partitionBy(entity)
    in_stage = Window.partitionBy(entity, stage)
    ordered = in_stage.orderBy(date)
    days = (days
            .withColumn("ever_chick", F.max(F.col(stage) == CHICK).over(whole_entity))
            .withColumns({
                "_prev_date": F.lag(date).over(ordered),
                "_last_day": F.lead(date).over(ordered).isNull(),
                "_stage_first": F.min(date).over(in_stage),
                "_stage_last": F.max(date).over(in_stage),
                "ends_so": F.max_by("_final", date).over(in_stage),
            }))
    joined = rows.join(days, [entity, stage, date], "inner")
    this = F.col(ROW_ID)
    gap = F.coalesce(F.datediff(F.col(date), F.col("_prev_date")), F.lit(0))
    return joined.select(
        *rows.columns,
        F.when(this == F.col("_first_row"), gap).otherwise(F.lit(0)).alias("exposure"),
        F.datediff(F.col(date), F.col("_stage_first")).cast("bigint").alias("cumulative_exposure"),
        (F.col("_last_day") & (this == F.col("_last_row"))).alias("is_last"),
        F.datediff(F.col("_stage_last"), F.col("_stage_first")).alias("stage_days"),
        F.col("ever_chick"), F.col("ends_so"),
    )


def staged_visits(cohort: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Cohort rows with ``stage``, a row id and the position facts of ``stage_timeline``.

    ``has_event`` tells on every row whether the entity's last row in the stage carries a terminal flag.
    """
    failed = failure_flag(F.when(F.col("stage") == NEST, F.col("nest_status")).otherwise(F.col("chick_status")),
                          spec.failure_flags).isNotNull()
    fledged = (F.col("stage") == CHICK) & (F.col("chick_status") == spec.success_status)
    timed = stage_timeline(with_row_id(assign_stage(cohort, spec)), entity=ENTITY,
                           final=failed | F.coalesce(fledged, F.lit(False)))
    hatched = (F.col("stage") == NEST) & F.col("ever_chick")
    return timed.withColumn(HAS_EVENT, F.col("ends_so") | hatched).drop("ends_so")


def nest_flag(spec: StudySpec = DEFAULT_SPEC) -> F.Column:
    """Nest stage: the last row is ``s`` when the entity ever has chicks, else its failure flag."""
    return (F.when(~F.col("is_last"), F.lit(None))
            .when(F.col("ever_chick"), F.lit("s"))
            .otherwise(failure_flag(F.col("nest_status"), spec.failure_flags)))


def raw_chick_flag(spec: StudySpec = DEFAULT_SPEC) -> F.Column:
    """Chick stage before the species rule: ``s`` for the success text, else the failure flag."""
    return (F.when(~F.col("is_last"), F.lit(None))
            .when(F.col("chick_status") == spec.success_status, F.lit("s"))
            .otherwise(failure_flag(F.col("chick_status"), spec.failure_flags)))


def chick_flag(spec: StudySpec = DEFAULT_SPEC) -> F.Column:
    """Chick stage: a last-row unknown becomes ``s`` when followed past the species threshold."""
    raw = raw_chick_flag(spec)
    rescued = (raw == "u") & over_threshold(F.col("species"), F.col("stage_days"), spec.thresholds)
    return F.when(rescued, F.lit("s")).otherwise(raw)


def encode_intervals(timed: DataFrame, flag: F.Column, treatments: DataFrame,
                     climate: DataFrame, spec: StudySpec = DEFAULT_SPEC,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """One-hot the flag, attach treatment and climate by (site, year) and fix the columns."""
    encoded = timed.select(
        "*",
        F.dayofyear("visit_date").alias("julian_day"),
        *one_hot_flags(flag, spec.flags),
    )
    with_treatment = attach_panel(encoded, treatments, spec.treatments,
                                  fill=spec.fill_value)
    with_climate = attach_panel(with_treatment, climate, spec.climate,
                                fill=spec.fill_value)
    return with_climate.select(*keep, *INTERVAL_COLUMNS)


def stage_flag(spec: StudySpec = DEFAULT_SPEC) -> F.Column:
    """The terminal flag of a row of either stage."""
    return F.when(F.col("stage") == NEST, nest_flag(spec)).otherwise(chick_flag(spec))


def all_intervals(cohort: DataFrame, treatments: DataFrame, climate: DataFrame,
                  spec: StudySpec = DEFAULT_SPEC, keep: tuple[str, ...] = (),
                  place: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Both interval tables in one pass, with a leading ``stage`` column and, behind it, those of ``keep``.

    ``place`` can move rows between tasks for a writer, while they lack the panel columns and are narrow.
    """
    timed = staged_visits(cohort, spec).withColumn("_flag", stage_flag(spec))
    timed = timed if place is None else place(timed)
    encoded = encode_intervals(timed, F.col("_flag"), treatments, climate, spec, keep=("stage", *keep))
    return encoded.select("stage", *keep, *INTERVAL_COLUMNS)


def stage_intervals(cohort: DataFrame, treatments: DataFrame, climate: DataFrame,
                    stage: str, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """The interval table of one stage (``nest`` or ``chick``)."""
    if stage == CHICK:   # needs no nest rows, while a nest's outcome depends on whether it has chick rows
        cohort = assign_stage(with_row_id(cohort), spec).where(F.col("stage") == CHICK)
    timed = staged_visits(cohort, spec).where(F.col("stage") == stage)
    flag = nest_flag(spec) if stage == NEST else chick_flag(spec)
    return encode_intervals(timed, flag, treatments, climate, spec)


def nest_intervals(cohort: DataFrame, treatments: DataFrame, climate: DataFrame,
                   spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Nest-stage interval table: first visit to hatch or failure."""
    return stage_intervals(cohort, treatments, climate, NEST, spec)


def chick_intervals(cohort: DataFrame, treatments: DataFrame, climate: DataFrame,
                    spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Chick-stage interval table: hatch to fledging or failure."""
    return stage_intervals(cohort, treatments, climate, CHICK, spec)
