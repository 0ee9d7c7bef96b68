"""Exposure-weighted survival and failure rates (Mayfield) and the BACI contrast.

Every rate is a ratio of sums, so each query first aggregates interval rows
to its small group grid (map-side combined) and only then reshapes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.spec import DEFAULT_SPEC, FAILURE_FLAG_LETTERS, StudySpec


def failures() -> Column:
    total = None
    for x in FAILURE_FLAG_LETTERS:
        total = F.col(x) if total is None else total + F.col(x)
    return total


def safe_rate(events: Column, exposure: Column) -> Column:
    """``events / exposure`` as a double, null when exposure is 0 or missing."""
    return F.when(exposure > 0, events.cast("double") / exposure.cast("double"))


def stage_site_year_summary(intervals: DataFrame) -> DataFrame:
    """Intervals, entities, days at risk and events by cause per stage, site and year."""
    sums = [F.sum(x).cast("bigint").alias(x) for x in ("s", "p", "a", "w", "f", "u")]
    return (intervals.groupBy("stage", "site", "year")
            .agg(F.count("*").alias("intervals"),
                 F.count_distinct("entity_id").alias("entities"),
                 F.sum("exposure").cast("bigint").alias("exposure_days"),
                 *sums))


def failure_rates_by_cause(intervals: DataFrame) -> DataFrame:
    """Daily failure rate per stage, site, year and cause (p, a, w, f, u and all)."""
    sums = [F.sum(x).cast("bigint").alias(x) for x in FAILURE_FLAG_LETTERS]
    grid = (intervals.groupBy("stage", "site", "year")
            .agg(F.sum("exposure").cast("bigint").alias("exposure_days"), *sums)
            .withColumn("all", failures()))
    causes = F.array(*[F.struct(F.lit(x).alias("cause"), F.col(x).alias("events"))
                       for x in (*FAILURE_FLAG_LETTERS, "all")])
    return (grid.select("stage", "site", "year", "exposure_days", F.explode(causes).alias("_c"))
            .select("stage", "site", "year", F.col("_c.cause").alias("cause"),
                    F.col("_c.events").cast("bigint").alias("events"), "exposure_days",
                    safe_rate(F.col("_c.events"), F.col("exposure_days")).alias("daily_rate")))


def survival_by_treatment(intervals: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Daily survival per stage with each treatment on and off."""
    grid = (intervals.groupBy("stage", *spec.treatments)
            .agg(F.sum("exposure").cast("bigint").alias("exposure_days"),
                 F.sum(failures()).cast("bigint").alias("failures"),
                 F.sum("s").cast("bigint").alias("successes")))
    per_treatment = F.array(*[F.struct(F.lit(t).alias("treatment"), F.col(t).alias("value"))
                              for t in spec.treatments])
    exploded = grid.select("stage", "exposure_days", "failures", "successes",
                           F.explode(per_treatment).alias("_t"))
    return (exploded.groupBy("stage", F.col("_t.treatment").alias("treatment"),
                             F.col("_t.value").alias("value"))
            .agg(F.sum("exposure_days").cast("bigint").alias("exposure_days"),
                 F.sum("failures").cast("bigint").alias("failures"),
                 F.sum("successes").cast("bigint").alias("successes"))
            .withColumn("daily_survival",
                        1 - safe_rate(F.col("failures"), F.col("exposure_days"))))


def survival_by(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exposure days, failures, successes and daily survival per group of ``keys``."""
    return (intervals.groupBy(*keys)
            .agg(F.sum("exposure").cast("bigint").alias("exposure_days"),
                 F.sum(failures()).cast("bigint").alias("failures"),
                 F.sum("s").cast("bigint").alias("successes"))
            .withColumn("daily_survival",
                        1 - safe_rate(F.col("failures"), F.col("exposure_days"))))


def seasonal_failure(intervals: DataFrame) -> DataFrame:
    """Daily failure rate per stage, species and week of the year."""
    week = (F.floor((F.col("julian_day") - 1) / 7) + 1).cast("int")
    return (intervals.groupBy("stage", "species", week.alias("week"))
            .agg(F.sum("exposure").cast("bigint").alias("exposure_days"),
                 F.sum(failures()).cast("bigint").alias("failures"))
            .withColumn("daily_rate", safe_rate(F.col("failures"), F.col("exposure_days"))))


def baci_contrast(nest: DataFrame, treatments: DataFrame, treatment: str = "lights",
                  before: tuple[int, int] = (2010, 2015), after: tuple[int, int] = (2020, 2025),
                  spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Before-after-control-impact contrast of the daily failure rate for one treatment.

    Treated sites have the treatment on in some year of the after period;
    control sites are the other study sites. Returns one row.
    """
    in_after = F.col("year").between(*after)
    sites = (treatments.groupBy("site")
             .agg(F.max(F.when(in_after, F.col(treatment))).alias("_on"))
             .select("site", F.coalesce(F.col("_on") == 1, F.lit(False)).alias("treated")))
    grid = (nest.groupBy("site", "year")
            .agg(F.sum("exposure").cast("bigint").alias("exposure"),
                 F.sum(failures()).cast("bigint").alias("events"))
            .join(sites, "site", "inner"))
    period = (F.when(F.col("year").between(*before), "before")
              .when(F.col("year").between(*after), "after"))
    cells = {}
    for group, flag in (("treated", True), ("control", False)):
        for name in ("before", "after"):
            hit = (F.col("treated") == flag) & (period == name)
            cells[f"{group}_{name}"] = (F.sum(F.when(hit, F.col("events"))),
                                        F.sum(F.when(hit, F.col("exposure"))))
    summed = grid.agg(*[c for key, (e, x) in cells.items()
                        for c in (e.alias(f"_e_{key}"), x.alias(f"_x_{key}"))])
    rates = {key: safe_rate(F.col(f"_e_{key}"), F.col(f"_x_{key}")) for key in cells}
    out = summed.select(*[rates[k].alias(k) for k in cells])
    contrast = ((F.col("treated_after") - F.col("treated_before"))
                - (F.col("control_after") - F.col("control_before")))
    return out.select("treated_before", "treated_after", "control_before", "control_after",
                      contrast.alias("contrast"))


def apparent_and_mayfield(intervals: DataFrame) -> DataFrame:
    """Apparent success of entities with a known fate next to Mayfield daily survival.

    Per stage and species (of the entity's last row): entities, entities with a
    terminal event, the share of those that succeeded, exposure days, failures
    and daily survival. Apparent success overstates success when histories
    start late, which the exposure-based rate corrects.
    """
    order = F.struct("visit_date", "visit_seq")
    per_entity = (intervals.groupBy("stage", "entity_id")
                  .agg(F.max_by(F.struct("species"), order).alias("_last"),
                       F.max("s").alias("success"),
                       F.max(failures()).alias("failed"),
                       F.sum("exposure").alias("exposure"),
                       F.sum(failures()).alias("failures"))
                  .withColumn("species", F.col("_last.species")))
    known = (F.col("success") == 1) | (F.col("failed") >= 1)
    return (per_entity.groupBy("stage", "species")
            .agg(F.count("*").alias("entities"),
                 F.sum(known.cast("int")).cast("bigint").alias("known_fate"),
                 F.sum((F.col("success") == 1).cast("int")).cast("bigint").alias("successes"),
                 F.sum("exposure").cast("bigint").alias("exposure_days"),
                 F.sum("failures").cast("bigint").alias("failures"))
            .select("stage", "species", "entities", "known_fate",
                    safe_rate(F.col("successes"), F.col("known_fate")).alias("apparent_success"),
                    "exposure_days", "failures",
                    (1 - safe_rate(F.col("failures"), F.col("exposure_days"))).alias("daily_survival")))
