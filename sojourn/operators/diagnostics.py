"""Data-quality diagnostics of the visit log and the panels.

Each check is an aggregation with map-side combining, so a hot key (one code
or one record copied many times) is reduced before it is shuffled. Look-ups
against vocabularies use column expressions or broadcasts of bounded tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.text import squash, trim_white
from sojourn.spec import DEFAULT_SPEC, StudySpec


def _squashed(text: str) -> str:
    return "".join(text.split()).lower()


def closest_text(value: Column, vocabulary: Iterable[str]) -> Column:
    """The vocabulary entry equal to ``value`` once both are lower-cased and stripped of white space."""
    key = squash(value)
    expr = None
    for text in vocabulary:
        cond = key == _squashed(text)
        expr = F.when(cond, text) if expr is None else expr.when(cond, text)
    return expr


def repeated_records(raw: DataFrame, key: str = "visit_seq") -> DataFrame:
    """Record ids stored on two or more rows, with their number of copies."""
    return (raw.groupBy(key).agg(F.count("*").alias("copies"))
            .where(F.col("copies") >= 2))


def same_day_repeats(cohort: DataFrame, entity: str = "entity_id") -> DataFrame:
    """Entity-days with several distinct records, and the record that orders last that day."""
    return (cohort.groupBy(entity, "visit_date")
            .agg(F.count_distinct("visit_seq").alias("visits"),
                 F.max("visit_seq").alias("last_visit_seq"))
            .where(F.col("visits") >= 2))


def unrecognized_statuses(raw: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Status texts that match no outcome rule exactly, with counts and the text they resemble.

    Both status columns are read in one scan, unpivoted into (column, value) pairs.
    """
    chick_vocab = list(spec.chick_statuses)
    nest_vocab = [text for text, _ in spec.failure_flags]
    pairs = raw.select(F.explode(F.array(
        F.struct(F.lit("nest_status").alias("column"), F.col("nest_status").alias("value")),
        F.struct(F.lit("chick_status").alias("column"), F.col("chick_status").alias("value")),
    )).alias("_p")).select("_p.*")
    recognised = (F.when(F.col("column") == "nest_status", F.col("value").isin(nest_vocab))
                  .otherwise(F.col("value").isin(chick_vocab)))
    counted = (pairs.where(F.col("value").isNotNull() & (F.col("value") != "") & ~recognised)
               .groupBy("column", "value").agg(F.count("*").alias("rows")))
    matches = (F.when(F.col("column") == "nest_status", closest_text(F.col("value"), nest_vocab))
               .otherwise(closest_text(F.col("value"), chick_vocab)))
    return counted.withColumn("matches", matches)


def near_miss_sites(raw: DataFrame, treatments: DataFrame,
                    spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Site names that are not exact study sites, with the study site each one resembles."""
    sites = treatments.select("site").distinct()
    exact = sites
    by_key = sites.select(squash(F.col("site")).alias("_key"), F.col("site").alias("matches"))
    counted = (raw.groupBy("site").agg(F.count("*").alias("rows"))
               .join(exact, "site", "left_anti"))
    return (counted.withColumn("_key", squash(F.col("site")))
            .join(by_key, "_key", "left")
            .select("site", "rows", "matches"))


def id_variants(raw: DataFrame, column: str = "nest_id") -> DataFrame:
    """Normal forms (trimmed, upper-cased) shared by several distinct raw codes."""
    return (raw.withColumn("normal_id", F.upper(trim_white(F.col(column))))
            .groupBy("normal_id")
            .agg(F.count_distinct(column).alias("variants"), F.count("*").alias("rows"))
            .where(F.col("variants") >= 2))


def reused_ids(cohort: DataFrame, entity: str = "entity_id") -> DataFrame:
    """Codes seen at several sites or in several years, which merge distinct histories."""
    return (cohort.groupBy(entity)
            .agg(F.count_distinct("site").alias("sites"),
                 F.count_distinct("year").alias("years"),
                 F.count("*").alias("rows"))
            .where((F.col("sites") >= 2) | (F.col("years") >= 2)))


def panel_key_problems(treatments: DataFrame, climate: DataFrame,
                       keys: Sequence[str] = ("site", "year")) -> DataFrame:
    """Keys doubled within a panel or present in only one of the two panels."""
    t = treatments.groupBy(*keys).agg(F.count("*").alias("t_rows"))
    c = climate.groupBy(*keys).agg(F.count("*").alias("c_rows"))
    both = t.join(c, list(keys), "full_outer").fillna(0, subset=["t_rows", "c_rows"])
    return (both.select(*keys, F.explode(F.array(
        F.struct(F.lit("treatments").alias("panel"), F.col("t_rows").alias("rows"),
                 F.col("c_rows").alias("other")),
        F.struct(F.lit("climate").alias("panel"), F.col("c_rows").alias("rows"),
                 F.col("t_rows").alias("other")),
    )).alias("_p"))
        .where((F.col("_p.rows") > 1) | ((F.col("_p.rows") == 0) & (F.col("_p.other") > 0)))
        .select(F.col("_p.panel").alias("panel"), *keys, F.col("_p.rows").cast("bigint").alias("rows")))


def uncovered_site_years(cohort: DataFrame, treatments: DataFrame, climate: DataFrame,
                         spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Cohort site-years missing from a panel, whose covariates are filled in the model tables."""
    counts = cohort.groupBy("site", "year").agg(F.count("*").alias("visits"))
    t = treatments.select("site", "year").distinct().withColumn("_t", F.lit(True))
    c = climate.select("site", "year").distinct().withColumn("_c", F.lit(True))
    joined = counts.join(t, ["site", "year"], "left").join(c, ["site", "year"], "left")
    return (joined.select("site", "year", "visits",
                          F.col("_t").isNull().alias("no_treatment"),
                          F.col("_c").isNull().alias("no_climate"))
            .where(F.col("no_treatment") | F.col("no_climate")))


def monitoring_effort(cohort: DataFrame) -> DataFrame:
    """Visit rows, distinct records, nests and observers per site and year."""
    return (cohort.groupBy("site", "year")
            .agg(F.count("*").alias("visits"),
                 F.count_distinct("visit_seq").alias("records"),
                 F.count_distinct("entity_id").alias("nests"),
                 F.count_distinct("observer").alias("observers")))


def history_lengths(cohort: DataFrame, entity: str = "entity_id") -> DataFrame:
    return cohort.groupBy(entity).agg(F.count("*").alias("rows"))


def largest_histories(cohort: DataFrame, n: int = 20, entity: str = "entity_id") -> DataFrame:
    """The ``n`` entities with most rows, ties by code; a top-k, not a full sort."""
    top = history_lengths(cohort, entity).orderBy(F.desc("rows"), F.asc(entity)).limit(n)
    # The ranking window has no partition, but it only ever sees the n rows of the top-k.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("rows"), F.asc(entity))))
    return ranked.select(F.col("rank").cast("int"), entity, "rows")


def visits_histogram(cohort: DataFrame, entity: str = "entity_id") -> DataFrame:
    """How many entities have each number of rows."""
    return (history_lengths(cohort, entity)
            .groupBy(F.col("rows").alias("visits")).agg(F.count("*").alias("entities")))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def entry_lags(typed: DataFrame, late_days: int = 30) -> DataFrame:
    """Per visit year: rows, rows keyed in over ``late_days`` late, and lag statistics."""
    lag = F.datediff(utc_date(F.col("entered_at")), F.col("visit_date"))
    return (typed.where(F.col("visit_date").isNotNull())
            .withColumn("lag_days", lag)
            .groupBy(F.year("visit_date").alias("year"))
            .agg(F.count("*").alias("rows"),
                 F.sum((F.col("lag_days") > late_days).cast("int")).cast("bigint").alias("late_rows"),
                 F.max("lag_days").alias("max_lag"),
                 F.percentile("lag_days", 0.5).alias("median_lag")))


def entity_spans(cohort: DataFrame, entity: str = "entity_id") -> DataFrame:
    """One row per entity: visits, first and last date, span, and first row's species and site."""
    first = F.min_by(F.struct("species", "site"), F.struct("visit_date", "visit_seq"))
    return (cohort.groupBy(entity)
            .agg(F.count("*").alias("visits"),
                 F.min("visit_date").alias("first_date"),
                 F.max("visit_date").alias("last_date"),
                 first.alias("_first"))
            .select(entity, "visits", "first_date", "last_date",
                    F.datediff("last_date", "first_date").alias("span_days"),
                    F.col("_first.species").alias("species"), F.col("_first.site").alias("site")))


def observer_effort(typed: DataFrame) -> DataFrame:
    """Per observer and visit year: visit rows, distinct records and distinct nests.

    Rows with an unreadable date have no visit year and are counted under a
    null year, so every row of the log is counted once.
    """
    return (typed.groupBy("observer", F.year("visit_date").alias("year"))
            .agg(F.count("*").alias("visits"),
                 F.count_distinct("visit_seq").alias("records"),
                 F.count_distinct("entity_id").alias("nests")))
