"""Corrections of typing errors in the visit log that would lose or split nest histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.functions.dates import parse_visit_date
from sojourn.functions.text import squash, trim_white
from sojourn.operators.cohort import study_sites
from sojourn.operators.diagnostics import closest_text
from sojourn.spec import DEFAULT_SPEC, StudySpec

# Month, day and year, as US-style exports write them.
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def repaired_date(text: Column) -> Column:
    """The date of ``text`` in year-month-day or month/day/year order; null if it is neither."""
    turned = F.regexp_replace(F.substring_index(text, " ", 1), MONTH_FIRST, "$3/$1/$2")
    return parse_visit_date(turned)


def repair_visits(raw: DataFrame, treatments: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """One row for each record of ``raw`` with a readable date, its texts corrected.

    Nest codes lose outer white space and are upper-cased, dates become yyyy-mm-dd.
    Sites, species and statuses become the study's text that they equal but for case
    and white space. All else stays as stored, and a second repair changes nothing.
    """
    sites = (study_sites(treatments).groupBy(squash(F.col("site")).alias("_key"))
             .agg(F.collect_set("site").alias("_sites"), F.min("site").alias("_site")))
    records = (raw.dropDuplicates(["visit_seq"]).withColumn("_date", repaired_date(F.col("visit_date")))
               .where("_date is not null"))
    joined = records.join(sites, squash(F.col("site")) == F.col("_key"), "left")

    def corrected(column: str, texts: list[str]) -> Column:
        return F.coalesce(closest_text(F.col(column), texts), F.col(column))

    exact = F.coalesce(F.array_contains("_sites", F.col("site")), F.lit(False))
    return joined.withColumns({
        "nest_id": F.upper(trim_white(F.col("nest_id"))),
        "site": F.when(exact, F.col("site")).otherwise(F.coalesce("_site", "site")),
        "species": corrected("species", [species for species, _ in spec.thresholds]),
        "nest_status": corrected("nest_status", [text for text, _ in spec.failure_flags]),
        "chick_status": corrected("chick_status", list(spec.chick_statuses)),
        "visit_date": F.date_format("_date", "yyyy-MM-dd"),
    }).select(*raw.columns)


def unrepairable_visits(raw: DataFrame) -> DataFrame:
    """One row, as stored, for each record whose date can't be read even by ``repair_visits``."""
    return raw.dropDuplicates(["visit_seq"]).where(repaired_date(F.col("visit_date")).isNull())
