"""Study cohort: which log rows enter the model tables, and why the others do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.spec import DEFAULT_SPEC, ENTITY, StudySpec


def study_sites(treatments: DataFrame) -> DataFrame:
    """The study sites: every site named in the treatment panel."""
    return treatments.select("site").distinct()


def technique(entity: F.Column, spec: StudySpec = DEFAULT_SPEC) -> F.Column:
    """Monitoring technique from the code prefix: ``inside`` for ``I-``, else ``outside``."""
    return F.when(entity.startswith(spec.inside_prefix), "inside").otherwise("outside")


def prepare_cohort(typed: DataFrame, treatments: DataFrame,
                   spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Keep visits with a readable date in ``first_year`` or later at an exact study site.

    Adds ``year`` and ``technique``. The year test is a date comparison, so it
    can reach the scan; the site test is a semi-join against the panel's sites,
    broadcast when the panel is small (it is bounded by sites x years).
    """
    sites = study_sites(treatments)
    dated = typed.where(F.col("visit_date") >= F.make_date(F.lit(spec.first_year), F.lit(1), F.lit(1)))
    kept = dated.join(sites, "site", "left_semi")
    return kept.withColumns({
        "year": F.year("visit_date"),
        "technique": technique(F.col(ENTITY), spec),
    })


COHORT_COLUMNS = ("visit_seq", "entity_id", "site", "species", "visit_date", "year",
                  "technique", "nest_status", "chick_status", "young_count", "fledged_count")


def drop_reasons(typed: DataFrame, treatments: DataFrame,
                 spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Label every log row with the first cohort rule it fails, or ``kept``.

    Rules in order: ``bad_date`` (unparseable date), ``before_<first_year>``,
    ``other_site`` (not exactly a study site). The site lookup is a broadcast
    left join against the bounded list of study sites.
    """
    sites = study_sites(treatments).withColumn("_study", F.lit(True))
    labelled = typed.join(sites, "site", "left")
    reason = (F.when(F.col("visit_date").isNull(), "bad_date")
              .when(F.year("visit_date") < spec.first_year, f"before_{spec.first_year}")
              .when(F.col("_study").isNull(), "other_site")
              .otherwise("kept"))
    return labelled.withColumn("reason", reason).drop("_study")


def drop_accounting(typed: DataFrame, treatments: DataFrame,
                    spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows removed by each cohort rule, and rows kept; all four reasons always listed."""
    spark = typed.sparkSession
    reasons = ["bad_date", f"before_{spec.first_year}", "other_site", "kept"]
    frame = spark.createDataFrame([(r,) for r in reasons], "reason string")
    counts = drop_reasons(typed, treatments, spec).groupBy("reason").agg(F.count("*").alias("rows"))
    return (frame.join(counts, "reason", "left")
            .select("reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def quarantine_bad_dates(raw: DataFrame) -> DataFrame:
    """Log rows whose visit date cannot be read, with the stored text kept as is."""
    from sojourn.functions.dates import parse_visit_date
    return (raw.where(parse_visit_date(F.col("visit_date")).isNull())
            .select("visit_seq", "nest_id", "site",
                    F.col("visit_date").alias("raw_date"), "entered_at"))
