"""Views of the brood table: threshold overrides, proportions and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.operators.broods import brood_groups
from sojourn.operators.summaries import right_closed_histogram, zero_one_shares
from sojourn.plans.inputs import StudyInputs
from sojourn.plans.sqlbase import STUDY_CTES


def brood_status_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broods counted as fledged only because of the species exposure threshold."""
    inputs = StudyInputs.load(spark, data_dir)
    groups = brood_groups(inputs.cohort, inputs.spec)
    return (groups.where(F.col("over_threshold")
                         & ~F.coalesce(F.col("raw_status") == inputs.spec.success_status, F.lit(False)))
            .select("entity_id", "species", "exposure", "raw_status"))


def _chick_entity_flags(inputs: StudyInputs) -> DataFrame:
    chick = inputs.chick_intervals()
    return chick.groupBy("entity_id").agg(
        *[F.max(x).alias(x) for x in ("s", "p", "a", "w", "f", "u")],
        F.sum("exposure").cast("bigint").alias("chick_exposure"))


def threshold_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broods the brood table counts as fledged while the chick intervals give them no success."""
    inputs = StudyInputs.load(spark, data_dir)
    broods = inputs.broods().select("entity_id")
    flags = _chick_entity_flags(inputs)
    joined = broods.join(flags, "entity_id", "left")
    letter = F.lit("none")
    for x in ("u", "f", "w", "a", "p"):
        letter = F.when(F.col(x) == 1, F.lit(x)).otherwise(letter)
    return (joined.where(F.coalesce(F.col("s"), F.lit(0)) == 0)
            .select("entity_id", letter.alias("chick_flag")))


def brood_chick_exposure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broods whose brood exposure differs from their chick-stage exposure."""
    inputs = StudyInputs.load(spark, data_dir)
    joined = (inputs.broods().select("entity_id", F.col("exposure").alias("brood_exposure"))
              .join(_chick_entity_flags(inputs).select("entity_id", "chick_exposure"),
                    "entity_id", "left")
              .withColumn("chick_exposure", F.coalesce("chick_exposure", F.lit(0)).cast("bigint")))
    return joined.where(F.col("brood_exposure") != F.col("chick_exposure"))


def brood_proportion_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful broods per species and proportion range flag, with mean proportion."""
    broods = StudyInputs.load(spark, data_dir).broods()
    return (broods.groupBy("species", "prop_flag")
            .agg(F.count("*").alias("broods"), F.avg("proportion").alias("mean_proportion")))


def zero_one_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brood proportions as a zero-one-inflated model sees them, per species and technique."""
    return zero_one_shares(StudyInputs.load(spark, data_dir).broods(), ["species", "technique"])


def brood_success_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful broods per site and year, with treatment flags and mean proportion and exposure."""
    inputs = StudyInputs.load(spark, data_dir)
    return (inputs.broods().groupBy("site", "year")
            .agg(*[F.max(t).alias(t) for t in inputs.spec.treatments],
                 F.count("*").alias("broods"),
                 F.avg("proportion").alias("mean_proportion"),
                 F.avg("exposure").alias("mean_exposure")))


def brood_start_phenology(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, median and last day of year of successful broods, per species and year."""
    broods = StudyInputs.load(spark, data_dir).broods()
    return (broods.groupBy("species", "year")
            .agg(F.count("*").alias("broods"),
                 F.min("julian_day").alias("first_day"),
                 F.percentile("julian_day", 0.5).alias("median_day"),
                 F.max("julian_day").alias("last_day")))


def brood_exposure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brood exposure in right-closed 5-day bins, empty bins included."""
    broods = StudyInputs.load(spark, data_dir).broods()
    return right_closed_histogram(broods, "exposure", 5, "broods")


def approx_exposure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate exposure quartiles of successful broods per species (rank error 1/10000)."""
    broods = StudyInputs.load(spark, data_dir).broods()
    q = F.percentile_approx("exposure", [0.25, 0.5, 0.75], 10000)
    return (broods.groupBy("species").agg(F.count("*").alias("broods"), q.alias("_q"))
            .select("species", "broods", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


BROOD_STATUS_OVERRIDES_SQL = STUDY_CTES + """
SELECT entity_id, species, exposure, raw_status FROM brood_status
WHERE over AND raw_status IS DISTINCT FROM 'Fledged'
"""
_CHICK_FLAGS = """
, cf AS (
    SELECT entity_id, max(s) AS s, max(p) AS p, max(a) AS a, max(w) AS w, max(f) AS f, max(u) AS u,
           sum(exposure) AS chick_exposure
    FROM chick_intervals GROUP BY entity_id
)
"""
THRESHOLD_RULE_DISAGREEMENT_SQL = STUDY_CTES + _CHICK_FLAGS + """
SELECT b.entity_id,
       CASE WHEN cf.p = 1 THEN 'p' WHEN cf.a = 1 THEN 'a' WHEN cf.w = 1 THEN 'w'
            WHEN cf.f = 1 THEN 'f' WHEN cf.u = 1 THEN 'u' ELSE 'none' END AS chick_flag
FROM broods b LEFT JOIN cf ON cf.entity_id = b.entity_id
WHERE COALESCE(cf.s, 0) = 0
"""
BROOD_CHICK_EXPOSURE_GAP_SQL = STUDY_CTES + _CHICK_FLAGS + """
SELECT b.entity_id, b.exposure AS brood_exposure, CAST(COALESCE(cf.chick_exposure, 0) AS BIGINT) AS chick_exposure
FROM broods b LEFT JOIN cf ON cf.entity_id = b.entity_id
WHERE b.exposure <> COALESCE(cf.chick_exposure, 0)
"""
BROOD_PROPORTION_FLAG_COUNTS_SQL = STUDY_CTES + """
SELECT species, prop_flag, CAST(count(*) AS BIGINT) AS broods, avg(proportion) AS mean_proportion
FROM broods GROUP BY species, prop_flag
"""
ZERO_ONE_SUMMARY_SQL = STUDY_CTES + """
SELECT species, technique, CAST(count(*) AS BIGINT) AS broods,
       avg(CASE WHEN proportion = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       avg(CASE WHEN proportion = 1 THEN 1.0 ELSE 0.0 END) AS one_share,
       avg(CASE WHEN proportion > 0 AND proportion < 1 THEN proportion END) AS middle_mean,
       var_samp(CASE WHEN proportion > 0 AND proportion < 1 THEN proportion END) AS middle_var
FROM broods GROUP BY species, technique
"""
BROOD_SUCCESS_BY_SITE_YEAR_SQL = STUDY_CTES + """
SELECT site, year, max(exterior_fence) AS exterior_fence, max(entry_fence) AS entry_fence,
       max(interior_fence) AS interior_fence, max(lights) AS lights, CAST(count(*) AS BIGINT) AS broods,
       avg(proportion) AS mean_proportion, avg(exposure) AS mean_exposure
FROM broods GROUP BY site, year
"""
BROOD_START_PHENOLOGY_SQL = STUDY_CTES + """
SELECT species, year, CAST(count(*) AS BIGINT) AS broods, min(julian_day) AS first_day,
       CAST(median(julian_day) AS DOUBLE) AS median_day, max(julian_day) AS last_day
FROM broods GROUP BY species, year
"""
BROOD_EXPOSURE_HISTOGRAM_SQL = STUDY_CTES + """
, binned AS (SELECT CAST(GREATEST(1, CEIL(exposure / 5.0)) AS INTEGER) AS bin FROM broods),
frame AS (SELECT CAST(unnest(range(1, (SELECT max(bin) FROM binned) + 1)) AS INTEGER) AS bin)
SELECT f.bin, CAST((f.bin - 1) * 5 AS INTEGER) AS lower, CAST(f.bin * 5 AS INTEGER) AS upper,
       CAST(count(b.bin) AS BIGINT) AS broods
FROM frame f LEFT JOIN binned b ON b.bin = f.bin GROUP BY f.bin
"""
