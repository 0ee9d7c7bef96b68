"""Views of nests as things in a place and a season, not as rows of a log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
GROUP = ("site", "year", "species")


def productivity(cohort: DataFrame) -> DataFrame:
    """Breeding pairs, fledged chicks and chicks fledged per pair, by site, year and species.

    A nest is active from its first to its last visit. Pairs are the most nests
    active on one day, found by a sweep over the days on which nests start or have
    just ended; ``peak_date`` is the first such day. A nest counts its largest
    fledged count; missing and negative counts are ignored.
    """
    nests = cohort.groupBy(*GROUP, "entity_id").agg(
        F.min("visit_date").alias("first"), F.max("visit_date").alias("last"),
        F.greatest(F.max("fledged_count"), F.lit(0)).cast("long").alias("fledged"))

    def change(day: Column, by: int, fledged: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(by).alias("change"), F.lit(max(by, 0)).alias("nests"),
                        fledged.cast("long").alias("fledged"))

    changes = nests.select(*GROUP, F.inline(F.array(
        change(F.col("first"), 1, F.col("fledged")), change(F.date_add("last", 1), -1, F.lit(0)))))
    # One row for each day of a group, so the window's partitions are bounded by the calendar.
    days = changes.groupBy(*GROUP, "day").agg(*[F.sum(c).alias(c) for c in ("change", "nests", "fledged")])
    active = F.sum("change").over(Window.partitionBy(*GROUP).orderBy("day"))
    return (days.withColumn("active", active).groupBy(*GROUP)
            .agg(F.max("active").alias("pairs"), F.min(F.struct(-F.col("active"), "day")).alias("_peak"),
                 F.sum("nests").alias("nests"), F.sum("fledged").alias("fledged"))
            .select(*GROUP, "pairs", F.col("_peak.day").alias("peak_date"), "nests", "fledged",
                    (F.col("fledged") / F.col("pairs")).alias("fledge_ratio")))


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Metres along the sphere between two places given in degrees (haversine formula)."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def nest_positions(cohort: DataFrame) -> DataFrame:
    """Each (nest_id, site, year) with its first and last visit and the first usable fix (lat, lon)."""
    fix = F.col("gps_lat").between(-90, 90) & F.col("gps_lon").between(-180, 180)
    # Rows without a usable fix have no order, so min_by passes them over.
    order = F.when(fix, F.struct("visit_date", "visit_seq"))
    return (cohort.groupBy(F.col("entity_id").alias("nest_id"), "site", "year")
            .agg(F.min("visit_date").alias("first"), F.max("visit_date").alias("last"),
                 F.min_by(F.struct(F.col("gps_lat").alias("lat"), F.col("gps_lon").alias("lon")), order).alias("at"))
            .where("at is not null").select("nest_id", "site", "year", "first", "last", "at.*"))


def double_coded(nests: DataFrame, within_m: float = 10.0, days: int = 16) -> DataFrame:
    """For each of ``nests`` (see ``nest_positions``) the closest other one that may be the same nest.

    Two nests match if they share site, year and a day, and lie at most ``within_m``
    apart. Places are put into cubes of that size in space, which works alike at every
    latitude, and spans into stretches of ``days``; a nest meets only those of its own
    and the neighbouring cubes in its stretches. So a crowded place is split by season.
    Of equally close nests the first code counts.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    # A little more than the distance, so that rounding never puts a match two cubes away.
    scale = EARTH_RADIUS_M / (within_m * 1.001)
    cubes = nests.withColumns({
        "x": F.floor(F.cos(lat) * F.cos(lon) * scale), "y": F.floor(F.cos(lat) * F.sin(lon) * scale),
        "z": F.floor(F.sin(lat) * scale),
        "stretch": F.explode(F.sequence(F.floor(F.unix_date("first") / days), F.floor(F.unix_date("last") / days)))})
    around = cubes
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + k for k in (-1, 0, 1)])))
    a, b = around.alias("a"), cubes.alias("b")
    metres = distance_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("site", "year", "x", "y", "z", "stretch")]
    pairs = (a.join(b, same).where("a.nest_id != b.nest_id and a.first <= b.last and b.first <= a.last")
             .select("a.nest_id", "a.site", "a.year", F.col("b.nest_id").alias("other_id"), metres.alias("distance_m"))
             .where(F.col("distance_m") <= within_m))
    return (pairs.groupBy("nest_id", "site", "year").agg(F.min(F.struct("distance_m", "other_id")).alias("m"))
            .select("nest_id", "site", "year", "m.other_id", "m.distance_m"))


def lights_event_study(intervals: DataFrame, treatments: DataFrame) -> DataFrame:
    """How nest failure at lit sites differs from that at unlit ones, by years since the lights came.

    A site's start is its first year with lights. Its daily failure rate of each year is
    compared with that of all never-lit sites together in the same year. A year in which
    either has no day at risk gives no difference.
    """
    starts = treatments.groupBy("site").agg(F.min(F.when(F.col("lights") == 1, F.col("year"))).alias("start"))
    failures = sum((F.col(c) for c in ("a", "w", "f", "u")), F.col("p"))
    by_site = (intervals.groupBy("site", "year").agg(F.sum(failures).alias("failures"), F.sum("exposure").alias("days"))
               .join(starts, "site"))
    control = (by_site.where("start is null").groupBy("year")
               .agg((F.sum("failures") / F.nullif(F.sum("days"), F.lit(0))).alias("control_rate")))
    difference = F.col("failures") / F.nullif("days", F.lit(0)) - F.col("control_rate")
    return (by_site.where("start is not null").join(control, "year")
            .select((F.col("year") - F.col("start")).alias("offset"), difference.alias("difference"))
            .where("difference is not null").groupBy("offset")
            .agg(F.count("*").alias("sites"), F.avg("difference").alias("mean_difference")))
