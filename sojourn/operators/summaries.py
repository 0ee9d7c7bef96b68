"""Distribution summaries of the brood table: bins, quantiles and zero-one shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def right_closed_histogram(df: DataFrame, column: str, width: int, count_name: str) -> DataFrame:
    """Counts in bins of ``width``: bin 1 is [0, width], bin k is (width(k-1), width k].

    Every bin from 1 to the one holding the largest value is listed, empty
    bins with 0; no rows when ``df`` is empty. The bin frame is generated from
    the aggregated maximum, so it is bounded by the value range, not the rows.
    """
    value = F.col(column)
    binned = df.select(F.greatest(F.lit(1), F.ceil(value / F.lit(width))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias(count_name))
    frame = counts.agg(F.max("bin").alias("_top")).where(F.col("_top").isNotNull()).select(
        F.explode(F.sequence(F.lit(1), F.col("_top"))).alias("bin"))
    return (frame.join(counts, "bin", "left")
            .select("bin",
                    ((F.col("bin") - 1) * width).cast("int").alias("lower"),
                    (F.col("bin") * width).cast("int").alias("upper"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def zero_one_shares(broods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Share of proportions at exactly 0 and 1, and mean and variance of those in between."""
    prop = F.col("proportion")
    middle = F.when((prop > 0) & (prop < 1), prop)
    return (broods.groupBy(*keys)
            .agg(F.count("*").alias("broods"),
                 F.avg((prop == 0).cast("double")).alias("zero_share"),
                 F.avg((prop == 1).cast("double")).alias("one_share"),
                 F.avg(middle).alias("middle_mean"),
                 F.var_samp(middle).alias("middle_var")))
