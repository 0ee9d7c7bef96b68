"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.scratch import merged, saved


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node is either a component's smallest or linked to nothing but that."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))))
    degrees = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return degrees.where("smaller + larger > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Alternates two steps until only stars are left: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node it knows. Each step
    is an aggregation and a join, so no task holds a component.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a != b").distinct())
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = merged(both.where("b > a"), least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = merged(large, large.groupBy("a").agg(F.min("b").alias("m")), "a")
        edges = saved(small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                   F.col("m").alias("b")).distinct())
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")))
            .distinct())
