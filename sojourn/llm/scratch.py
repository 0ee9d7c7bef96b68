"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame

from sojourn.sources.store import work_root

RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, compression: str | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then start from files that survive lost executors, and Spark
    plans joins from the table's real size. What was shuffled for the table is
    removed from the executors' disks as soon as it is written. ``compression`` is
    the codec of its files, by default that of the session.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/scratch/{uuid.uuid4().hex}"
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def merged(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """``left`` joined with ``right``, which grows with the documents and so is never broadcast.

    Spark judges a table by the size of its files. Signatures and identifiers
    take many times that in memory, and a broadcast holds them all in the driver.
    """
    return left.join(right.hint("merge"), on, how)
