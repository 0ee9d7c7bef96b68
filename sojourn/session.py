"""Session settings the library's plans are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from real sizes, coalesces small shuffle
# partitions towards the advisory size and splits skewed join partitions; the
# interval join relies on that for hot (entity, day) keys. On a cluster, set
# spark.sql.shuffle.partitions high (a few per core) and let coalescing shrink
# it. Dates and timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(builder: SparkSession.Builder) -> SparkSession.Builder:
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "sojourn") -> SparkSession:
    """A local session for development runs, with the web UI off."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    spark = apply_recommended(builder).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
