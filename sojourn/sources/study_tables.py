"""The study's stored model tables: plain Parquet that grows by editions.

Every table is split into buckets by a hash of the nest code. A job writes the
buckets it changes as a new edition, beside the files of earlier ones, and lists
them once all its tables are written. A bucket's rows are those of its last whole
edition. An update is listed with the nests it built again: it adds their rows, and
readers leave out what earlier editions hold of them, so other nests are not copied.
All tables change together, a stopped job changes none of them, and no file is ever
removed; old editions are left to the owner's retention rules.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.sources.store import work_root
from sojourn.spec import ENTITY

PLACE = T.StructType([T.StructField("edition", T.LongType()), T.StructField("bucket", T.IntegerType())])
LISTING = T.StructType([T.StructField("table", T.StringType()), *PLACE.fields, T.StructField("nests", T.StringType())])
NESTS = T.StructType([T.StructField(ENTITY, T.StringType())])

CODEC = "zstd"      # the tables stay on disk, so they are compressed more strongly than Spark does by default


class StudyTables:
    """Named tables in one folder. ``buckets`` must stay the same for the folder's life."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str) -> StudyTables:
        """The tables made from one input folder, in the shared work folder."""
        tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{work_root(spark)}/study-{tag}")

    def bucket_of(self, entity: str = ENTITY) -> Column:
        return F.pmod(F.xxhash64(entity), F.lit(self.buckets)).cast("int")

    @staticmethod
    def new_edition() -> int:
        return time.time_ns()

    def _step(self, name: str, edition: int) -> str:
        return f"{self.root}/_steps/{name}-{edition}"

    def keep(self, edition: int, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` written for later steps of the same job, and read back."""
        path = self._step(name, edition)
        rows.write.parquet(path, compression=CODEC)
        return self.spark.read.schema(rows.schema).parquet(path)

    @staticmethod
    def _together(bucketed: DataFrame) -> DataFrame:
        # Rows of a bucket go to one file, or to several of the usual size if it is a large one.
        return bucketed.hint("rebalance", "bucket")

    def place(self, rows: DataFrame) -> DataFrame:
        """Bring the rows of each bucket together, for steps that widen them before they are written."""
        return self._together(rows.withColumn("bucket", self.bucket_of()))

    def write(self, edition: int, table: str, rows: DataFrame, placed: bool = False) -> DataFrame:
        """Write ``rows`` as part of an edition, not listed yet, and read them back.

        ``placed`` rows are together by bucket already, by ``place`` or as read from a table stored here.
        """
        bucket = self.bucket_of() if ENTITY in rows.columns else F.lit(0)
        path = f"{self.root}/{table}/edition={edition}"
        bucketed = rows.withColumn("bucket", bucket)
        (bucketed if placed else self._together(bucketed)).write.partitionBy("bucket").parquet(path, compression=CODEC)
        return self.spark.read.schema(rows.schema).parquet(path)

    def publish(self, edition: int, tables: Iterable[str], buckets: Iterable[int] | None = None,
                nests: str | None = None) -> None:
        """List an edition's ``buckets`` (all, if None) as the current ones of ``tables``, all at once.

        With ``nests``, the name of a kept step that lists nests, the edition replaces only the rows of these.
        """
        buckets = range(self.buckets) if buckets is None else list(buckets)
        rows = [(table, edition, b, nests) for table in tables for b in buckets]
        self.spark.createDataFrame(rows, LISTING).coalesce(1).write.mode("append").parquet(f"{self.root}/_editions")

    def listed(self, table: str) -> DataFrame:
        """edition, bucket and nests of the current files of ``table``: each bucket's last whole edition and its updates."""
        try:
            editions = self.spark.read.schema(LISTING).parquet(f"{self.root}/_editions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            editions = self.spark.createDataFrame([], LISTING)
        whole = F.max(F.when(F.col("nests").isNull(), F.col("edition"))).over(Window.partitionBy("bucket"))
        return (editions.where(F.col("table") == table).withColumn("whole", whole)
                .where(F.col("edition") >= F.col("whole")).select(*PLACE.fieldNames(), "nests").distinct())

    def exists(self, table: str) -> bool:
        return not self.listed(table).isEmpty()

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Current rows of ``table``."""
        rows = self.spark.read.schema(T.StructType([*schema.fields, *PLACE.fields])).parquet(f"{self.root}/{table}")
        listed = self.listed(table)
        # One row for each bucket and update, so the listing can be broadcast, and prunes the folders that are read.
        rows = rows.join(F.broadcast(listed.drop("nests")), PLACE.fieldNames())
        updates = listed.where(F.col("nests").isNotNull()).select("edition", "nests").distinct().collect()
        if updates:
            replaced = reduce(DataFrame.unionByName, [
                self.spark.read.schema(NESTS).parquet(self._step(u.nests, u.edition))
                .select(F.col(ENTITY).alias("nest"), F.lit(u.edition).alias("since")) for u in updates])
            earlier = (F.col(ENTITY) == F.col("nest")) & (F.col("edition") < F.col("since"))
            rows = rows.join(replaced, earlier, "left_anti")
        return rows.select(*schema.fieldNames())
