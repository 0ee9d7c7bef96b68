"""Versioned output tables that are replaced atomically and never deleted.

Each write lands in a fresh folder. Only after Spark has committed that folder
does a one-line record in ``<root>/_commits`` name it as the table's current
version. A job stopped half-way therefore leaves the previous version current:
readers never see a partial or doubled table, and a rerun simply commits a new
version. Old versions are left in place for the operator's retention policy.

Tables can also grow by appended parts. A part may carry a batch number; when
a batch is replayed after a failure, readers keep only the first committed part
of each batch, so a replay never doubles rows. Whole versions can carry a batch
number too, and ``read(..., before_batch=b)`` returns the state a replayed
batch ``b`` started from.

Both kinds can be split into buckets of a key (``bucket_col``). A bucketed
table is the latest version of each bucket, so a writer that touches a few
buckets commits only those and readers of a few buckets read only those.

A table can also change key by key (``replace_keys``): a batch adds all rows of
the keys it changes, with a list of those that had rows before. Readers leave out
what later batches replaced, so a batch never copies the rows of other keys.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORK_DIR_CONF = "spark.sojourn.workDir"

PART_BATCH = "part_batch"     # in tables that change key by key: the batch that wrote a row

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get(key, None)
    except Exception:   # sessions without a SparkContext handle (Spark Connect)
        return None


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """Folder for written tables: ``spark.sojourn.workDir``, else under the checkpoint folder.

    The checkpoint folder is the shared location the cluster names in
    ``spark.checkpoint.dir``. In local mode with neither set, a fresh private
    folder is created and registered as the checkpoint folder.
    """
    explicit = _conf(spark, WORK_DIR_CONF)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = _checkpoint_dir(spark)
    if not checkpoint:
        master = _conf(spark, "spark.master") or ""
        if not master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir (or spark.sojourn.workDir) to a shared folder")
        checkpoint = tempfile.mkdtemp(prefix="sojourn-")
        spark.sparkContext.setCheckpointDir(checkpoint)
        spark.conf.set(WORK_DIR_CONF, checkpoint + "/tables")
        return checkpoint + "/tables"
    return checkpoint.rstrip("/") + "/sojourn-tables"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return
    work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark) + "/_checkpoints")


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this store object committed itself, so a job reads its own
        # writes without a scan of the commit log.
        self._written: dict[str, tuple[str, str]] = {}

    @classmethod
    def default(cls, spark: SparkSession, name: str = "store") -> "TableStore":
        return cls(spark, f"{work_root(spark)}/{name}")

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, purpose: str) -> "TableStore":
        """The store for one purpose's outputs built from one input folder."""
        tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls.default(spark, f"{purpose}-{tag}")

    def _save(self, df: DataFrame, path: str, fmt: str, options: dict | None,
              partition_by: tuple[str, ...] = ()) -> None:
        writer = df.write.format(fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if fmt == "csv":
            writer = writer.option("header", True).option("nullValue", "NA")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(path)

    def _save_buckets(self, df: DataFrame, path: str, fmt: str, bucket_col: str) -> list[int]:
        """Write ``df`` by bucket; return the buckets that have rows.

        The rows of a bucket are brought together first. Otherwise every task
        writes a file for each bucket, and small batches end as thousands of files.
        """
        self._save(df.hint("rebalance", bucket_col), path, fmt, None, (bucket_col,))
        written = self.spark.read.schema(df.schema).format(fmt).load(path)
        return sorted(r[0] for r in written.select(bucket_col).distinct().collect())

    def write(self, df: DataFrame, table: str, fmt: str = "parquet",
              options: dict | None = None, batch: int | None = None) -> str:
        """Write ``df`` as a new version of ``table`` and make it current; return its path."""
        version = _new_version()
        path = f"{self.root}/{table}/{version}"
        self._save(df, path, fmt, options)
        self._commit([(table, version, path, fmt, "table", batch, None)])
        if batch is None:
            self._written[table] = (path, fmt)
        return path

    def write_split(self, df: DataFrame, column: str, tables: dict[str, str],
                    fmt: str = "parquet") -> dict[str, str]:
        """Write several tables in one pass: rows go to ``tables[value of column]``.

        The frame is computed once and written partitioned by ``column``; each
        partition folder is then committed as the new version of its table, all
        in one commit record file, so the tables change together.
        """
        version = _new_version()
        base = f"{self.root}/_split/{version}"
        self._save(df, base, fmt, None, (column,))
        written = {str(r[0]) for r in self.spark.read.schema(df.schema).format(fmt).load(base)
                   .select(column).distinct().collect()}
        paths = {table: f"{base}/{column}={value}" for value, table in tables.items()}
        for value, table in tables.items():
            if str(value) not in written:   # no row of this table: write it empty
                self._save(df.drop(column).limit(0), paths[table], fmt, None)
        self._commit([(table, version, path, fmt, "table", None, None)
                      for table, path in paths.items()])
        for table, path in paths.items():
            self._written[table] = (path, fmt)
        return paths

    def append(self, df: DataFrame, table: str, batch: int | None = None,
               fmt: str = "parquet", bucket_col: str | None = None) -> str:
        """Add ``df`` as a part of ``table``; with ``batch``, a replayed batch adds nothing.

        With ``bucket_col`` the part is written by bucket and each bucket folder
        is committed on its own, so readers can pick buckets.
        """
        if bucket_col is not None:
            return self.append_buckets(df, table, bucket_col, batch, fmt)[0]
        version = _new_version()
        path = f"{self.root}/{table}/part-{version}"
        self._save(df, path, fmt, None)
        self._commit([(table, version, path, fmt, "part", batch, None)])
        return path

    def append_buckets(self, df: DataFrame, table: str, bucket_col: str, batch: int | None = None,
                       fmt: str = "parquet") -> tuple[str, list[int]]:
        """``append`` by bucket; return the part's path and the buckets it has rows of."""
        version = _new_version()
        path = f"{self.root}/{table}/part-{version}"
        present = self._save_buckets(df, path, fmt, bucket_col)
        self._commit([(table, version, f"{path}/{bucket_col}={b}", fmt, "part", batch, b)
                      for b in present] or [(table, version, "", fmt, "part", batch, None)])
        return path, present

    def write_buckets(self, df: DataFrame, table: str, bucket_col: str, buckets: list[int],
                      batch: int | None = None, fmt: str = "parquet") -> None:
        """Replace buckets ``buckets`` of ``table`` with the rows of ``df`` (which hold no others).

        A listed bucket with no rows in ``df`` becomes empty; unlisted buckets keep
        their current version.
        """
        version = _new_version()
        path = f"{self.root}/{table}/{version}"
        present = self._save_buckets(df, path, fmt, bucket_col)
        self._commit([(table, version, f"{path}/{bucket_col}={b}" if b in present else "", fmt,
                       "bucket", batch, b) for b in buckets])

    def bucket_paths(self, table: str, before_batch: int | None = None,
                     buckets: list[int] | None = None) -> list[str]:
        """Paths of the current version of each (selected) bucket of a bucketed table."""
        records = self._records(table, "bucket")
        if records is None:
            return []
        if before_batch is not None:
            records = records.where(F.col("batch") < before_batch)
        if buckets is not None:
            records = records.where(F.col("bucket").isin(list(buckets)))
        latest = (records.groupBy("bucket")
                  .agg(F.max_by("path", F.struct(F.coalesce("batch", F.lit(-1)), "version"))
                       .alias("path")))
        return sorted(r["path"] for r in latest.collect() if r["path"])

    def read_buckets(self, table: str, schema, before_batch: int | None = None,
                     buckets: list[int] | None = None) -> DataFrame:
        """Rows of the current version of each (selected) bucket; empty with ``schema`` if none.

        A table that changes key by key, by its first column, has no buckets and is read whole.
        """
        paths = self.bucket_paths(table, before_batch, buckets)
        if not paths:
            if before_batch is None and buckets is None:
                return self.read_keys(table, schema, schema.fieldNames()[0])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written for later steps of the same job, and read back."""
        path = f"{self.root}/_steps/{name}-{_new_version()}"
        self._save(df, path, "parquet", None)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_keys(self, df: DataFrame, table: str, replaced: DataFrame, batch: int) -> None:
        """Add ``df``, all rows of the keys that ``batch`` changes; ``replaced`` lists those that had rows before.

        ``replaced`` has one column, named like the key in ``df``. Both are
        committed together, and a replayed batch changes nothing.
        """
        version, marked = _new_version(), F.lit(batch).cast("bigint").alias(PART_BATCH)
        records = []
        for name, rows in ((table, df), (f"{table}_replaced", replaced)):
            path = f"{self.root}/{name}/part-{version}"
            self._save(rows.select("*", marked), path, "parquet", None)
            records.append((name, version, path, "parquet", "part", batch, None))
        self._commit(records)

    def read_keys(self, table: str, schema: T.StructType, key: str) -> DataFrame:
        """Current rows of a table that changes key by key; empty with ``schema`` if there is none."""
        marked = T.StructField(PART_BATCH, T.LongType())
        rows = self.read_parts(table, T.StructType([*schema.fields, marked]))
        gone = self.read_parts(f"{table}_replaced", T.StructType([schema[key], marked]))
        later = (rows[key] == gone[key]) & (rows[PART_BATCH] < gone[PART_BATCH])
        return rows.join(gone, later, "left_anti").select(*schema.fieldNames())

    def _commit(self, records: list[tuple]) -> None:
        record = self.spark.createDataFrame(records, _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.root}/_commits")

    def _commits(self) -> DataFrame:
        return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")

    def _records(self, table: str, kind: str) -> DataFrame | None:
        try:
            commits = self._commits()
            commits.limit(1).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise
        return commits.where((F.col("table") == table) & (F.col("kind") == kind))

    def current(self, table: str, before_batch: int | None = None) -> tuple[str, str] | None:
        """Path and format of the current version of ``table``, or None.

        With ``before_batch``, the latest version written by an earlier batch.
        """
        if before_batch is None and table in self._written:
            return self._written[table]
        records = self._records(table, "table")
        if records is None:
            return None
        if before_batch is not None:
            records = records.where(F.col("batch") < before_batch)
        latest = (records.agg(F.max_by(F.struct("path", "format"),
                                       F.struct(F.coalesce("batch", F.lit(-1)), "version")).alias("v"))
                  .collect())
        if not latest or latest[0]["v"] is None:
            return None
        return latest[0]["v"]["path"], latest[0]["v"]["format"]

    def part_paths(self, table: str, before_batch: int | None = None,
                   buckets: list[int] | None = None) -> list[str]:
        """Committed parts of ``table``: every unbatched part and the first attempt of each batch."""
        records = self._records(table, "part")
        if records is None:
            return []
        if before_batch is not None:
            records = records.where(F.col("batch") < before_batch)
        first = (records.where(F.col("batch").isNotNull()).groupBy("batch")
                 .agg(F.min("version").alias("_first")))
        batched = (records.join(first, "batch", "inner")
                   .where(F.col("version") == F.col("_first")).select(*records.columns))
        chosen = records.where(F.col("batch").isNull()).unionByName(batched)
        if buckets is not None:
            chosen = chosen.where(F.col("bucket").isin(list(buckets)))
        return sorted(r["path"] for r in chosen.select("path").collect() if r["path"])

    def read_parts(self, table: str, schema, before_batch: int | None = None,
                   buckets: list[int] | None = None) -> DataFrame:
        """All committed parts of ``table`` as one frame; empty with ``schema`` if none."""
        paths = self.part_paths(table, before_batch, buckets)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str, schema=None, before_batch: int | None = None) -> DataFrame:
        """Read the current version of ``table`` with an optional declared schema."""
        found = self.current(table, before_batch)
        if found is None:
            raise FileNotFoundError(f"table {table!r} has no committed version in {self.root}")
        path, fmt = found
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", True).option("nullValue", "NA")
        return reader.format(fmt).load(path)
