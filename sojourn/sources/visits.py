"""The raw visit log: reading it with a declared schema and typing its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.dates import parse_visit_date
from sojourn.sources.csv_files import line_numbers, read_csv
from sojourn.sources.schemas import RAW_VISIT_SCHEMA


ROW_ID = "_row_id"


def read_visit_log(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """Read a visit-log export with the declared raw schema (no inference).

    Adds ``_row_id``, a per-row id that tells exact copies of a record apart.
    For Parquet it hashes the file path and the row's index in that file, so it
    is the same in every scan of the table and in every retry of a task.
    Column pruning and filter pushdown still reach the scan.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if not paths:
        return with_row_id(spark.createDataFrame([], RAW_VISIT_SCHEMA))
    df = spark.read.schema(RAW_VISIT_SCHEMA).format(fmt).load(paths)
    if fmt == "parquet":
        return df.withColumn(ROW_ID, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    return with_row_id(df)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add ``_row_id`` if missing, from the row's position in its partition.

    Used for sources without a stable row index; the id is then stable as long
    as the source is read the same way each time.
    """
    if ROW_ID in df.columns:
        return df
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


# What a log must have; it may lack all other columns.
LOG_COLUMNS = ("nest_id", "site", "species", "visit_date", "nest_status", "chick_status",
               "young_count", "fledged_count")


def numbered_visit_csv(spark: SparkSession, path: str, folder: str, na_text: str = "NA") -> DataFrame:
    """A CSV log, found by headers (see ``csv_files.read_csv``), written once to ``folder`` and read from there.

    Records without ``visit_seq`` get their number in file order, so that the later
    record of a day stays the later one. Adds ``_row_id`` as ``read_visit_log`` does.
    """
    optional = set(RAW_VISIT_SCHEMA.fieldNames()) - set(LOG_COLUMNS)
    read_csv(spark, path, RAW_VISIT_SCHEMA, na_text=na_text, optional=optional, places=True).write.parquet(
        f"{folder}/_lines")
    lines = spark.read.parquet(f"{folder}/_lines").withColumn(
        ROW_ID, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    return (line_numbers(lines).withColumn("visit_seq", F.coalesce("visit_seq", "line"))
            .select(*RAW_VISIT_SCHEMA.fieldNames(), ROW_ID))


def import_visit_csv(spark: SparkSession, path: str, folder: str, na_text: str = "NA") -> DataFrame:
    """Import a CSV log as ``nest_visits.parquet`` in ``folder``, with numbers as in ``numbered_visit_csv``.

    The preparation jobs read the result.
    """
    numbered = numbered_visit_csv(spark, path, folder, na_text)
    numbered.drop(ROW_ID).write.parquet(f"{folder}/nest_visits.parquet")
    return read_visit_log(spark, f"{folder}/nest_visits.parquet")


def typed_visits(raw: DataFrame) -> DataFrame:
    """Rename raw columns to engine names and type the visit date.

    ``visit_date`` becomes a date (null when unparseable) and ``raw_date``
    keeps the stored text. Blank text stays blank and null stays null.
    """
    raw = with_row_id(raw)
    return raw.select(
        "visit_seq",
        F.col("nest_id").alias("entity_id"),
        "site",
        "species",
        parse_visit_date(F.col("visit_date")).alias("visit_date"),
        "nest_status",
        "chick_status",
        "young_count",
        "fledged_count",
        "entered_at",
        F.col("visit_date").alias("raw_date"),
        "observer",
        "gps_lat",
        "gps_lon",
        ROW_ID,
    )
