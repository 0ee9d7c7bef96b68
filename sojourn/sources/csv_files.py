"""CSV exports whose columns are found by header, in any order."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Headers of the study's exports that differ from the column names used here.
EXPORT_HEADERS = {
    "Nest": "nest_id", "Site": "site", "Species": "species", "Visit.Date": "visit_date",
    "Nest.Status": "nest_status", "Chick.Status": "chick_status", "X..15.Day": "young_count",
    "LT.21....PP.28.": "fledged_count", "Year": "year",
}
FILE, PLACE = "_file", "_place"


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             headers: Mapping[str, str] = EXPORT_HEADERS, na_text: str = "NA",
             optional: Collection[str] = (), places: bool = False) -> DataFrame:
    """The columns of ``schema`` from CSV files with a header line.

    ``headers`` maps export headers to column names; other headers are column
    names already, and those outside ``schema`` are ignored. A missing header raises
    ``ValueError`` unless it is ``optional`` (then the column is null), as does a
    doubled one. ``na_text`` is a missing value. An empty field is blank text in text
    columns and missing in others. Quoted fields may hold commas, quotes and line
    breaks, so one task reads each file. ``places`` adds each record's file and a
    number that rises along the file.
    """
    raw = (spark.read.option("header", True).option("mode", "FAILFAST").option("multiLine", True)
           .option("escape", '"').option("emptyValue", "").option("enforceSchema", False).csv(path))
    names = [headers.get(c, c) for c in raw.columns]
    missing = sorted(set(schema.fieldNames()) - set(names) - set(optional))
    doubled = sorted({n for n in names if n in schema.fieldNames() and names.count(n) > 1})
    if missing or doubled:
        raise ValueError(f"{path}: missing headers {missing}, doubled headers {doubled}")
    header = dict(zip(names, raw.columns, strict=True))

    def typed(field: T.StructField) -> F.Column:
        if field.name not in header:
            return F.lit(None).cast(field.dataType).alias(field.name)
        c = F.col(f"`{header[field.name]}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isNull(), "").when(c != na_text, c)
        else:
            c = F.when((c != na_text) & (c != ""), c).cast(field.dataType)
        return c.alias(field.name)

    place = [F.col("_metadata.file_path").alias(FILE), F.monotonically_increasing_id().alias(PLACE)] if places else []
    return raw.select([typed(f) for f in schema.fields] + place)


def line_numbers(rows: DataFrame) -> DataFrame:
    """``rows`` read with ``places``, with each record's number from 1, files following each other by name.

    Pass rows that were written once after reading, so that their places are fixed.
    """
    files = rows.groupBy(FILE).agg(F.min(PLACE).alias("_first"), F.count("*").alias("_n"))
    # One row for each file.
    before = F.sum("_n").over(Window.orderBy(FILE)) - F.col("_n")
    return (rows.join(F.broadcast(files.select(FILE, "_first", before.alias("_before"))), FILE)
            .withColumn("line", F.col("_before") + F.col(PLACE) - F.col("_first") + 1)
            .drop("_before", "_first", FILE, PLACE))


def write_csv(rows: DataFrame, path: str, headers: Mapping[str, str] | None = None, na_text: str = "NA") -> None:
    """Write ``rows`` as new CSV files with a header line that ``read_csv`` reads back unchanged.

    ``headers`` maps column names to export headers. Missing values become
    ``na_text``. All values are quoted, so blank text, outer spaces and line breaks survive.
    The files are compressed (``.csv.gz``), which R, pandas and Spark read like plain ones.
    """
    headers = headers or {}
    text = rows.select([F.col(c).cast("string").alias(headers.get(c, c)) for c in rows.columns])
    (text.write.option("header", True).option("nullValue", na_text).option("emptyValue", "")
     .option("escape", '"').option("quoteAll", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("compression", "gzip").csv(path))
