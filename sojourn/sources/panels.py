"""Site-by-year panels: predator treatments and season climate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sojourn.sources.csv_files import read_csv
from sojourn.sources.schemas import CLIMATE_SCHEMA, TREATMENT_SCHEMA


def read_panel(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a panel with a declared schema; CSV panels are read by header."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_treatments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_panel(spark, path, TREATMENT_SCHEMA, fmt)


def read_climate(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_panel(spark, path, CLIMATE_SCHEMA, fmt)


def panel_from_rows(spark: SparkSession, rows, schema=TREATMENT_SCHEMA) -> DataFrame:
    """A panel typed in by the caller (for example a small treatment table kept in a notebook).

    Every row must have a site and a year, and 0/1 columns of a treatment panel
    must hold 0 or 1; a bad row raises before any join can multiply or lose rows.
    """
    rows = list(rows)
    names = schema.fieldNames()
    for row in rows:
        values = dict(zip(names, row))
        if values.get("site") is None or values.get("year") is None:
            raise ValueError(f"panel row without a site or year: {row}")
        if schema is TREATMENT_SCHEMA and any(values[c] not in (0, 1) for c in names[2:]):
            raise ValueError(f"treatment flags must be 0 or 1: {row}")
    return spark.createDataFrame(rows, schema)
