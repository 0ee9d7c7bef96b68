"""Declared schemas. Nothing is inferred: every read states its columns and types."""

from __future__ import annotations

from pyspark.sql import types as T

from sojourn.spec import CLIMATE, FLAGS, TREATMENTS

RAW_VISIT_SCHEMA = T.StructType([
    T.StructField("visit_seq", T.LongType()),
    T.StructField("nest_id", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("visit_date", T.StringType()),
    T.StructField("nest_status", T.StringType()),
    T.StructField("chick_status", T.StringType()),
    T.StructField("egg_count", T.IntegerType()),
    T.StructField("young_count", T.IntegerType()),
    T.StructField("fledged_count", T.IntegerType()),
    T.StructField("gps_lat", T.DoubleType()),
    T.StructField("gps_lon", T.DoubleType()),
    T.StructField("observer", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("entered_at", T.TimestampType()),
])

# Columns of the raw log that hold text.
RAW_TEXT_COLUMNS = tuple(f.name for f in RAW_VISIT_SCHEMA.fields
                         if isinstance(f.dataType, T.StringType))

TYPED_VISIT_SCHEMA = T.StructType([
    T.StructField("visit_seq", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("species", T.StringType()),
    T.StructField("visit_date", T.DateType()),
    T.StructField("nest_status", T.StringType()),
    T.StructField("chick_status", T.StringType()),
    T.StructField("young_count", T.IntegerType()),
    T.StructField("fledged_count", T.IntegerType()),
    T.StructField("entered_at", T.TimestampType()),
])

TREATMENT_SCHEMA = T.StructType(
    [T.StructField("site", T.StringType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in TREATMENTS]
)

CLIMATE_SCHEMA = T.StructType(
    [T.StructField("site", T.StringType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in CLIMATE]
)

INTERVAL_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("technique", T.StringType()),
        T.StructField("visit_date", T.DateType()),
        T.StructField("julian_day", T.IntegerType()),
        T.StructField("exposure", T.IntegerType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in TREATMENTS]
    + [T.StructField(c, T.IntegerType()) for c in FLAGS]
    + [T.StructField(c, T.DoubleType()) for c in CLIMATE]
    + [T.StructField("visit_seq", T.LongType())]
)

INTERVAL_COLUMNS = tuple(INTERVAL_SCHEMA.fieldNames())

BROOD_SCHEMA = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("species", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("technique", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("julian_day", T.IntegerType()),
        T.StructField("exposure", T.IntegerType()),
        T.StructField("max_chicks", T.IntegerType()),
        T.StructField("proportion", T.DoubleType()),
        T.StructField("prop_flag", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in TREATMENTS]
)

BROOD_COLUMNS = tuple(BROOD_SCHEMA.fieldNames())
