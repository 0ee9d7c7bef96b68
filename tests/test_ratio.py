"""The brood success proportion: IEEE ratio, range flag and clamp, case by case."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sojourn.functions.outcomes import clamp_unit, ieee_ratio, range_flag

# max fledged, max young (None: every count missing), expected flag, expected proportion
CASES = [
    (2, 4, "Good", 0.5),
    (5, 4, "Above 1", 1.0),
    (3, 0, "Above 1", 1.0),
    (0, 0, "Good", 0.0),
    (None, 0, "Negative", 0.0),
    (None, 3, "Negative", 0.0),
    (2, None, "Good", 0.0),
    (0, None, "Good", 0.0),
    (None, None, "Good", 0.0),
    (2, -1, "Negative", 0.0),
    (0, -1, "Good", 0.0),
    (None, -1, "Above 1", 1.0),
    (-1, 0, "Negative", 0.0),
]


@pytest.mark.parametrize("fledged,young,flag,proportion", CASES)
def test_ratio_cases(spark, fledged, young, flag, proportion):
    df = spark.createDataFrame([(fledged, young)], "f int, y int")
    row = (df.withColumn("r", ieee_ratio(F.col("f"), F.col("y")))
           .select(range_flag(F.col("r")).alias("flag"), clamp_unit(F.col("r")).alias("p"))
           .collect()[0])
    assert row["flag"] == flag
    assert row["p"] == proportion
    assert math.copysign(1.0, row["p"]) == 1.0   # never negative zero
