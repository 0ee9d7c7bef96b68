"""The packed visit order key sorts exactly like (date, record, tie-break)."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from sojourn.functions.ordering import last_digit, visit_order_key

DATES = [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(2020, 6, 1), dt.date(2999, 1, 1)]
SEQS = [-(2 ** 63), -5, 0, 7, 2 ** 63 - 1]
TIES = [0, 3, 9]


def test_key_order_matches_tuple_order(spark):
    rows = list(itertools.product(DATES, SEQS, TIES))
    df = spark.createDataFrame(rows, "d date, s long, t int")
    keyed = df.select("d", "s", "t", visit_order_key(F.col("d"), F.col("s"), F.col("t")).alias("k"),
                      last_digit(visit_order_key(F.col("d"), F.col("s"), F.col("t"))).alias("digit"))
    got = [(r["d"], r["s"], r["t"]) for r in keyed.orderBy("k").collect()]
    assert got == sorted(rows)
    assert all(r["digit"] == r["t"] for r in keyed.collect())
