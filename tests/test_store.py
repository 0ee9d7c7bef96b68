"""Versioned store and readers: replacement, batch replays, blank versus missing text."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from sojourn.operators.merge import merge_new_records
from sojourn.sources.schemas import RAW_VISIT_SCHEMA
from sojourn.sources.store import TableStore
from sojourn.sources.visits import import_visit_csv
from tests.fixtures import raw_rows

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=_scratch()))


def _scratch() -> str:
    path = os.path.join(tempfile.gettempdir(), "sojourn-test-stores")
    os.makedirs(path, exist_ok=True)
    return path


def test_write_replaces_and_keeps_nulls_apart_from_blanks(spark):
    store = fresh_store(spark)
    store.write(spark.createDataFrame([(1, "a")], SCHEMA), "t")
    store.write(spark.createDataFrame([(2, ""), (3, None)], SCHEMA), "t")
    rows = sorted(store.read("t", SCHEMA).collect())
    assert [(r["k"], r["v"]) for r in rows] == [(2, ""), (3, None)]


def test_csv_tables_keep_blank_and_missing_apart(spark):
    store = fresh_store(spark)
    store.write(spark.createDataFrame([(1, ""), (2, None), (3, "NA text")], SCHEMA), "c", fmt="csv")
    rows = {r["k"]: r["v"] for r in store.read("c", SCHEMA).collect()}
    assert rows == {1: "", 2: None, 3: "NA text"}


def test_replayed_batch_adds_nothing(spark):
    store = fresh_store(spark)
    store.append(spark.createDataFrame([(1, "a")], SCHEMA), "log", batch=0)
    store.append(spark.createDataFrame([(2, "b")], SCHEMA), "log", batch=1)
    store.append(spark.createDataFrame([(2, "b")], SCHEMA), "log", batch=1)
    assert sorted(r["k"] for r in store.read_parts("log", SCHEMA).collect()) == [1, 2]
    assert [r["k"] for r in store.read_parts("log", SCHEMA, before_batch=1).collect()] == [1]


def test_versions_by_batch(spark):
    store = fresh_store(spark)
    store.write(spark.createDataFrame([(1, "x")], SCHEMA), "s", batch=0)
    store.write(spark.createDataFrame([(2, "y")], SCHEMA), "s", batch=1)
    assert [r["k"] for r in store.read("s", SCHEMA, before_batch=1).collect()] == [1]
    assert [r["k"] for r in store.read("s", SCHEMA).collect()] == [2]
    assert store.current("missing") is None


def test_merge_is_idempotent_in_any_batching(spark):
    # Copies of one record share every value; the merge keeps one of each.
    rows = raw_rows([
        (1, "A", "S1", "PIPL", "2020-05-01", "Active", None, None, None),
        (1, "A", "S1", "PIPL", "2020-05-01", "Active", None, None, None),
        (2, "A", "S1", "PIPL", "2020-05-03", "Active", "", None, None),
        (3, "B", "S2", None, "", None, None, 1, 2),
    ])
    frame = spark.createDataFrame(rows, RAW_VISIT_SCHEMA)
    store = fresh_store(spark)
    merge_new_records(store, "v", frame.where("visit_seq <= 2"), RAW_VISIT_SCHEMA)
    merge_new_records(store, "v", frame, RAW_VISIT_SCHEMA)
    merge_new_records(store, "v", frame.where("visit_seq = 1"), RAW_VISIT_SCHEMA)
    got = sorted(tuple(r) for r in store.read_parts("v", RAW_VISIT_SCHEMA).collect())
    expected = sorted(set(tuple(r) for r in frame.collect()))
    assert got == expected


def test_csv_visit_log_reads_blank_as_text_and_na_as_missing(spark, tmp_path):
    path = tmp_path / "log.csv"
    header = ",".join(RAW_VISIT_SCHEMA.fieldNames())
    path.write_text(header + "\n"
                    + "1,I-1,S1,PIPL,2020/05/01,Active,,NA,NA,NA,NA,NA,AB,NA,2021-01-01 00:00:00\n")
    row = import_visit_csv(spark, str(path), str(tmp_path)).collect()[0]
    assert row["chick_status"] == "" and row["notes"] is None and row["visit_date"] == "2020/05/01"


def test_panel_from_rows_checks_its_rows(spark):
    import pytest

    from sojourn.sources.panels import panel_from_rows
    panel = panel_from_rows(spark, [("S1", 2020, 0, 1, 0, 1)])
    assert panel.collect()[0]["lights"] == 1
    with pytest.raises(ValueError):
        panel_from_rows(spark, [("S1", None, 0, 1, 0, 1)])
    with pytest.raises(ValueError):
        panel_from_rows(spark, [("S1", 2020, 0, 2, 0, 1)])


def test_each_bucket_of_a_part_is_one_file_however_many_tasks_wrote_it(spark):
    store = fresh_store(spark)
    rows = spark.range(400).select(F.col("id").alias("k"), F.lit("v").alias("v"), (F.col("id") % 4).cast("int").alias("b"))
    store.append(rows.repartition(16), "parts", bucket_col="b")
    store.write_buckets(rows.repartition(16), "whole", "b", [0, 1, 2, 3])
    for read in (store.read_parts("parts", SCHEMA), store.read_buckets("whole", SCHEMA)):
        assert len(read.inputFiles()) == 4
        assert sorted(r["k"] for r in read.collect()) == list(range(400))


def test_new_records_are_read_back_instead_of_merged_again(spark):
    frame = spark.createDataFrame(raw_rows([(1, "A", "S1", "PIPL", "2020-05-01", "Active", None, None, None)]),
                                  RAW_VISIT_SCHEMA)
    for buckets in (None, 4):
        fresh = merge_new_records(fresh_store(spark), "v", frame, RAW_VISIT_SCHEMA, buckets=buckets)
        assert len(fresh.inputFiles()) == 1
        assert fresh.collect() == frame.collect()


def test_replaced_keys_lose_their_earlier_rows_once(spark):
    store = fresh_store(spark)
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])

    def change(batch, rows, known):
        store.replace_keys(spark.createDataFrame(rows, schema), "keyed",
                           spark.createDataFrame([(k,) for k in known], "k string"), batch)

    assert store.read_keys("keyed", schema, "k").isEmpty()
    change(0, [("a", 1), ("a", 1), ("b", 1)], [])
    change(1, [("a", 2), ("c", 2)], ["a"])
    change(1, [("a", 2), ("c", 2)], ["a"])      # the batch is replayed
    change(2, [], ["c"])                        # all rows of a key can go
    assert sorted(map(tuple, store.read_keys("keyed", schema, "k").collect())) == [("a", 2), ("b", 1)]
