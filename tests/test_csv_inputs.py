"""CSV exports give the same tables as their Parquet copies."""

import pytest
from pyspark.sql import types as T

from sojourn.plans.inputs import StudyInputs
from sojourn.plans.repair import repair_inputs
from sojourn.sources.csv_files import EXPORT_HEADERS, read_csv, write_csv
from sojourn.sources.visits import ROW_ID, import_visit_csv, numbered_visit_csv
from tests.fixtures import panel_frames, visit_frame


def export(df, path, drop=()):
    """Write ``df`` under the export headers, with the columns in reverse order."""
    header = {v: k for k, v in EXPORT_HEADERS.items()}
    columns = [c for c in reversed(df.columns) if c not in drop]
    (df.select(*columns).toDF(*[header.get(c, c) for c in columns])
     .write.option("header", True).option("nullValue", "NA").option("emptyValue", "")
     .option("escape", '"').csv(path))


def test_reordered_export_headers_give_the_same_intervals(spark, tmp_path):
    treatments, climate = panel_frames(spark)
    log, folder = visit_frame(spark), str(tmp_path)
    for name, df in (("nest_visits", log), ("site_treatments", treatments), ("site_climate", climate)):
        export(df, f"{folder}/{name}.csv")
    from_csv = StudyInputs.load_csv(spark, folder)
    direct = StudyInputs(log, treatments, climate)
    for build in (StudyInputs.all_intervals, StudyInputs.broods):
        assert sorted(map(repr, build(from_csv).collect())) == sorted(map(repr, build(direct).collect()))


def test_missing_header_stops_the_run(spark, tmp_path):
    export(visit_frame(spark), f"{tmp_path}/nest_visits.csv", drop=("species",))
    with pytest.raises(ValueError, match="species"):
        StudyInputs.load_csv(spark, str(tmp_path))


def test_log_without_record_numbers_keeps_its_order(spark, tmp_path):
    treatments, climate = panel_frames(spark)
    log = visit_frame(spark)
    export(log.coalesce(1).orderBy("visit_seq"), f"{tmp_path}/log.csv", drop=("visit_seq", "egg_count", "entered_at"))
    numbered = import_visit_csv(spark, f"{tmp_path}/log.csv", str(tmp_path))
    for build in (StudyInputs.all_intervals, StudyInputs.broods):
        same = [sorted(map(repr, build(StudyInputs(x, treatments, climate)).collect())) for x in (numbered, log)]
        assert same[0] == same[1]


def test_any_text_survives_a_csv_file(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("text", T.StringType())])
    texts = ["", None, " outer ", 'a "quoted", part', "two\nlines", "\r\n", "\\", "#1", "'"]   # made up for the test
    rows = spark.createDataFrame(list(enumerate(texts)), schema)
    write_csv(rows, f"{tmp_path}/t.csv", {"text": "Text"})
    back = read_csv(spark, f"{tmp_path}/t.csv", schema, headers={"Text": "text"})
    assert [r.text for r in back.orderBy("k").collect()] == texts


def test_repair_is_final_and_its_result_can_be_prepared(spark, small_dir, tmp_path):
    repair_inputs(spark, small_dir, f"{tmp_path}/a")
    repair_inputs(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    once, twice, aside = (spark.read.parquet(f"{tmp_path}/{x}.parquet") for x in (
        "a/nest_visits", "b/nest_visits", "b/unreadable_visits"))
    assert once.exceptAll(twice).isEmpty() and twice.count() == once.count() and aside.isEmpty()
    assert StudyInputs.load(spark, f"{tmp_path}/a").cohort.count() > 0


def test_csv_tables_are_compressed_and_the_log_is_stored_once(spark, tmp_path):
    write_csv(visit_frame(spark), f"{tmp_path}/nest_visits.csv", {c: h for h, c in EXPORT_HEADERS.items()})
    assert list((tmp_path / "nest_visits.csv").glob("part-*.csv.gz"))
    log = numbered_visit_csv(spark, f"{tmp_path}/nest_visits.csv", f"{tmp_path}/log")
    assert [p.name for p in (tmp_path / "log").iterdir()] == ["_lines"]
    assert sorted(map(repr, log.drop(ROW_ID).collect())) == sorted(map(repr, visit_frame(spark).collect()))
