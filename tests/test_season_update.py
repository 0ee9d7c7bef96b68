"""Updating the stored model tables: only touched nests are built again, all tables stay in step."""

import pytest

from sojourn.__main__ import main
from sojourn.operators.cleaning import HAS_EVENT
from sojourn.operators.intervals import all_intervals
from sojourn.plans import jobs
from sojourn.plans.inputs import StudyInputs
from sojourn.sources.schemas import RAW_VISIT_SCHEMA
from sojourn.sources.study_tables import StudyTables
from tests.compare import assert_same_rows
from tests.fixtures import GOLDEN_LOG, panel_frames, raw_rows, visit_frame


def stored(tables):
    return {k: sorted(map(repr, jobs.stored_output(tables, k).collect())) for k in jobs.OUTPUTS}


def expected(spark, inputs, folder):
    fresh = StudyTables(spark, folder)
    jobs.write_study_tables(inputs, fresh)
    return stored(fresh)


@pytest.fixture()
def study(spark, tmp_path):
    treatments, climate = panel_frames(spark)
    late = [r for r in GOLDEN_LOG if r[0] in (4, 11, 17, 18)]
    early = StudyInputs(visit_frame(spark, [r for r in GOLDEN_LOG if r not in late]), treatments, climate)
    tables = StudyTables(spark, f"{tmp_path}/tables", buckets=3)
    jobs.write_study_tables(early, tables)
    return early, early.with_raw(visit_frame(spark)), visit_frame(spark, late), tables


def test_update_equals_a_full_run_and_repeats(spark, study, tmp_path):
    _, whole, late, tables = study
    for _ in range(2):
        touched = jobs.update_study_tables(whole, late, tables)
        assert {r.entity_id for r in touched.collect()} == {"I-1", "N4", "N7"}
        assert stored(tables) == expected(spark, whole, f"{tmp_path}/{id(touched)}")


def test_other_nests_stay_as_stored(spark, study):
    early, whole, late, tables = study
    before = stored(tables)
    # A log in which an untouched nest reads differently: its stored rows must not follow.
    changed = [(*r[:3], "LETE", *r[4:]) if r[1] == "O-2" else r for r in GOLDEN_LOG]
    jobs.update_study_tables(whole.with_raw(visit_frame(spark, changed)), late, tables)
    after = stored(tables)
    assert [r for r in after["chick_intervals"] if "'O-2'" in r] == [r for r in before["chick_intervals"] if "'O-2'" in r]


def test_stopped_update_changes_no_table(spark, study, tmp_path, monkeypatch):
    _, whole, late, tables = study
    before = stored(tables)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(tables, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            jobs.update_study_tables(whole, late, tables)
    assert stored(tables) == before
    jobs.update_study_tables(whole, late, tables)
    assert stored(tables) == expected(spark, whole, f"{tmp_path}/again")


def test_nothing_new_changes_nothing(spark, study):
    _, whole, _, tables = study
    before = stored(tables)
    outside = spark.createDataFrame(raw_rows(GOLDEN_LOG[-1:]), RAW_VISIT_SCHEMA)
    assert jobs.update_study_tables(whole, outside, tables).isEmpty()
    assert stored(tables) == before


def test_counts_match_the_sql(spark, small_dir):
    assert_same_rows(jobs.season_update_run(spark, small_dir), jobs.SEASON_UPDATE_RUN_SQL, small_dir)


def test_cleaning_reads_the_stored_intervals(spark, small_dir, monkeypatch):
    jobs.multinomial_prep_job(spark, small_dir)
    monkeypatch.setattr(StudyInputs, "load", None)   # the log can't be read any more
    assert jobs.clean_and_audit_job(spark, small_dir).count() == 2


def test_command_line_updates_what_prep_stored(spark, small_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(spark, "stop", lambda: None)   # keep the shared test session alive
    main(["prep", small_dir, "--work-dir", str(tmp_path)])
    first = capsys.readouterr().out
    main(["update", small_dir, "--work-dir", str(tmp_path), "--cut", "2022-01-01T00:00:00"])
    assert capsys.readouterr().out == first


def test_update_writes_only_the_nests_built_again(spark, study):
    _, whole, late, tables = study
    touched = {r.entity_id for r in jobs.update_study_tables(whole, late, tables).collect()}
    for table in jobs.SCHEMAS:
        files = spark.read.parquet(f"{tables.root}/{table}")
        last = files.where(files.edition == files.agg({"edition": "max"}).first()[0])
        assert {r.entity_id for r in last.collect()} <= touched


def test_cleaning_by_the_carried_mark_equals_a_look_at_all_rows(spark):
    inputs = StudyInputs(visit_frame(spark), *panel_frames(spark))
    marked = all_intervals(inputs.cohort, inputs.treatments, inputs.climate, keep=(HAS_EVENT,))
    assert sorted(map(repr, jobs.clean_both(marked).drop(HAS_EVENT).collect())) == \
        sorted(map(repr, jobs.clean_both(marked.drop(HAS_EVENT)).collect()))


def test_stored_tables_and_steps_are_compressed_strongly(spark, tmp_path):
    tables = StudyTables(spark, f"{tmp_path}/tables", buckets=3)
    rows = spark.createDataFrame([("N1", 1), ("N2", 2)], "entity_id string, n int")
    for stored_rows in (tables.keep(1, "step", rows), tables.write(1, "rows", rows)):
        assert stored_rows.count() == 2
        assert all(name.endswith(".zstd.parquet") for name in stored_rows.inputFiles())
