"""Streaming jobs: after the whole log has arrived, the maintained tables equal the batch tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from sojourn.plans.inputs import StudyInputs
from sojourn.sources.schemas import BROOD_SCHEMA, INTERVAL_SCHEMA, RAW_VISIT_SCHEMA
from sojourn.sources.store import TableStore
from sojourn.sources.visits import LOG_COLUMNS
from sojourn.streaming import (
    maintain_broods,
    maintain_intervals,
    maintain_site_year_counts,
    pass_first_copies,
)
from sojourn.streaming.maintain import ADAPTIVE, BUCKET, COUNT_SCHEMA, LOG, _start
from tests.fixtures import GOLDEN_LOG, panel_frames, raw_rows

# Arrival order: late records and the second copy of record 4 come in later files.
ARRIVALS = [
    [r for r in GOLDEN_LOG if r[0] in (1, 3, 5, 7, 9, 12, 15)],
    [r for r in GOLDEN_LOG if r[0] in (2, 4, 6, 10, 13, 16, 18)],
    [r for r in GOLDEN_LOG if r[0] in (8, 11, 14, 17, 19, 4)],
]


def write_arrivals(spark, folder: str, files) -> None:
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"arrival-{i:03d}")
        if not os.path.exists(path):
            spark.createDataFrame(raw_rows(rows), RAW_VISIT_SCHEMA).coalesce(1).write.parquet(path)


def stream_of(spark, folder: str):
    return (spark.readStream.schema(RAW_VISIT_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(folder, "arrival-*")))


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def setup(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir=tempfile.gettempdir())
    treatments, climate = panel_frames(spark)
    everything = [r for batch in ARRIVALS for r in batch]
    batch_inputs = StudyInputs(spark.createDataFrame(raw_rows(everything), RAW_VISIT_SCHEMA),
                               treatments, climate)
    return root, treatments, climate, batch_inputs


def rows_of(df) -> list[str]:
    return sorted(repr(tuple(r)) for r in df.collect())


def test_nest_intervals_survive_a_restart(spark, setup):
    root, treatments, climate, batch_inputs = setup
    source = os.path.join(root, "in")
    store = TableStore(spark, os.path.join(root, "store"))
    checkpoint = os.path.join(root, "ckpt")
    write_arrivals(spark, source, ARRIVALS[:2])
    run(maintain_intervals(stream_of(spark, source), treatments, climate, store, checkpoint, "nest"))
    write_arrivals(spark, source, ARRIVALS)
    run(maintain_intervals(stream_of(spark, source), treatments, climate, store, checkpoint, "nest"))
    assert rows_of(store.read_buckets("nest_intervals", INTERVAL_SCHEMA)) == rows_of(batch_inputs.nest_intervals())


def test_chick_intervals_and_broods(spark, setup):
    root, treatments, climate, batch_inputs = setup
    source = os.path.join(root, "in")
    write_arrivals(spark, source, ARRIVALS)
    store = TableStore(spark, os.path.join(root, "store"))
    run(maintain_intervals(stream_of(spark, source), treatments, climate, store,
                           os.path.join(root, "c1"), "chick"))
    assert rows_of(store.read_buckets("chick_intervals", INTERVAL_SCHEMA)) == rows_of(batch_inputs.chick_intervals())
    run(maintain_broods(stream_of(spark, source), treatments, store, os.path.join(root, "c2")))
    assert rows_of(store.read_buckets("broods", BROOD_SCHEMA)) == rows_of(batch_inputs.broods())


def test_dedupe_and_counts(spark, setup):
    root, treatments, _, batch_inputs = setup
    source = os.path.join(root, "in")
    write_arrivals(spark, source, ARRIVALS)
    store = TableStore(spark, os.path.join(root, "store"))
    run(pass_first_copies(stream_of(spark, source), store, os.path.join(root, "c1")))
    once = store.read_parts("visits_once", RAW_VISIT_SCHEMA)
    assert once.count() == len(GOLDEN_LOG)
    run(maintain_site_year_counts(stream_of(spark, source), treatments, store, os.path.join(root, "c2")))
    counts = {(r["site"], r["year"]): (r["visits"], r["records"])
              for r in store.read("site_year_counts", COUNT_SCHEMA).collect()}
    expected = {}
    for r in batch_inputs.cohort_rows().collect():
        v, seqs = expected.get((r["site"], r["year"]), (0, set()))
        expected[(r["site"], r["year"])] = (v + 1, seqs | {r["visit_seq"]})
    assert counts == {k: (v, len(s)) for k, (v, s) in expected.items()}


def test_batches_are_processed_with_the_callers_adaptive_execution(spark, setup):
    root, _, _, _ = setup
    source = os.path.join(root, "in")
    write_arrivals(spark, source, ARRIVALS[:1])
    seen = []
    run(_start(stream_of(spark, source), lambda batch, _: seen.append(batch.sparkSession.conf.get(ADAPTIVE)),
               os.path.join(root, "ckpt"), True))
    assert seen == [spark.conf.get(ADAPTIVE)] == ["true"]


def test_the_log_keeps_only_what_the_tables_are_built_from(spark, setup):
    root, treatments, _, batch_inputs = setup
    source = os.path.join(root, "in")
    write_arrivals(spark, source, ARRIVALS)
    store = TableStore(spark, os.path.join(root, "store"))
    run(maintain_broods(stream_of(spark, source), treatments, store, os.path.join(root, "ckpt")))
    log = spark.read.parquet(*store.part_paths(LOG))
    assert set(log.columns) - {BUCKET} == {"visit_seq", *LOG_COLUMNS}
    assert log.count() == batch_inputs.raw.count()


def test_a_batch_builds_only_the_nests_it_has_records_of(spark, setup):
    root, treatments, climate, batch_inputs = setup
    source = os.path.join(root, "in")
    write_arrivals(spark, source, ARRIVALS)
    store = TableStore(spark, os.path.join(root, "store"))
    run(maintain_intervals(stream_of(spark, source), treatments, climate, store, os.path.join(root, "ckpt"), "nest"))
    parts = store.part_paths("nest_intervals")
    built = [{r.entity_id for r in spark.read.parquet(p).collect()} for p in parts]
    assert len(built) == len(ARRIVALS) and all(built)
    # Files of one stream may arrive in any order.
    arrived = [{r[1] for r in rows} for rows in ARRIVALS]
    assert all(any(nests <= codes for codes in arrived) for nests in built)
    assert rows_of(store.read_keys("nest_intervals", INTERVAL_SCHEMA, "entity_id")) == rows_of(batch_inputs.nest_intervals())
