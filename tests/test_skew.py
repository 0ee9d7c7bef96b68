"""A hot entity and a hot day: the interval join is split by adaptive execution and stays exact."""

from __future__ import annotations

import os
import tempfile

from sojourn.plans import core
from sojourn.sources.schemas import RAW_VISIT_SCHEMA
from tests.compare import assert_same_rows
from tests.fixtures import panel_frames, raw_rows

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def hot_log() -> list[tuple]:
    """Made-up log: one placeholder code with most rows, many on one day, plus small nests."""
    rows, seq = [], 0
    for day in range(1, 29):
        for _ in range(60 if day == 10 else 8):
            seq += 1
            status = "Failed-Predation" if day == 28 else "Active"
            rows.append((seq, "I-00-000000", "S1", "PIPL", f"2020-06-{day:02d}", status, None, None, None))
    for n in range(40):
        for day in (1, 5, 9):
            seq += 1
            chick = "Fledged" if (day == 9 and n % 2) else None
            rows.append((seq, f"O-{n}", "S2", "LETE", f"2021-06-{day:02d}", "Active", chick, 2, 1))
    return rows


def test_hot_keys_are_split_and_exact(spark):
    folder = tempfile.mkdtemp(prefix="skew-", dir=tempfile.gettempdir())
    spark.createDataFrame(raw_rows(hot_log()), RAW_VISIT_SCHEMA).repartition(4).write.parquet(
        os.path.join(folder, "nest_visits.parquet"))
    treatments, climate = panel_frames(spark)
    treatments.write.parquet(os.path.join(folder, "site_treatments.parquet"))
    climate.write.parquet(os.path.join(folder, "site_climate.parquet"))
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for key, value in SKEW_CONF.items():
            spark.conf.set(key, value)
        from sojourn.plans.inputs import StudyInputs
        nest = StudyInputs.load(spark, folder).nest_intervals()
        nest.collect()
        final_plan = nest._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in final_plan
        assert "isSkewJoin=true" in final_plan or "skew=true" in final_plan
        assert_same_rows(nest, core.NEST_INTERVAL_TABLE_SQL, folder)
        assert_same_rows(core.chick_interval_table(spark, folder), core.CHICK_INTERVAL_TABLE_SQL, folder)
        from sojourn.operators.cleaning import drop_fully_censored
        from sojourn.plans.cleaning import CLEAN_NEST_INTERVAL_TABLE_SQL
        clean = drop_fully_censored(nest)
        clean.collect()
        plan = clean._jdf.queryExecution().executedPlan().toString()
        # The join with the study sites is keyed by site; it is not the one that cleaning adds.
        semi = [line for line in plan.split("\n")
                if "LeftSemi" in line and "SortMergeJoin" in line and "entity_id" in line]
        assert semi and all("visit_date" in line for line in semi)   # keyed by entity and day
        assert_same_rows(clean, CLEAN_NEST_INTERVAL_TABLE_SQL, folder)
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
