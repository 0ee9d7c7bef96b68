"""Physical plans: no Python in the hot path, pushed-down scans, broadcast panels, no hot windows."""

from __future__ import annotations

from sojourn.plans.inputs import StudyInputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_plan_is_jvm_only_and_broadcasts_panels(spark, small_dir):
    plan = plan_text(StudyInputs.load(spark, small_dir).nest_intervals())
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 2


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :+-"))


def test_every_window_runs_above_the_day_aggregate(spark, small_dir):
    df = StudyInputs.load(spark, small_dir).nest_intervals()
    lines = df._jdf.queryExecution().optimizedPlan().toString().split("\n")
    windows = [i for i, line in enumerate(lines) if line.lstrip(" :+-").startswith("Window ")]
    assert windows
    for i in windows:
        level = _depth(lines[i])
        subtree = []
        for line in lines[i + 1:]:
            if line.strip() and _depth(line) <= level:
                break
            subtree.append(line)
        assert any("Aggregate" in line for line in subtree), lines[i]


def test_cohort_scan_reads_only_needed_columns(spark, small_dir):
    cohort = StudyInputs.load(spark, small_dir).cohort.select("entity_id", "visit_date")
    plan = plan_text(cohort)
    assert "notes" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(site)" in plan


def test_every_interval_window_is_partitioned_by_entity(spark, small_dir):
    df = StudyInputs.load(spark, small_dir).all_intervals()
    plan = df._jdf.queryExecution().executedPlan().toString()
    specs = plan.split("windowspecdefinition(")[1:]
    assert specs
    assert all(spec.startswith("entity_id") for spec in specs)
