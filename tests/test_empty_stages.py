"""The writing jobs on logs in which a life stage, or the whole cohort, has no visit."""

import pytest

from sojourn.plans import jobs
from tests.fixtures import GOLDEN_LOG, panel_frames, visit_frame

LOGS = {
    "no chick visits": [r for r in GOLDEN_LOG if r[0] in (9, 10, 11, 12, 13)],
    "no nest visits": [r for r in GOLDEN_LOG if r[0] in (5, 6, 14)],
    "no cohort": [r for r in GOLDEN_LOG if r[0] in (18, 19)],
}


@pytest.mark.parametrize("kind", LOGS)
def test_jobs_report_zero_rows_for_an_empty_stage(spark, tmp_path, kind):
    treatments, climate = panel_frames(spark)
    folder = str(tmp_path)
    visit_frame(spark, LOGS[kind]).write.parquet(folder + "/nest_visits.parquet")
    treatments.write.parquet(folder + "/site_treatments.parquet")
    climate.write.parquet(folder + "/site_climate.parquet")
    counts = {r["output"]: r["rows"] for r in jobs.prep_outputs_run(spark, folder).collect()}
    rows = len(LOGS[kind])
    expected = {"no chick visits": (rows, 0), "no nest visits": (0, rows), "no cohort": (0, 0)}[kind]
    assert (counts["nest_intervals"], counts["chick_intervals"]) == expected
    for job in (jobs.multinomial_prep_job, jobs.clean_and_audit_job, jobs.incremental_interval_refresh):
        job(spark, folder).collect()
