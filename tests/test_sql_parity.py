"""Queries against their SQL statements on the smallest tables and on the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from sojourn.plans import broods, cleaning, core, diagnostics, jobs, nests, rates, repair, stages
from tests.compare import assert_same_rows

PAIRS = [
    (core.typed_visit_log, core.TYPED_VISIT_LOG_SQL),
    (core.cohort_visits, core.COHORT_VISITS_SQL),
    (core.cohort_drop_accounting, core.COHORT_DROP_ACCOUNTING_SQL),
    (core.unparseable_visit_dates, core.UNPARSEABLE_VISIT_DATES_SQL),
    (core.nest_interval_table, core.NEST_INTERVAL_TABLE_SQL),
    (core.chick_interval_table, core.CHICK_INTERVAL_TABLE_SQL),
    (core.brood_success_table, core.BROOD_SUCCESS_TABLE_SQL),
    (core.brood_table_blank_as_missing, core.BROOD_TABLE_BLANK_AS_MISSING_SQL),
    (core.site_year_hatch_predation, core.SITE_YEAR_HATCH_PREDATION_SQL),
    (cleaning.clean_nest_interval_table, cleaning.CLEAN_NEST_INTERVAL_TABLE_SQL),
    (cleaning.clean_chick_interval_table, cleaning.CLEAN_CHICK_INTERVAL_TABLE_SQL),
    (cleaning.nest_terminal_audit, cleaning.NEST_TERMINAL_AUDIT_SQL),
    (cleaning.nest_audit_failures, cleaning.NEST_AUDIT_FAILURES_SQL),
    (cleaning.nest_audit_summary, cleaning.NEST_AUDIT_SUMMARY_SQL),
    (cleaning.chick_terminal_audit, cleaning.CHICK_TERMINAL_AUDIT_SQL),
    (cleaning.nest_entity_history, cleaning.NEST_ENTITY_HISTORY_SQL),
    (diagnostics.repeated_visit_records, diagnostics.REPEATED_VISIT_RECORDS_SQL),
    (diagnostics.same_day_repeat_visits, diagnostics.SAME_DAY_REPEAT_VISITS_SQL),
    (diagnostics.unrecognized_status_values, diagnostics.UNRECOGNIZED_STATUS_VALUES_SQL),
    (diagnostics.near_miss_site_names, diagnostics.NEAR_MISS_SITE_NAMES_SQL),
    (diagnostics.nest_id_variants, diagnostics.NEST_ID_VARIANTS_SQL),
    (diagnostics.reused_nest_ids, diagnostics.REUSED_NEST_IDS_SQL),
    (diagnostics.panel_key_check, diagnostics.PANEL_KEY_CHECK_SQL),
    (diagnostics.uncovered_site_years, diagnostics.UNCOVERED_SITE_YEARS_SQL),
    (diagnostics.monitoring_effort_by_site_year, diagnostics.MONITORING_EFFORT_BY_SITE_YEAR_SQL),
    (diagnostics.largest_histories, diagnostics.LARGEST_HISTORIES_SQL),
    (diagnostics.visits_per_entity_histogram, diagnostics.VISITS_PER_ENTITY_HISTOGRAM_SQL),
    (diagnostics.entry_lag_summary, diagnostics.ENTRY_LAG_SUMMARY_SQL),
    (diagnostics.entity_span_summary, diagnostics.ENTITY_SPAN_SUMMARY_SQL),
    (stages.visit_stage_assignment, stages.VISIT_STAGE_ASSIGNMENT_SQL),
    (stages.stage_exposure_running, stages.STAGE_EXPOSURE_RUNNING_SQL),
    (stages.nest_stage_outcomes, stages.NEST_STAGE_OUTCOMES_SQL),
    (stages.chick_stage_outcomes, stages.CHICK_STAGE_OUTCOMES_SQL),
    (stages.unknown_rescue_cases, stages.UNKNOWN_RESCUE_CASES_SQL),
    (stages.stage_reversion_entities, stages.STAGE_REVERSION_ENTITIES_SQL),
    (stages.chick_only_entities, stages.CHICK_ONLY_ENTITIES_SQL),
    (stages.fully_censored_entities, stages.FULLY_CENSORED_ENTITIES_SQL),
    (stages.flag_placement_check, stages.FLAG_PLACEMENT_CHECK_SQL),
    (rates.site_year_stage_summary, rates.SITE_YEAR_STAGE_SUMMARY_SQL),
    (rates.daily_failure_rate_by_cause, rates.DAILY_FAILURE_RATE_BY_CAUSE_SQL),
    (rates.treatment_daily_survival, rates.TREATMENT_DAILY_SURVIVAL_SQL),
    (rates.technique_daily_survival, rates.TECHNIQUE_DAILY_SURVIVAL_SQL),
    (rates.seasonal_daily_failure, rates.SEASONAL_DAILY_FAILURE_SQL),
    (rates.before_after_lights_contrast, rates.BEFORE_AFTER_LIGHTS_CONTRAST_SQL),
    (rates.apparent_vs_mayfield_success, rates.APPARENT_VS_MAYFIELD_SUCCESS_SQL),
    (rates.site_year_daily_survival, rates.SITE_YEAR_DAILY_SURVIVAL_SQL),
    (diagnostics.observer_effort_by_year, diagnostics.OBSERVER_EFFORT_BY_YEAR_SQL),
    (broods.brood_status_overrides, broods.BROOD_STATUS_OVERRIDES_SQL),
    (broods.threshold_rule_disagreement, broods.THRESHOLD_RULE_DISAGREEMENT_SQL),
    (broods.brood_chick_exposure_gap, broods.BROOD_CHICK_EXPOSURE_GAP_SQL),
    (broods.brood_proportion_flag_counts, broods.BROOD_PROPORTION_FLAG_COUNTS_SQL),
    (broods.zero_one_summary, broods.ZERO_ONE_SUMMARY_SQL),
    (broods.brood_success_by_site_year, broods.BROOD_SUCCESS_BY_SITE_YEAR_SQL),
    (broods.brood_start_phenology, broods.BROOD_START_PHENOLOGY_SQL),
    (broods.brood_exposure_histogram, broods.BROOD_EXPOSURE_HISTOGRAM_SQL),
    (jobs.multinomial_prep_job, jobs.MULTINOMIAL_PREP_JOB_SQL),
    (jobs.clean_and_audit_job, jobs.CLEAN_AND_AUDIT_JOB_SQL),
    (jobs.prep_outputs_run, jobs.PREP_OUTPUTS_RUN_SQL),
    (jobs.visit_log_upsert, jobs.VISIT_LOG_UPSERT_SQL),
    (jobs.incremental_interval_refresh, jobs.INCREMENTAL_INTERVAL_REFRESH_SQL),
    (repair.repaired_visit_log, repair.REPAIRED_VISIT_LOG_SQL),
    (nests.productivity_by_site_year, nests.PRODUCTIVITY_BY_SITE_YEAR_SQL),
    (nests.double_coded_nests, nests.DOUBLE_CODED_NESTS_SQL),
    (nests.lights_event_study, nests.LIGHTS_EVENT_STUDY_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_small_tables(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), sql, small_dir)


ODD_PAIRS = [p for p in PAIRS if p[0] in (
    core.cohort_drop_accounting, core.nest_interval_table, core.chick_interval_table,
    core.brood_success_table, cleaning.nest_terminal_audit, diagnostics.unrecognized_status_values,
    diagnostics.near_miss_site_names, diagnostics.nest_id_variants, diagnostics.entity_span_summary,
    stages.stage_exposure_running, stages.flag_placement_check, rates.daily_failure_rate_by_cause,
    broods.brood_exposure_histogram, jobs.visit_log_upsert,
    repair.repaired_visit_log, nests.productivity_by_site_year, nests.double_coded_nests)]


@pytest.mark.parametrize("query,sql", ODD_PAIRS, ids=[q.__name__ for q, _ in ODD_PAIRS])
def test_odd_rows(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the test data")
    assert_same_rows(query(spark, odd), sql, odd)
