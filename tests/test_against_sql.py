"""Every job whose result SQL can state, checked against an independent DuckDB query."""

from __future__ import annotations

import pytest

from debtlens.operators import duckdb_sql as sql
from debtlens.plans import jobs
from tests.helpers import assert_matches_sql

CASES = {
    "normalize_ids": (jobs.normalize_ids, sql.NORMALIZE_IDS_SQL),
    "normalize_labels": (jobs.normalize_labels, sql.NORMALIZE_LABELS_SQL),
    "normalize_money": (jobs.normalize_money, sql.NORMALIZE_MONEY_SQL),
    "normalize_dates": (jobs.normalize_dates, sql.NORMALIZE_DATES_SQL),
    "normalize_department": (jobs.normalize_department, sql.NORMALIZE_DEPARTMENT_SQL),
    "normalize_category": (jobs.normalize_category, sql.NORMALIZE_CATEGORY_SQL),
    "normalize_integers": (jobs.normalize_integers, sql.NORMALIZE_INTEGERS_SQL),
    "stage_forms": (jobs.stage_forms, sql.STAGE_FORMS_SQL),
    "stage_debts": (jobs.stage_debts, sql.STAGE_DEBTS_SQL),
    "valid_forms": (jobs.valid_forms, sql.VALID_FORMS_SQL),
    "admit_debts": (jobs.admit_debts, sql.ADMIT_DEBTS_SQL),
    "quarantine_forms": (jobs.quarantine_forms, sql.QUARANTINE_FORMS_SQL),
    "quarantine_debts": (jobs.quarantine_debts, sql.QUARANTINE_DEBTS_SQL),
    "orphan_debts": (jobs.orphan_debts, sql.ORPHAN_DEBTS_SQL),
    "duplicate_debt_ids": (jobs.duplicate_debt_ids, sql.DUPLICATE_DEBT_IDS_SQL),
    "repeated_debt_objects": (jobs.repeated_debt_objects, sql.REPEATED_DEBT_OBJECTS_SQL),
    "repeated_forms": (jobs.repeated_forms, sql.REPEATED_FORMS_SQL),
    "quarantine_reason_counts": (jobs.quarantine_reason_counts, sql.QUARANTINE_REASON_COUNTS_SQL),
    "batch_quality_profile": (jobs.batch_quality_profile, sql.BATCH_QUALITY_PROFILE_SQL),
    "debt_facts": (jobs.debt_facts, sql.DEBT_FACTS_SQL),
    "filter_period": (jobs.filter_period, sql.FILTER_PERIOD_SQL),
    "monthly_report": (jobs.monthly_report, sql.MONTHLY_REPORT_SQL),
    "band_distribution": (jobs.band_distribution, sql.BAND_DISTRIBUTION_SQL),
    "capacity_overview": (jobs.capacity_overview, sql.CAPACITY_OVERVIEW_SQL),
    "settlement_horizon": (jobs.settlement_horizon, sql.SETTLEMENT_HORIZON_SQL),
    "person_debt_profile": (jobs.person_debt_profile, sql.PERSON_DEBT_PROFILE_SQL),
    "department_trend": (jobs.department_trend, sql.DEPARTMENT_TREND_SQL),
    "payment_plan_projection": (jobs.payment_plan_projection, sql.PAYMENT_PLAN_PROJECTION_SQL),
    "creditor_exposure": (jobs.creditor_exposure, sql.CREDITOR_EXPOSURE_SQL),
    "file_capture_audit": (jobs.file_capture_audit, sql.FILE_CAPTURE_AUDIT_SQL),
    "late_batches": (jobs.late_batches, sql.LATE_BATCHES_SQL),
    "late_forms": (jobs.late_forms, sql.LATE_FORMS_SQL),
    "check_not_null": (jobs.check_not_null, sql.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, sql.CHECK_UNIQUE_SQL),
    "check_accepted_values": (jobs.check_accepted_values, sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationships": (jobs.check_relationships, sql.CHECK_RELATIONSHIPS_SQL),
    "check_quarantine_disjoint": (jobs.check_quarantine_disjoint, sql.CHECK_QUARANTINE_DISJOINT_SQL),
    "conservation_check": (jobs.conservation_check, sql.CONSERVATION_CHECK_SQL),
    "band_transitions": (jobs.band_transitions, sql.BAND_TRANSITIONS_SQL),
    "creditor_month_trend": (jobs.creditor_month_trend, sql.CREDITOR_MONTH_TREND_SQL),
    "quarantine_by_round": (jobs.quarantine_by_round, sql.QUARANTINE_BY_ROUND_SQL),
    "person_history": (jobs.person_history, sql.PERSON_HISTORY_SQL),
}


@pytest.fixture(scope="module")
def views(spark, odd_dir, tmp_path_factory):
    """The derived tables that some of the queries start from; they have tests of their own."""
    root, layers = tmp_path_factory.mktemp("derived"), jobs.layers(spark, odd_dir)
    names = {"person_month": "person_month", "proposals": "debt_proposals", "summary": "settlement_summary"}
    for view, table in names.items():
        layers.table(table).write.parquet(f"{root}/{view}")
    return {view: f"{root}/{view}" for view in names}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, views, name):
    job, query = CASES[name]
    assert_matches_sql(job(spark, odd_dir), odd_dir, query, views)


@pytest.mark.parametrize("name", ["stage_debts", "debt_facts"])
def test_core_jobs_match_sql_on_small_tables(spark, small_dir, name):
    job, query = CASES[name]
    assert_matches_sql(job(spark, small_dir), small_dir, query)


def test_stored_layers_match_sql(spark, odd_dir, views):
    assert_matches_sql(jobs.materialize_layers(spark, odd_dir), odd_dir, sql.MATERIALIZE_LAYERS_SQL, views)


def test_marker_count_and_published_debts_match_sql(spark, odd_dir):
    assert_matches_sql(jobs.marker_count(spark, odd_dir), odd_dir, sql.MARKER_COUNT_SQL)
    assert_matches_sql(jobs.publish_raw(spark, odd_dir), odd_dir, sql.PUBLISH_RAW_SQL)
