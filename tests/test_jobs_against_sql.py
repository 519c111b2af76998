"""Check that every deterministic job matches its reference DuckDB query."""

import pytest

from ledgermart.cli import JOBS
from ledgermart.sources.duckdb_sql import build_statement
from tests.comparison import assert_matches_sql, submit_selected_jobs

JOB_STATEMENT_NAMES = {
    "customer_table_direct": "customer_table",
    "transform_customer_table": "customer_table",
    "user_ledger_metrics": "user_ledger_metrics",
    "user_profile_metrics": "user_profile_metrics",
    "user_first_devices": "user_first_devices",
    "load_customer_table": "customer_table_of_two_days",
    "load_transactions_table": "transaction_control_totals",
    "customer_table_nested": "customer_table_nested",
    "customer_table_corrected": "customer_table_corrected",
    "customer_table_upsert": "merged_customer_table",
    "customer_metrics_incremental": "metrics_with_deliveries",
    "customer_history_backfill": "month_end_totals",
    "ledger_apply_changes": "current_ledger",
    "user_profile_history": "profile_periods",
    "transactions_partition_refresh": "refreshed_months",
    "erase_closed_accounts": "erasure_audit",
    "monthly_metrics_sorted_export": "sorted_monthly_metrics",
    "csv_scan_files": "delivered_records",
    "sql_over_views": "activity_by_phone_model",
    "preview_transactions": "first_entries",
    "distinct_transaction_types": "transaction_types",
    "convert_column_values": "tidied_app_events",
    "export_file_gate": "file_verdicts",
    "quarantine_bad_documents": "unreadable_rows",
    "validate_transactions": "entry_violations",
    "validate_user_histories": "contradictory_histories",
    "source_coverage_reconciliation": "source_coverage",
    "repair_quarantined_documents": "repaired_documents",
    "ledger_total_breakdown": "total_breakdown",
    "customer_table_differences": "customer_differences",
    "sync_lag_daily": "sync_lag",
    "daily_volume_check": "daily_volumes",
    "json_shred_by_spec": "requested_values",
    "field_conformance_report": "field_conformance",
    "json_path_strict": "traced_latitude",
    "json_path_default": "optional_profile_fields",
    "flatten_full_path": "leaves_by_path",
    "flatten_parent_prefix": "leaves_by_parent",
    "json_path_census": "path_census",
    "user_document_diffs": "profile_diffs",
    "monthly_gmv_report": "monthly_gmv",
    "gmv_concentration": "gmv_concentration",
    "top_users_per_city": "top_lenders",
    "customer_segment_cube": "segment_cube",
    "signup_cohort_retention": "cohort_retention",
    "monthly_user_lifecycle": "monthly_lifecycle",
    "transacting_streaks": "streaks",
    "rfm_scores": "rfm_scores",
    "business_type_benchmarks": "trade_benchmarks",
    "user_rolling_totals": "rolling_totals",
    "running_balance_audit": "running_balances",
    "receivables_aging": "receivables_by_age",
    "double_entry_suspects": "double_entries",
    "amount_outliers": "amount_outliers",
    "active_users_rolling": "rolling_active_users",
    "app_version_adoption": "version_adoption",
    "app_sessions": "sessions",
    "activation_funnel": "activation_funnel",
    "user_latest_profile": "latest_profiles",
    "entries_with_app_context": "entries_in_context",
    "linked_accounts": "linked_accounts",
    "transactions_schema_migration": "migrated_transactions",
    "account_attribute_export": "account_attributes",
    "payment_allocation": "payment_allocations",
}


def get_job_statement(job_name: str) -> str:
    return build_statement(
        JOBS[job_name].__module__.removesuffix(".jobs"), JOB_STATEMENT_NAMES[job_name]
    )


@pytest.fixture(scope="module")
def outcomes(spark, request):
    yield from submit_selected_jobs(spark, request, JOBS)


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
@pytest.mark.parametrize("name", JOB_STATEMENT_NAMES)
def test_job_matches_reference_sql(outcomes, request, name, tables):
    rows, plan = outcomes[name, tables].result()

    assert_matches_sql(rows, request.getfixturevalue(tables), get_job_statement(name))
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert slow_operator not in plan


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOB_STATEMENT_NAMES.keys()))
def test_approximate_and_model_jobs_handle_empty_tables(outcomes, name, tables):
    rows, _ = outcomes[name, tables].result()
    assert len(rows) == (17 if name == "typed_column_profile" else 0)
