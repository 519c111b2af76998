"""Tests for the persisted output of maintenance and data quality jobs, including reruns."""

import csv
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from ledgermart.maintenance import jobs
from ledgermart.maintenance.incremental import IncrementalMetrics
from ledgermart.maintenance.ledger import CurrentLedger
from ledgermart.maintenance.partitions import MonthlyTransactions
from ledgermart.maintenance.sorted_export import export_sorted
from ledgermart.quality import jobs as checks
from ledgermart.sources.schemas import DELIVERIES_SCHEMA, TRANSACTIONS
from ledgermart.storage.tables import KeyedTable
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.rows import (
    make_app_event,
    make_ledger_entry,
    make_timestamp,
    make_profile_snapshot,
)


def make_transactions_df(spark, *rows):
    return spark.createDataFrame(rows, TRANSACTIONS.schema).coalesce(1)


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def fail_before_merge(monkeypatch, func, *args) -> None:
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "merge", raise_connection_error)
        func(*args)


def test_ledger_handles_out_of_order_changes_and_retries(spark, tmp_path, monkeypatch):
    newer_df = make_transactions_df(
        spark,
        make_ledger_entry(
            3, "u", amount=2, at="2021-02-01", operation="UPDATE", of="d1"
        ),
        make_ledger_entry(4, "u", at="2021-02-01", operation="DELETE", of="d2"),
    )
    older_df = make_transactions_df(
        spark,
        make_ledger_entry(1, "u", at="2021-01-01"),
        make_ledger_entry(2, "u", at="2021-01-01"),
    )
    ledger = CurrentLedger(spark, str(tmp_path))

    ledger.apply(newer_df)
    fail_before_merge(monkeypatch, ledger.apply, older_df)
    ledger.apply(older_df)
    ledger.apply(newer_df)
    current_df = ledger.read().select("document_id", "event_id", "amount", "changes")
    assert_same_rows(current_df, [("d1", 3, 2.0, 2)])


def test_delivered_files_are_applied_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    def make_delivery(file_id: int, amount: int) -> tuple:
        body = (
            f'timestamp,data\n2021-04-01,"{{""user_id"": ""u"", ""amount"": {amount}}}"'
        )
        return file_id, "entries.csv", datetime(2022, 5, 1, tzinfo=UTC), body

    april_df = spark.createDataFrame(
        [make_delivery(1, 5), make_delivery(2, 5)], DELIVERIES_SCHEMA
    )
    may_df = spark.createDataFrame(
        [make_delivery(3, 5), make_delivery(4, 6)], DELIVERIES_SCHEMA
    )
    state = IncrementalMetrics(spark, str(tmp_path))
    state.start_from(make_transactions_df(spark, make_ledger_entry(1, "u", amount=100)))

    fail_before_merge(monkeypatch, state.add_files, april_df)
    assert state.applied_files().isEmpty()
    state.add_files(april_df)
    IncrementalMetrics(spark, str(tmp_path)).add_files(may_df)

    assert_same_rows(state.applied_files().select("file_id"), [(1,), (4,)])
    assert_same_rows(state.read(), [("u", 100.0, None, 1, 0, 3, 11.0, 1, 2)])


def test_refresh_preserves_other_partitions_and_existing_rows(spark, tmp_path):
    def make_dated_entry(event_id: int, day: str) -> tuple:
        return make_ledger_entry(
            event_id, "u", transaction_timestamp=make_timestamp(day)
        )

    table = MonthlyTransactions(spark, str(tmp_path / "table"))
    table.refresh(
        make_transactions_df(
            spark,
            make_dated_entry(1, "2021-01-31"),
            make_dated_entry(2, "2021-02-01"),
            make_ledger_entry(3, "u"),
        )
    )
    initial_files = list_data_files(tmp_path)

    next_batch_df = make_transactions_df(
        spark,
        make_dated_entry(2, "2021-02-01"),
        make_dated_entry(4, "2021-02-09"),
        make_ledger_entry(3, "u"),
    )
    table.refresh(next_batch_df)
    table.refresh(next_batch_df)
    assert {file.parent.name for file in list_data_files(tmp_path) ^ initial_files} == {
        "month=2021-02-01"
    }
    assert_same_rows(table.read().select("event_id"), [(1,), (2,), (3,), (4,)])


def test_backfill_rerun_overwrites_only_requested_partition(
    spark, awkward_dir, tmp_path
):
    def backfill(start_date: date, end_date: date):
        return jobs.customer_history_backfill(
            spark, awkward_dir, str(tmp_path), start_date, end_date
        )

    initial_rows = collect_sorted_rows(backfill(date(2021, 1, 1), date(2021, 4, 29)))
    initial_files = list_data_files(tmp_path)
    assert {row[0].month for row in initial_rows} == {1, 2, 3}

    assert_same_rows(backfill(date(2021, 2, 28), date(2021, 2, 28)), initial_rows)
    overwritten_partitions = {
        file.parent.name for file in list_data_files(tmp_path) ^ initial_files
    }
    assert overwritten_partitions == {"snapshot_date=2021-02-28"}


def test_erasure_removes_only_closed_account_rows(spark, tmp_path):
    retained_rows = {
        "raw_users": [
            make_profile_snapshot(1, "back", "2021-01-01", "DELETE"),
            *[make_profile_snapshot(2, "back")] * 2,
        ],
        "raw_transactions": [
            (1, "", "users/gone/entries", "d", None, '{"user_id": "back"}')
        ],
        "raw_analytics": [make_app_event(1, None), make_app_event(2, "Gone", city="")],
    }
    erased_rows = {
        "raw_users": [
            make_profile_snapshot(3, "gone"),
            make_profile_snapshot(4, "gone", "2022-01-01", "DELETE"),
        ],
        "raw_transactions": [
            *[make_ledger_entry(2, "gone")] * 2,
            make_ledger_entry(3, "gone", operation="DELETE"),
        ],
        "raw_analytics": [make_app_event(3, "gone")],
    }
    data_dir = write_tables(
        tmp_path,
        **{table: retained_rows[table] + erased_rows[table] for table in retained_rows},
    )

    audit_df = jobs.erase_closed_accounts(spark, data_dir, output_dir=data_dir)
    assert_same_rows(audit_df, [("gone", datetime(2022, 1, 1), 2, 3, 1)])
    for table, rows in retained_rows.items():
        assert_same_rows(spark.read.parquet(f"{data_dir}/kept/{table}.parquet"), rows)
        assert_same_rows(
            spark.read.parquet(f"{data_dir}/{table}.parquet"), rows + erased_rows[table]
        )


def test_sorted_export_preserves_global_order_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = sorted(["😀", "～", 'a "b", c', *(f"u{i}" for i in range(500))])
    df = session.createDataFrame(
        [(key,) for key in [*reversed(keys), None]], "key string"
    )
    export_sorted(df, "key", str(tmp_path / "export"))

    files = sorted(tmp_path.glob("export/*.csv"))
    records = [
        record
        for file in files
        for record in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert [record["key"] for record in records] == ["", *keys]
    assert [int(record["position"]) for record in records] == list(
        range(1, len(records) + 1)
    )


def test_file_validation_publishes_or_rejects_whole_files(spark, awkward_dir, tmp_path):
    results_df = checks.export_file_gate(spark, awkward_dir, str(tmp_path))
    published_df = spark.read.parquet(str(tmp_path / "published"))
    rejected_df = spark.read.parquet(str(tmp_path / "refused"))

    assert results_df.select("verdict").distinct().count() == 5
    accepted_df = results_df.where("verdict = 'accepted'").select("file_id", "records")
    assert_same_rows(published_df.groupBy("file_id").count(), accepted_df)
    assert_same_rows(
        rejected_df.select(*results_df.columns),
        results_df.where("verdict != 'accepted'"),
    )


def test_readable_and_quarantined_rows_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    checks.quarantine_bad_documents(spark, awkward_dir, str(tmp_path))

    def read_event_ids(partition_dir: str):
        return spark.read.parquet(
            f"{tmp_path}/screened_raw_users/{partition_dir}"
        ).select("event_id")

    readable_ids = fetch_sql_rows(awkward_dir, "SELECT event_id FROM snapshots")
    assert_same_rows(read_event_ids("route=readable"), readable_ids)
    assert_same_rows(
        read_event_ids(""),
        fetch_sql_rows(awkward_dir, "SELECT event_id FROM raw_users"),
    )


def test_validation_writes_all_entries_and_violation_counts(
    spark, awkward_dir, tmp_path
):
    invalid_df = checks.validate_transactions(spark, awkward_dir, str(tmp_path))
    valid_df = spark.read.parquet(str(tmp_path / "entries" / "verdict=valid"))

    stored_ids_df = valid_df.select("event_id").union(invalid_df.select("event_id"))
    assert_same_rows(
        stored_ids_df,
        fetch_sql_rows(awkward_dir, "SELECT event_id FROM distinct_entries"),
    )
    violation_counts_df = (
        invalid_df.selectExpr("explode(violations) AS rule").groupBy("rule").count()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "violations_per_rule")), violation_counts_df
    )
