"""Data quality jobs that run against a folder of raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.defaults import FIRST_DAY, LAST_DAY, RUN_TIME
from ledgermart.functions.times import utc_date
from ledgermart.operators.fields import READABLE_COLUMN
from ledgermart.operators.shape import union_with_label
from ledgermart.plans import customers
from ledgermart.quality import (
    arrivals,
    coverage,
    file_gate,
    quarantine,
    reconcile,
    validation,
)
from ledgermart.session import run_concurrently
from ledgermart.sources import records
from ledgermart.sources.schemas import SOURCES
from ledgermart.sources.tables import RawTables
from ledgermart.storage.workspace import (
    materialize,
    resolve_output_folder,
    save,
    save_partitioned,
)


def export_file_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish records from accepted files, save rejected files intact, and return the verdicts."""
    folder = resolve_output_folder(spark, output_dir, "gate")
    files = RawTables(spark, data_dir).deliveries
    verdicts = save(file_gate.file_verdicts(files), f"{folder}/verdicts")
    outputs = {
        "published": file_gate.get_accepted_records(files, verdicts),
        "refused": file_gate.get_rejected_files(files, verdicts),
    }
    run_concurrently(
        spark, lambda name: save(outputs[name], f"{folder}/{name}"), outputs
    )
    return verdicts


def quarantine_bad_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split both change logs into parseable and quarantined rows, and return the latter."""
    logs = RawTables(spark, data_dir).change_logs
    folder = resolve_output_folder(spark, output_dir, "screened")

    def quarantine_rows(table: str) -> DataFrame:
        return quarantine.quarantine_unreadable(
            logs[table], f"{folder}/screened_{table}"
        )

    return union_with_label(run_concurrently(spark, quarantine_rows, logs), "source")


def repair_quarantined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repaired versions of the recoverable quarantined documents for manual approval."""
    logs = RawTables(spark, data_dir).change_logs
    return union_with_label(
        {table: quarantine.repair_documents(log) for table, log in logs.items()},
        "source",
    )


def validate_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write valid and invalid entries and per-rule counts; return each invalid entry's violations."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "validated")
    validated_df = validation.validate_entries(raw.transactions, raw.users, run_time)
    labeled_df = validated_df.selectExpr(
        "*", "if(size(violations) = 0, 'valid', 'invalid') AS verdict"
    )
    invalid_df = save_partitioned(labeled_df, "verdict", f"{folder}/entries").where(
        "verdict = 'invalid'"
    )
    save(validation.violations_per_rule(invalid_df), f"{folder}/violations_per_rule")
    return invalid_df.select("event_id", "user_id", "violations")


def validate_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with inconsistent profile snapshots."""
    return validation.contradictory_histories(RawTables(spark, data_dir).users)


def source_coverage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the user counts and amounts that the customer table excludes or cannot enrich."""
    raw = RawTables(spark, data_dir)
    return coverage.source_coverage(raw.transactions, raw.users, raw.analytics)


def ledger_total_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates, updates and deleted entries add to each customer table total."""
    return reconcile.total_breakdown(RawTables(spark, data_dir).transactions)


def customer_table_differences(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count, per column, the users whose value differs between the legacy and corrected tables."""
    raw = RawTables(spark, data_dir)
    users, events, ledger = customers.parse_logs(
        raw.users, raw.analytics, raw.transactions
    )
    users = materialize(users)
    ledger = materialize(ledger)
    legacy_df = customers.customer_table(
        users,
        events,
        ledger.where(READABLE_COLUMN),
        run_time,
        month=F.month(utc_date("row_time")),
    )
    corrected_df = customers.build_corrected_customer_table(
        users, events, ledger, run_time
    )
    return reconcile.compare_columns(legacy_df, corrected_df, "user_id")


def typed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, ranges and approximate distinct counts for every extracted field."""
    raw = RawTables(spark, data_dir)
    app_columns = customers.DEVICE_COLUMNS.values()
    profiles = {
        source.table: coverage.profile_columns(
            records.to_typed_records(raw.read(source), source),
            [spec.name for spec in source.fields] or ["user_id", *app_columns],
        )
        for source in SOURCES
    }
    return union_with_label(profiles, "source")


def sync_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics on the lag from entry creation to server ingestion."""
    return arrivals.sync_lag(RawTables(spark, data_dir).transactions)


def daily_volume_check(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return daily row counts per source, flagging anomalies against the trailing 7-day mean."""
    raw = RawTables(spark, data_dir)
    volumes = {
        source.table: arrivals.daily_volume(
            raw.read(source), source.time_column, first_day, last_day
        )
        for source in SOURCES
    }
    return union_with_label(volumes, "source")
