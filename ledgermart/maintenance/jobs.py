"""Jobs that build and maintain stored tables from a folder of raw tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.defaults import FIRST_DAY, LAST_DAY, RUN_TIME
from ledgermart.functions.times import in_utc, parse_time
from ledgermart.maintenance import erasure, history, sampling
from ledgermart.maintenance.incremental import IncrementalMetrics
from ledgermart.maintenance.ledger import CurrentLedger
from ledgermart.maintenance.migration import SpecVersionedTable
from ledgermart.maintenance.partitions import MonthlyTransactions
from ledgermart.maintenance.sorted_export import export_sorted
from ledgermart.maintenance.upsert import MergedCustomers
from ledgermart.operators import metrics
from ledgermart.operators.fields import FieldSpec
from ledgermart.operators.joins import join_on_key
from ledgermart.plans import customers
from ledgermart.session import run_concurrently
from ledgermart.sources import records, schemas
from ledgermart.sources.deliveries import split_by_landing_month
from ledgermart.sources.tables import RawTables
from ledgermart.storage.workspace import resolve_output_folder, save

MID_YEAR = datetime(2021, 7, 1, tzinfo=UTC)
NEW_YEAR = datetime(2022, 1, 1, tzinfo=UTC)
LAST_MONTH = datetime(2022, 4, 1, tzinfo=UTC)
SPEC_CHANGE = datetime(2022, 3, 1, tzinfo=UTC)

_REVISED_SPECS = {
    schemas.AMOUNT: schemas.EXACT_AMOUNT,
    schemas.ENTRY_TYPE: replace(schemas.ENTRY_TYPE, name="entry_type"),
}
REVISED_ENTRY_FIELDS = (
    *(_REVISED_SPECS.get(spec, spec) for spec in schemas.TRANSACTIONS.fields),
    schemas.CUSTOMER_ID,
    FieldSpec("reminder_due", ("reminder", "due", "_seconds"), "int"),
)

_ROW_LABELS = {
    schemas.TRANSACTIONS: "entries",
    schemas.USERS: "snapshots",
    schemas.ANALYTICS: "app_events",
}


def customer_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_times: Sequence[datetime] = (NEW_YEAR, RUN_TIME, RUN_TIME),
) -> DataFrame:
    """Upsert each run's customers into a single target table and return it.

    The latest run reads all rows; earlier runs read only rows stored before their run time.
    Upserts are idempotent, so a repeated or retried run is a no-op.
    """
    raw = RawTables(spark, data_dir)
    table = MergedCustomers(
        spark, f"{resolve_output_folder(spark, output_dir, 'merged')}/customers_merged"
    )
    for run_time in run_times:
        source_logs = [
            (
                raw.read(source).where(_stored_before(source, run_time))
                if run_time < max(run_times)
                else raw.read(source)
            )
            for source in (schemas.USERS, schemas.ANALYTICS, schemas.TRANSACTIONS)
        ]
        table.merge(
            customers.build_customer_table_from_logs(*source_logs, run_time), run_time
        )
    return table.read()


def customer_metrics_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bootstrap per-user metrics from ledger history, then ingest deliveries in monthly batches."""
    raw = RawTables(spark, data_dir)
    state = IncrementalMetrics(
        spark, f"{resolve_output_folder(spark, output_dir, 'incremental')}/metrics"
    )
    state.start_from(raw.transactions)
    for files in split_by_landing_month(raw.deliveries):
        state.add_files(files)
    return state.read()


def customer_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Backfill each user's month-end lifetime totals over a date range, partitioned by date."""
    totals = history.month_end_totals(
        RawTables(spark, data_dir).transactions, first_day, last_day
    )
    folder = resolve_output_folder(spark, output_dir, "history")
    return history.overwrite_snapshot_partitions(totals, f"{folder}/month_end_totals")


def ledger_apply_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[datetime] = (MID_YEAR, NEW_YEAR),
) -> DataFrame:
    """Merge the change log into the current-state ledger, in batches split at the `cuts` times.

    Changes with a null timestamp go in the final batch.
    """
    ledger = CurrentLedger(
        spark, f"{resolve_output_folder(spark, output_dir, 'current')}/ledger"
    )
    pending_changes = RawTables(spark, data_dir).transactions
    for cutoff in sorted(cuts):
        is_before_cutoff = _stored_before(schemas.TRANSACTIONS, cutoff).eqNullSafe(True)
        ledger.apply(pending_changes.where(is_before_cutoff))
        pending_changes = pending_changes.where(~is_before_cutoff)
    ledger.apply(pending_changes)
    return ledger.read()


def user_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each profile's business name, business type and rating."""
    versions = history.profile_periods(RawTables(spark, data_dir).users)
    return save(
        versions,
        f"{resolve_output_folder(spark, output_dir, 'history')}/profile_periods",
    )


def transactions_partition_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut: datetime = LAST_MONTH,
) -> DataFrame:
    """Load entries stored before `cut`, append the rest, and report changes per month partition."""
    change_log = RawTables(spark, data_dir).transactions
    is_recent = _stored_before(schemas.TRANSACTIONS, cut).eqNullSafe(False)
    folder = resolve_output_folder(spark, output_dir, "monthly")
    table = MonthlyTransactions(spark, f"{folder}/transactions_by_month")
    table.refresh(change_log.where(~is_recent))
    return table.refresh_and_report(change_log.where(is_recent))


def transactions_schema_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    old_specs: Sequence[FieldSpec] = schemas.TRANSACTIONS.fields,
    new_specs: Sequence[FieldSpec] = REVISED_ENTRY_FIELDS,
    cut: datetime = SPEC_CHANGE,
) -> DataFrame:
    """Load entries stored before `cut`, migrate the table to `new_specs`, then load the rest."""
    change_log = RawTables(spark, data_dir).transactions
    is_recent = _stored_before(schemas.TRANSACTIONS, cut).eqNullSafe(False)
    table = SpecVersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'migrated')}/transactions"
    )
    table.append(change_log.where(~is_recent), old_specs, load=1)
    table.migrate(change_log.where(~is_recent), new_specs)
    table.append(change_log.where(is_recent), new_specs, load=2)
    return table.read()


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the three sources, excluding closed accounts, and return the audit record."""
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "erased")
    return erasure.erase_accounts(raw.users, raw.analytics, raw.transactions, folder)


def monthly_metrics_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the three monthly metrics for all users as CSV files sorted by ascending `user_id`."""
    change_log = RawTables(spark, data_dir).transactions
    entries = records.documents(change_log, schemas.USER_ID, schemas.AMOUNT)
    keyed_df = entries.withColumn("month", customers.month_of_year())
    user_metrics = metrics.aggregate(
        keyed_df, "user_id", customers.monthly_metrics(), "month"
    )
    folder = resolve_output_folder(spark, output_dir, "export")
    return export_sorted(user_metrics, "user_id", f"{folder}/monthly_metrics")


def consistent_user_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write raw tables for a sample of users and return each user's row count per source."""
    raw = RawTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir, 'sampled')}/sample"

    def write_and_count(source: schemas.Source) -> DataFrame:
        sampled_df = sampling.sample_source(raw.read(source), source, fraction, seed)
        saved_df = sampling.with_owner(
            save(sampled_df, f"{folder}/{source.table}.parquet"), source
        )
        return saved_df.groupBy("owner").count().toDF("user_id", _ROW_LABELS[source])

    entry_counts, *other_counts = run_concurrently(
        spark, write_and_count, _ROW_LABELS
    ).values()
    return join_on_key(entry_counts, other_counts, "user_id", how="full").fillna(0)


def _stored_before(source: schemas.Source, cutoff: datetime) -> Column:
    """Return whether a raw row's timestamp is before `cutoff`, or null if the timestamp is null."""
    return parse_time(F.col(source.time_column)) < F.lit(in_utc(cutoff))
