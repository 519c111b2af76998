"""Jobs that build and publish the customer table from a folder of raw tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgermart.defaults import RUN_TIME
from ledgermart.operators.shape import nest_columns
from ledgermart.plans import customers, star
from ledgermart.plans.load import compute_control_totals, load
from ledgermart.plans.transform import CUSTOMERS_STAGE, INPUT_STAGES, transform
from ledgermart.session import run_concurrently
from ledgermart.sources import records, schemas
from ledgermart.sources.tables import RawTables
from ledgermart.storage.files import new_run_id
from ledgermart.storage.stages import StageStore
from ledgermart.storage.versions import VersionedTable
from ledgermart.storage.warehouse import open_replaceable_table, open_warehouse_table
from ledgermart.storage.workspace import resolve_output_folder, save


def customer_table_direct(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the customer table as a single lazy plan over the raw logs, without writing output."""
    raw = RawTables(spark, data_dir)
    return customers.build_customer_table_from_logs(
        raw.users, raw.analytics, raw.transactions, run_time
    )


def user_ledger_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ledger totals and monthly metrics for all users, including those with no credits."""
    entries = records.documents(
        RawTables(spark, data_dir).transactions, *customers.LEDGER_FIELDS
    )
    return customers.compute_ledger_metrics(entries)


def user_profile_metrics(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute rating, last activity and account age for every user with a profile."""
    snapshots = records.to_typed_records(
        RawTables(spark, data_dir).users, schemas.USERS
    )
    return customers.compute_profile_metrics(snapshots, run_time)


def user_first_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language, city, app version and phone model from each user's first app event."""
    return customers.get_first_devices(
        records.app_events(RawTables(spark, data_dir).analytics)
    )


def transform_customer_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Stage the typed sources, then build, stage and return the customer table."""
    stages = _stage_sources(RawTables(spark, data_dir), output_dir)
    return customers.with_plain_names(transform(stages, run_time))


def load_customer_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    days: int = 2,
    table: str = "customers",
) -> DataFrame:
    """Append one customer snapshot per daily run to the warehouse and return the full table."""
    folder = resolve_output_folder(spark, output_dir, "warehouse")
    target = open_warehouse_table(spark, table, folder, customers.SPLIT_COLUMN)
    source_stages = _stage_sources(RawTables(spark, data_dir), None)
    users, analytics, transactions = map(source_stages.read, INPUT_STAGES)
    for day in range(days):
        snapshot = customers.customer_table(
            users, analytics, transactions, run_time + timedelta(day)
        )
        run_stages = StageStore(spark)
        run_stages.write(CUSTOMERS_STAGE, customers.with_stored_names(snapshot))
        load(run_stages, target)
    source_stages.remove(*INPUT_STAGES)
    return customers.with_plain_names(target.read())


def load_transactions_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "transactions",
    load_id: str | None = None,
    part_rows: int = 5_000_000,
) -> DataFrame:
    """Append all typed entries to the warehouse and return the target table's control totals.

    Database targets commit in batches of about `part_rows` rows. To resume an interrupted load,
    pass its `load_id`.
    """
    folder = resolve_output_folder(spark, output_dir, "warehouse")
    target = open_warehouse_table(spark, table, folder, "event_id", part_rows)
    entries = records.to_typed_records(
        RawTables(spark, data_dir).transactions, schemas.TRANSACTIONS
    )
    target.append(entries, load_id or new_run_id())
    return compute_control_totals(target.read())


def warehouse_star_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load live entries into the warehouse as a star schema and return the denormalized facts.

    Referential integrity is checked before any table is replaced. The fact table is written last.
    """
    raw = RawTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "warehouse")
    tables = star.build_star_schema(raw.users, raw.transactions)
    star.check_referential_integrity(tables)
    loaded_tables = {}
    for name, df in tables.items():
        split_column = star.DIMENSION_KEYS.get(name, "event_id")
        loaded_tables[name] = open_replaceable_table(
            spark, name, folder, split_column
        ).replace(df)
    return star.described_facts(loaded_tables)


def customer_table_nested(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the customer table with its three monthly metrics in one struct column."""
    flat_df = customers.with_stored_names(
        customer_table_direct(spark, data_dir, run_time)
    )
    folder = resolve_output_folder(spark, output_dir, "published")
    return save(
        nest_columns(flat_df, customers.CALCULATED_FIELDS), f"{folder}/customers_nested"
    )


def customer_table_corrected(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Publish the customer table for all known users, with updates and deletes applied.

    Replaces the previous version, which remains readable until the new one is fully written.
    """
    raw = RawTables(spark, data_dir)
    logs = customers.parse_logs(raw.users, raw.analytics, raw.transactions)
    corrected_df = customers.build_corrected_customer_table(*logs, run_time)
    folder = resolve_output_folder(spark, output_dir, "published")
    return VersionedTable(spark, f"{folder}/customers_corrected").replace(corrected_df)


def _stage_sources(raw: RawTables, work_dir: str | None) -> StageStore:
    stages = StageStore(raw.spark, work_dir)

    def stage_source(source: schemas.Source) -> None:
        stages.write(source.name, records.to_typed_records(raw.read(source), source))

    run_concurrently(raw.spark, stage_source, schemas.SOURCES)
    return stages
