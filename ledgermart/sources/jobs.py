"""Jobs for exploring the source data in a folder of raw tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgermart.functions.text import base_language, city_key, version_numbers
from ledgermart.operators.shape import Conversion, convert_columns, truncate_strings
from ledgermart.session import run_concurrently
from ledgermart.sources import records, schemas
from ledgermart.sources.deliveries import read_deliveries, parse_file_records
from ledgermart.sources.tables import RawTables
from ledgermart.storage.workspace import materialize

APP_VALUE_NORMALIZERS = {
    "device_language": base_language,
    "city_geoip": city_key,
    "app_version": version_numbers,
}

# Pre-aggregate each source per user to avoid join fan-out.
ACTIVITY_BY_PHONE_MODEL = """
    WITH owners AS (
        SELECT DISTINCT device_model, user_id FROM analytics
        WHERE device_model IS NOT NULL AND user_id IS NOT NULL
    ), ledgers AS (
        SELECT user_id, count(*) AS entries, sum(amount) AS amount FROM transactions GROUP BY ALL
    ), ratings AS (
        SELECT id AS user_id, avg(rating) AS rating FROM users GROUP BY ALL
    )
    SELECT device_model, count(*) AS users, zeroifnull(sum(entries)) AS entries,
           sum(amount) AS amount, avg(rating) AS rating
    FROM owners LEFT JOIN ledgers USING (user_id) LEFT JOIN ratings USING (user_id)
    GROUP BY device_model
"""


def csv_scan_files(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Parse delivered CSV files from `csv_folder` if given, otherwise from the deliveries table."""
    if csv_folder:
        files = read_deliveries(spark, csv_folder)
    else:
        files = RawTables(spark, data_dir).deliveries
    return parse_file_records(files).drop("header")


def sql_over_views(
    spark: SparkSession, data_dir: str, question: str = ACTIVITY_BY_PHONE_MODEL
) -> DataFrame:
    """Run the SQL query `question` against the typed users, analytics and transactions views.

    Each log is parsed once and materialized as Parquet, so this query and later ones in the
    session benefit from column pruning and predicate pushdown.
    """
    raw = RawTables(spark, data_dir)

    def register_view(source: schemas.Source) -> None:
        materialize(
            records.to_typed_records(raw.read(source), source)
        ).createOrReplaceTempView(source.name)

    run_concurrently(spark, register_view, schemas.SOURCES)
    return spark.sql(question)


def preview_transactions(
    spark: SparkSession, data_dir: str, rows: int = 5, width: int = 10
) -> DataFrame:
    """Return the first `rows` typed entries by event ID, with long strings truncated."""
    fields = (schemas.USER_ID, schemas.TRANSACTION_TYPE, schemas.AMOUNT, schemas.NOTE)
    log = RawTables(spark, data_dir).transactions
    return truncate_strings(
        records.get_first_documents(log, rows, *fields, keep=["timestamp"]), width
    )


def distinct_transaction_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct transaction types, to find any that the credit and debit metrics miss."""
    entries = records.documents(
        RawTables(spark, data_dir).transactions, schemas.TRANSACTION_TYPE
    )
    return entries.select("transaction_type").distinct()


def convert_column_values(
    spark: SparkSession,
    data_dir: str,
    conversions: Mapping[str, Conversion] | None = None,
) -> DataFrame:
    """Apply column conversions to app events; by default, normalize language, city and version."""
    conversions = conversions or APP_VALUE_NORMALIZERS
    events = records.app_events(RawTables(spark, data_dir).analytics)
    output_columns = dict.fromkeys(["row_id", "user_id", *conversions])
    return convert_columns(events.select(*output_columns), conversions)
