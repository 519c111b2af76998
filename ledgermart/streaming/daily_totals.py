"""Streaming daily totals of newly created ledger entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import utc_date
from ledgermart.sources import records, schemas
from ledgermart.streaming.base import AggregatedTable, get_source_schemas
from ledgermart.streaming.state import deduplicate_events


class DailyTotals(AggregatedTable):
    """Aggregate entries by day and transaction type. Late data updates its event date's totals."""

    inputs = get_source_schemas(schemas.TRANSACTIONS)
    keys = ("day", "transaction_type")
    schema = "day date, transaction_type string, entries bigint, amount double, max_amount float"

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        created_df = transactions_df.where("operation = 'CREATE'")
        entries_df = records.documents(
            created_df, schemas.TRANSACTION_TYPE, schemas.AMOUNT
        )
        dated_df = records.drop_null_times(entries_df).select(
            "event_id", utc_date("row_time").alias("day"), "transaction_type", "amount"
        )
        return (
            deduplicate_events(dated_df)
            .groupBy("day", "transaction_type")
            .agg(
                F.count("*").alias("entries"),
                F.sum("amount").alias("amount"),
                F.max("amount").alias("max_amount"),
            )
        )
