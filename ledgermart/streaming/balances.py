"""Account balances per shop and customer, updated incrementally from the change stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgermart.functions.conversions import MONEY_TOTAL
from ledgermart.reports.bookkeeping import ACCOUNT_KEYS, MOVEMENT_FIELDS
from ledgermart.session import default_settings
from ledgermart.sources import records, schemas
from ledgermart.storage.tables import DELETED_COLUMN
from ledgermart.streaming.base import AggregatedTable, get_source_schemas
from ledgermart.streaming.state import track_value_changes

_TOTALS = {
    "credits": "if(transaction_type = 'credit', amount, 0)",
    "debits": "if(transaction_type = 'debit', amount, 0)",
    "balance": "if(transaction_type = 'credit', amount, -amount)",
}
# Spark rejects chained aggregations because a watermark could drop rows between them. Neither
# aggregation here has a watermark or a time column in its key, so no row is dropped as late.
_SETTINGS = {"spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"}


class AccountBalances(AggregatedTable):
    """Credits, debits and balance per shop and customer, adjusted for updates and deletes.

    Each change retracts its document's previous contribution and adds the new one, so the cost of
    a batch does not depend on how many entries its accounts have.
    """

    inputs = get_source_schemas(schemas.TRANSACTIONS)
    keys = ACCOUNT_KEYS
    schema = f"""user_id string, customer_id string, entries bigint, credits {MONEY_TOTAL},
                 debits {MONEY_TOTAL}, balance {MONEY_TOTAL}"""

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        field_names = [spec.name for spec in MOVEMENT_FIELDS]
        not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in field_names)
        affects_balance = F.expr(
            f"NOT deleted AND transaction_type IN ('credit', 'debit') AND {not_null_sql}"
        )
        changes_df = records.parse_changes(transactions_df, *MOVEMENT_FIELDS)
        contributions_df = changes_df.withColumn(
            "value", F.when(affects_balance, F.struct(*field_names))
        )
        deltas_df = track_value_changes(contributions_df).select("sign", "value.*")
        agg_exprs = [
            F.sum(F.col("sign") * F.expr(amount_sql)).cast(MONEY_TOTAL).alias(name)
            for name, amount_sql in _TOTALS.items()
        ]
        balances_df = deltas_df.groupBy(*ACCOUNT_KEYS).agg(
            F.sum("sign").alias("entries"), *agg_exprs
        )
        return balances_df.withColumn(DELETED_COLUMN, F.col("entries") == 0)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        with default_settings(self.spark, _SETTINGS):
            return super().start(*streams, every=every)
