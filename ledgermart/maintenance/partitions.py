"""Typed entries partitioned by the month of the user-entered transaction date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.times import epoch_month
from ledgermart.operators.joins import skew_safe_join
from ledgermart.sources import records
from ledgermart.sources.schemas import TRANSACTIONS
from ledgermart.storage.files import Folder
from ledgermart.storage.tables import empty_table
from ledgermart.storage.workspace import materialize

_RAW_COLUMNS = ("timestamp", "parent_path", "document_id", "operation")
MONTHLY_SCHEMA = ", ".join(
    [
        "event_id bigint",
        *(f"{name} string" for name in _RAW_COLUMNS),
        *(f"{spec.name} {spec.dtype}" for spec in TRANSACTIONS.fields),
        "month date",
    ]
)


class MonthlyTransactions:
    """A month-partitioned table whose refreshes read and write only the affected partitions.

    Refreshes append missing entries and never overwrite files, so a backdated entry doesn't
    force a partition rewrite and an interrupted refresh is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def refresh(self, change_log: DataFrame) -> None:
        """Append the change log entries that are not already in the table."""
        entries = records.deduplicate_documents(
            change_log, *TRANSACTIONS.fields, keep=_RAW_COLUMNS
        )
        entries = entries.withColumn("month", epoch_month("transaction_timestamp"))
        if self._folder.exists():
            entries = materialize(entries)
            # Safe to collect: 32-bit epoch seconds span fewer than 1,700 months.
            months = [
                month for (month,) in entries.select("month").distinct().collect()
            ]
            is_affected = F.col("month").isin(months) | (
                F.isnull("month") & F.lit(None in months)
            )
            entries = entries.join(
                self.read().where(is_affected), "event_id", "left_anti"
            )
        writer = entries.hint("rebalance", "month").write.partitionBy("month")
        writer.mode("append").parquet(self._folder.path)

    def read(self) -> DataFrame:
        """Return the stored entries, or an empty DataFrame if the table doesn't exist."""
        if not self._folder.exists():
            return empty_table(self._folder.spark, MONTHLY_SCHEMA)
        return self._folder.spark.read.schema(MONTHLY_SCHEMA).parquet(self._folder.path)

    def refresh_and_report(self, change_log: DataFrame) -> DataFrame:
        """Refresh and return each month's before and after row counts and its new total amount."""
        before_df = materialize(
            self.read().groupBy("month").agg(F.count("*").alias("rows_before"))
        )
        self.refresh(change_log)
        agg_exprs = [F.count("*").alias("rows_after"), F.sum("amount").alias("amount")]
        after_df = self.read().groupBy("month").agg(*agg_exprs)
        report = skew_safe_join(after_df, before_df, ["month"], "left").fillna(
            0, ["rows_before"]
        )
        return report.selectExpr(
            "month",
            "rows_before",
            "rows_after",
            "amount",
            "rows_after > rows_before AS rewritten",
        )
