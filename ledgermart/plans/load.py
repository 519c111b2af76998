"""Load: append staged rows to the warehouse and compute control totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import parse_time, utc_month
from ledgermart.plans.transform import CUSTOMERS_STAGE
from ledgermart.storage.stages import StageStore
from ledgermart.storage.warehouse import WarehouseTable


def load(stages: StageStore, target: WarehouseTable, keep_stage: bool = False) -> None:
    """Append the staged customer table to the target. The append is idempotent per run ID.

    The stage is removed after a successful append, unless `keep_stage` is set.
    """
    target.append(stages.read(CUSTOMERS_STAGE), stages.run_id)
    if not keep_stage:
        stages.remove(CUSTOMERS_STAGE)


def compute_control_totals(transactions: DataFrame) -> DataFrame:
    """Compute counts and sums of typed transactions per month and type, for load reconciliation."""
    month = utc_month(parse_time(F.col("timestamp"))).alias("month")
    return transactions.groupBy(month, "transaction_type").agg(
        F.count("*").alias("entries"),
        F.count_distinct("user_id").alias("users"),
        F.count("amount").alias("amounts"),
        F.sum("amount").alias("amount"),
        F.zeroifnull(F.sum(F.length("note"))).alias("note_chars"),
    )
