"""Audits of shopkeepers' ledgers. All of them use live entries and amounts exact to the cent."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.conversions import MONEY_TOTAL
from ledgermart.functions.times import days_before, epoch_date, epoch_seconds
from ledgermart.operators.joins import skew_safe_join
from ledgermart.operators.ordered import lag, running_sum, add_window_columns
from ledgermart.operators.ranks import lower_median
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize

ACCOUNT_KEYS = ("user_id", "customer_id")
CREATION_ORDER = ("creation_timestamp", "event_id")
AGING_BUCKETS = {
    "due_0_30": "age <= 30",
    "due_31_60": "age BETWEEN 31 AND 60",
    "due_61_90": "age BETWEEN 61 AND 90",
    "due_over_90": "age > 90",
}
MOVEMENT_FIELDS = (
    schemas.USER_ID,
    schemas.CUSTOMER_ID,
    schemas.TRANSACTION_TYPE,
    schemas.EXACT_AMOUNT,
)


def running_balances(raw_transactions: DataFrame) -> DataFrame:
    """Compute each customer's running balance and its `drift` from the app-reported balance."""
    stated_balance_field = replace(
        schemas.BALANCE, name="stated_balance", dtype="money"
    )
    entries = (
        records.get_live_documents(
            raw_transactions,
            *MOVEMENT_FIELDS,
            schemas.CREATION_TIME,
            stated_balance_field,
        )
        .dropna(subset=[*ACCOUNT_KEYS, "creation_timestamp"])
        .selectExpr(
            "document_id",
            *ACCOUNT_KEYS,
            *CREATION_ORDER,
            "stated_balance",
            "CASE transaction_type WHEN 'credit' THEN amount WHEN 'debit' THEN -amount END AS owed",
        )
    )
    return add_window_columns(
        entries, ACCOUNT_KEYS, CREATION_ORDER, balance=running_sum(F.col("owed"))
    ).selectExpr(
        "document_id",
        *ACCOUNT_KEYS,
        f"CAST(balance AS {MONEY_TOTAL}) AS running_balance",
        "stated_balance",
        f"CAST(stated_balance - balance AS {MONEY_TOTAL}) AS drift",
    )


def receivables_by_age(raw_transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Split each customer's outstanding balance into aging buckets, applying payments FIFO.

    Entries are pre-aggregated by day, so an account's window holds at most one row per day.
    """
    daily_totals = (
        records.get_live_documents(
            raw_transactions, *MOVEMENT_FIELDS, schemas.TRANSACTION_TIME
        )
        .dropna(subset=list(ACCOUNT_KEYS))
        .where(f"amount > 0 AND transaction_timestamp < {epoch_seconds(run_time)}")
        .groupBy(
            *ACCOUNT_KEYS,
            days_before(run_time, epoch_date("transaction_timestamp")).alias("age"),
        )
        .agg(
            F.expr("sum(if(transaction_type = 'credit', amount, 0)) AS lent"),
            F.expr("sum(if(transaction_type = 'debit', amount, 0)) AS paid"),
        )
    )
    cumulative_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy(F.desc("age"))
    account_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_unpaid = F.sum("lent").over(cumulative_window) - F.sum("paid").over(
        account_window
    )
    buckets = {"outstanding": "true", **AGING_BUCKETS}
    return (
        daily_totals.withColumn("unpaid", F.least("lent", cumulative_unpaid))
        .where("unpaid > 0")
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            *(
                F.expr(
                    f"CAST(sum(if({condition}, unpaid, 0)) AS {MONEY_TOTAL}) AS {name}"
                )
                for name, condition in buckets.items()
            ),
            F.max("age").alias("oldest_age"),
        )
    )


def double_entries(raw_transactions: DataFrame, within_seconds: int) -> DataFrame:
    """Find entries created shortly after another with the same user, customer, type and amount."""
    entries = records.get_live_documents(
        raw_transactions, *MOVEMENT_FIELDS, schemas.CREATION_TIME
    )
    with_previous = add_window_columns(
        entries.dropna(subset=["user_id", "creation_timestamp", "amount"]).drop(
            "row_time"
        ),
        [spec.name for spec in MOVEMENT_FIELDS],
        CREATION_ORDER,
        earlier=lag(F.struct("document_id", "creation_timestamp")),
    )
    gap_sql = "bigint(creation_timestamp) - earlier.creation_timestamp"
    return with_previous.where(F.expr(gap_sql) <= within_seconds).selectExpr(
        "document_id",
        "earlier.document_id AS previous_document_id",
        "user_id",
        "amount",
        f"int({gap_sql}) AS gap_seconds",
    )


def amount_outliers(
    raw_transactions: DataFrame, mad_threshold: int, min_entries: int
) -> DataFrame:
    """Find amounts over `mad_threshold` median absolute deviations (MAD) from the user's median.

    Users with fewer than `min_entries` entries or a MAD of zero are excluded.
    """
    live_entries = records.get_live_documents(
        raw_transactions, schemas.USER_ID, schemas.EXACT_AMOUNT
    )
    entries = materialize(
        live_entries.select("document_id", "user_id", "amount").dropna()
    )
    medians = lower_median(entries, ["user_id"], "amount", "median_amount")
    eligible_medians = materialize(
        medians.where(F.col("peers") >= min_entries).drop("peers")
    )
    abs_deviations = skew_safe_join(entries, eligible_medians, ["user_id"]).withColumn(
        "distance", F.expr(f"CAST(abs(amount - median_amount) AS {MONEY_TOTAL})")
    )
    mad_by_user = lower_median(
        abs_deviations, ["user_id"], "distance", "deviation"
    ).where("deviation > 0")
    return (
        skew_safe_join(abs_deviations, mad_by_user, ["user_id"])
        .where(F.col("distance") > mad_threshold * F.col("deviation"))
        .select("document_id", "user_id", "amount", "median_amount", "deviation")
    )
