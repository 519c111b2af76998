"""FIFO allocation of payments to credits."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.conversions import MONEY
from ledgermart.functions.times import epoch_date, epoch_seconds
from ledgermart.operators.ordered import (
    lead,
    last_non_null,
    running_sum,
    add_window_columns,
)
from ledgermart.reports.bookkeeping import ACCOUNT_KEYS, MOVEMENT_FIELDS
from ledgermart.sources import records, schemas

_TRANSACTION_TYPES = ("credit", "debit")


def allocate_payments(raw_transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Allocate payments to credits in FIFO order, keeping unmatched amounts on either side.

    Separate running totals of an account's credits and debits map each entry to an interval.
    The segment between two adjacent boundaries overlaps at most one credit and one debit, and its
    length is the allocated amount. This avoids loops and pairwise joins, even for large accounts.
    """
    entries = (
        records.get_live_documents(
            raw_transactions, *MOVEMENT_FIELDS, schemas.TRANSACTION_TIME
        )
        .dropna(subset=list(ACCOUNT_KEYS))
        .where(F.col("transaction_type").isin(*_TRANSACTION_TYPES))
        .where(f"amount > 0 AND transaction_timestamp < {epoch_seconds(run_time)}")
    )
    intervals = add_window_columns(
        entries,
        [*ACCOUNT_KEYS, "transaction_type"],
        ["transaction_timestamp", "event_id"],
        end=running_sum(F.col("amount")),
    )

    # Emit the entry's ID at its start and null at its end; an entry starting there takes priority.
    boundaries = F.expr(
        "explode(map(end - amount, document_id, end, NULL)) AS (at, id)"
    )
    day = F.when(F.isnotnull("id"), epoch_date("transaction_timestamp"))
    marker = F.struct("id", day.alias("day"))
    type_col = F.col("transaction_type")
    markers = [
        F.max(F.when(type_col == txn_type, marker)).alias(f"{txn_type}_mark")
        for txn_type in _TRANSACTION_TYPES
    ]
    segments = add_window_columns(
        intervals.select("*", boundaries).groupBy(*ACCOUNT_KEYS, "at").agg(*markers),
        ACCOUNT_KEYS,
        ["at"],
        until=lead(F.col("at")),
        **{
            txn_type: last_non_null(F.col(f"{txn_type}_mark"))
            for txn_type in _TRANSACTION_TYPES
        },
    )
    return segments.where("until IS NOT NULL").selectExpr(
        *ACCOUNT_KEYS,
        "credit.id AS credit_id",
        "debit.id AS debit_id",
        f"CAST(until - at AS {MONEY}) AS amount",
        "datediff(debit.day, credit.day) AS days_to_pay",
    )
