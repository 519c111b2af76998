"""Reconcile the customer table's totals and measure the impact of removing its legacy rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import parse_time
from ledgermart.operators.fields import READABLE_COLUMN, extract_json_fields
from ledgermart.operators.ordered import lead, add_window_columns
from ledgermart.sources import records, schemas

ENTRY_STATUSES = ("live", "edited", "deleted", "unidentified")
# Floating-point sums depend on summation order, so values within this tolerance count as equal.
RELATIVE_TOLERANCE = 1e-9


def total_breakdown(raw_transactions: DataFrame) -> DataFrame:
    """Break down each user's total entry amount into components that sum to it.

    `repeated` is the amount from duplicate rows. The first copy of a row is `live`, `edited` or
    `deleted` depending on the document's next change, or `unidentified` if it has no document ID.
    """
    changelog = records.nullify_empty_strings(raw_transactions)
    changes = (
        extract_json_fields(
            changelog, [schemas.USER_ID, schemas.AMOUNT], on_unreadable="flag"
        )
        .withColumn("row_time", parse_time(F.col("timestamp")))
        .withColumn("deletes", F.expr("operation <=> 'DELETE'"))
        .where(f"{READABLE_COLUMN} OR deletes")
        .groupBy("document_id", *records.LOG_ORDER, "deletes", "user_id", "amount")
        .agg(F.count("*").alias("copies"))
    )
    entry_status = F.expr("""CASE WHEN document_id IS NULL THEN 'unidentified'
                WHEN deletes OR next_deletes THEN 'deleted'
                WHEN NOT next_deletes THEN 'edited'
                ELSE 'live' END""")
    return (
        add_window_columns(
            changes,
            ["document_id"],
            records.LOG_ORDER,
            next_deletes=lead(F.col("deletes")),
        )
        .dropna(subset=["user_id", "amount"])
        .withColumns({"fate": entry_status, "amount": F.col("amount").cast("double")})
        .groupBy("user_id")
        .agg(
            F.expr("sum(copies * amount) AS total"),
            F.expr("sum((copies - 1) * amount) AS repeated"),
            *(
                F.expr(f"sum(if(fate = '{status}', amount, 0)) AS {status}")
                for status in ENTRY_STATUSES
            ),
        )
    )


def compare_columns(old: DataFrame, new: DataFrame, join_key: str) -> DataFrame:
    """Compare two tables with the same schema and one row per key. Null keys never match.

    Returns one row per `field` with the number of keys in both tables, how many of those have a
    `changed` value, the smallest changed key as an `example`, and `added` and `removed` key counts.
    """
    joined = old.select(join_key, F.struct("*").alias("old")).join(
        new.select(join_key, F.struct("*").alias("new")), join_key, "full"
    )
    in_both = F.isnotnull("old") & F.isnotnull("new")

    def summarize_changes(name: str, dtype: str) -> Column:
        old_value = F.col("old")[name]
        new_value = F.col("new")[name]
        is_equal = old_value.eqNullSafe(new_value)
        if dtype in ("float", "double"):
            is_equal |= (
                F.abs(new_value - old_value) < RELATIVE_TOLERANCE * F.abs(old_value)
            ).eqNullSafe(True)
        changed_key = F.when(in_both & ~is_equal, F.col(join_key))
        change_stats = [
            F.count(changed_key).alias("changed"),
            F.min(changed_key).alias("example"),
        ]
        return F.struct(F.lit(name).alias("field"), *change_stats)

    summaries = [
        summarize_changes(name, dtype) for name, dtype in old.dtypes if name != join_key
    ]
    return joined.agg(
        F.array(summaries).alias("summaries"),
        F.count_if(in_both).alias("in_both"),
        F.count_if(F.isnull("old")).alias("added"),
        F.count_if(F.isnull("new")).alias("removed"),
    ).select(F.inline("summaries"), "in_both", "added", "removed")
