"""Data quality rules for individual entries and user profile histories."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import epoch_seconds
from ledgermart.operators.joins import skew_safe_join
from ledgermart.operators.ordered import max_before, add_window_columns
from ledgermart.sources import records, schemas

# Maps each rule name to the SQL predicate that is true when an entry violates it.
ENTRY_RULES = {
    "no_user": "user_id IS NULL OR user_id = ''",
    "unknown_user": "user_id != '' AND has_profile IS NULL",
    "no_amount": "amount IS NULL",
    "amount_not_positive": "amount <= 0",
    "unknown_transaction_type": "(transaction_type IN ('credit', 'debit')) IS NOT TRUE",
    "timeless": "row_time IS NULL",
    "no_creation_time": "creation_timestamp IS NULL",
    "dated_in_future": "transaction_timestamp > run_seconds",
}


def validate_entries(
    raw_transactions: DataFrame, raw_users: DataFrame, run_time: datetime
) -> DataFrame:
    """Return parsed, deduplicated entries with the names of any failed rules in `violations`."""
    entries = records.deduplicate_documents(
        raw_transactions,
        *schemas.TRANSACTIONS.fields,
        keep=["row_time", "document_id", "operation"],
    )
    profiles = (
        records.documents(raw_users, schemas.PROFILE_USER_ID)
        .select("user_id")
        .distinct()
    )
    violations = [
        F.when(F.expr(condition), rule) for rule, condition in ENTRY_RULES.items()
    ]
    return (
        skew_safe_join(
            entries,
            profiles.withColumn("has_profile", F.lit(True)),
            ["user_id"],
            "left",
        )
        .withColumn("run_seconds", F.lit(epoch_seconds(run_time)))
        .select(
            *entries.columns, F.array_compact(F.array(violations)).alias("violations")
        )
    )


def violations_per_rule(validated_entries: DataFrame) -> DataFrame:
    """Count the entries that violate each rule, including rules with no violations."""
    counts = [
        F.count_if(F.array_contains("violations", rule)).alias(rule)
        for rule in ENTRY_RULES
    ]
    return validated_entries.agg(*counts).unpivot(
        [], list(ENTRY_RULES), "rule", "violations"
    )


def contradictory_histories(raw_users: DataFrame) -> DataFrame:
    """Return users with inconsistent profile snapshots, with a count for each check.

    The signup date must not change, the last activity time must not decrease or precede the
    signup date, and ratings must be between 1 and 5.
    """
    snapshots = records.deduplicate_documents(
        raw_users, *schemas.USERS.fields, keep=["row_time"]
    )
    with_prior_activity = add_window_columns(
        snapshots.where("id IS NOT NULL"),
        ["id"],
        records.LOG_ORDER,
        activity_so_far=max_before(F.col("user_last_activity")),
    )
    check_counts = with_prior_activity.groupBy(F.col("id").alias("user_id")).agg(
        F.expr("count(*) AS snapshots"),
        F.expr("count(DISTINCT user_signup_date) AS signup_dates"),
        F.expr("count_if(user_last_activity < activity_so_far) AS activity_rollbacks"),
        F.expr(
            "count_if(user_last_activity < user_signup_date) AS active_before_signup"
        ),
        F.expr("count_if(rating NOT BETWEEN 1 AND 5) AS bad_ratings"),
    )
    return check_counts.where(
        "signup_dates > 1 OR activity_rollbacks + active_before_signup + bad_ratings > 0"
    )
