"""Build the customer table: one wide row per user, from the three typed sources.

Each source is scanned and aggregated once, and the results are combined with two joins.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import (
    days_before,
    epoch_date,
    in_utc,
    parse_time,
    utc_date,
    utc_month,
)
from ledgermart.operators import metrics
from ledgermart.operators.joins import join_on_key
from ledgermart.operators.metrics import Metric
from ledgermart.sources import records, schemas

CALCULATED_FIELDS = "calculated_fields"
LEDGER_TOTALS = (
    "amount_of_credits",
    "no_of_credits",
    "amount_of_debits",
    "no_of_debits",
    "amount_of_total_transactions",
    "no_of_transactions",
)
PROFILE_COLUMNS = (
    "rating",
    "user_last_activity",
    "days_since_last_activity",
    "created_at",
    "days_since_signup",
)
# Maps each output column to its source column in the app events.
DEVICE_COLUMNS = {
    "language": "device_language",
    "city": "city_geoip",
    "app_version": "app_version",
    "phone_model": "device_model",
}
MONTHLY_METRICS = (
    "median_gmv_per_month",
    "median_trans_per_month",
    "months_transacting",
)
COLUMNS = (
    "user_id",
    *LEDGER_TOTALS,
    *PROFILE_COLUMNS,
    *DEVICE_COLUMNS,
    *MONTHLY_METRICS,
)
STORED_SCHEMA = """
    user_id string, amount_of_credits double, no_of_credits bigint, amount_of_debits double,
    no_of_debits bigint, amount_of_total_transactions double, no_of_transactions bigint,
    rating double, user_last_activity timestamp, days_since_last_activity int,
    created_at timestamp, days_since_signup int,
    language string, city string, app_version string, phone_model string,
    `calculated_fields.median_gmv_per_month` double,
    `calculated_fields.median_trans_per_month` bigint,
    `calculated_fields.months_transacting` bigint
"""
# Integer partition column for parallel reads from a relational database.
SPLIT_COLUMN = "no_of_transactions"

# Entry fields required by the ledger metrics.
LEDGER_FIELDS = (schemas.USER_ID, schemas.TRANSACTION_TYPE, schemas.AMOUNT)

_STORED_NAMES = {name: f"{CALCULATED_FIELDS}.{name}" for name in MONTHLY_METRICS}


def month_of_year() -> Column:
    """Return the month (1-12) in which an entry was stored, or null without a valid timestamp."""
    return F.month(utc_date(parse_time(F.col("timestamp"))))


def total_metrics() -> list[Metric]:
    """Return sum and count metrics for credits, debits and all entries (null if no rows match)."""
    is_credit = F.expr("transaction_type = 'credit'")
    is_debit = F.expr("transaction_type = 'debit'")
    return [
        metrics.sum_metric("amount_of_credits", "amount").where(is_credit),
        metrics.row_count("no_of_credits").where(is_credit),
        metrics.sum_metric("amount_of_debits", "amount").where(is_debit),
        metrics.row_count("no_of_debits").where(is_debit),
        metrics.sum_metric("amount_of_total_transactions", "amount"),
        metrics.row_count("no_of_transactions"),
    ]


def monthly_metrics() -> list[Metric]:
    """Return the monthly activity metrics. Entries with a null `month` only affect the medians."""
    return [
        metrics.sum_metric("median_gmv_per_month", "amount").median_over_periods(),
        metrics.value_count("median_trans_per_month", "amount").median_over_periods(),
        metrics.period_count("months_transacting", "month"),
    ]


def snapshot_metrics() -> list[Metric]:
    """Return the profile snapshot metrics. The signup date comes from the first snapshot."""
    return [
        metrics.row_count("snapshots"),
        metrics.mean("rating", "rating"),
        metrics.max_metric("last_activity", "user_last_activity"),
        metrics.first("signup", F.col("user_signup_date"), order="event_id"),
    ]


def device_metric() -> Metric:
    """Return a struct metric of the first app event's language, city, app version and phone."""
    columns = (F.col(source).alias(name) for name, source in DEVICE_COLUMNS.items())
    return metrics.first("device", F.struct(*columns), order="row_id")


def compute_ledger_metrics(
    transactions: DataFrame, month: Column | None = None
) -> DataFrame:
    """Compute totals and monthly metrics per user_id. `month` defaults to the month of the year."""
    with_month = transactions.withColumn(
        "month", month_of_year() if month is None else month
    )
    return metrics.aggregate(
        with_month, "user_id", total_metrics() + monthly_metrics(), "month"
    )


def compute_profile_metrics(users: DataFrame, run_time: datetime) -> DataFrame:
    """Compute rating, last activity and account age per user_id."""
    snapshots = users.withColumn("user_id", F.col("id")).where("user_id IS NOT NULL")
    profiles = metrics.aggregate(snapshots, "user_id", snapshot_metrics())
    return with_profile_ages(profiles, run_time).select("user_id", *PROFILE_COLUMNS)


def get_first_devices(analytics: DataFrame) -> DataFrame:
    """Return the language, city, app version and phone model from each user's first app event."""
    events = analytics.where("user_id IS NOT NULL")
    return metrics.aggregate(events, "user_id", [device_metric()]).select(
        "user_id", "device.*"
    )


def with_profile_ages(profiles: DataFrame, run_time: datetime) -> DataFrame:
    """Add timestamp and elapsed-day columns derived from `snapshot_metrics` and `run_time`."""
    return profiles.withColumns(
        {
            "user_last_activity": F.timestamp_seconds("last_activity"),
            "days_since_last_activity": days_before(
                run_time, epoch_date("last_activity")
            ),
            "created_at": F.when(F.isnotnull("snapshots"), F.lit(in_utc(run_time))),
            "days_since_signup": days_before(run_time, epoch_date("signup")),
        }
    )


def apply_publishing_rules(
    user_metrics: DataFrame, count_true_credits: bool = False
) -> DataFrame:
    """Apply the rules that downstream warehouse consumers rely on.

    Only users with at least one credit are included. `no_of_credits` is a copy of `no_of_debits`
    unless `count_true_credits` is set. Entries with a null user_id produce one row in which only
    the credit amount is populated.
    """
    has_user = F.isnotnull("user_id")
    column_map = {name: name for name in COLUMNS[2:]}
    if not count_true_credits:
        column_map["no_of_credits"] = "no_of_debits"
    masked_cols = [
        F.when(has_user, F.col(source)).alias(name)
        for name, source in column_map.items()
    ]
    users_with_credits = user_metrics.where("no_of_credits IS NOT NULL")
    return users_with_credits.select("user_id", "amount_of_credits", *masked_cols)


def customer_table(
    users: DataFrame,
    analytics: DataFrame,
    transactions: DataFrame,
    run_time: datetime | None = None,
    count_true_credits: bool = False,
    month: Column | None = None,
) -> DataFrame:
    """Build the customer table with its legacy semantics at `run_time` (default: now).

    All source rows are counted, including duplicates and updates, and months are grouped without
    regard to year. See `apply_publishing_rules` for the remaining rules.
    """
    attribute_dfs = [
        compute_profile_metrics(users, run_time or datetime.now(UTC)),
        get_first_devices(analytics),
    ]
    user_metrics = join_on_key(
        compute_ledger_metrics(transactions, month), attribute_dfs, "user_id"
    )
    return apply_publishing_rules(user_metrics, count_true_credits)


def build_customer_table_from_logs(
    raw_users: DataFrame,
    raw_analytics: DataFrame,
    raw_transactions: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Run `customer_table` directly on the raw logs, in a single plan without staging."""
    return customer_table(
        records.documents(raw_users, *schemas.USERS.fields),
        records.app_events(raw_analytics),
        records.documents(raw_transactions, *LEDGER_FIELDS),
        run_time,
    )


def parse_logs(
    raw_users: DataFrame, raw_analytics: DataFrame, raw_transactions: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse all rows of the three logs, extracting the fields that either customer table needs."""
    return (
        records.parse_change_log(raw_users, *schemas.USERS.fields),
        records.app_events(raw_analytics),
        records.parse_change_log(raw_transactions, *LEDGER_FIELDS),
    )


def build_corrected_customer_table(
    users: DataFrame, analytics: DataFrame, transactions: DataFrame, run_time: datetime
) -> DataFrame:
    """Build the customer table with corrected metrics from the output of `parse_logs`.

    The columns match the legacy table, but all known users are included, only the latest version
    of each non-deleted entry is counted, `no_of_credits` counts credits, months are calendar
    months, and the signup date is the earliest across all snapshots.
    """
    has_user = "user_id IS NOT NULL"
    entries = records.get_latest_changes(records.filter_changes(transactions))
    entries = entries.where(f"NOT deleted AND {has_user}")
    calendar_metrics = [
        metric.where(F.isnotnull("month")) for metric in monthly_metrics()
    ]
    with_month = entries.withColumn("month", utc_month("row_time"))
    ledger = metrics.aggregate(
        with_month, "user_id", total_metrics() + calendar_metrics, "month"
    )

    snapshots = users.select("event_id", *(spec.name for spec in schemas.USERS.fields))
    snapshots = snapshots.withColumnRenamed("id", "user_id").where(has_user).distinct()
    base_metrics = [metric for metric in snapshot_metrics() if metric.name != "signup"]
    earliest_signup = metrics.least("signup", "user_signup_date")
    profiles = metrics.aggregate(snapshots, "user_id", [*base_metrics, earliest_signup])

    all_users = join_on_key(
        ledger, [profiles, get_first_devices(analytics)], "user_id", how="full"
    )
    return (
        with_profile_ages(all_users, run_time)
        .withColumn("created_at", F.lit(in_utc(run_time)))
        .fillna(0, [*LEDGER_TOTALS, "months_transacting"])
        .select(*COLUMNS)
    )


def with_stored_names(customers: DataFrame) -> DataFrame:
    """Prefix the monthly metrics with 'calculated_fields.' to match the stored schema."""
    return customers.withColumnsRenamed(_STORED_NAMES)


def with_plain_names(customers: DataFrame) -> DataFrame:
    """Remove the column prefix added by `with_stored_names`."""
    return customers.withColumnsRenamed(
        {stored: plain for plain, stored in _STORED_NAMES.items()}
    )
