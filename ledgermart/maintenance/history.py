"""Historical tables: month-end snapshots and SCD Type 2 user profiles."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.times import utc_date
from ledgermart.operators.ordered import lead, lag, running_sum, add_window_columns
from ledgermart.plans.customers import LEDGER_FIELDS
from ledgermart.sources import records, schemas


def month_end_totals(raw_transactions: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each user's lifetime totals at every month end from `start` to `end`.

    Scans the change log once. Monthly totals are accumulated per user, then forward-filled
    until the user's next active month.
    """
    last_month = ((end + timedelta(1)).replace(day=1) - timedelta(1)).replace(day=1)
    entries = records.drop_null_times(
        records.documents(raw_transactions, *LEDGER_FIELDS)
    )
    monthly_totals = (
        entries.where("user_id IS NOT NULL")
        .withColumn("day", utc_date("row_time"))
        .groupBy("user_id", F.trunc("day", "month").alias("month"))
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("sum(amount) FILTER (WHERE transaction_type = 'credit') AS credits"),
            F.expr("sum(amount) FILTER (WHERE transaction_type = 'debit') AS debits"),
            F.expr("max(day) AS last_entry"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("month")
    lifetime_totals = monthly_totals.withColumns(
        {
            "no_of_transactions": F.sum("entries").over(user_window),
            "amount_of_credits": F.sum("credits").over(user_window),
            "amount_of_debits": F.sum("debits").over(user_window),
            "month_bits": F.expr("bit_or(shiftleft(1, month(month)))").over(
                user_window
            ),
            "since": F.greatest("month", F.lit(start.replace(day=1))),
            "until": F.least(
                F.add_months(F.lead("month").over(user_window), -1), F.lit(last_month)
            ),
        }
    )
    return (
        lifetime_totals.where("since <= until")
        .withColumn(
            "reported", F.expr("explode(sequence(since, until, INTERVAL 1 MONTH))")
        )
        .selectExpr(
            "last_day(reported) AS snapshot_date",
            "user_id",
            "no_of_transactions",
            "amount_of_credits",
            "amount_of_debits",
            "bigint(bit_count(month_bits)) AS months_transacting",
            "datediff(last_day(reported), last_entry) AS days_since_last_entry",
        )
    )


def overwrite_snapshot_partitions(snapshots: DataFrame, path: str) -> DataFrame:
    """Overwrite only the date partitions present in `snapshots` and return the full table."""
    writer = snapshots.hint("rebalance", "snapshot_date").write.partitionBy(
        "snapshot_date"
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    saved_df = snapshots.sparkSession.read.schema(snapshots.schema).parquet(path)
    return saved_df.select(*snapshots.columns)


def profile_periods(raw_users: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each profile's business name, business type and rating.

    Each `version` is valid until the next one starts or the account is closed; the current one has
    a null `valid_to`. Timestamp ties go to the highest `event_id`, so no interval is empty.
    """
    fields = (schemas.BUSINESS_NAME, schemas.BUSINESS_TYPE, schemas.RATING)
    profile = F.when(~F.col("deleted"), F.struct(*(spec.name for spec in fields)))
    changes = (
        records.drop_null_times(records.parse_changes(raw_users, *fields))
        .groupBy("document_id", F.col("row_time").alias("valid_from"))
        .agg(F.max_by(profile, "event_id").alias("profile"))
    )
    lagged = add_window_columns(
        changes, ["document_id"], ["valid_from"], earlier=lag(F.col("profile"))
    )
    versions = add_window_columns(
        lagged.where("profile IS DISTINCT FROM earlier").drop("earlier"),
        ["document_id"],
        ["valid_from"],
        valid_to=lead(F.col("valid_from")),
        version=running_sum(F.isnotnull("profile").cast("int")),
    )
    return versions.where("profile IS NOT NULL").select(
        "document_id",
        F.col("version").cast("int"),
        "profile.*",
        "valid_from",
        "valid_to",
    )
