"""App usage reports: sessions, the activation funnel and device attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.text import UNKNOWN_CITY
from ledgermart.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_month
from ledgermart.operators.asof import as_of_join
from ledgermart.operators.joins import join_on_key, skew_safe_join
from ledgermart.operators.ranks import median_value, rank_values
from ledgermart.operators.runs import assign_run_ids, aggregate_spans
from ledgermart.plans.customers import DEVICE_COLUMNS
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize

# Maps each funnel event, in order, to the column that counts the users who reach that step.
FUNNEL_STEPS = {
    "sign_up": "signed_up",
    "add_customer": "added_customer",
    "add_entry": "added_entry",
    "send_reminder": "sent_reminder",
}


def sessions(raw_analytics: DataFrame, timeout_minutes: int) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity longer than `timeout_minutes`.

    Events are deduplicated by user, time and event name.
    """
    max_gap = timeout_minutes * 60 * MICROS_PER_SECOND
    events = (
        records.parse_user_events(raw_analytics)
        .groupBy("user_id", "row_time", "event_name")
        .agg(F.expr("min(struct(row_time, row_id, app_version)) AS opening"))
    )
    spans = aggregate_spans(
        events,
        "user_id",
        F.unix_micros("row_time"),
        max_gap,
        F.expr("count(*) AS event_count"),
        F.expr("count_if(event_name = 'add_entry') AS entries_added"),
        F.expr("min(opening) AS opening"),
    )
    return (
        assign_run_ids(spans, "user_id", max_gap)
        .groupBy("user_id", F.col("run").alias("session_no"))
        .agg(
            F.expr("timestamp_micros(min(start)) AS started_at"),
            F.expr("timestamp_micros(max(end)) AS ended_at"),
            F.expr("sum(event_count) AS event_count"),
            F.expr("sum(entries_added) AS entries_added"),
            F.expr("min(opening).app_version AS app_version"),
        )
    )


def activation_funnel(raw_analytics: DataFrame, within_days: int) -> DataFrame:
    """Count users per signup month who reach each step in order and `within_days` of signup."""
    funnel_events = records.parse_user_events(
        raw_analytics.where(F.col("event_name").isin(*FUNNEL_STEPS))
    )
    events = materialize(
        funnel_events.selectExpr("user_id", "event_name", "unix_micros(row_time) at")
    )
    conversion_window_micros = within_days * SECONDS_PER_DAY * MICROS_PER_SECOND

    users_by_step: dict[str, DataFrame] = {}
    previous_step = None
    for event_name, step in FUNNEL_STEPS.items():
        candidates = events.where(F.col("event_name") == event_name)
        if previous_step is None:
            candidates = candidates.withColumn(
                "deadline", F.col("at") + conversion_window_micros
            )
        else:
            in_window = F.expr("at BETWEEN since AND deadline")
            candidates = skew_safe_join(candidates, previous_step, ["user_id"]).where(
                in_window
            )
        previous_step = candidates.groupBy("user_id").agg(
            F.min("at").alias("since"), F.min("deadline").alias("deadline")
        )
        users_by_step[step] = previous_step.select(
            "user_id", F.col("since").alias(step)
        )

    signups, *later_steps = users_by_step.values()
    users = join_on_key(signups, later_steps, "user_id").withColumns(
        {
            "month": utc_month(F.timestamp_micros("signed_up")),
            "seconds": F.expr(f"(added_entry - signed_up) DIV {MICROS_PER_SECOND}"),
        }
    )
    ranked = rank_values(
        users,
        ["month"],
        "seconds",
        *(F.count(name).alias(name) for name in users_by_step),
    )
    return ranked.groupBy("month").agg(
        *(F.sum(step).alias(step) for step in users_by_step),
        median_value("seconds").alias("median_seconds_to_entry"),
    )


def latest_profiles(raw_analytics: DataFrame) -> DataFrame:
    """Return each user's latest known language, city, app version and phone model.

    Each attribute is resolved independently, so the values may come from different events.
    """
    events = (
        records.app_events(raw_analytics)
        .where("user_id IS NOT NULL")
        .withColumn("city_geoip", F.nullif("city_geoip", F.lit(UNKNOWN_CITY)))
    )

    def get_latest_non_null(source: str) -> Column:
        return F.expr(
            f"max(nvl2({source}, struct(row_time, row_id, {source} AS value), NULL))"
        )

    per_device = events.groupBy("user_id", "device_id").agg(
        F.max("row_time").alias("last_seen"),
        *(
            get_latest_non_null(source).alias(name)
            for name, source in DEVICE_COLUMNS.items()
        ),
    )
    return per_device.groupBy("user_id").agg(
        *(F.max(name)["value"].alias(name) for name in DEVICE_COLUMNS),
        F.max("last_seen").alias("last_seen"),
        F.count("device_id").alias("devices"),
    )


def entries_in_context(
    raw_transactions: DataFrame, raw_analytics: DataFrame
) -> DataFrame:
    """Add app version, city and phone model to each entry via an as-of join to user events."""
    entries = records.deduplicate_documents(
        raw_transactions, schemas.USER_ID, schemas.AMOUNT, keep=["row_time"]
    )
    events = records.parse_user_events(raw_analytics).selectExpr(
        "user_id",
        "row_time",
        "row_id AS matched_row_id",
        "app_version",
        "city_geoip AS city",
        "device_model AS phone_model",
    )
    enriched = as_of_join(
        entries, events, ["user_id"], "row_time", "event_id", "matched_row_id"
    )
    return enriched.drop("row_time")
