"""Active user metrics by period, city and app version."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.text import is_release, version_numbers
from ledgermart.functions.times import utc_date
from ledgermart.operators import calendar
from ledgermart.sources import records, schemas

# Sketches of 2^14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14


def rolling_active_users(
    raw_transactions: DataFrame,
    raw_analytics: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute exact active user counts for the 1, 7 and 30 day windows ending on each day.

    A user is counted once per day, based on their most recent active day. Each active day thus
    starts an interval that lasts until the next one, capped at 30 days. Intervals are aggregated
    first, so only their counts are exploded into calendar days.
    """
    entries = records.documents(raw_transactions, schemas.USER_ID).select(
        "user_id", "row_time"
    )
    events = records.app_events(raw_analytics).select("user_id", "row_time")
    active_days = (
        records.drop_null_times(entries.union(events).where("user_id IS NOT NULL"))
        .select("user_id", utc_date("row_time").alias("active"))
        .distinct()
    )
    next_active_day = F.lead("active").over(
        Window.partitionBy("user_id").orderBy("active")
    )
    interval_counts = (
        active_days.withColumn(
            "stands", F.least(F.datediff(next_active_day, "active"), F.lit(30))
        )
        .groupBy("active", "stands")
        .agg(F.count("*").alias("users"))
    )
    daily_counts = (
        interval_counts.selectExpr("*", "explode(sequence(0, stands - 1)) AS idle")
        .groupBy(F.expr("date_add(active, idle)").alias("day"))
        .agg(
            F.expr("sum(users) FILTER (WHERE idle < 1) AS dau"),
            F.expr("sum(users) FILTER (WHERE idle < 7) AS wau"),
            F.expr("sum(users) AS mau"),
        )
    )
    date_spine = calendar.days(raw_transactions.sparkSession, first_day, last_day)
    filled = date_spine.join(daily_counts, "day", "left").fillna(0)
    return filled.withColumn("stickiness", F.try_divide("dau", "mau"))


def daily_city_sketches(raw_analytics: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of user IDs per day and city."""
    return (
        records.parse_user_events(raw_analytics)
        .groupBy(utc_date("row_time").alias("day"), F.col("city_geoip").alias("city"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Count events and estimate distinct users by city and month, with subtotals and a total."""
    event_count = F.sum("event_count").alias("event_count")
    merged_sketch = F.hll_union_agg("sketch")
    by_city_month = sketches.groupBy("city", F.trunc("day", "month").alias("month"))
    grouping_level = F.expr(
        "array('city_month', 'city', 'month', 'all')[grouping_id()] AS level"
    )
    return (
        by_city_month.agg(event_count, merged_sketch.alias("sketch"))
        .cube("city", "month")
        .agg(
            grouping_level,
            event_count,
            F.hll_sketch_estimate(merged_sketch).alias("users"),
        )
        .select("level", "city", "month", "event_count", "users")
    )


def version_adoption(raw_analytics: DataFrame) -> DataFrame:
    """Return the weekly count and share of users by the highest release they used that week."""
    user_versions = (
        records.parse_user_events(raw_analytics.where(is_release(F.col("app_version"))))
        .select(
            F.trunc(utc_date("row_time"), "week").alias("week"),
            "user_id",
            "app_version",
        )
        .groupBy("week", "user_id")
        .agg(F.max(version_numbers(F.col("app_version"))).alias("version"))
    )
    version_counts = user_versions.groupBy("week", "version").agg(
        F.count("*").alias("users")
    )
    cumulative_window = Window.partitionBy("week").orderBy(F.desc("version"))
    week_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_users = F.sum("users").over(week_window)
    return version_counts.select(
        "week",
        *(
            F.col("version")[i].alias(name)
            for i, name in enumerate(("major", "minor", "patch"))
        ),
        "users",
        (F.col("users") / total_users).alias("share"),
        (F.sum("users").over(cumulative_window) / total_users).alias("share_at_least"),
    )
