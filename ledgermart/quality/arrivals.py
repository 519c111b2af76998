"""Ingestion latency and volume checks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import epoch_month, parse_time, utc_date, utc_month
from ledgermart.operators import calendar
from ledgermart.operators.ranks import median_value, rank_values
from ledgermart.sources import records, schemas


def sync_lag(raw_transactions: DataFrame) -> DataFrame:
    """Compute daily statistics on the lag, in seconds, from entry creation to server ingestion.

    `ahead` counts entries with a negative lag due to device clock skew. `other_month` counts
    entries that the monthly metrics assign to a month other than their creation month.
    """
    create_events = records.deduplicate_documents(
        raw_transactions.where("operation = 'CREATE'"),
        schemas.CREATION_TIME,
        keep=["row_time"],
    )
    lags = records.drop_null_times(
        create_events.where("creation_timestamp IS NOT NULL")
    ).select(
        utc_date("row_time").alias("day"),
        F.expr("unix_seconds(row_time) - creation_timestamp AS lag"),
        (utc_month("row_time") != epoch_month("creation_timestamp")).alias("moved"),
    )
    ranked_df = rank_values(lags, ["day"], "lag", F.count_if("moved").alias("moved"))
    return ranked_df.groupBy("day").agg(
        F.expr("sum(ties) AS entries"),
        F.expr("sum(if(lag < 0, ties, 0)) AS ahead"),
        F.expr("sum(if(lag > 3600, ties, 0)) AS late_hour"),
        F.expr("sum(if(lag > 86400, ties, 0)) AS late_day"),
        F.expr("sum(moved) AS other_month"),
        median_value("lag").alias("median_lag"),
        F.expr("max(lag) AS max_lag"),
    )


def daily_volume(
    raw_df: DataFrame, time_column: str, first_day: date, last_day: date
) -> DataFrame:
    """Compare each day's row count with the prior 7 days to detect missing or duplicate exports.

    A day is flagged low if it is below half the trailing daily mean, and high if it is above
    twice that mean.
    """
    daily_counts = raw_df.groupBy(
        utc_date(parse_time(F.col(time_column))).alias("stored")
    ).count()
    volumes = (
        daily_counts.selectExpr("*", "explode(sequence(0, 7)) AS later")
        .groupBy(F.expr("date_add(stored, later)").alias("day"))
        .agg(
            F.expr("sum(if(later = 0, count, 0)) AS row_count"),
            F.expr("sum(if(later > 0, count, 0)) AS previous_week"),
        )
    )
    status = F.expr("""CASE WHEN previous_week = 0 THEN 'no_baseline'
                WHEN 2 * 7 * row_count < previous_week THEN 'low'
                WHEN 7 * row_count > 2 * previous_week THEN 'high'
                ELSE 'ok' END""")
    date_spine = calendar.days(raw_df.sparkSession, first_day, last_day)
    return (
        date_spine.join(volumes, "day", "left").fillna(0).withColumn("status", status)
    )
