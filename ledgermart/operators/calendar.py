"""Daily and monthly date spines for reports that include periods with no activity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def days(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return one row per `day` from `start_date` to `end_date`, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )


def generate_months(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Return the first day of each `month` that overlaps the inclusive date range."""
    return (
        days(spark, start_date.replace(day=1), end_date)
        .where("day(day) = 1")
        .toDF("month")
    )


def calendar_months_between(end_date: Column | str, start_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
