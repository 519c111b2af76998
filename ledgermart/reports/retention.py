"""User retention metrics, based on the creation times of live entries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.times import epoch_date, epoch_month
from ledgermart.operators import calendar
from ledgermart.operators.runs import assign_run_ids, aggregate_spans
from ledgermart.sources import records, schemas


def cohort_retention(
    raw_transactions: DataFrame, raw_users: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the share of each monthly signup cohort that is active in each month since signup."""
    cohorts = (
        records.documents(raw_users, schemas.PROFILE_USER_ID, schemas.SIGNUP_DATE)
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(epoch_month(F.min("user_signup_date")).alias("cohort"))
        .where(F.col("cohort").between(first_day.replace(day=1), last_day))
    )
    month_offsets = F.sequence(
        F.lit(0), calendar.calendar_months_between(F.lit(last_day), "cohort")
    )
    cohort_spine = (
        cohorts.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("months_since", F.explode(month_offsets))
    )
    active_counts = (
        _get_active_months(raw_transactions)
        .join(cohorts, "user_id")
        .groupBy(
            "cohort",
            calendar.calendar_months_between("month", "cohort").alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    filled = cohort_spine.join(
        active_counts, ["cohort", "months_since"], "left"
    ).fillna(0, ["active_users"])
    return filled.withColumn("retention", F.expr("active_users / cohort_size"))


def monthly_lifecycle(
    raw_transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count each month's new, retained and returning users, and churn from the previous month."""
    user_window = Window.partitionBy("user_id").orderBy("month")
    with_adjacent_months = _get_active_months(raw_transactions).withColumns(
        {
            "earlier": F.lag("month").over(user_window),
            "later": F.lead("month").over(user_window),
        }
    )
    transitions = with_adjacent_months.selectExpr("""stack(
            2,
            month, CASE WHEN earlier IS NULL THEN 'new'
                        WHEN earlier = add_months(month, -1) THEN 'retained'
                        ELSE 'returning' END,
            add_months(month, 1), if(later <=> add_months(month, 1), NULL, 'lost')
        ) AS (month, move)""")
    monthly_counts = transitions.groupBy("month").agg(
        F.expr("count_if(move != 'lost') AS active_users"),
        *(
            F.expr(f"count_if(move = '{status}') AS {status}_users")
            for status in ("new", "retained", "returning", "lost")
        ),
    )
    month_spine = calendar.generate_months(
        raw_transactions.sparkSession, first_day, last_day
    )
    return month_spine.join(monthly_counts, "month", "left").fillna(0)


def activity_streaks(raw_transactions: DataFrame, last_day: date) -> DataFrame:
    """Summarize each user's daily activity streaks and the gaps between them, up to `last_day`."""
    day = F.unix_date(epoch_date("creation_timestamp"))
    cutoff_day = F.unix_date(F.lit(last_day))
    spans = aggregate_spans(
        _get_creation_times(raw_transactions).where(day <= cutoff_day),
        "user_id",
        day,
        max_gap=1,
    )
    streaks = (
        assign_run_ids(spans, "user_id", max_gap=1)
        .groupBy("user_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    previous_end = F.lag("end").over(Window.partitionBy("user_id").orderBy("run"))
    streak_stats = streaks.withColumns(
        {
            "days": F.expr("end - start + 1"),
            "gap": F.col("start") - previous_end - 1,
            "ongoing": F.col("end") == cutoff_day,
        }
    )
    return streak_stats.groupBy("user_id").agg(
        F.expr("int(sum(days)) AS active_days"),
        F.expr("int(count(*)) AS streaks"),
        F.expr("max(days) AS longest_streak"),
        F.expr(
            "date_from_unix_date(max_by(start, struct(days, -start))) AS longest_start"
        ),
        F.expr("max(if(ongoing, days, 0)) AS current_streak"),
        F.expr("zeroifnull(max(gap)) AS longest_gap"),
    )


def _get_creation_times(raw_transactions: DataFrame) -> DataFrame:
    entries = records.get_live_documents(
        raw_transactions, schemas.USER_ID, schemas.CREATION_TIME
    )
    return entries.select("user_id", "creation_timestamp").dropna()


def _get_active_months(raw_transactions: DataFrame) -> DataFrame:
    month = epoch_month("creation_timestamp").alias("month")
    return _get_creation_times(raw_transactions).select("user_id", month).distinct()
