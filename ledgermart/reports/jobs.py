"""Job entry points that run each report on a directory of raw tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermart.defaults import FIRST_DAY, LAST_DAY, RUN_TIME
from ledgermart.reports import (
    audience,
    bookkeeping,
    network,
    payments,
    retention,
    standing,
    usage,
    volume,
)
from ledgermart.sources.tables import RawTables
from ledgermart.storage.workspace import resolve_output_folder, save


def monthly_gmv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report app-wide monthly transaction volume, active users and growth."""
    return volume.monthly_gmv(RawTables(spark, data_dir).transactions)


def gmv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by volume to show how concentrated GMV is among the top shops."""
    return volume.gmv_concentration(RawTables(spark, data_dir).transactions)


def top_users_per_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top users by credit extended per city and month, for field sales teams."""
    raw = RawTables(spark, data_dir)
    return volume.top_lenders(raw.transactions, raw.analytics, count)


def customer_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers by city, language and phone model with all subtotals, for dashboards."""
    raw = RawTables(spark, data_dir)
    return volume.segment_cube(raw.transactions, raw.users, raw.analytics)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of transaction amounts per month and type."""
    return volume.amount_quantiles(RawTables(spark, data_dir).transactions)


def heavy_hitter_users(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find users who account for a large share of the ledger and would skew per-user jobs."""
    return volume.find_heavy_hitters(RawTables(spark, data_dir).transactions, share)


def signup_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute the share of each monthly signup cohort that records entries in each later month."""
    raw = RawTables(spark, data_dir)
    return retention.cohort_retention(raw.transactions, raw.users, first_day, last_day)


def monthly_user_lifecycle(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count new, retained, returning and churned transacting users per month."""
    return retention.monthly_lifecycle(
        RawTables(spark, data_dir).transactions, first_day, last_day
    )


def transacting_streaks(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Summarize each user's streaks of consecutive days with entries."""
    return retention.activity_streaks(RawTables(spark, data_dir).transactions, last_day)


def rfm_scores(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Score users from 1 to 5 on recency, frequency and monetary value, for campaign targeting."""
    return standing.rfm_scores(RawTables(spark, data_dir).transactions, run_time)


def business_type_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each shop's median monthly volume against shops of the same business type."""
    raw = RawTables(spark, data_dir)
    return standing.trade_benchmarks(raw.transactions, raw.users)


def user_rolling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7, 30 and 90 day totals per user and active day, for credit scoring."""
    return standing.rolling_totals(RawTables(spark, data_dir).transactions)


def running_balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's recomputed running balance with the app-reported balance."""
    return bookkeeping.running_balances(RawTables(spark, data_dir).transactions)


def receivables_aging(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report the outstanding balance per shop and customer by aging bucket."""
    return bookkeeping.receivables_by_age(
        RawTables(spark, data_dir).transactions, run_time
    )


def payment_allocation(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Match every payment to the credits it settles, to show how long customers take to repay."""
    return payments.allocate_payments(RawTables(spark, data_dir).transactions, run_time)


def double_entry_suspects(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate entries that inflate a user's totals."""
    return bookkeeping.double_entries(
        RawTables(spark, data_dir).transactions, within_seconds
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, deviations: int = 20, min_entries: int = 10
) -> DataFrame:
    """Find entries far from their user's median amount, such as those with mistyped zeros."""
    raw_transactions = RawTables(spark, data_dir).transactions
    return bookkeeping.amount_outliers(raw_transactions, deviations, min_entries)


def active_users_rolling(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count daily, weekly and monthly active users across ledger entries and app events."""
    raw = RawTables(spark, data_dir)
    return audience.rolling_active_users(
        raw.transactions, raw.analytics, first_day, last_day
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save HyperLogLog sketches of active users per day and city, and estimate totals from them."""
    sketches = audience.daily_city_sketches(RawTables(spark, data_dir).analytics)
    folder = resolve_output_folder(spark, output_dir, "summaries")
    return audience.estimate_active_users(save(sketches, f"{folder}/daily_city_users"))


def app_version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly share of active users that has adopted each app version."""
    return audience.version_adoption(RawTables(spark, data_dir).analytics)


def app_sessions(
    spark: SparkSession, data_dir: str, silence_minutes: int = 30
) -> DataFrame:
    """Group each user's app events into sessions."""
    return usage.sessions(RawTables(spark, data_dir).analytics, silence_minutes)


def activation_funnel(
    spark: SparkSession, data_dir: str, within_days: int = 14
) -> DataFrame:
    """Track new users from signup to first customer, first entry and first reminder."""
    return usage.activation_funnel(RawTables(spark, data_dir).analytics, within_days)


def user_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest known language, city, app version and phone model."""
    return usage.latest_profiles(RawTables(spark, data_dir).analytics)


def entries_with_app_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each entry with its user's app version, city and phone model as of its write time."""
    raw = RawTables(spark, data_dir)
    return usage.entries_in_context(raw.transactions, raw.analytics)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share identifiers, so that one business counts as one customer."""
    raw = RawTables(spark, data_dir)
    return network.linked_accounts(raw.users, raw.analytics)


def trade_credit_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score shops with PageRank on the graph of credit extended between the app's users."""
    raw = RawTables(spark, data_dir)
    return network.trade_credit_rank(raw.transactions, raw.users, iterations)
