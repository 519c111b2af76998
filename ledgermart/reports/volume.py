"""Transaction volume reports by month, user and customer segment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.times import epoch_month, utc_month
from ledgermart.operators.joins import join_on_key
from ledgermart.operators.ordered import group_sum, running_sum, add_window_columns
from ledgermart.operators.ranks import median_value, rank_values
from ledgermart.plans.customers import LEDGER_FIELDS, get_first_devices
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize

# The relative rank error of `percentile_approx` is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 40_000


def monthly_gmv(raw_transactions: DataFrame) -> DataFrame:
    """Compute GMV, user count, median user GMV and growth by creation month of live entries."""
    entries = records.get_live_documents(
        raw_transactions, *LEDGER_FIELDS, schemas.CREATION_TIME
    )
    per_user = entries.groupBy(
        epoch_month("creation_timestamp").alias("month"), "user_id"
    ).agg(
        F.expr("count(*) AS entries"),
        F.expr("int(user_id IS NOT NULL) AS users"),
        F.expr("sum(amount) AS gmv"),
        F.expr(
            "sum(amount) FILTER (WHERE transaction_type = 'credit') AS credit_amount"
        ),
        F.expr("sum(amount) FILTER (WHERE transaction_type = 'debit') AS debit_amount"),
        F.expr("sum(amount) FILTER (WHERE user_id IS NOT NULL) AS user_gmv"),
    )
    sum_columns = ("entries", "users", "gmv", "credit_amount", "debit_amount")
    totals = [F.sum(name).alias(name) for name in sum_columns]
    ranked = rank_values(per_user, ["month"], "user_gmv", *totals)
    months = ranked.groupBy("month").agg(
        *totals, median_value("user_gmv").alias("median_user_gmv")
    )
    # 32-bit epoch seconds span fewer than 1,700 months, so an unpartitioned window is safe.
    previous = F.lag(F.struct("month", "gmv")).over(Window.orderBy("month"))
    previous_gmv = F.when(
        F.add_months(previous["month"], 1) == F.col("month"), previous["gmv"]
    )
    return months.withColumn("growth", F.try_divide("gmv", previous_gmv))


def gmv_concentration(raw_transactions: DataFrame) -> DataFrame:
    """Rank users by descending GMV, with their cumulative share and ABC tier.

    Tier A covers the first 80% of GMV, B the next 15% and C the rest.
    """
    entries = records.get_live_documents(
        raw_transactions, schemas.USER_ID, schemas.EXACT_AMOUNT
    )
    valid_entries = entries.where("user_id IS NOT NULL AND amount > 0")
    gmv = F.col("gmv")
    ranked = add_window_columns(
        valid_entries.groupBy("user_id").agg(F.sum("amount").alias("gmv")),
        [],
        [-gmv, "user_id"],
        position=running_sum(F.lit(1)),
        so_far=running_sum(gmv),
        total=group_sum(gmv),
    )
    return ranked.selectExpr(
        "user_id",
        "gmv",
        "position",
        "double(so_far) / double(total) AS cumulative_share",
        """CASE WHEN 100 * (so_far - gmv) < 80 * total THEN 'A'
                WHEN 100 * (so_far - gmv) < 95 * total THEN 'B'
                ELSE 'C' END AS tier""",
    )


def top_lenders(
    raw_transactions: DataFrame, raw_analytics: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` users by total credit amount for each city and month."""
    fields = (schemas.USER_ID, schemas.EXACT_AMOUNT, schemas.CREATION_TIME)
    credits = (
        records.get_live_documents(raw_transactions, *fields, schemas.TRANSACTION_TYPE)
        .where("transaction_type = 'credit'")
        .dropna(subset=[spec.name for spec in fields])
        .groupBy("user_id", epoch_month("creation_timestamp").alias("month"))
        .agg(F.sum("amount").alias("credit_amount"), F.count("*").alias("credits"))
    )
    cities = get_first_devices(records.app_events(raw_analytics)).select(
        "user_id", "city"
    )
    # Spark applies the limit map-side first, so large cities are pruned before the shuffle.
    rank_window = Window.partitionBy("city", "month").orderBy(
        F.desc("credit_amount"), "user_id"
    )
    return (
        credits.join(cities, "user_id", "left")
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select("city", "month", "position", "user_id", "credit_amount", "credits")
    )


def segment_cube(
    raw_transactions: DataFrame, raw_users: DataFrame, raw_analytics: DataFrame
) -> DataFrame:
    """Aggregate customer metrics over a cube of city, language and phone model.

    `level` is the grouping ID: rolling up these dimensions adds 4, 2 and 1 respectively, so 7 is
    the grand total.
    """
    customers = (
        records.documents(raw_transactions, *LEDGER_FIELDS)
        .groupBy("user_id")
        .agg(
            F.expr("any(transaction_type = 'credit') AS has_credit"),
            F.expr("count(*) AS entries"),
            F.expr("sum(amount) AS gmv"),
        )
        .where("has_credit AND user_id IS NOT NULL")
    )
    snapshots = records.documents(raw_users, schemas.PROFILE_USER_ID, schemas.RATING)
    ratings = snapshots.groupBy("user_id").agg(F.avg("rating").alias("rating"))
    devices = get_first_devices(records.app_events(raw_analytics))
    dimensions = ("city", "language", "phone_model")
    return (
        join_on_key(customers, [ratings, devices], "user_id")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            F.count("*").alias("customers"),
            F.sum("entries").alias("entries"),
            F.sum("gmv").alias("gmv"),
            F.avg("rating").alias("rating"),
        )
        .select("level", *dimensions, "customers", "entries", "gmv", "rating")
    )


def amount_quantiles(raw_transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 amounts by month and transaction type using mergeable sketches."""
    entries = records.documents(
        raw_transactions, schemas.TRANSACTION_TYPE, schemas.AMOUNT
    )
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    quantile_columns = [
        quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))
    ]
    return (
        entries.where("amount IS NOT NULL")
        .groupBy(utc_month("row_time").alias("month"), "transaction_type")
        .agg(F.count("*").alias("amounts"), *quantile_columns)
    )


def find_heavy_hitters(
    raw_transactions: DataFrame, share_threshold: float
) -> DataFrame:
    """Return users whose share of entries exceeds `share_threshold`, with exact counts.

    Entries with a null user ID are excluded from the total.
    """
    entries = records.documents(raw_transactions, schemas.USER_ID).where(
        "user_id IS NOT NULL"
    )
    counts = materialize(entries.groupBy("user_id").agg(F.count("*").alias("entries")))
    (total,) = counts.agg(F.zeroifnull(F.sum("entries"))).first()
    heavy_hitters = counts.where(F.col("entries") > int(share_threshold * total))
    return heavy_hitters.withColumn("total", F.lit(total).cast("bigint"))
