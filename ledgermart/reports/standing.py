"""Per-user RFM scores, peer benchmarks and rolling totals."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.functions.conversions import MONEY_TOTAL
from ledgermart.functions.times import (
    days_before,
    epoch_date,
    epoch_month,
    epoch_seconds,
)
from ledgermart.operators import metrics
from ledgermart.operators.joins import skew_safe_join
from ledgermart.operators.ranks import median_value, rank_values
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize

_DATED_AMOUNT_FIELDS = (schemas.USER_ID, schemas.CREATION_TIME, schemas.EXACT_AMOUNT)


def rfm_scores(raw_transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Score every user from 1 to 5 on recency, frequency and monetary value.

    Scores are quintiles, computed as 1 + floor(5 * share of users with a strictly worse value),
    so ties get the same score.
    """
    entries = records.get_live_documents(raw_transactions, *_DATED_AMOUNT_FIELDS).where(
        f"user_id IS NOT NULL AND creation_timestamp < {epoch_seconds(run_time)}"
    )
    users = materialize(
        entries.groupBy("user_id").agg(
            days_before(run_time, epoch_date(F.max("creation_timestamp"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            F.zeroifnull(F.sum("amount")).alias("monetary"),
        )
    )
    ranking_exprs = {
        "r_score": (-F.col("recency_days")).cast(MONEY_TOTAL),
        "f_score": F.col("frequency").cast(MONEY_TOTAL),
        "m_score": F.col("monetary"),
    }
    unpivoted = users.withColumns(ranking_exprs).unpivot(
        [], list(ranking_exprs), "measure", "merit"
    )
    # Safe to collect: at most 15 rows, holding the minimum value for each measure and score.
    thresholds = (
        rank_values(unpivoted, ["measure"], "merit")
        .groupBy("measure", F.expr("int(1 + 5 * below DIV peers)").alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        candidate_scores = [
            F.when(ranking_exprs[measure] >= row.least, row.score)
            for row in thresholds
            if row.measure == measure
        ]
        return F.array_max(F.array(F.lit(1), *candidate_scores))

    return users.withColumns(
        {measure: compute_score(measure) for measure in ranking_exprs}
    )


def trade_benchmarks(raw_transactions: DataFrame, raw_users: DataFrame) -> DataFrame:
    """Benchmark each shop's median monthly volume against shops of the same business type."""
    entries = (
        records.get_live_documents(raw_transactions, *_DATED_AMOUNT_FIELDS)
        .dropna(subset=[spec.name for spec in _DATED_AMOUNT_FIELDS])
        .withColumn("month", epoch_month("creation_timestamp"))
    )
    median_gmv = metrics.sum_metric(
        "median_monthly_gmv", "amount"
    ).median_over_periods()
    business_types = records.get_live_documents(
        raw_users, schemas.BUSINESS_TYPE
    ).selectExpr("document_id AS user_id", "nullif(business_type, '') AS business_type")
    shops = materialize(
        metrics.aggregate(entries, "user_id", [median_gmv], "month")
        .join(business_types, "user_id", "left")
        .fillna({"business_type": "unknown"})
    )
    ranked = materialize(rank_values(shops, ["business_type"], median_gmv.name))
    peer_medians = ranked.groupBy("business_type").agg(
        median_value(median_gmv.name).alias("peer_median")
    )
    ranked_shops = skew_safe_join(shops, ranked, ["business_type", median_gmv.name])
    share_below = F.expr("below / peers AS share_below")
    return skew_safe_join(ranked_shops, peer_medians, ["business_type"]).select(
        "user_id", "business_type", median_gmv.name, "peers", "peer_median", share_below
    )


def rolling_totals(raw_transactions: DataFrame) -> DataFrame:
    """Compute each user's trailing 7, 30 and 90 day totals for each day with a live entry.

    Distinct customers are counted with a running sum instead of sets: each customer-day emits +1
    on that day, and -1 on the customer's next active day or when it leaves the window, if earlier.
    """
    fields = (*_DATED_AMOUNT_FIELDS, schemas.TRANSACTION_TYPE, schemas.CUSTOMER_ID)
    customer_days = (
        records.get_live_documents(raw_transactions, *fields)
        .dropna(subset=["user_id", "creation_timestamp"])
        .withColumn("day", F.unix_date(epoch_date("creation_timestamp")))
        .groupBy("user_id", "customer_id", "day")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("sum(amount) FILTER (WHERE transaction_type = 'credit') AS credits"),
            F.expr("sum(amount) FILTER (WHERE transaction_type = 'debit') AS debits"),
            F.expr("sum(amount) AS gmv"),
        )
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("user_id", "customer_id").orderBy("day")
    )
    deltas = customer_days.withColumn(
        "expiry", F.least(next_active_day, F.col("day") + 30)
    ).selectExpr("*", "stack(2, day, 1, expiry, -1) AS (step_day, step)")
    daily_totals = deltas.groupBy("user_id", F.col("step_day").alias("day")).agg(
        F.expr("sum(step) FILTER (WHERE customer_id IS NOT NULL) AS customers"),
        *(
            F.expr(f"sum({name}) FILTER (WHERE step > 0) AS {name}")
            for name in ("entries", "credits", "debits", "gmv")
        ),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")

    def rolling_sum(name: str, days: int, dtype: str) -> Column:
        window_total = F.sum(name).over(user_window.rangeBetween(1 - days, 0))
        return F.zeroifnull(window_total).cast(dtype).alias(f"{name}_{days}d")

    rolling_metrics = daily_totals.select(
        "user_id",
        F.date_from_unix_date("day").alias("active_day"),
        rolling_sum("entries", 7, "bigint"),
        rolling_sum("entries", 30, "bigint"),
        rolling_sum("credits", 30, MONEY_TOTAL),
        rolling_sum("debits", 30, MONEY_TOTAL),
        rolling_sum("gmv", 90, MONEY_TOTAL),
        F.zeroifnull(F.sum("customers").over(user_window)).alias("customers_30d"),
        "entries",
    )
    return (
        rolling_metrics.where("entries > 0")
        .drop("entries")
        .withColumnRenamed("active_day", "day")
    )
