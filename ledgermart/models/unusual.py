"""Compute per-user anomaly scores to detect fake or scripted accounts.

The score is a Mahalanobis distance, so it also flags unusual combinations of individually common
values, such as many ledger entries with no app events.
"""

import numpy as np
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import SECONDS_PER_DAY
from ledgermart.models.training import assemble_features
from ledgermart.operators.joins import join_on_key
from ledgermart.plans.customers import LEDGER_FIELDS
from ledgermart.sources import records, schemas

# Keeps the correlation matrix invertible when features are constant or perfectly collinear.
RIDGE_PENALTY = 0.05

# SQL expression for each feature, over the per-user aggregates in `build_user_features`.
FEATURES = {
    "entries": "log1p(entries)",
    "busiest_day": "log1p(busiest_day)",
    "hours_of_day": "bit_count(hours)",
    "typical_amount": "try_divide(log_amounts, entries)",
    "credit_share": "try_divide(credits, entries)",
    "edit_share": "edits / (entries + 10)",
    "profile_changes": "log1p(snapshots)",
    "business_names": "log1p(business_names)",
    "app_events": "log1p(app_events)",
    "entries_typed_in_app": "log1p(entries_typed)",
    "devices": "log1p(devices)",
    "cities": "log1p(cities)",
}


def build_user_features(
    raw_transactions: DataFrame, raw_users: DataFrame, raw_analytics: DataFrame
) -> DataFrame:
    """Return one row of features per user found in any of the three sources."""
    entries = records.deduplicate_documents(
        raw_transactions, *LEDGER_FIELDS, schemas.CREATION_TIME, keep=["operation"]
    )
    daily_stats = entries.groupBy(
        "user_id", F.expr(f"creation_timestamp DIV {SECONDS_PER_DAY}")
    ).agg(
        F.expr("count(*) AS entries"),
        F.expr("count_if(transaction_type = 'credit') AS credits"),
        F.expr("count_if(operation = 'UPDATE') AS edits"),
        F.expr("sum(log1p(abs(amount))) AS log_amounts"),
        F.expr(
            "bit_or(shiftleft(1, int(pmod(creation_timestamp DIV 3600, 24)))) AS hours"
        ),
    )
    ledger_stats = daily_stats.groupBy("user_id").agg(
        F.max("entries").alias("busiest_day"),
        F.bit_or("hours").alias("hours"),
        *(
            F.sum(name).alias(name)
            for name in ("entries", "credits", "edits", "log_amounts")
        ),
    )
    profile_stats = (
        records.deduplicate_documents(
            raw_users, schemas.PROFILE_USER_ID, schemas.BUSINESS_NAME
        )
        .groupBy("user_id")
        .agg(
            F.expr("count(*) snapshots"),
            F.expr("count(DISTINCT business_name) business_names"),
        )
    )
    app_stats = (
        records.app_events(raw_analytics)
        .groupBy("user_id", "device_id", "city_geoip")
        .agg(
            F.expr("count(*) events"),
            F.expr("count_if(event_name = 'add_entry') typed"),
        )
        .groupBy("user_id")
        .agg(
            F.expr("sum(events) AS app_events"),
            F.expr("sum(typed) AS entries_typed"),
            F.expr("count(DISTINCT device_id) AS devices"),
            F.expr("count(DISTINCT city_geoip) AS cities"),
        )
    )
    users = join_on_key(
        ledger_stats, [profile_stats, app_stats], "user_id", "full"
    ).where("user_id IS NOT NULL")
    feature_exprs = [f"double({expr}) AS {name}" for name, expr in FEATURES.items()]
    return users.selectExpr("user_id", *feature_exprs).fillna(0.0)


def compute_anomaly_scores(
    features_df: DataFrame, key: str = "user_id", num_reasons: int = 3
) -> DataFrame:
    """Return an anomaly `score` and its `reasons` for each row of numeric features.

    A typical row scores about 1. `reasons` lists the features that contribute most to the score.
    `features_df` is evaluated more than once.
    """
    feature_names = [name for name in features_df.columns if name != key]
    means, precision = _compute_mean_and_precision(
        features_df.select(assemble_features(feature_names)), len(feature_names)
    )
    centred = F.array(
        [F.col(name) - mean for name, mean in zip(feature_names, means.tolist())]
    )
    dot_product = (
        "aggregate(zip_with(row, centred, (w, x) -> w * x), 0D, (a, b) -> a + b)"
    )
    contributions = F.expr(
        f"transform(weights, (row, i) -> centred[i] * {dot_product}) AS part"
    )
    ranked = F.sort_array(
        F.arrays_zip(contributions, F.lit(feature_names).alias("feature")), asc=False
    )
    return (
        features_df.select(
            key,
            centred.alias("centred"),
            F.array(*map(F.lit, precision)).alias("weights"),
        )
        .select(key, ranked.alias("parts"))
        .selectExpr(
            key,
            "sqrt(greatest(aggregate(parts.part, 0D, (a, b) -> a + b), 0) / size(parts)) AS score",
            f"slice(parts.feature, 1, {num_reasons}) AS reasons",
        )
    )


def _compute_mean_and_precision(
    vectors: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature means and inverse covariance matrix. Constant features get zero weight."""
    if len(vectors.take(2)) < 2:
        return np.zeros(num_features), np.zeros((num_features, num_features))
    (moments,) = vectors.agg(
        Summarizer.metrics("mean", "std").summary(F.col("features"))
    ).first()
    stddevs = moments["std"].toArray()
    stddevs = np.where(stddevs < 1e-9, np.inf, stddevs)
    correlation = np.nan_to_num(
        Correlation.corr(vectors, "features").first()[0].toArray()
    )
    precision = np.linalg.inv(correlation + RIDGE_PENALTY * np.eye(num_features))
    return moments["mean"].toArray(), precision / np.outer(stddevs, stddevs)
