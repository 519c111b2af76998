"""Predict which users will stop recording entries.

At a *cutoff* date, candidates are users with an entry in the preceding 90 days. A candidate has
churned if they have no entry in the 60 days starting at the cutoff. Features use only rows from
before the cutoff.
"""

from datetime import date
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import utc_date
from ledgermart.models.training import (
    assemble_features,
    fit_and_save,
    add_prior_examples,
)
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize, save

LOOKBACK_DAYS = 90
OUTCOME_DAYS = 60

# SQL expression for each feature, over the aggregates computed in `build_churn_candidates`.
FEATURES = {
    "idle": f"idle_days / {LOOKBACK_DAYS}",
    "log_idle": "ln(idle_days)",
    "log_tenure": "ln(tenure_days)",
    "log_entries_7d": "log1p(entries_7d)",
    "log_entries_30d": "log1p(entries_30d)",
    "log_entries_90d": "log1p(entries_90d)",
    "log_entry_rate": "ln(entries / (tenure_days - idle_days + 7))",
    "log_app_idle": f"ln(least(app_idle_days, {LOOKBACK_DAYS}))",
    "log_app_events_30d": "log1p(app_events_30d)",
    "log_profile_idle": f"ln(least(profile_idle_days, {LOOKBACK_DAYS}))",
    "is_rated": "int(rating IS NOT NULL)",
    "centred_rating": "zeroifnull(rating - 3)",
}


def build_activity_history(
    raw_transactions: DataFrame, raw_users: DataFrame, raw_analytics: DataFrame
) -> DataFrame:
    """Union users' timestamped entries, snapshots and app events, with `kind`, `day` and rating."""
    dfs_by_kind = {
        "entry": records.documents(raw_transactions, schemas.USER_ID),
        "snapshot": records.documents(
            raw_users, schemas.PROFILE_USER_ID, schemas.RATING
        ),
        "app": records.app_events(raw_analytics),
    }
    tagged_dfs = [
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    events = union_df.select("user_id", "kind", "row_time", "rating").where(
        "user_id IS NOT NULL"
    )
    return (
        records.drop_null_times(events)
        .withColumn("day", utc_date("row_time"))
        .drop("row_time")
    )


def build_churn_candidates(history: DataFrame, cutoffs: list[date]) -> DataFrame:
    """Build features and the `churned` label for the candidates at each `cutoff`."""
    events_with_age = history.withColumn(
        "cutoff", F.explode(F.lit(cutoffs))
    ).selectExpr(
        "*", "datediff(cutoff, day) AS age", "if(day < cutoff, kind, NULL) AS past"
    )
    user_stats = events_with_age.groupBy("cutoff", "user_id").agg(
        F.expr("min(age) FILTER (WHERE past = 'entry') AS idle_days"),
        F.expr("max(age) FILTER (WHERE past = 'entry') AS tenure_days"),
        F.expr("count_if(past = 'entry') AS entries"),
        *(
            F.expr(f"count_if(past = 'entry' AND age <= {n}) AS entries_{n}d")
            for n in (7, 30, 90)
        ),
        F.expr("min(age) FILTER (WHERE past = 'app') AS app_idle_days"),
        F.expr("count_if(past = 'app' AND age <= 30) AS app_events_30d"),
        F.expr("min(age) FILTER (WHERE past = 'snapshot') AS profile_idle_days"),
        F.expr(
            "avg(rating) FILTER (WHERE past = 'snapshot' AND rating BETWEEN 1 AND 5) AS rating"
        ),
        F.expr(
            f"NOT any(kind = 'entry' AND -age BETWEEN 0 AND {OUTCOME_DAYS - 1}) AS churned"
        ),
    )
    feature_exprs = [f"double({expr}) AS {name}" for name, expr in FEATURES.items()]
    active_users = user_stats.where(F.col("idle_days") <= LOOKBACK_DAYS)
    return active_users.selectExpr(
        "cutoff", "user_id", "idle_days", "churned", *feature_exprs
    )


def predict_churn(
    history: DataFrame, train_at: date, score_at: date, folder: str
) -> DataFrame:
    """Train at one cutoff and score the candidates at a later one.

    Writes the `model`, the `scores` and their `quality` metrics to `folder`; returns the scores.
    """
    if (score_at - train_at).days < OUTCOME_DAYS:
        raise ValueError(
            f"outcomes are known only {OUTCOME_DAYS} days after the first cutoff"
        )
    candidates = materialize(build_churn_candidates(history, [train_at, score_at]))
    train_df = candidates.where(F.col("cutoff") == train_at).withColumn(
        "label", F.col("churned")
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.02, tol=1e-4)
    model = fit_and_save(
        estimator, add_prior_examples(train_df, list(FEATURES)), f"{folder}/model"
    )

    scoring_df = candidates.where(F.col("cutoff") == score_at).select(
        "*", assemble_features(list(FEATURES))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("churn_probability")
    scored_df = model.transform(scoring_df).select(
        "user_id", "idle_days", "churned", probability
    )
    scores = save(scored_df, f"{folder}/scores")
    save(evaluate_churn_scores(scores), f"{folder}/quality")
    return scores


def evaluate_churn_scores(scores: DataFrame) -> DataFrame:
    """Compute the scores' calibration and ROC AUC, with the AUC of `idle_days` as a baseline."""

    def compute_roc_auc(score_col: str) -> float:
        eval_df = scores.selectExpr(
            f"double({score_col}) AS rawPrediction", "double(churned) AS label"
        )
        return BinaryClassificationEvaluator().evaluate(eval_df)

    return scores.agg(
        F.count("*").alias("candidates"),
        F.expr("avg(int(churned)) AS churned_share"),
        F.avg("churn_probability").alias("mean_probability"),
        F.lit(compute_roc_auc("churn_probability")).alias("auc"),
        F.lit(compute_roc_auc("idle_days")).alias("idle_days_auc"),
    )
