"""Jobs that train a model on a folder of raw tables, save it and apply it."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermart.models import churn, forecast, notes, segments, unusual
from ledgermart.sources.tables import RawTables
from ledgermart.storage.workspace import materialize, resolve_output_folder


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_at: date = date(2021, 12, 1),
    score_at: date = date(2022, 2, 1),
) -> DataFrame:
    """Return each recently active user's 60-day churn probability and actual outcome."""
    raw = RawTables(spark, data_dir)
    history = churn.build_activity_history(raw.transactions, raw.users, raw.analytics)
    folder = resolve_output_folder(spark, output_dir, "models")
    return churn.predict_churn(history, learn_at, score_at, f"{folder}/churn")


def next_month_gmv_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: date = date(2022, 3, 1),
) -> DataFrame:
    """Forecast each active user's GMV for `month`, alongside the previous-month and actual GMV."""
    folder = resolve_output_folder(spark, output_dir, "models")
    return forecast.forecast_gmv(
        RawTables(spark, data_dir).transactions, month, f"{folder}/gmv"
    )


def user_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Cluster users into behavioural segments by their ledger metrics."""
    model_path = f"{resolve_output_folder(spark, output_dir, 'models')}/segments/model"
    return segments.segment_users(
        RawTables(spark, data_dir).transactions, count, model_path
    )


def entry_type_from_note(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_before: datetime = datetime(2022, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the type of unlabelled and post-cutoff entries from their notes."""
    folder = f"{resolve_output_folder(spark, output_dir, 'models')}/entry_types"
    return notes.predict_entry_types(
        RawTables(spark, data_dir).transactions, learn_before, folder
    )


def unusual_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's anomaly score and its top contributing features."""
    raw = RawTables(spark, data_dir)
    user_features = unusual.build_user_features(
        raw.transactions, raw.users, raw.analytics
    )
    return unusual.compute_anomaly_scores(materialize(user_features))
