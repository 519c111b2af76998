"""Model tests: features and labels against reference SQL, holdout accuracy and data leakage."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgermart.functions.times import parse_time
from ledgermart.models import jobs, segments
from ledgermart.sources.schemas import SOURCES
from ledgermart.sources.tables import RawTables
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.rows import make_app_event, make_ledger_entry, make_profile_snapshot


@pytest.fixture(scope="module")
def shops_dir(tmp_path_factory) -> str:
    """Generate shops that transact around their typical amount every few days until they churn."""
    rng, entries = random.Random(2), []
    for shop_id in [None, "", *map(str, range(400))]:
        typical_amount = 10 ** rng.uniform(1, 4)
        start_day = rng.randrange(240)
        for day in range(
            start_day, start_day + int(rng.expovariate(1 / 150)), rng.randint(3, 20)
        ):
            entry_date = rng.choices(
                [str(date(2021, 6, 1) + timedelta(day)), None], [50, 1]
            )[0]
            amount = rng.choices(
                [typical_amount * rng.uniform(0.2, 2), "junk", -1], [50, 1, 1]
            )[0]
            entries.append(
                make_ledger_entry(len(entries), shop_id, amount=amount, at=entry_date)
            )
    return write_tables(
        tmp_path_factory.mktemp("shops"), raw_transactions=entries + entries[::20]
    )


@pytest.fixture(params=["shops_dir", "large_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def collect_column_arrays(df, *column_names) -> list[np.ndarray]:
    table = df.toArrow()
    return [np.array(table[name].to_pylist()) for name in column_names]


def compute_roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def copy_data_before_cutoff(spark, input_dir: str, cutoff_date: str, output_dir) -> str:
    for source in SOURCES:
        is_before_cutoff = parse_time(F.col(source.time_column)) < parse_time(
            F.lit(cutoff_date)
        )
        df = RawTables(spark, input_dir).read(source).where(is_before_cutoff)
        df.write.parquet(f"{output_dir}/{source.table}.parquet")
    return str(output_dir)


def test_churn_prediction_scores_eligible_users_without_leakage(
    spark, awkward_dir, tmp_path
):
    scores_df = jobs.churn_prediction(spark, awkward_dir)
    eligible_users_sql = """
        SELECT user_id, min(age) FILTER (age > 0) AS idle, NOT bool_or(age BETWEEN -59 AND 0)
        FROM (SELECT user_id, DATE '2022-02-01' - row_time::DATE AS age FROM entries)
        WHERE user_id IS NOT NULL GROUP BY user_id HAVING idle <= 90"""
    assert_same_rows(
        scores_df.drop("churn_probability"),
        fetch_sql_rows(awkward_dir, eligible_users_sql),
    )

    pre_cutoff_scores_df = jobs.churn_prediction(
        spark, copy_data_before_cutoff(spark, awkward_dir, "2022-02-01", tmp_path)
    )
    assert_same_rows(pre_cutoff_scores_df.drop("churned"), scores_df.drop("churned"))


def test_churn_scores_are_calibrated_and_meet_idle_days_baseline(
    spark, folder, tmp_path
):
    scores_df = jobs.churn_prediction(spark, folder, str(tmp_path))
    probabilities, idle_days, churned = collect_column_arrays(
        scores_df, "churn_probability", "idle_days", "churned"
    )

    assert (
        compute_roc_auc(probabilities, churned)
        >= compute_roc_auc(idle_days, churned) - 0.02
    )
    assert abs(probabilities.mean() - churned.mean()) < 0.1
    saved_metrics = spark.read.parquet(str(tmp_path / "churn" / "quality")).first()
    assert saved_metrics.auc == pytest.approx(
        compute_roc_auc(probabilities, churned), abs=0.005
    )


def test_gmv_forecast_covers_active_users_without_leakage(spark, awkward_dir, tmp_path):
    forecasts_df = jobs.next_month_gmv_forecast(spark, awkward_dir)
    active_users_sql = """
        SELECT user_id, sum(if(month = '2022-02', amount, 0)), sum(if(month = '2022-03', amount, 0))
        FROM (SELECT *, strftime(row_time, '%Y-%m') AS month FROM distinct_entries)
        WHERE operation = 'CREATE' AND user_id IS NOT NULL AND amount > 0
        GROUP BY user_id HAVING bool_or(month BETWEEN '2021-12' AND '2022-02')"""
    assert_same_rows(
        forecasts_df.drop("predicted_gmv"),
        fetch_sql_rows(awkward_dir, active_users_sql),
    )

    pre_cutoff_dir = copy_data_before_cutoff(spark, awkward_dir, "2022-03-01", tmp_path)
    pre_cutoff_forecasts_df = jobs.next_month_gmv_forecast(spark, pre_cutoff_dir)
    assert_same_rows(
        pre_cutoff_forecasts_df.drop("actual_gmv"), forecasts_df.drop("actual_gmv")
    )


def test_gmv_forecast_beats_previous_month_and_constant_baselines(
    spark, folder, tmp_path
):
    forecasts_df = jobs.next_month_gmv_forecast(spark, folder, str(tmp_path))
    gmv_arrays = collect_column_arrays(
        forecasts_df, "predicted_gmv", "previous_gmv", "actual_gmv"
    )
    predicted, previous, actual = np.log1p(gmv_arrays)
    model_rmsle, baseline_rmsle = (
        np.sqrt(np.mean((estimate - actual) ** 2)) for estimate in (predicted, previous)
    )

    assert predicted.min() >= 0
    assert model_rmsle < min(baseline_rmsle, actual.std())
    saved_metrics = spark.read.parquet(str(tmp_path / "gmv" / "errors")).first()
    assert tuple(saved_metrics) == pytest.approx(
        (len(actual), model_rmsle, baseline_rmsle, actual.std())
    )


def test_segment_features_match_sql_and_saved_model_reproduces_segments(
    spark, awkward_dir, tmp_path
):
    users_df = jobs.user_segments(spark, awkward_dir, str(tmp_path))
    features_sql = """
        SELECT user_id, ln(1 + count(*)), ln(1 + coalesce(sum(abs(amount)), 0)),
            count(*) FILTER (transaction_type = 'credit') / count(*), count(DISTINCT typed_month)
        FROM live_entries WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_same_rows(
        users_df.drop("segment"), fetch_sql_rows(awkward_dir, features_sql)
    )

    saved_model = PipelineModel.load(str(tmp_path / "segments" / "model"))
    assert_same_rows(
        segments.assign_segments(users_df.drop("segment"), saved_model), users_df
    )


def test_segments_have_low_within_cluster_variance(spark, folder):
    users_df = jobs.user_segments(spark, folder)
    *features, segment_ids = collect_column_arrays(
        users_df, *segments.FEATURES, "segment"
    )
    scaled = np.column_stack(
        [(feature - feature.mean()) / (feature.std() or 1) for feature in features]
    )
    assert set(segment_ids) == set(range(5))

    centroids = np.array([scaled[segment_ids == i].mean(axis=0) for i in range(5)])
    squared_distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.9
    assert ((scaled - centroids[segment_ids]) ** 2).sum() <= (scaled**2).sum() / 2


def test_entry_type_classifier_handles_long_and_unicode_notes(spark, tmp_path):
    training_examples = [
        ("Rice, oil", "goods"),
        ("rice", "goods"),
        ("قرض", "loan"),
        ("🧵", "service"),
    ]
    test_examples = {
        "RICE!": "goods",
        "a🧵": "service",
        ". " * 30_000 + "قرض": "loan",
        "?": "goods",
    }
    rows = [
        make_ledger_entry(n, "u", note=note, type=label)
        for n, (note, label) in enumerate(training_examples)
    ]
    rows += [
        make_ledger_entry(10 + n, "u", at="2022-01-01", note=note, type="later")
        for n, note in enumerate(test_examples)
    ]
    rows += [
        make_ledger_entry(20, "u", note="oil"),
        make_ledger_entry(21, "u", note=""),
        make_ledger_entry(22, "u", at=None),
    ]

    predictions_df = jobs.entry_type_from_note(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    expected = [
        (f"d{10 + n}", "later", label) for n, label in enumerate(test_examples.values())
    ]
    assert_same_rows(predictions_df, [*expected, ("d20", None, "goods")])


def test_single_class_model_is_saved(spark, tmp_path):
    rows = [
        make_ledger_entry(1, "u", note="rice", type="it's é"),
        make_ledger_entry(2, "u", note="oil"),
    ]
    data_dir = write_tables(tmp_path, raw_transactions=rows)
    predictions_df = jobs.entry_type_from_note(
        spark, data_dir, str(tmp_path / "output")
    )
    assert_same_rows(predictions_df, [("d2", None, "it's é")])
    assert list((tmp_path / "output").glob("**/model/metadata"))


def test_entry_type_classifier_beats_majority_class_baseline(spark, large_dir):
    labeled_df = jobs.entry_type_from_note(spark, large_dir).where(
        "actual_type IS NOT NULL"
    )
    actual, predicted = collect_column_arrays(
        labeled_df, "actual_type", "predicted_type"
    )
    assert (actual == predicted).mean() >= max(Counter(actual).values()) / len(
        actual
    ) + 0.15


def test_scripted_and_shared_accounts_have_highest_anomaly_scores(spark, tmp_path):
    randint = random.Random(5).randint
    entries, events = [], []
    for user_id in map(str, range(200)):
        for _ in range(randint(2, 12)):
            created_at = {"_seconds": randint(0, 10**7)}
            transaction_type = ["credit", "debit"][randint(0, 1)]
            entries.append(
                make_ledger_entry(
                    len(entries),
                    user_id,
                    transaction_type,
                    randint(5, 500),
                    creation_timestamp=created_at,
                )
            )
            events.append(
                make_app_event(len(events), user_id, "add_entry", device=user_id)
            )
    entries += [
        make_ledger_entry(-n, "script", amount=50, creation_timestamp=created_at)
        for n in range(1, 300)
    ]
    events += [make_app_event(-n, "7", device=f"phone {n}") for n in range(1, 9)]
    profiles = [
        make_profile_snapshot(n, user_id)
        for n, user_id in enumerate(["script", None, *map(str, range(200))])
    ]
    data_dir = write_tables(
        tmp_path, raw_transactions=entries, raw_analytics=events, raw_users=profiles
    )

    scores = sorted(
        collect_sorted_rows(jobs.unusual_user_scores(spark, data_dir)),
        key=lambda row: -row[1],
    )
    reasons_by_user = {user_id: reasons for user_id, _, reasons in scores[:2]}
    assert len(scores) == 201
    assert "devices" in reasons_by_user["7"]
    assert "busiest_day" in reasons_by_user["script"]
    assert scores[1][1] > 3 * scores[100][1]
