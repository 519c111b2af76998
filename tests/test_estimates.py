"""Tests comparing approximate aggregations and samples with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from ledgermart.maintenance.jobs import consistent_user_sample
from ledgermart.plans.jobs import customer_table_direct
from ledgermart.quality.jobs import typed_column_profile
from ledgermart.reports import jobs as reports
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_rows,
    fetch_typed_table,
)

ROWS_PER_USER_SQL = """
    SELECT user_id, count_if(kind = 1)::INT, count_if(kind = 2)::INT, count_if(kind = 3)::INT
    FROM (SELECT user_id, 1 AS kind FROM entries UNION ALL SELECT id, 2 FROM snapshots
          UNION ALL SELECT user_id, 3 FROM app_events)
    WHERE user_id IS NOT NULL GROUP BY user_id
"""


@pytest.fixture(params=["awkward_dir", "large_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    groups = fetch_sql_rows(
        folder,
        """SELECT date_trunc('month', row_time)::DATE, transaction_type, list_sort(list(amount))
           FROM entries WHERE amount IS NOT NULL GROUP BY ALL""",
    )
    report_rows = collect_sorted_rows(reports.approx_amount_quantiles(spark, folder))
    estimates = {row[:2]: row[2:] for row in report_rows}

    assert len(estimates) == len(groups)
    for month, transaction_type, amounts in groups:
        count, *quantiles = estimates[month, transaction_type]
        assert count == len(amounts)
        tolerance = math.ceil(count / 10_000)
        for percentile, estimate in zip((50, 90, 99), quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= math.ceil(percentile * count / 100)
                <= max_rank + tolerance
            )


def test_active_users_are_estimated_at_every_grouping_level(spark, folder):
    groups = fetch_sql_rows(
        folder,
        """SELECT ['city_month', 'city', 'month', 'all'][grouping(city_geoip, month) + 1],
               city_geoip, month, count(*), count(DISTINCT user_id)
           FROM (SELECT *, date_trunc('month', row_time)::DATE AS month FROM user_events)
           GROUP BY CUBE (city_geoip, month)""",
    )
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(reports.approx_active_users(spark, folder))
    }
    assert estimates == {row[:4]: approx_estimate(row[4]) for row in groups}


def test_heavy_hitters_match_users_above_frequency_threshold(spark, folder):
    expected = fetch_sql_rows(
        folder,
        """SELECT user_id, count(*) AS held, sum(count(*)) OVER ()::BIGINT AS total
           FROM entries WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 500 * held > total""",
    )
    assert_same_rows(reports.heavy_hitter_users(spark, folder), expected)


def test_column_profile_is_exact_except_for_distinct_counts(spark, folder):
    relations = {"raw_transactions": "entries", "raw_users": "snapshots"}
    profile = collect_sorted_rows(typed_column_profile(spark, folder))
    tables = {
        source: fetch_typed_table(folder, relations.get(source, "app_events"))
        for source in {row[0] for row in profile}
    }

    assert len(profile) == 17
    for source, field, *metrics in profile:
        column = tables[source][field]
        values = column.drop_null().to_pylist()
        sizes = [len(value) if isinstance(value, str) else value for value in values]
        distinct_count = approx_estimate(len(set(values)))
        assert metrics == [
            len(column),
            column.null_count,
            min(sizes),
            max(sizes),
            distinct_count,
        ]


def test_sample_contains_ten_percent_of_users_with_all_their_rows(spark, folder):
    all_users = fetch_sql_rows(folder, ROWS_PER_USER_SQL)
    sampled_users = collect_sorted_rows(consistent_user_sample(spark, folder))

    assert set(sampled_users) <= set(all_users)
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.5 * math.sqrt(len(all_users)) + 1
    )


def test_sample_is_deterministic_and_preserves_user_metrics(
    spark, awkward_dir, tmp_path
):
    sampled_df = consistent_user_sample(
        spark, awkward_dir, str(tmp_path), fraction=0.5, seed=4
    )
    sample_dir = str(tmp_path / "sample")

    assert_same_rows(
        consistent_user_sample(spark, sample_dir, fraction=0.5, seed=4), sampled_df
    )
    assert (
        consistent_user_sample(spark, sample_dir, fraction=0.5, seed=5).count()
        < sampled_df.count()
    )
    expected_df = customer_table_direct(spark, awkward_dir).join(
        sampled_df, "user_id", "left_semi"
    )
    assert_same_rows(customer_table_direct(spark, sample_dir), expected_df)
