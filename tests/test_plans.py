"""Check physical plans for predicate pushdown and for redundant scans, shuffles and parsing."""

import re

from ledgermart.documents.jobs import json_path_census
from ledgermart.plans.jobs import customer_table_direct
from ledgermart.quality.jobs import customer_table_differences
from ledgermart.reports.jobs import monthly_gmv_report
from ledgermart.sources.deliveries import split_by_landing_month, parse_file_records
from ledgermart.sources.jobs import sql_over_views
from ledgermart.sources.tables import RawTables
from tests.comparison import get_physical_plan


def test_landing_month_filter_is_pushed_down(spark, small_dir):
    deliveries_df = RawTables(spark, small_dir).deliveries
    month_dfs = list(split_by_landing_month(deliveries_df))
    assert sum(month_df.count() for month_df in month_dfs) == deliveries_df.count()
    for month_df in month_dfs:
        pushdown_pattern = (
            r"PushedFilters: .*GreaterThanOrEqual\(landed_at.*LessThan\(landed_at"
        )
        assert re.search(
            pushdown_pattern, get_physical_plan(parse_file_records(month_df))
        )


def test_view_queries_push_down_filters_and_prune_columns(spark, small_dir):
    session = spark.newSession()
    query = "SELECT sum(amount) FROM transactions WHERE operation = 'CREATE'"
    plan = get_physical_plan(sql_over_views(session, small_dir, query))
    assert "EqualTo(operation,CREATE)" in plan
    assert "ReadSchema: struct<operation:string,amount:float>" in plan
    analytics_df = session.sql("SELECT * FROM analytics WHERE user_id = 'u'")
    assert "EqualTo(user_id,u)" in get_physical_plan(analytics_df)


def test_customer_table_uses_three_scans_and_four_shuffles(spark, large_dir):
    plan = get_physical_plan(customer_table_direct(spark, large_dir))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (3, 4)


def test_customer_table_diff_does_not_reparse_json(spark, small_dir):
    assert "from_json" not in get_physical_plan(
        customer_table_differences(spark, small_dir)
    )


def test_json_path_profiling_deduplicates_by_digest(spark, small_dir):
    plan = get_physical_plan(json_path_census(spark, small_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\(event_id.*", plan)
    assert shuffles
    assert all("digest" in shuffle and "outline" not in shuffle for shuffle in shuffles)


def test_monthly_growth_avoids_join_on_month(spark, small_dir):
    assert not re.search(
        r"Join \[month", get_physical_plan(monthly_gmv_report(spark, small_dir))
    )
