"""Tests for the customer table's business rules, with one test user per rule."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermart.functions.times import parse_time, utc_month
from ledgermart.operators.shape import flatten_structs
from ledgermart.plans import customers, jobs
from ledgermart.sources import records
from ledgermart.sources.schemas import SOURCES
from ledgermart.sources.tables import RawTables
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.rows import (
    make_app_event,
    make_ledger_entry,
    make_timestamp,
    make_profile_snapshot,
)

LEDGER = [
    make_ledger_entry(1, "only debits", "debit", 5),
    make_ledger_entry(2, "only credits", "credit", 7),
    make_ledger_entry(3, "both", "credit", 1),
    make_ledger_entry(4, "both", "credit", 2),
    make_ledger_entry(5, "both", "debit", 4),
    make_ledger_entry(6, "both", "Credit", 8),
    make_ledger_entry(7, None, "credit", 3),
    make_ledger_entry(8, None, "debit", 9),
    make_ledger_entry(9, "two years", amount=10, at="2021-03-05"),
    make_ledger_entry(10, "two years", amount=20, at="2022-03-05"),
    make_ledger_entry(11, "timeless", amount=1, at="garbage"),
    make_ledger_entry(12, "timeless", amount=2),
    make_ledger_entry(13, "no amount", amount=None),
    *[make_ledger_entry(14, "edited", amount=100)] * 2,
    make_ledger_entry(15, "edited", amount=1, operation="UPDATE", of="d14"),
]
PROFILES = [
    make_profile_snapshot(
        2, "both", rating={"stars": 5}, user_signup_date=make_timestamp("2021-01-01")
    ),
    make_profile_snapshot(
        1, "both", rating={"stars": 2}, user_signup_date=make_timestamp("2022-04-20")
    ),
    make_profile_snapshot(
        3, "both", user_last_activity=make_timestamp("2022-04-17 23:59:59")
    ),
    make_profile_snapshot(4, None, rating={"stars": 1}),
]
EVENTS = [
    make_app_event(8, "both", city="Later"),
    make_app_event(7, "both", city=""),
    make_app_event(6, None),
]


def index_rows_by_user(df) -> dict:
    return {row[0]: dict(zip(df.columns, row)) for row in collect_sorted_rows(df)}


def has(row: dict, **expected) -> bool:
    return {name: row[name] for name in expected} == expected


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("customers")
    return write_tables(
        path, raw_transactions=LEDGER, raw_users=PROFILES, raw_analytics=EVENTS
    )


@pytest.fixture(scope="module")
def published(spark, folder) -> dict:
    return index_rows_by_user(jobs.customer_table_direct(spark, folder))


def test_includes_only_users_with_credits(published):
    assert "only debits" not in published
    assert has(published["no amount"], amount_of_credits=None, no_of_transactions=1)


def test_missing_metrics_are_null_instead_of_zero(published):
    assert has(
        published["only credits"],
        amount_of_debits=None,
        no_of_debits=None,
        created_at=None,
    )


def test_credit_count_duplicates_debit_count(published):
    assert has(
        published["both"], no_of_credits=1, amount_of_credits=3, no_of_transactions=4
    )


def test_null_user_id_populates_only_credit_amount(published):
    non_null_values = {
        name: value for name, value in published[None].items() if value is not None
    }
    assert non_null_values == {"amount_of_credits": 3}


def test_monthly_grouping_ignores_year(published):
    assert has(published["two years"], median_gmv_per_month=30, months_transacting=1)


def test_invalid_timestamps_count_as_a_month_only_in_medians(published):
    assert has(published["timeless"], median_gmv_per_month=1, months_transacting=1)


def test_month_with_only_null_amounts_counts_zero_transactions(published):
    assert has(
        published["no amount"], median_gmv_per_month=None, median_trans_per_month=0
    )


def test_first_values_follow_row_number_and_allow_nulls_and_future_dates(published):
    assert has(published["both"], city=None, language="en-us", days_since_signup=-2)
    assert has(published["both"], rating=3.5, days_since_last_activity=1)


def test_corrected_table_drops_legacy_rules(spark, folder, published):
    corrected = index_rows_by_user(jobs.customer_table_corrected(spark, folder))

    assert None not in corrected
    assert has(corrected["only debits"], amount_of_credits=0, no_of_debits=1)
    assert has(corrected["both"], no_of_credits=2, days_since_signup=472)
    assert has(corrected["two years"], median_gmv_per_month=10, months_transacting=2)
    assert has(published["edited"], amount_of_credits=201)
    assert has(corrected["edited"], amount_of_credits=1)


def test_corrected_table_overwrites_previous_output(spark, folder, empty_dir, tmp_path):
    assert not jobs.customer_table_corrected(spark, folder, str(tmp_path)).isEmpty()
    assert jobs.customer_table_corrected(spark, empty_dir, str(tmp_path)).isEmpty()


def test_rules_can_be_overridden_and_run_time_defaults_to_now(spark, folder):
    typed_dfs = [
        records.to_typed_records(RawTables(spark, folder).read(source), source)
        for source in SOURCES
    ]
    month = utc_month(parse_time(F.col("timestamp")))
    rows_by_user = index_rows_by_user(
        customers.customer_table(*typed_dfs, count_true_credits=True, month=month)
    )

    assert has(rows_by_user["both"], no_of_credits=2)
    assert has(rows_by_user["two years"], months_transacting=2)
    age = datetime.now(UTC) - rows_by_user["both"]["created_at"].replace(tzinfo=UTC)
    assert timedelta(0) <= age < timedelta(minutes=10)


def test_flattened_nested_table_matches_stored_table(spark, folder):
    flat_df = flatten_structs(jobs.customer_table_nested(spark, folder))

    assert (
        flat_df.schema.simpleString()
        == StructType.fromDDL(customers.STORED_SCHEMA).simpleString()
    )
    assert_same_rows(flat_df, jobs.customer_table_direct(spark, folder))


def test_scans_each_source_once_with_column_pruning(spark, folder):
    plan = get_physical_plan(jobs.customer_table_direct(spark, folder))

    assert plan.count("FileScan") == 3
    assert plan.count("Join ") == 2
    assert plan.count("Exchange hashpartitioning") == 4
    for unexpected in ("Python", "parent_path", "document_id", "event_name"):
        assert unexpected not in plan
