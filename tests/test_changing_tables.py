"""Test table integrity across compaction, migration, audits, reloads and interrupted runs."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgermart.maintenance.compaction import CompactingTransactions
from ledgermart.maintenance.migration import SpecVersionedTable
from ledgermart.plans import star
from ledgermart.plans.jobs import warehouse_star_load
from ledgermart.plans.publish import write_audit_publish
from ledgermart.sources.duckdb_sql import build_statement
from ledgermart.sources.schemas import AMOUNT, EXACT_AMOUNT, TRANSACTIONS
from ledgermart.storage.versions import CommitLog, VersionedTable
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.rows import make_ledger_entry


def fail_before_commit(monkeypatch, operation, *args) -> None:
    def raise_connection_error(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(CommitLog, "add", raise_connection_error)
        operation(*args)


def test_compaction_range_partitions_by_user_and_skips_unchanged_months(
    spark, tmp_path, monkeypatch
):
    march_rows = [
        make_ledger_entry(i, "hot" if i % 3 == 0 else f"u{i % 50}") for i in range(900)
    ]
    table = CompactingTransactions(spark, str(tmp_path))
    table.append(
        spark.createDataFrame(
            [*march_rows, make_ledger_entry(-1, None, at=None)], TRANSACTIONS.schema
        )
    )
    table.compact()
    expected = collect_sorted_rows(table.read())
    initial_files = set(table.read().inputFiles())

    table.append(spark.createDataFrame(march_rows[:100], TRANSACTIONS.schema))
    fail_before_commit(monkeypatch, table.compact)
    assert table.read().count() == 1001
    table.compact(target_bytes=4000)
    assert_same_rows(table.read(), expected)
    assert len(initial_files & set(table.read().inputFiles())) == 1
    assert not list(tmp_path.glob("data/appended-*/part=*"))

    new_files = set(table.read().inputFiles()) - initial_files
    paths = sorted(Path(uri.removeprefix("file:")) for uri in new_files)
    users = [
        user for path in paths for user in pq.read_table(path)["user_id"].to_pylist()
    ]
    assert len(paths) > 2
    assert all(previous <= current for previous, current in pairwise(users))


def test_migration_is_idempotent_and_append_rejects_mismatched_specs(
    spark, tmp_path, monkeypatch
):
    changelog_df = spark.createDataFrame(
        [make_ledger_entry(1, "u", amount=16777217.01)], TRANSACTIONS.schema
    )
    table = SpecVersionedTable(spark, str(tmp_path))
    table.append(changelog_df, [AMOUNT], load=1)
    with pytest.raises(ValueError, match="other specs"):
        table.append(changelog_df, [EXACT_AMOUNT], load=2)
    fail_before_commit(monkeypatch, table.migrate, changelog_df, [EXACT_AMOUNT])
    assert_same_rows(table.read(), [(1, 1, 16777218.0)])

    for _ in range(2):
        table.migrate(changelog_df, [EXACT_AMOUNT])
        amounts_df = table.read().selectExpr("string(amount)", "previous_amount")
        assert_same_rows(amounts_df, [("16777217.01", 16777218.0)])


def test_version_that_is_empty_or_loses_users_is_retained_but_not_published(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))

    def try_publish(*users, **options):
        users_df = spark.createDataFrame([(user,) for user in users], "user_id string")
        return write_audit_publish(table, users_df, **options)

    assert try_publish()[1:] == (False, 0)
    assert try_publish("a", "b", None)[1:] == (True, 0)
    rejected = try_publish("a", "c")
    assert rejected[1:] == (False, 1)
    assert (table.read().count(), table.read(rejected.version).count()) == (3, 2)
    assert (tmp_path / "versions" / rejected.version / "_audit.json").exists()
    assert try_publish("a", "c", allowed_lost_users=1)[1:] == (True, 1)


@pytest.mark.parametrize(
    "url", ["", "jdbc:derby:memory:star;create=true"], ids=["folder", "jdbc"]
)
def test_star_schema_load_is_idempotent_with_one_fact_per_active_entry(
    spark, awkward_dir, tmp_path, monkeypatch, url
):
    monkeypatch.setenv("LEDGERMART_JDBC_URL", url)
    first_load = warehouse_star_load(spark, awkward_dir, str(tmp_path)).toArrow()
    reference_sql = build_statement("ledgermart.plans", "described_facts")
    assert_matches_sql(first_load.drop_columns("shop_key"), awkward_dir, reference_sql)
    shops = set(
        collect_sorted_rows(first_load.select(["shop_key", "user_id", "version"]))
    )
    assert (
        len(shops)
        == len({shop[0] for shop in shops})
        == len({shop[1:] for shop in shops})
    )
    assert_same_rows(
        warehouse_star_load(spark, awkward_dir, str(tmp_path)),
        collect_sorted_rows(first_load),
    )


def test_missing_dimension_row_fails_referential_integrity_check(spark):
    keys = star.DIMENSION_KEYS
    tables = {
        name: spark.range(2 - (name == "dim_days")).toDF(key)
        for name, key in keys.items()
    }
    tables[star.FACT_TABLE] = spark.range(2).selectExpr(
        *(f"id AS {key}" for key in keys.values())
    )
    with pytest.raises(ValueError, match="dim_days has 0 rows with the key 1"):
        star.check_referential_integrity(tables)
