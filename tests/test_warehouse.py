"""Test JDBC table loads against the embedded Derby database bundled with Spark."""

from threading import Barrier
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException

from ledgermart.plans import jobs
from ledgermart.session import run_concurrently
from ledgermart.sources.duckdb_sql import build_statement
from ledgermart.storage.warehouse import (
    Connection,
    RelationalTable,
    open_warehouse_table,
)
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def database(monkeypatch) -> Connection:
    monkeypatch.setenv(
        "LEDGERMART_JDBC_URL", f"jdbc:derby:memory:{uuid4().hex};create=true"
    )
    monkeypatch.setenv("LEDGERMART_JDBC_SESSIONS", "3")
    return Connection.from_environment()


def test_loads_customers_into_configured_database(spark, database, awkward_dir):
    loaded_df = jobs.load_customer_table(spark, awkward_dir)

    expected_sql = build_statement("ledgermart.plans", "customer_table_of_two_days")
    assert_matches_sql(loaded_df, awkward_dir, expected_sql)
    assert loaded_df.rdd.getNumPartitions() == database.sessions
    stored_df = RelationalTable(spark, database, "customers").read()
    assert stored_df.columns[-1] == "calculated_fields.months_transacting"


def test_transactions_are_loaded_and_read_back_in_parallel(
    spark, database, awkward_dir
):
    totals_df = jobs.load_transactions_table(spark, awkward_dir)

    expected_sql = build_statement("ledgermart.plans", "transaction_control_totals")
    assert_matches_sql(totals_df, awkward_dir, expected_sql)
    stored_df = open_warehouse_table(
        spark, "transactions", None, split_by="event_id"
    ).read()
    assert stored_df.rdd.getNumPartitions() == database.sessions


def test_append_is_atomic_and_idempotent(spark, database):
    table = RelationalTable(spark, database, "notes")
    source_df = spark.range(0, 4, 1, 4).selectExpr(
        "id", "struct(repeat('é', 50000) AS text) AS note"
    )
    with pytest.raises(SparkRuntimeException):
        table.append(
            source_df.where("if(id < 3, true, raise_error('stopped'))"), "run-1"
        )
    assert table.read().isEmpty()

    table.append(source_df, "run-1")
    table.append(source_df, "run-1")
    assert table.read().columns == ["id", "note.text"]
    assert_same_rows(table.read(), [(row_id, "é" * 50_000) for row_id in range(4)])


def test_restages_batch_when_task_retry_writes_duplicates(spark, database, monkeypatch):
    source_df = spark.range(5)
    original_write = RelationalTable._write
    pending_duplicates = [spark.range(2)]

    def write_with_duplicates_once(table, df, name, **options):
        if pending_duplicates and not df.isEmpty():
            original_write(table, pending_duplicates.pop(), name)
        original_write(table, df, name, **options)

    monkeypatch.setattr(RelationalTable, "_write", write_with_duplicates_once)
    table = RelationalTable(spark, database, "numbers")
    table.append(source_df, "run-1")
    assert not pending_duplicates
    assert_same_rows(table.read(), source_df)


def test_concurrent_appends_load_same_batch_once(spark, database, monkeypatch):
    staging_barrier = Barrier(2, timeout=120)
    original_publish = RelationalTable._publish

    def publish_after_barrier(*args):
        staging_barrier.wait()
        original_publish(*args)

    monkeypatch.setattr(RelationalTable, "_publish", publish_after_barrier)
    table = RelationalTable(spark, database, "numbers")
    run_concurrently(
        spark, lambda _: table.append(spark.range(5), "run-1"), ["first", "second"]
    )
    assert_same_rows(table.read(), spark.range(5))


def test_multipart_load_resumes_after_committed_parts(spark, database, monkeypatch):
    table = RelationalTable(spark, database, "numbers", part_rows=40)
    original_publish = RelationalTable._publish

    def fail_on_second_part(table, staging_table, columns, batch, replace):
        if "part 2" in batch:
            raise ConnectionError
        original_publish(table, staging_table, columns, batch, replace)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RelationalTable, "_publish", fail_on_second_part)
        table.append(spark.range(100), "run-1")
    assert 0 < table.read().count() < 50
    table.append(spark.range(100), "run-1")
    assert_same_rows(table.read(), spark.range(100))


def test_append_evaluates_source_once(spark, database):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    table = RelationalTable(spark, database, "numbers", split_by="id")
    table.append(spark.range(-4, 5).mapInArrow(count_rows, "id long"), "run-1")
    assert row_counter.value == table.read().count() == 9


def test_reads_credentials_from_environment_and_hides_password_in_repr():
    # The URL and credentials are dummy test values.
    jdbc_settings = {
        "URL": "jdbc:postgresql://db.invalid/shop",
        "USER": "loader",
        "PASSWORD": "made-up",
    }
    connection = Connection.from_environment(
        {f"LEDGERMART_JDBC_{k}": v for k, v in jdbc_settings.items()}
    )

    assert connection.options.items() >= {
        (k.lower(), v) for k, v in jdbc_settings.items()
    }
    assert "made-up" not in repr(connection)
    assert Connection.from_environment({}) is None
