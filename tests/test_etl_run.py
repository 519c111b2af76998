"""End-to-end tests for the CSV-to-warehouse ETL pipeline and the CLI."""

import json
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from ledgermart import cli
from ledgermart.defaults import RUN_TIME
from ledgermart.plans.customers import with_plain_names
from ledgermart.plans.extract import extract, read_export
from ledgermart.plans.load import load
from ledgermart.plans.run import EtlRun, RunSettings
from ledgermart.plans.transform import transform
from ledgermart.sources import records
from ledgermart.sources.csv_files import write_csv
from ledgermart.sources.duckdb_sql import build_statement
from ledgermart.sources.schemas import ANALYTICS, SOURCES, TRANSACTIONS, USERS
from ledgermart.sources.tables import RawTables
from ledgermart.storage.stages import StageStore
from ledgermart.storage.tables import AppendTable
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows

CUSTOMER_TABLE_SQL = build_statement("ledgermart.plans", "customer_table")


class DisconnectingWarehouse(AppendTable):
    """A warehouse that writes the rows, then disconnects before acknowledging the write."""

    def append(self, df, batch):
        super().append(df, batch)
        raise ConnectionError


@pytest.fixture(scope="module")
def exports(spark, awkward_dir, tmp_path_factory) -> dict[str, str]:
    export_dir = tmp_path_factory.mktemp("exports")
    for source in SOURCES:
        raw_df = RawTables(spark, awkward_dir).read(source)
        write_csv(raw_df.repartition(3), str(export_dir / source.name))
    return {source.name: str(export_dir / source.name) for source in SOURCES}


@pytest.fixture
def command(spark, monkeypatch):
    """Return a function that runs the CLI in the test Spark session."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(list(map(str, args)))


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_extract_stages_valid_rows_and_quarantines_malformed_rows(
    spark, awkward_dir, exports, tmp_path, source
):
    raw_df = RawTables(spark, awkward_dir).read(source)
    export_df = read_export(spark, source, exports[source.name])
    staged_df = extract(export_df, source, StageStore(spark, str(tmp_path), run_id="1"))

    assert staged_df.dtypes == records.to_typed_records(raw_df, source).dtypes
    assert_same_rows(spark.table(source.name), records.to_typed_records(raw_df, source))
    if source.fields:
        quarantined_df = spark.read.parquet(
            str(tmp_path / "run-1" / "quarantine" / source.name)
        )
        malformed_df = records.nullify_empty_strings(raw_df).join(
            staged_df, "event_id", "left_anti"
        )
        assert_same_rows(quarantined_df.select(*raw_df.columns), malformed_df)


def test_strict_extract_fails_without_leaving_staged_data(spark, exports):
    stages = StageStore(spark)
    with pytest.raises(SparkRuntimeException, match="not exactly one JSON object"):
        extract(read_export(spark, USERS, exports["users"]), USERS, stages, strict=True)
    assert stages.names() == []


def test_read_export_allows_missing_row_ids_and_extra_columns(spark, tmp_path):
    header = "user_id,device_language,city_geoIp,app_version,device_model,extra"
    (tmp_path / "analytics.csv").write_text(
        f"{header}\nu,en,Port,1,A3,x\nu,ur,Hill,2,A5,y\n"
    )
    export_df = read_export(spark, ANALYTICS, str(tmp_path))

    expected = [(0, None, "Port", "x"), (1, None, "Hill", "y")]
    assert_same_rows(
        export_df.select("row_id", "device_id", "city_geoip", "extra"), expected
    )


def test_staged_data_is_removed_only_after_next_step_succeeds(
    spark, awkward_dir, tmp_path
):
    stages = StageStore(spark)
    raw_tables = RawTables(spark, awkward_dir)
    for source in (USERS, ANALYTICS):
        stages.write(
            source.name, records.to_typed_records(raw_tables.read(source), source)
        )
    with pytest.raises(FileNotFoundError, match="transactions"):
        transform(stages)
    assert stages.names() == ["analytics", "users"]

    stages.write(
        "transactions", records.to_typed_records(raw_tables.transactions, TRANSACTIONS)
    )
    transform(stages)
    with pytest.raises(ConnectionError):
        load(stages, DisconnectingWarehouse(spark, str(tmp_path)))
    assert stages.names() == ["customers"]

    load(stages, AppendTable(spark, str(tmp_path)))
    assert stages.names() == []


def test_interrupted_run_resumes_without_exports_and_loads_exactly_once(
    spark, awkward_dir, exports, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    target = AppendTable(spark, warehouse_dir)
    initial_settings = RunSettings(
        exports, str(tmp_path), run_time=RUN_TIME, audit=True
    )
    assert EtlRun(spark, initial_settings, target).attempt(until="extract") == [
        "extract"
    ]

    resume_settings = replace(initial_settings, exports={}, run_time=None)
    with pytest.raises(ConnectionError):
        EtlRun(
            spark, resume_settings, DisconnectingWarehouse(spark, warehouse_dir)
        ).attempt()
    run = EtlRun(spark, resume_settings, target)
    assert run.attempt() == ["load"]
    assert run.attempt() == []

    assert run.stages.names() == []
    assert_matches_sql(with_plain_names(target.read()), awkward_dir, CUSTOMER_TABLE_SQL)
    report = {dataset: rest for dataset, *rest in collect_sorted_rows(run.report())}
    assert [report[name][1] for name in ("users", "customers", "warehouse")] == [
        1,
        2,
        3,
    ]
    assert report["warehouse"][2:] == report["customers"][2:]


def test_etl_command_reads_arguments_and_environment_variables(
    spark, awkward_dir, exports, tmp_path, monkeypatch, command
):
    for name, path in exports.items():
        monkeypatch.setenv(f"LEDGERMART_{name.upper()}", path)
    monkeypatch.setenv("LEDGERMART_RUN_TIME", "2022-04-18")
    monkeypatch.setenv("LEDGERMART_TABLE", "overridden")

    assert command("etl", "--warehouse", tmp_path, "--table", "shops") == 0
    loaded_df = AppendTable(spark, str(tmp_path / "shops")).read()
    assert_matches_sql(with_plain_names(loaded_df), awkward_dir, CUSTOMER_TABLE_SQL)


def test_missing_columns_fail_etl_command_before_staging(
    exports, tmp_path, command, caplog
):
    mismatched_paths = {
        **exports,
        "transactions": exports["analytics"],
        "work-dir": tmp_path,
    }
    options = [f"--{name}={path}" for name, path in mismatched_paths.items()]

    assert command("etl", *options, "--warehouse", tmp_path) == 1
    assert "lacks columns: timestamp, data" in caplog.text
    assert not list(tmp_path.rglob("*.parquet"))


def test_failed_process_returns_nonzero_exit_code(exports):
    options = [f"--{name}={path}" for name, path in exports.items()]
    result = subprocess.run(
        [sys.executable, "-m", "ledgermart", "etl", *options],
        cwd=Path(cli.__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=180,
        check=False,
    )
    assert result.returncode == 1
    assert "name a warehouse folder" in result.stderr


def test_extract_command_extracts_json_fields_from_arbitrary_csv(
    spark, tmp_path, command
):
    export_path, specs_path, output_dir = (
        tmp_path / name for name in ("orders.csv", "fields.json", "typed")
    )
    export_path.write_text('n,body\n1,"{""sum"": {""net"": ""2.5""}}"\n')
    specs_path.write_text(
        json.dumps({"net": {"path": ["sum", "net"], "dtype": "double"}})
    )

    assert (
        command("extract", export_path, specs_path, output_dir, "--column", "body") == 0
    )
    assert_same_rows(
        spark.read.parquet(str(output_dir)), [("1", '{"sum": {"net": "2.5"}}', 2.5)]
    )
    assert (
        command("extract", export_path, specs_path, output_dir, "--column", "body") == 1
    )


def test_job_command_accepts_parameters_as_options(
    spark, awkward_dir, tmp_path, command
):
    date_options = ["--first-day", "2021-03-01", "--last-day", "2021-03-02"]
    output_dir = tmp_path / "volumes"

    assert (
        command(
            "job",
            "daily_volume_check",
            awkward_dir,
            *date_options,
            "--result",
            output_dir,
        )
        == 0
    )
    assert spark.read.parquet(str(output_dir)).count() == 2 * len(SOURCES)


def test_every_command_prints_help(capsys):
    subcommands = [
        *(["job", name] for name in cli.JOBS),
        *(["stream", name] for name in cli.STREAMS),
    ]
    for args in [[], ["etl"], ["extract"], ["job"], ["stream"], *subcommands]:
        with pytest.raises(SystemExit, match="0"):
            cli.parse_arguments([*args, "--help"])
        assert capsys.readouterr().out.startswith("usage: ledgermart")
