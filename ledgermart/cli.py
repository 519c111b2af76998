"""Command-line interface: `etl`, `extract`, `job <name>` and `stream <name>`."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgermart.documents import jobs as documents
from ledgermart.maintenance import jobs as maintenance
from ledgermart.models import jobs as models
from ledgermart.operators.fields import extract_json_fields, build_field_specs
from ledgermart.plans import jobs as plans
from ledgermart.plans.customers import SPLIT_COLUMN
from ledgermart.plans.run import TASKS, EtlRun, RunSettings
from ledgermart.quality import jobs as quality
from ledgermart.reports import jobs as reports
from ledgermart.session import build_session
from ledgermart.sources import jobs as sources
from ledgermart.sources.csv_files import scan_csv
from ledgermart.sources.schemas import SOURCES
from ledgermart.storage.files import new_run_id
from ledgermart.storage.warehouse import open_warehouse_table
from ledgermart.storage.workspace import get_shared_root
from ledgermart.streaming.alerts import DormancyAlerts, EntryBursts, UnsyncedEntries
from ledgermart.streaming.balances import AccountBalances
from ledgermart.streaming.base import StreamedTable
from ledgermart.streaming.customers import CustomerTable, OpenAccounts
from ledgermart.streaming.daily_totals import DailyTotals
from ledgermart.streaming.ingest import IngestedTransactions

JOBS = {
    name: job
    for module in (plans, sources, documents, quality, maintenance, reports, models)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
STREAMS = {
    "file_ingest": IngestedTransactions,
    "customer_table": CustomerTable,
    "daily_gmv": DailyTotals,
    "user_state": OpenAccounts,
    "entry_bursts": EntryBursts,
    "unsynced_entries": UnsyncedEntries,
    "dormancy_alerts": DormancyAlerts,
    "account_balances": AccountBalances,
}

# Parameters of these types are exposed as CLI options; others can only be set from Python.
_OPTION_TYPES = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}

_log = logging.getLogger("ledgermart")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        options.run(build_session(f"ledgermart {options.command}"), options)
    except Exception:
        _log.exception("%s failed", options.command)
        return 1
    return 0


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse CLI arguments into options; `options.run(spark, options)` runs the command."""
    parser = argparse.ArgumentParser(prog="ledgermart")
    subparsers = parser.add_subparsers(dest="command", required=True)
    _define_etl(
        subparsers.add_parser(
            "etl", help="load the customer table from three CSV exports"
        )
    )
    _define_extract(
        subparsers.add_parser("extract", help="expand the JSON in any CSV export")
    )
    _define_jobs(
        subparsers.add_parser("job", help="run a job on a folder of raw tables")
    )
    _define_streams(
        subparsers.add_parser("stream", help="keep a table current as files arrive")
    )
    return parser.parse_args(argv)


def _define_etl(parser: argparse.ArgumentParser) -> None:
    def add_option(
        name: str, help_text: str, required: bool = False, default=None, **kwargs
    ) -> None:
        env_var = f"LEDGERMART_{name.upper().replace('-', '_')}"
        value = os.environ.get(env_var, default)
        is_required = required and value is None
        parser.add_argument(
            f"--{name}",
            default=value,
            required=is_required,
            help=f"{help_text} (${env_var})",
            **kwargs,
        )

    for source in SOURCES:
        add_option(
            source.name,
            f"the {source.name} export, a CSV file or folder",
            required=True,
        )
    add_option(
        "warehouse",
        "the folder to load into, unless LEDGERMART_JDBC_URL names a database",
    )
    add_option("table", "the table to append to", default="customers")
    add_option(
        "work-dir",
        "the folder for stages and quarantine; by default spark.checkpoint.dir",
    )
    add_option(
        "run-id", "give the id of a stopped run to resume it", default=new_run_id()
    )
    add_option(
        "run-time",
        "the time that ages count to; by default now",
        type=datetime.fromisoformat,
    )
    parser.add_argument(
        "--until", choices=TASKS, default=TASKS[-1], help="stop after this task"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail at an unreadable document"
    )
    parser.add_argument(
        "--single-line", action="store_true", help="no value holds a line break"
    )
    parser.add_argument(
        "--audit", action="store_true", help="note row counts in the journal"
    )
    parser.set_defaults(run=_run_etl)


def _run_etl(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = RunSettings(
        exports={source.name: getattr(options, source.name) for source in SOURCES},
        work_dir=options.work_dir or get_shared_root(spark),
        run_id=options.run_id,
        run_time=options.run_time,
        strict=options.strict,
        multi_line=not options.single_line,
        audit=options.audit,
    )
    target = open_warehouse_table(spark, options.table, options.warehouse, SPLIT_COLUMN)
    EtlRun(spark, settings, target).attempt(options.until)


def _define_extract(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("export", help="a CSV file or folder")
    parser.add_argument(
        "fields", type=Path, help="a JSON file with each field's path and dtype"
    )
    parser.add_argument("result", help="the Parquet folder to create")
    parser.add_argument(
        "--column", default="data", help="the column that holds the documents"
    )
    parser.add_argument(
        "--on-unreadable", choices=("fail", "drop", "flag"), default="fail"
    )
    parser.set_defaults(run=_run_extract)


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    specs = build_field_specs(json.loads(options.fields.read_text(encoding="utf-8")))
    extracted_df = extract_json_fields(
        scan_csv(spark, options.export), specs, options.column, options.on_unreadable
    )
    extracted_df.write.parquet(options.result)


def _define_jobs(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="name", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(job))
        subparser.add_argument("data_dir", help="the folder of raw Parquet tables")
        subparser.add_argument(
            "--result", help="a Parquet folder to create; else rows are shown"
        )
        subparser.set_defaults(
            run=partial(_run_job, job),
            parameters=_add_parameter_options(subparser, job),
        )


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    result_df = job(spark, options.data_dir, **_get_parameter_values(options))
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _define_streams(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="name", required=True)
    for name, table_cls in STREAMS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(table_cls))
        subparser.add_argument(
            "folder", help="the folder for the table and its checkpoint"
        )
        for source in table_cls.inputs:
            subparser.add_argument(
                f"--{source}", required=True, help="the folder where they land"
            )
        subparser.add_argument(
            "--every", help="keep running, with a batch every '1 minute' or so"
        )
        subparser.add_argument("--files-per-batch", type=int)
        param_names = _add_parameter_options(subparser, table_cls)
        subparser.set_defaults(
            run=partial(_run_stream, table_cls), parameters=param_names
        )


def _run_stream(
    kind: type[StreamedTable], spark: SparkSession, options: argparse.Namespace
) -> None:
    table = kind(spark, options.folder, **_get_parameter_values(options))
    streams = [
        table.arriving(source, getattr(options, source), options.files_per_batch)
        for source in kind.inputs
    ]
    table.start(*streams, every=options.every).awaitTermination()


def _get_help_kwargs(target: Callable) -> dict[str, str]:
    description = inspect.getdoc(target)
    return {"help": description.partition("\n")[0], "description": description}


def _add_parameter_options(
    parser: argparse.ArgumentParser, target: Callable
) -> list[str]:
    """Add CLI options for the optional parameters of a job or stream and return their names."""
    exposed_params = [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.default is not parameter.empty
        and parameter.annotation in _OPTION_TYPES
    ]
    for parameter in exposed_params:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_OPTION_TYPES[parameter.annotation],
            default=parameter.default,
            help="default: %(default)s",
        )
    return [parameter.name for parameter in exposed_params]


def _get_parameter_values(options: argparse.Namespace) -> dict:
    return {name: getattr(options, name) for name in options.parameters}
