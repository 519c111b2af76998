"""Orchestrate an ETL run that can be resumed after any interruption."""

import json
import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.times import in_utc
from ledgermart.plans.extract import check_header, extract, read_export
from ledgermart.plans.load import load
from ledgermart.plans.transform import CUSTOMERS_STAGE, INPUT_STAGES, transform
from ledgermart.session import run_concurrently
from ledgermart.sources.schemas import SOURCES, Source
from ledgermart.storage.files import Folder, new_run_id
from ledgermart.storage.stages import StageStore
from ledgermart.storage.warehouse import WarehouseTable

TASKS = ("extract", "transform", "load")

_JOURNAL_SCHEMA = """
    task string, attempt int, outputs map<string, struct<row_count: bigint, user_count: bigint>>
"""
_USER_COLUMNS = {source.name: source.user_column for source in SOURCES}
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for an ETL run.

    `exports` maps users, analytics and transactions to CSV paths. Stages, journal and quarantine
    are written under `<work_dir>/run-<run_id>`. If `strict` is set, an unparseable document fails
    the run. If `audit` is set, the journal also records row and distinct user counts for every
    dataset, at the cost of one extra scan each.
    """

    exports: Mapping[str, str]
    work_dir: str
    run_id: str = field(default_factory=new_run_id)
    run_time: datetime | None = None
    strict: bool = False
    multi_line: bool = True
    audit: bool = False


class EtlRun:
    """Runs the ETL tasks in order and records each success in a journal of small JSON files."""

    def __init__(
        self, spark: SparkSession, settings: RunSettings, target: WarehouseTable
    ) -> None:
        self._spark = spark
        self._settings = settings
        self._target = target
        self.stages = StageStore(spark, settings.work_dir, settings.run_id)
        self._journal = Folder(spark, f"{self.stages.folder.path}/journal")

    def attempt(self, until: str = TASKS[-1]) -> list[str]:
        """Run the pending tasks up to and including `until`, and return their names.

        The run time is fixed by the first attempt. Stages are retained until the whole run
        completes, so a task interrupted before its success was recorded can be safely retried.
        """
        attempt_number = next(
            n for n in count(1) if not self._journal.has(f"attempt-{n}.json")
        )
        requested_run_time = in_utc(self._settings.run_time or datetime.now(UTC))
        self._note(
            f"attempt-{attempt_number}", {"run_time": requested_run_time.isoformat()}
        )

        pending = [
            task
            for task in TASKS[: TASKS.index(until) + 1]
            if not self.has_finished(task)
        ]
        for task in pending:
            self._do(task, attempt_number)
        if self.has_finished(TASKS[-1]):
            self.stages.remove(*INPUT_STAGES, CUSTOMERS_STAGE)
        return pending

    def has_finished(self, task: str) -> bool:
        """Return whether any attempt has recorded this task as successful."""
        return self._journal.has(f"{task}.json")

    def report(self) -> DataFrame:
        """Return one row per output dataset with its counts and the task and attempt that wrote it."""
        paths = [
            f"{self._journal.path}/{task}.json"
            for task in TASKS
            if self.has_finished(task)
        ]
        journal_df = self._spark.read.json(paths, _JOURNAL_SCHEMA, multiLine=True)
        datasets = journal_df.selectExpr("*", "explode(outputs) AS (dataset, counts)")
        return datasets.selectExpr(
            "dataset", "task", "attempt AS finished_in", "counts.*"
        )

    def _do(self, task: str, attempt: int) -> None:
        handlers = {
            "extract": self._extract,
            "transform": self._transform,
            "load": self._load,
        }
        _log.info(
            "run %s, attempt %d: starting %s", self._settings.run_id, attempt, task
        )
        start_time = time.monotonic()
        outputs = self._describe(handlers[task]())
        seconds = time.monotonic() - start_time
        self._note(
            task,
            {"task": task, "attempt": attempt, "seconds": seconds, "outputs": outputs},
        )
        _log.info("run %s: %s took %.1f seconds", self._settings.run_id, task, seconds)

    def _extract(self) -> dict[str, DataFrame]:
        spark, settings = self._spark, self._settings
        paths = {source: settings.exports[source.name] for source in SOURCES}

        def stage_source(source: Source) -> DataFrame:
            raw_df = read_export(spark, source, paths[source], settings.multi_line)
            return extract(raw_df, source, self.stages, settings.strict)

        # Validate all three headers before reading any export in full.
        run_concurrently(
            spark, lambda source: check_header(spark, source, paths[source]), SOURCES
        )
        return {
            source.name: df
            for source, df in run_concurrently(spark, stage_source, SOURCES).items()
        }

    def _transform(self) -> dict[str, DataFrame]:
        first_attempt = json.loads(self._journal.read_text("attempt-1.json"))
        run_time = datetime.fromisoformat(first_attempt["run_time"])
        return {CUSTOMERS_STAGE: transform(self.stages, run_time, keep_inputs=True)}

    def _load(self) -> dict[str, DataFrame]:
        load(self.stages, self._target, keep_stage=True)
        return {"warehouse": self._target.read()}

    def _describe(self, datasets: Mapping[str, DataFrame]) -> dict[str, dict[str, int]]:
        if not self._settings.audit:
            return {name: {} for name in datasets}

        def compute_counts(name: str) -> dict[str, int]:
            user_count = F.count_distinct(_USER_COLUMNS.get(name, "user_id")).alias(
                "user_count"
            )
            return (
                datasets[name]
                .agg(F.count("*").alias("row_count"), user_count)
                .first()
                .asDict()
            )

        return run_concurrently(self._spark, compute_counts, datasets)

    def _note(self, name: str, content: Mapping[str, Any]) -> None:
        self._journal.create_text(f"{name}.json", json.dumps(content, indent=2))
