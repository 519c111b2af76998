"""A table of typed entries that tracks its field specs and supports schema migration."""

import json
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.text import column_named
from ledgermart.operators.fields import FieldSpec
from ledgermart.sources import records
from ledgermart.storage.files import Folder, new_run_id
from ledgermart.storage.versions import CommitLog


class SpecVersionedTable:
    """A table whose commits record both field specs and datasets, so they change atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._data = Folder(spark, f"{path}/data")
        self._commits = CommitLog(spark, path)

    def append(
        self, change_log: DataFrame, specs: Sequence[FieldSpec], load: int
    ) -> None:
        """Deduplicate and append change log entries, unless this `load` ID is already committed."""
        commit = self._commits.latest()
        loads = commit.get("loads", [])
        datasets = commit.get("datasets", [])
        if load in loads:
            return
        if datasets and commit["specs"] != _as_json(specs):
            raise ValueError(
                f"the table in {self._data.path} has other specs; migrate it first"
            )
        df = records.deduplicate_documents(change_log, *specs)
        df = df.select("event_id", F.lit(load).alias("loaded_in"), *_columns(specs))
        if datasets:
            df = self.read().limit(0).unionByName(df, allowMissingColumns=True)
        datasets = [*datasets, self._write(df)]
        self._commits.add(
            commit, specs=_as_json(specs), loads=[*loads, load], datasets=datasets
        )

    def migrate(self, change_log: DataFrame, specs: Sequence[FieldSpec]) -> None:
        """Rewrite the table with new specs; the old version stays readable until the commit.

        Unchanged and renamed fields are copied. The rest are backfilled from `change_log`. If an
        existing field's spec has changed, its old value is kept as `previous_<name>`.
        """
        commit = self._commits.latest()
        if commit["specs"] == _as_json(specs):
            return
        old_specs = [FieldSpec(**spec) for spec in commit["specs"]]
        old_name_by_spec = {replace(spec, name=""): spec.name for spec in old_specs}
        df, columns, backfill_specs = self.read(), [], []
        for spec in specs:
            old_name = old_name_by_spec.get(replace(spec, name=""))
            if old_name is None:
                backfill_specs.append(
                    replace(spec, name=f"_backfilled_{len(backfill_specs)}")
                )
            columns.append(
                column_named(old_name or backfill_specs[-1].name).alias(spec.name)
            )
            if old_name is None and spec.name in df.columns:
                columns.append(column_named(spec.name).alias(f"previous_{spec.name}"))
        if backfill_specs:
            df = df.join(
                records.deduplicate_documents(change_log, *backfill_specs),
                "event_id",
                "left",
            )
        migrated_dataset = self._write(df.select("event_id", "loaded_in", *columns))
        self._commits.add(commit, specs=_as_json(specs), datasets=[migrated_dataset])

    def read(self) -> DataFrame:
        """Return the committed rows, with each row's load ID in `loaded_in`."""
        paths = (
            f"{self._data.path}/{name}" for name in self._commits.latest()["datasets"]
        )
        return self._data.spark.read.parquet(*paths)

    def _write(self, df: DataFrame) -> str:
        dataset_name = new_run_id()
        self._data.write_dataset(dataset_name, df)
        return dataset_name


def _columns(specs: Sequence[FieldSpec]) -> list:
    return [column_named(spec.name) for spec in specs]


def _as_json(specs: Sequence[FieldSpec]) -> list[dict]:
    return json.loads(json.dumps([asdict(spec) for spec in specs], default=str))
