"""Versioned tables that are replaced atomically, so readers never see a partial write."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgermart.storage.files import Folder, new_run_id


class CommitLog:
    """A sequence of numbered JSON commit files; the latest describes the table's current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, f"{path}/commits")

    def latest(self) -> dict[str, Any]:
        """Return the latest commit. Its `number` is 0 if the log is empty."""
        names = self._folder.names("*.json")
        return self.numbered(int(names[-1].removesuffix(".json")) if names else 0)

    def numbered(self, number: int) -> dict[str, Any]:
        """Return the commit with the given number."""
        return (
            json.loads(self._folder.read_text(f"{number:010}.json"))
            if number
            else {"number": 0}
        )

    def add(self, after: Mapping[str, Any], **changes: Any) -> None:
        """Commit a copy of `after` with `changes` applied. Fails if a newer commit exists."""
        commit = {**after, **changes, "number": after["number"] + 1}
        self._folder.create_text(
            f"{commit['number']:010}.json", json.dumps(commit, indent=2)
        )


class VersionedTable:
    """A table whose versions are written to separate folders and published by a single commit.

    Previous and rejected versions are retained, so a rollback needs no recomputation.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = Folder(spark, f"{path}/versions")
        self._commits = CommitLog(spark, path)

    def current(self) -> str | None:
        """Return the name of the currently published version, if any."""
        return self._commits.latest().get("version")

    def read(self, version: str | None = None) -> DataFrame:
        """Read a version, defaulting to the current one."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(
                f"no version in {self._versions.path} has been published"
            )
        return self._versions.spark.read.parquet(f"{self._versions.path}/{version}")

    def propose(self, df: DataFrame, prefix: str = "version") -> str:
        """Write an unpublished version and return its name, `<prefix>-<id>`."""
        version = f"{prefix}-{new_run_id()}"
        self._versions.write_dataset(version, df)
        return version

    def note(self, version: str, audit_results: Mapping[str, Any]) -> None:
        """Store audit results alongside a version."""
        self._versions.create_text(
            f"{version}/_audit.json", json.dumps(audit_results, indent=2)
        )

    def publish(self, version: str) -> None:
        """Make a proposed version the current one."""
        latest_commit = self._commits.latest()
        self._commits.add(
            latest_commit, version=version, replaces=latest_commit["number"]
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write and publish a new version, and return a DataFrame that reads from it."""
        version = self.propose(df)
        self.publish(version)
        return self.read(version)

    def roll_back(self) -> None:
        """Roll back to the version that the current one replaced, if any."""
        latest_commit = self._commits.latest()
        if latest_commit.get("replaces"):
            self._commits.add(
                latest_commit, **self._commits.numbered(latest_commit["replaces"])
            )
