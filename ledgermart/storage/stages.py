"""Intermediate Parquet datasets passed between the tasks of a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermart.storage.files import (
    SUCCESS_MARKER,
    RunFolder,
    validate_name,
    new_run_id,
)
from ledgermart.storage.workspace import get_shared_root

EXCLUDED_MARKER = "_set_aside"
# Lets readers filter a stage without scanning the wide struct column above.
_RETAINED_MARKER = "_kept"


class StageStore:
    """Stores named datasets in a per-run folder to isolate concurrent runs."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str | None = None,
        run_id: str | None = None,
    ) -> None:
        self.spark = spark
        self.run_id = run_id or new_run_id()
        self.folder = RunFolder(
            spark, work_dir or get_shared_root(spark), "run", self.run_id
        )
        self._schemas: dict[str, StructType] = {}

    def names(self) -> list[str]:
        """Return the names of the committed stages."""
        return self.folder.finished_datasets()

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write or overwrite a stage and return a DataFrame that reads from it.

        Rows with a non-null struct in the EXCLUDED_MARKER column are excluded from the stage.
        Those structs are written to `quarantine/<name>`, which is retained when stages are
        deleted. The input is computed only once.
        """
        has_marker = EXCLUDED_MARKER in rows.columns
        if has_marker:
            rows = rows.withColumn(_RETAINED_MARKER, rows[EXCLUDED_MARKER].isNull())
        self.folder.write_dataset(validate_name(name), rows)
        self._schemas[name] = rows.schema
        if has_marker:
            quarantined_df = (
                self._scan(name)
                .where(f"NOT {_RETAINED_MARKER}")
                .select(f"{EXCLUDED_MARKER}.*")
            )
            self.folder.write_dataset(f"quarantine/{name}", quarantined_df)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a stage, raising FileNotFoundError if it is missing or partially written."""
        rows = self._scan(name)
        return (
            rows.where(_RETAINED_MARKER).drop(_RETAINED_MARKER, EXCLUDED_MARKER)
            if _RETAINED_MARKER in rows.columns
            else rows
        )

    def remove(self, *names: str) -> None:
        """Delete stages that downstream tasks no longer need."""
        for name in names:
            self.folder.remove(name)

    def _scan(self, name: str) -> DataFrame:
        if not self.folder.has(f"{name}/{SUCCESS_MARKER}"):
            raise FileNotFoundError(f"run {self.run_id} has no finished stage {name!r}")
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(f"{self.folder.path}/{name}")
