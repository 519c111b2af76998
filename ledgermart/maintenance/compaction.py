"""Month-partitioned transactions, appended as small files and compacted into user-sorted files."""

from collections.abc import Sequence
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.times import parse_time, utc_date
from ledgermart.maintenance.partitions import MONTHLY_SCHEMA
from ledgermart.operators.joins import skew_safe_join
from ledgermart.session import run_concurrently
from ledgermart.sources import records
from ledgermart.sources.schemas import TRANSACTIONS
from ledgermart.storage.files import Folder, new_run_id
from ledgermart.storage.tables import empty_table
from ledgermart.storage.versions import CommitLog
from ledgermart.storage.workspace import materialize

TARGET_BYTES = 128 * 2**20


class CompactingTransactions:
    """A transactions table whose latest commit lists each month's subfolders, making swaps atomic.

    Replaced subfolders are deleted after the commit if this instance wrote them. Those from earlier
    runs are no longer read, and are left for their owner to clean up.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._data = Folder(spark, f"{path}/data")
        self._commits = CommitLog(spark, path)
        self._committing = Lock()

    def append(self, change_log: DataFrame) -> None:
        """Append all change log entries, including duplicates, as separate files for each day."""
        day = utc_date(parse_time(F.col("timestamp")))
        name = f"appended-{new_run_id()}"
        entries = records.to_typed_records(change_log, TRANSACTIONS).withColumn(
            "day", day
        )
        entries = entries.withColumns(
            dict.fromkeys(("month", "part"), F.trunc("day", "month"))
        )
        self._data.write_dataset(name, entries.hint("rebalance", "day"), "part", "day")
        self._commit(
            {
                path.partition("=")[2]: path
                for path in self._data.names(f"{name}/part=*")
            }
        )

    def compact(self, target_bytes: int = TARGET_BYTES) -> None:
        """Rewrite months with appended files, deduplicated by event, range-partitioned by user."""
        months = self._months()

        def compact_month(month: str) -> None:
            old_folders = months[month]
            name = f"compacted-{new_run_id()}"
            num_files = ceil(sum(map(self._data.size_of, old_folders)) / target_bytes)
            deduplicated_df = self._scan(old_folders).dropDuplicates(["event_id"])
            # Including event_id in the range key lets a skewed user's rows be split across files.
            partitioned_df = deduplicated_df.repartitionByRange(
                num_files, "user_id", "event_id"
            )
            self._data.write_dataset(
                name, partitioned_df.sortWithinPartitions("user_id", "event_id")
            )
            self._commit({month: name}, old_folders)
            for folder in old_folders:
                self._data.discard(folder)

        pending_months = [
            month for month in months if months[month][-1].startswith("appended-")
        ]
        run_concurrently(self._data.spark, compact_month, pending_months)

    def compact_and_report(self, target_bytes: int = TARGET_BYTES) -> DataFrame:
        """Compact and report per month: before/after row and file counts, users and total amount."""
        before_df = materialize(
            self._figures().selectExpr("month", "struct(rows, files) AS before")
        )
        self.compact(target_bytes)
        return skew_safe_join(self._figures(), before_df, ["month"]).selectExpr(
            "month",
            "before.rows AS rows_before",
            "rows AS rows_after",
            "users",
            "amount",
            "before.files AS files_before",
            "files AS files_after",
        )

    def read(self) -> DataFrame:
        """Read all committed entries, with a `month` column derived from their row time."""
        return self._scan(
            [folder for folders in self._months().values() for folder in folders]
        )

    def _figures(self) -> DataFrame:
        return (
            self.read()
            .withColumn("file", F.input_file_name())
            .groupBy("month")
            .agg(
                F.count("*").alias("rows"),
                F.count_distinct("file").alias("files"),
                F.count_distinct("user_id").alias("users"),
                F.sum("amount").alias("amount"),
            )
        )

    def _months(self) -> dict[str, list[str]]:
        return self._commits.latest().get("months", {})

    def _commit(self, added: dict[str, str], replaced: Sequence[str] = ()) -> None:
        with self._committing:
            latest = self._commits.latest()
            months = dict(latest.get("months", {}))
            for month, folder in added.items():
                retained = [
                    name for name in months.get(month, []) if name not in replaced
                ]
                months[month] = [folder, *retained] if replaced else [*retained, folder]
            self._commits.add(latest, months=months)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        spark = self._data.spark
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        if not paths:
            return empty_table(spark, MONTHLY_SCHEMA)
        return spark.read.schema(MONTHLY_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )
