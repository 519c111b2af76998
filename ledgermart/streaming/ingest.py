"""Ingest incoming CSV files into a typed table of ledger changes."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.times import parse_time
from ledgermart.operators.fields import READABLE_COLUMN, extract_json_fields
from ledgermart.quality.quarantine import unreadable_reason
from ledgermart.sources.deliveries import stream_deliveries, parse_file_records
from ledgermart.sources.schemas import DELIVERIES_SCHEMA, TRANSACTIONS
from ledgermart.storage.tables import BatchLog
from ledgermart.storage.workspace import cached
from ledgermart.streaming.base import StreamedTable, drain_batch

_RAW_COLUMNS = ("event_id", "timestamp", "document_id", "operation", "data")
_COLUMNS = {
    "event_id": "string",
    "document_id": "string",
    "operation": "string",
    "changed_at": "timestamp",
    **{spec.name: spec.dtype for spec in TRANSACTIONS.fields},
}


class IngestedTransactions(StreamedTable):
    """Store typed records, deduplicated across files regardless of how late they arrive.

    The deduplication key is a SHA-256 hash of the record's values. The state store holds only these
    hashes, so a micro-batch never has to read the target table. Malformed records are written to
    `quarantine` with their source location and rejection reason.
    """

    inputs: ClassVar = {"deliveries": DELIVERIES_SCHEMA}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items())
        self._table = BatchLog(spark, f"{folder}/transactions", schema)
        string_fields = ", ".join(
            f"{name} string" for name in (*_RAW_COLUMNS, "reason")
        )
        quarantine_schema = f"file_id bigint, record_no bigint, {string_fields}"
        self.quarantine = BatchLog(spark, f"{folder}/quarantine", quarantine_schema)

    def arriving(
        self, name: str, folder: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the CSV files landing in `folder` as a stream of deliveries."""
        return stream_deliveries(self.spark, folder, files_per_batch)

    def prepare(self, files_df: DataFrame) -> DataFrame:
        records_df = parse_file_records(files_df, _RAW_COLUMNS).drop("header", "shape")
        is_readable = F.col(READABLE_COLUMN)
        typed_df = extract_json_fields(
            records_df, TRANSACTIONS.fields, on_unreadable="flag"
        ).withColumns(
            {
                "changed_at": parse_time(F.col("timestamp")),
                "data": F.when(~is_readable, F.col("data")),
            }
        )
        values = F.struct(*_COLUMNS).withField(
            "changed_at", F.unix_micros("changed_at")
        )
        source_location = F.struct("file_id", "record_no")
        dedup_key = F.when(is_readable, F.to_json(values)).otherwise(
            F.to_json(source_location)
        )
        return typed_df.withColumn(
            "digest", F.unhex(F.sha2(dedup_key, 256))
        ).dropDuplicates(["digest"])

    def store(self, df: DataFrame, batch_id: int) -> None:
        with cached(df):
            malformed_df = df.where(f"NOT {READABLE_COLUMN}").withColumn(
                "reason", unreadable_reason()
            )
            self.quarantine.append(malformed_df, batch_id)
            if not self._table.append(df.where(READABLE_COLUMN), batch_id):
                drain_batch(df)

    def read(self) -> DataFrame:
        return self._table.read()
