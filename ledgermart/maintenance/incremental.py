"""Per-user ledger metrics, updated incrementally from new deliveries without rescanning history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.operators import metrics
from ledgermart.operators.fields import extract_json_fields
from ledgermart.plans import customers
from ledgermart.sources.deliveries import body_digest, parse_file_records
from ledgermart.storage.tables import AppendTable, KeyedTable, empty_table
from ledgermart.storage.workspace import materialize

_COUNTS = ("no_of_credits", "no_of_debits", "no_of_transactions")
_STATE_KEYS = ("user_id", "month")
_ENTRY_SCHEMA = (
    "timestamp string, user_id string, transaction_type string, amount float"
)


class IncrementalMetrics:
    """Metrics stored as partial aggregates: at most 13 rows per user, one per month of the year
    and one for null timestamps. Each batch rewrites only the affected rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._metrics = customers.total_metrics() + customers.monthly_metrics()
        schema = self._partials(empty_table(spark, _ENTRY_SCHEMA)).schema
        self._state = KeyedTable(spark, f"{path}/state", _STATE_KEYS, schema)
        staging_schema = f"{schema.toNullable().toDDL()}, digest string, file_id bigint"
        self._added = AppendTable(spark, f"{path}/added", staging_schema)

    def start_from(self, change_log: DataFrame) -> None:
        """Bootstrap the state from the ledger's history, unless it is already initialised."""
        self._state.merge(
            self._partials(extract_json_fields(change_log, customers.LEDGER_FIELDS)),
            batch=0,
        )

    def add_files(self, files: DataFrame) -> None:
        """Ingest delivered files, skipping duplicates by content digest.

        A batch's file metadata and partial aggregates are staged in one write, then merged into
        the state. Any interrupted merge is completed first, so retrying the same files is safe.
        """
        batch_id = len(self._added.batches()) + 1
        if batch_id > 1 and self._state.last_batch() != batch_id - 1:
            self._merge_added(batch_id - 1)
        unique_digests = files.groupBy(body_digest()).agg(
            F.min("file_id").alias("file_id")
        )
        new_digests = materialize(
            unique_digests.join(self.applied_files(), "digest", "left_anti")
        )
        new_files = files.join(new_digests, "file_id", "left_semi")
        entries = extract_json_fields(
            parse_file_records(new_files, ["timestamp", "data"]),
            customers.LEDGER_FIELDS,
        )
        staged_df = self._partials(entries).unionByName(
            new_digests, allowMissingColumns=True
        )
        self._added.append(staged_df, batch_id)
        self._merge_added(batch_id)

    def applied_files(self) -> DataFrame:
        """Return the digest and ID of each file already merged into the state."""
        merged_df = self._added.read(range((self._state.last_batch() or 0) + 1))
        return merged_df.where("file_id IS NOT NULL").select("digest", "file_id")

    def read(self) -> DataFrame:
        """Return per-user metrics, equivalent to a full recomputation over all ingested data."""
        user_metrics = metrics.finalize_partials(
            self._state.read(), "user_id", self._metrics
        )
        return user_metrics.fillna(0, list(_COUNTS)).select(
            "user_id",
            "amount_of_credits",
            "amount_of_debits",
            *_COUNTS,
            *customers.MONTHLY_METRICS,
        )

    def _merge_added(self, batch_id: int) -> None:
        staged_df = (
            self._added.read([batch_id])
            .where("user_id IS NOT NULL")
            .drop("digest", "file_id")
        )
        partials = self._state.read(matching=staged_df.select(*_STATE_KEYS)).union(
            staged_df
        )
        self._state.merge(
            metrics.merge_partials(partials, _STATE_KEYS, self._metrics), batch_id
        )

    def _partials(self, entries: DataFrame) -> DataFrame:
        keyed_df = entries.where("user_id IS NOT NULL").withColumn(
            "month", customers.month_of_year()
        )
        return metrics.compute_partials(keyed_df, _STATE_KEYS, self._metrics)
