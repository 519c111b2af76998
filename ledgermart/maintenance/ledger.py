"""Current-state ledger table, maintained from change data capture (CDC) batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.sources import records, schemas
from ledgermart.storage.tables import AppendTable, KeyedTable

_FIELDS = (
    schemas.USER_ID,
    schemas.CUSTOMER_ID,
    schemas.TRANSACTION_TYPE,
    schemas.AMOUNT,
    schemas.NOTE,
)
_CHANGE_SCHEMA = """
    document_id string, row_time timestamp, event_id bigint, gone boolean, user_id string,
    customer_id string, transaction_type string, amount float, note string
"""


class CurrentLedger:
    """CDC target table that tolerates late, out-of-order and duplicate change events.

    Deleted documents are kept as tombstones (`gone`), so a late-arriving older change cannot
    restore them. A log of ingested events ensures that each is counted exactly once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._taken = AppendTable(spark, f"{path}/taken_changes", _CHANGE_SCHEMA)
        self._documents = KeyedTable(
            spark,
            f"{path}/documents",
            ["document_id"],
            f"{_CHANGE_SCHEMA}, changes bigint",
        )

    def apply(self, change_log: DataFrame) -> None:
        """Merge a change log batch, first completing any interrupted merge."""
        batch_id = len(self._taken.batches())
        if batch_id and self._documents.last_batch() != batch_id - 1:
            self._merge_taken(batch_id - 1)
        changes = records.parse_changes(change_log, *_FIELDS).withColumnRenamed(
            "deleted", "gone"
        )
        # Event IDs increase in arrival order, so a range filter prunes most earlier batches.
        min_id, max_id = change_log.selectExpr("min(event_id)", "max(event_id)").first()
        in_range = F.col("event_id").between(F.lit(min_id), F.lit(max_id))
        ingested_df = self._taken.read().where(in_range)
        new_df = changes.dropDuplicates(["event_id"]).join(
            ingested_df, "event_id", "left_anti"
        )
        self._taken.append(new_df, batch_id)
        self._merge_taken(batch_id)

    def read(self) -> DataFrame:
        """Return the latest state and change count of each non-deleted document."""
        documents = self._documents.read().where("NOT gone")
        fields = [spec.name for spec in _FIELDS]
        changed_at = F.col("row_time").alias("changed_at")
        return documents.select(
            "document_id", "event_id", changed_at, *fields, "changes"
        )

    def _merge_taken(self, batch_id: int) -> None:
        new_df = self._taken.read([batch_id]).withColumn("changes", F.lit(1))
        existing_df = self._documents.read(matching=new_df.select("document_id"))
        merged_df = records.get_latest_changes(
            existing_df.unionByName(new_df), summed=["changes"]
        )
        self._documents.merge(merged_df, batch_id)
