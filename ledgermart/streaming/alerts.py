"""Streaming alert tables that are corrected when late data arrives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    timestamp_or_now,
)
from ledgermart.sources import records, schemas
from ledgermart.storage.tables import DELETED_COLUMN
from ledgermart.streaming.base import AggregatedTable, get_source_schemas
from ledgermart.streaming.state import track_run_changes, deduplicate_events


class EntryBursts(AggregatedTable):
    """Bursts of `min_entries` or more new entries, created at most `max_gap` seconds apart."""

    inputs = get_source_schemas(schemas.TRANSACTIONS)
    keys = ("user_id", "started_at")
    schema = "user_id string, started_at timestamp, ended_at timestamp, entries long, amount double"

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: int = 299, min_entries: int = 5
    ) -> None:
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._min_entries = min_entries

    def prepare(self, transactions_df: DataFrame) -> DataFrame:
        created_df = transactions_df.where("operation = 'CREATE'")
        entries_df = records.documents(
            created_df, schemas.USER_ID, schemas.CREATION_TIME, schemas.AMOUNT
        )
        valid_df = entries_df.dropna(
            subset=["user_id", "creation_timestamp"]
        ).selectExpr(
            "event_id", "user_id", "bigint(creation_timestamp) AS time", "amount"
        )
        runs_df = track_run_changes(
            deduplicate_events(valid_df), self._max_gap, key="start"
        )
        time_cols = {
            "started_at": F.timestamp_seconds("start"),
            "ended_at": F.timestamp_seconds("end"),
        }
        return runs_df.where(F.col("entries") >= self._min_entries).withColumns(
            time_cols
        )


class DormancyAlerts(AggregatedTable):
    """One alert for each period of inactivity longer than `days` in a user's app events.

    The alert following a user's latest event is stored in advance, and `read` returns alerts due
    before `clock` (default: now). Alerts therefore appear even when no new events arrive.
    """

    inputs = get_source_schemas(schemas.ANALYTICS)
    keys = ("user_id", "last_seen")
    schema = (
        "user_id string, last_seen timestamp, alert_at timestamp, returned_at timestamp"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = 30,
        clock: datetime | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self._silence = days * SECONDS_PER_DAY * MICROS_PER_SECOND
        self._clock = clock

    def prepare(self, analytics_df: DataFrame) -> DataFrame:
        events_df = records.parse_user_events(analytics_df).selectExpr(
            "user_id", "unix_micros(row_time) AS time", "double(NULL) AS amount"
        )
        return track_run_changes(events_df, self._silence, key="end").withColumns(
            {
                "last_seen": F.timestamp_micros("end"),
                "alert_at": F.timestamp_micros(F.col("end") + self._silence),
                "returned_at": F.timestamp_micros("next_start"),
            }
        )

    def read(self) -> DataFrame:
        now = timestamp_or_now(self._clock)
        returned_at = F.col("returned_at")
        due_alerts_df = super().read().where(F.col("alert_at") < now)
        return due_alerts_df.withColumn(
            "returned_at", F.when(returned_at < now, returned_at)
        )


class UnsyncedEntries(AggregatedTable):
    """The app's add_entry events with no matching ledger entry created within `tolerance` seconds.

    State is keyed by user and time bucket, with buckets sized to the tolerance. Each key holds the
    bucket's events, the latest entry in that or the previous bucket, and the earliest in that or
    the next. An entry is therefore compared only with nearby events, however late it arrives. An
    event stays in the table until it is matched.
    """

    inputs = get_source_schemas(schemas.ANALYTICS, schemas.TRANSACTIONS)
    keys = ("row_id",)
    schema = "row_id bigint, user_id string, event_time timestamp, app_version string"

    def __init__(self, spark: SparkSession, folder: str, tolerance: int = 60) -> None:
        super().__init__(spark, folder)
        self._tolerance = tolerance

    def prepare(self, analytics_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
        tolerance = self._tolerance
        bucket_width = self._tolerance + 1
        events_df = records.parse_user_events(
            analytics_df.where("event_name = 'add_entry'")
        ).selectExpr(
            "user_id",
            f"floor(unix_seconds(row_time) / {bucket_width}) AS slot",
            "struct(row_id, row_time AS event_time, app_version) AS event",
        )
        entries_df = (
            records.documents(transactions_df, schemas.USER_ID, schemas.CREATION_TIME)
            .selectExpr("user_id", "bigint(creation_timestamp) AS typed_at")
            .dropna()
            .withColumn("own_slot", F.expr(f"floor(typed_at / {bucket_width})"))
            .withColumn("slot", F.expr("explode(sequence(own_slot - 1, own_slot + 1))"))
        )
        combined_df = events_df.unionByName(entries_df, allowMissingColumns=True)
        buckets_df = combined_df.groupBy("user_id", "slot").agg(
            F.expr("collect_list(event) AS events"),
            F.expr(
                f"max(if(own_slot <= slot, typed_at, NULL)) + {tolerance} AS confirmed_until"
            ),
            F.expr(
                f"min(if(own_slot >= slot, typed_at, NULL)) - {tolerance} AS confirmed_from"
            ),
        )
        event_seconds = F.unix_seconds("event_time")
        is_matched = (event_seconds <= F.col("confirmed_until")) | (
            event_seconds >= F.col("confirmed_from")
        )
        return buckets_df.select("*", F.inline("events")).withColumn(
            DELETED_COLUMN, is_matched.eqNullSafe(True)
        )
