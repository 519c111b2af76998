"""Parse the raw logs into the typed records used by all jobs.

Jobs specify the fields they need, and only those are extracted from each document. Every row has
a `row_time`: its time column parsed as a timestamp, or null if missing or invalid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.text import empty_as_null
from ledgermart.functions.times import parse_time
from ledgermart.operators.fields import READABLE_COLUMN, FieldSpec, extract_json_fields
from ledgermart.operators.shape import with_pushdown_barrier, convert_columns
from ledgermart.sources.schemas import Source

LOG_ORDER = ("row_time", "event_id")


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, matching the result of a CSV round trip."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return convert_columns(df, dict.fromkeys(string_columns, empty_as_null))


def to_typed_records(raw_df: DataFrame, source: Source) -> DataFrame:
    """Prepare a source for staging: drop malformed rows and replace `data` with declared fields."""
    df = nullify_empty_strings(raw_df)
    return extract_json_fields(df, source.fields).drop("data") if source.fields else df


def app_events(raw_analytics: DataFrame) -> DataFrame:
    """Return all app events with a parsed `row_time`."""
    return _with_row_time(raw_analytics, "event_timestamp")


def parse_user_events(raw_analytics: DataFrame) -> DataFrame:
    """Return the app events that have both a user ID and a valid timestamp."""
    return drop_null_times(app_events(raw_analytics.where("user_id != ''")))


def documents(log: DataFrame, *specs: FieldSpec) -> DataFrame:
    """Parse a change log into ledger entries or profile snapshots, dropping malformed rows.

    Redelivered duplicates and superseded versions are retained.
    """
    return extract_json_fields(_with_row_time(log, "timestamp"), specs)


def deduplicate_documents(
    log: DataFrame, *specs: FieldSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select `event_id`, the `keep` columns and the fields from `documents`, and deduplicate."""
    field_names = [spec.name for spec in specs]
    return documents(log, *specs).select("event_id", *keep, *field_names).distinct()


def get_first_documents(
    log: DataFrame, limit: int, *specs: FieldSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` distinct documents by `event_id`, avoiding a full parse if possible.

    An upper bound is computed from `event_id` alone and pushed down to the scan. Falls back to
    parsing the whole log only if that range contains too few valid documents.
    """

    def take_first(df: DataFrame) -> DataFrame:
        return (
            deduplicate_documents(df, *specs, keep=keep)
            .orderBy("event_id")
            .limit(limit)
        )

    lowest_ids = log.select("event_id").orderBy("event_id").limit(10 * limit)
    (upper_bound,) = lowest_ids.agg(F.max("event_id")).first()
    candidates = take_first(log.where(F.col("event_id") <= F.lit(upper_bound)))
    return candidates if candidates.count() == limit else take_first(log)


def drop_null_times(df: DataFrame) -> DataFrame:
    """Drop rows with a null `row_time`."""
    return with_pushdown_barrier(df, {"row_time": F.col("row_time")}).where(
        "row_time IS NOT NULL"
    )


def parse_change_log(
    log: DataFrame, *specs: FieldSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract fields from every change log row, adding `readable` and `deleted` flags."""
    return extract_json_fields(log, specs, on_unreadable="flag").select(
        empty_as_null(F.col("document_id")).alias("document_id"),
        parse_time(F.col("timestamp")).alias("row_time"),
        "event_id",
        F.expr("operation <=> 'DELETE' AS deleted"),
        *keep,
        *(spec.name for spec in specs),
        READABLE_COLUMN,
    )


def filter_changes(parsed_log: DataFrame) -> DataFrame:
    """Filter `parse_change_log` output to deletes and valid upserts that have a document ID."""
    return parsed_log.where(
        f"document_id IS NOT NULL AND (deleted OR {READABLE_COLUMN})"
    ).drop(READABLE_COLUMN)


def parse_changes(log: DataFrame, *specs: FieldSpec) -> DataFrame:
    """Parse a change log, keeping deletes and valid upserts that have a document ID."""
    return filter_changes(parse_change_log(log, *specs))


def get_latest_changes(changes: DataFrame, summed: Sequence[str] = ()) -> DataFrame:
    """Return each document's latest change, ordered by `row_time` (nulls first), then `event_id`.

    Uses an aggregation, which reduces hot keys before the shuffle and supports streaming. Columns
    in `summed` are totaled over all of a document's changes.
    """
    value_columns = [
        c for c in changes.columns if c not in ("document_id", *LOG_ORDER, *summed)
    ]
    latest = F.max(F.struct(*LOG_ORDER, *value_columns)).alias("last")
    aggregated = changes.groupBy("document_id").agg(
        latest, *(F.sum(c).alias(c) for c in summed)
    )
    return aggregated.select("document_id", "last.*", *summed)


def get_live_documents(
    log: DataFrame, *specs: FieldSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the current version of every document that has not been deleted."""
    changes = filter_changes(parse_change_log(log, *specs, keep=keep))
    return get_latest_changes(changes).where("NOT deleted").drop("deleted")


def _with_row_time(df: DataFrame, time_column: str) -> DataFrame:
    return nullify_empty_strings(
        df.withColumn("row_time", parse_time(F.col(time_column)))
    )
