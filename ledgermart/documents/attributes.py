"""Flatten open accounts into attribute rows for sinks that do not support nested data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.documents.flatten import flatten_by_path
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize


def account_attributes(
    raw_users: DataFrame,
    raw_transactions: DataFrame,
    profile_prefix: str,
    entry_prefix: str,
    separator: str,
) -> DataFrame:
    """Flatten each account's current profile and latest live entry into prefixed attributes.

    To avoid name collisions between the two documents, neither prefix should start with the other.
    """
    profiles = records.get_live_documents(raw_users, keep=["data"]).selectExpr(
        "document_id AS user_id", "data"
    )
    profiles = materialize(profiles)
    latest_entries = (
        records.get_live_documents(raw_transactions, schemas.USER_ID, keep=["data"])
        .groupBy("user_id")
        .agg(F.max_by("data", F.struct(*records.LOG_ORDER)).alias("data"))
        .join(profiles, "user_id", "left_semi")
    )
    return flatten_by_path(
        profiles, ["user_id"], separator, prefix=profile_prefix
    ).union(
        flatten_by_path(latest_entries, ["user_id"], separator, prefix=entry_prefix)
    )
