"""Write copies of the source tables with closed accounts' rows removed, plus an audit table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.fields import extract_json_fields
from ledgermart.operators.joins import join_on_key, skew_safe_join
from ledgermart.session import run_concurrently
from ledgermart.sources import records
from ledgermart.sources.schemas import ANALYTICS, TRANSACTIONS, USER_ID, USERS, Source
from ledgermart.storage.workspace import materialize, save

_OWNER_IN_PATH = r"(?s)^users/(.+)/entries\z"
_AUDIT_COUNT_COLUMNS = {
    USERS: "user_rows",
    TRANSACTIONS: "transaction_rows",
    ANALYTICS: "analytics_rows",
}


def find_closed_accounts(raw_users: DataFrame) -> DataFrame:
    """Return the `user_id` and `closed_at` time of accounts whose latest change is a delete."""
    latest_df = records.get_latest_changes(records.parse_changes(raw_users))
    return latest_df.where("deleted").selectExpr(
        "document_id AS user_id", "row_time AS closed_at"
    )


def erase_accounts(
    raw_users: DataFrame,
    raw_analytics: DataFrame,
    raw_transactions: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Write the three filtered tables to `<output_dir>/kept`, then save and return an audit table.

    The audit table goes to `<output_dir>/audit`. A transaction belongs to the user named in its
    document, falling back to the user in its path. The inputs are not modified.
    """
    closed_df = materialize(find_closed_accounts(raw_users))
    raw_tables = {
        USERS: raw_users,
        TRANSACTIONS: raw_transactions,
        ANALYTICS: raw_analytics,
    }

    def erase_from_source(source: Source) -> DataFrame:
        # Anti-join on the row number rather than user_id to avoid skew from large accounts.
        raw_df = raw_tables[source]
        join_key = source.number_column
        matched_df = skew_safe_join(
            _with_owner(raw_df, source), closed_df, ["user_id"], "left_semi"
        )
        erased_df = materialize(matched_df.groupBy(join_key, "user_id").count())
        save(
            raw_df.join(erased_df, join_key, "left_anti"),
            f"{output_dir}/kept/{source.table}.parquet",
        )
        return erased_df.groupBy("user_id").agg(
            F.sum("count").alias(_AUDIT_COUNT_COLUMNS[source])
        )

    counts = run_concurrently(closed_df.sparkSession, erase_from_source, raw_tables)
    return save(
        join_on_key(closed_df, list(counts.values()), "user_id").fillna(0),
        f"{output_dir}/audit",
    )


def _with_owner(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return the raw rows with a `user_id` column identifying the owning account."""
    if source == USERS:
        return raw_df.withColumn("user_id", F.col("document_id"))
    if source == TRANSACTIONS:
        owner = F.coalesce(
            "user_id", F.regexp_extract("parent_path", _OWNER_IN_PATH, 1)
        )
        return extract_json_fields(raw_df, [USER_ID], on_unreadable="flag").withColumn(
            "user_id", owner
        )
    return raw_df
