"""Star schema for the ledger: a fact table of live entries with shop, day and kind dimensions.

Surrogate keys are hashes of the natural keys, so they are stable across loads and facts need no
dimension lookup. A hash collision would fail the referential integrity check.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.times import epoch_date
from ledgermart.maintenance.history import profile_periods
from ledgermart.operators.asof import as_of_join
from ledgermart.operators.shape import union_with_label
from ledgermart.reports.bookkeeping import MOVEMENT_FIELDS
from ledgermart.sources import records, schemas
from ledgermart.storage.workspace import materialize

FACT_TABLE = "fact_entries"
DIMENSION_KEYS = {
    "dim_shops": "shop_key",
    "dim_days": "day_key",
    "dim_kinds": "kind_key",
}


def build_star_schema(
    raw_users: DataFrame, raw_transactions: DataFrame
) -> dict[str, DataFrame]:
    """Return the three dimension tables followed by the fact table, keyed by table name.

    Each entry references the SCD2 version of its user's profile that was valid at creation time.
    If there is none, it references a placeholder shop row for that user with version 0.
    """
    versions = profile_periods(raw_users).withColumnRenamed("document_id", "user_id")
    versions = materialize(versions.withColumn("since", F.unix_micros("valid_from")))
    entries = records.get_live_documents(
        raw_transactions, *MOVEMENT_FIELDS, schemas.ENTRY_TYPE, schemas.CREATION_TIME
    )
    joined_df = as_of_join(
        entries.withColumn("time", F.timestamp_seconds("creation_timestamp")),
        versions.selectExpr("user_id", "valid_from AS time", "since", "valid_to"),
        ["user_id"],
        "time",
        row_id="event_id",
        fact_id="since",
    )
    joined_df = joined_df.withColumns(
        {
            "since": F.expr("if(valid_to <= time, NULL, since)"),
            "day": epoch_date("creation_timestamp"),
        }
    )
    keys = {
        "shop_key": _surrogate_key("user_id", "since"),
        "day_key": _surrogate_key("day"),
        "kind_key": _surrogate_key("transaction_type", "type"),
    }
    facts = materialize(joined_df.withColumns(keys))

    shops = versions.select(keys["shop_key"].alias("shop_key"), "*").drop("since")
    placeholders = facts.where("since IS NULL").selectExpr(
        "shop_key", "user_id", "0 AS version"
    )
    return {
        "dim_shops": shops.unionByName(
            placeholders.distinct(), allowMissingColumns=True
        ),
        "dim_days": facts.selectExpr(
            "day_key", "day", "trunc(day, 'month') AS month"
        ).distinct(),
        "dim_kinds": facts.select("kind_key", "transaction_type", "type").distinct(),
        FACT_TABLE: facts.select(
            "document_id", "event_id", *keys, "customer_id", "amount"
        ),
    }


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> None:
    """Raise ValueError unless dimension keys are unique and every fact matches each dimension."""

    def find_invalid_keys(name: str, key: str) -> DataFrame:
        dim_keys = tables[name].selectExpr(f"{key} AS key", "1 AS offered")
        fact_keys = tables[FACT_TABLE].selectExpr(key, "0")
        key_counts = (
            dim_keys.union(fact_keys)
            .groupBy("key")
            .agg(F.sum("offered").alias("found"))
        )
        return key_counts.where("found != 1 OR key IS NULL")

    violations = union_with_label(
        {name: find_invalid_keys(name, key) for name, key in DIMENSION_KEYS.items()},
        "table",
    )
    for table, key, row_count in violations.take(1):
        raise ValueError(f"{table} has {row_count} rows with the key {key}")


def described_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to its dimensions and return the facts with their attributes."""
    facts = tables[FACT_TABLE]
    for name, key in DIMENSION_KEYS.items():
        facts = facts.join(tables[name], key)
    shop_cols = ("shop_key", "user_id", "version", "business_name", "business_type")
    return facts.select(
        "document_id",
        *shop_cols,
        "day",
        "month",
        "transaction_type",
        "type",
        "customer_id",
        "amount",
    )


def _surrogate_key(*columns: str) -> Column:
    """Hash the columns as JSON so that nulls in different columns produce different keys."""
    return F.xxhash64(F.to_json(F.struct(*columns)))
