"""User coverage across the three sources, and column profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.joins import join_on_key
from ledgermart.plans.customers import LEDGER_FIELDS
from ledgermart.sources import records, schemas

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14
_MERGE_GROUPS = 256


def source_coverage(
    raw_transactions: DataFrame, raw_users: DataFrame, raw_analytics: DataFrame
) -> DataFrame:
    """Aggregate user counts, entry counts and amounts by the sources in which each user appears.

    `ledger` is one of: credit (the user is included in the customer table), no_credit, none, or
    no_user (entries with a null user_id).
    """
    ledger = (
        records.documents(raw_transactions, *LEDGER_FIELDS)
        .groupBy("user_id")
        .agg(
            F.expr("any(transaction_type <=> 'credit') AS has_credit"),
            F.expr("count(*) AS entries"),
            F.expr("sum(amount) AS amount"),
        )
    )

    def flag_distinct_users(df: DataFrame, flag_column: str) -> DataFrame:
        return (
            df.select("user_id")
            .dropna()
            .distinct()
            .withColumn(flag_column, F.lit(True))
        )

    profiles = flag_distinct_users(
        records.documents(raw_users, schemas.PROFILE_USER_ID), "has_profile"
    )
    app_users = flag_distinct_users(records.app_events(raw_analytics), "has_analytics")
    ledger_status = F.expr("""CASE WHEN user_id IS NULL THEN 'no_user'
                WHEN has_credit THEN 'credit'
                WHEN NOT has_credit THEN 'no_credit'
                ELSE 'none' END""")
    return (
        join_on_key(ledger, [profiles, app_users], "user_id", how="full")
        .fillna({"has_profile": False, "has_analytics": False, "entries": 0})
        .groupBy(ledger_status.alias("ledger"), "has_profile", "has_analytics")
        .agg(
            F.count("user_id").alias("users"),
            F.sum("entries").alias("entries"),
            F.sum("amount").alias("amount"),
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and approximate distinct counts and min/max per column in a single scan.

    For string columns, min and max refer to string length.
    """
    dtypes = dict(df.dtypes)

    def compute_partial_stats(name: str) -> Column:
        value_expr = f"length(`{name}`)" if dtypes[name] == "string" else f"`{name}`"
        hash_expr = f"nvl2(`{name}`, xxhash64(`{name}`), NULL)"
        return F.expr(
            f"""struct(count(`{name}`) AS filled, min({value_expr}) AS low, max({value_expr}) AS high,
                       hll_sketch_agg({hash_expr}, {SKETCH_BITS}) AS sketch) AS `{name}`"""
        )

    def merge_stats(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("field"),
            F.expr("zeroifnull(sum(_rows)) AS row_count"),
            F.expr(f"zeroifnull(sum(_rows - `{name}`.filled)) AS null_count"),
            F.expr(f"double(min(`{name}`.low)) AS min_value"),
            F.expr(f"double(max(`{name}`.high)) AS max_value"),
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(`{name}`.sketch)) AS distinct_count"
            ),
        )

    # Aggregate in two phases so that no single task reads the sketches of every input partition.
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    partial_stats = df.groupBy(merge_group).agg(
        F.count("*").alias("_rows"), *map(compute_partial_stats, columns)
    )
    profiles = partial_stats.agg(
        F.array([merge_stats(name) for name in columns]).alias("profiles")
    )
    return profiles.select(F.inline_outer("profiles"))
