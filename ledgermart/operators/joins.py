"""Helpers for joining DataFrames to per-key aggregates."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_key(
    base_df: DataFrame, other_dfs: Sequence[DataFrame], key: str, how: str = "left"
) -> DataFrame:
    """Join DataFrames with one row per key. For left joins, `base_df` determines the output keys.

    Inputs that were just aggregated by `key` are already partitioned by it and need no shuffle.
    """
    return reduce(lambda acc, df: acc.join(df, key, how), other_dfs, base_df)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which an aggregate grouped by the join keys does not. A null-safe join partitions by
    different expressions than the aggregate, forcing both shuffles so that AQE can split hot keys.
    """
    key_aliases = {key: f"_looked_up_{index}" for index, key in enumerate(keys)}
    join_condition = reduce(
        and_, (F.expr(f"`{key}` <=> {alias}") for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
