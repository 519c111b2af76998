"""Exact ranks and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.ordered import group_sum, running_sum, add_window_columns


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return rank statistics with one row per group and distinct value.

    `ties` counts rows with that value, `below` rows with a smaller value, and `peers` all rows in
    the group. Null gets an output row but is excluded from all counts. `extra_aggs` are additional
    per-value aggregates. Pre-aggregating collapses even a very frequent value into a single row.
    """
    counts_df = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("ties"), *extra_aggs
    )
    ties = F.col("ties")
    ranked_df = add_window_columns(
        counts_df, keys, [value_col], below=running_sum(ties), peers=group_sum(ties)
    )
    return ranked_df.withColumn("below", F.col("below") - ties)


def median_value(value_col: str) -> Column:
    """Aggregate `rank_values` output to the lower median, the ceil(n/2)-th smallest of n values."""
    return F.max(F.when(F.expr("2 * below < peers"), F.col(value_col)))


def lower_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's lower median as `output_col` and its non-null count as `peers`."""
    ranked_df = rank_values(df, keys, value_col)
    return ranked_df.groupBy(*keys).agg(
        median_value(value_col).alias(output_col), F.max("peers").alias("peers")
    )
