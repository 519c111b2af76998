"""Skew-safe window functions for groups of any size.

Spark processes each window partition in a single task, which fails when one user has a third of
the rows or the window spans the whole table. `add_window_columns` samples the data to find large
groups and range-partitions them by sort key into *slices* of similar size. Each slice is a separate
window partition, and state carried over from other slices (such as totals or last values) comes
from one summary row per slice.

Sampling only affects how work is distributed: the result does not depend on the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ledgermart.operators.shape import with_pushdown_barrier
from ledgermart.storage.workspace import materialize_and_measure

SLICES_PER_PARTITION = 4
MAX_SLICES = 8_000
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True, eq=False)
class SlicedWindowFunction:
    """A window function that can be computed per slice and then merged.

    `within` evaluates it inside a slice, and `summary` aggregates a slice. `across` computes the
    carryover using a window over the group's summaries, and `combine` merges that carryover with
    the result of `within`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the group's cumulative sum through the current row, treating nulls as 0."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_cumulative_frame(window, -1)),
        combine=lambda local, carryover: F.zeroifnull(local) + F.zeroifnull(carryover),
    )


def group_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum over the entire group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        combine=lambda local, group_total: F.coalesce(group_total, local),
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Return the maximum non-null value over the group's preceding rows."""
    return SlicedWindowFunction(
        within=lambda window: F.max(value).over(_cumulative_frame(window, -1)),
        summary=F.max(value),
        across=lambda maxima, window: F.max(maxima).over(_cumulative_frame(window, -1)),
        combine=F.greatest,
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the group's last non-null value through the current row (forward fill)."""
    return SlicedWindowFunction(
        within=lambda window: F.last(value, True).over(_cumulative_frame(window, 0)),
        summary=F.max_by(value, F.when(value.isNotNull(), F.col("_place"))),
        across=lambda last_values, window: F.last(last_values, True).over(
            _cumulative_frame(window, -1)
        ),
        combine=F.coalesce,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for the first row in the group."""
    return _build_offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row in the group."""
    return _build_offset_function(value, F.lead, F.min_by)


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **columns: SlicedWindowFunction,
) -> DataFrame:
    """Add window columns partitioned by `keys`, or over the whole table if `keys` is empty.

    `order` sorts ascending with nulls first and must be unique within each group. The input is
    materialized eagerly when this is called, and its rows are then shuffled once.
    """
    input_df, num_rows = materialize_and_measure(df, F.count("*"))
    group_key = F.struct(*keys) if keys else F.lit(0)
    sort_key = F.struct(group_key.alias("group"), F.struct(*order).alias("order"))
    input_df = input_df.withColumn("_place", sort_key)
    boundaries = _choose_slice_boundaries(input_df, num_rows)

    if not boundaries:
        group_window = Window.partitionBy("_place.group").orderBy(*order)
        window_cols = {
            name: func.combine(func.within(group_window), F.lit(None))
            for name, func in columns.items()
        }
        return input_df.withColumns(window_cols).drop("_place")

    sliced_df = _assign_slice_ids(input_df, boundaries)
    carryover_df = _compute_slice_carryover(sliced_df, boundaries, columns)
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    window_cols = {
        name: func.combine(func.within(slice_window), F.col(f"_carried_{name}"))
        for name, func in columns.items()
    }
    # The join and the window share the same shuffle.
    joined_df = sliced_df.join(carryover_df.hint("shuffle_hash"), "_slice", "left")
    return joined_df.withColumns(window_cols).drop("_place", *carryover_df.columns)


def _choose_slice_boundaries(df: DataFrame, num_rows: int) -> list[str]:
    """Return sorted, evenly spaced boundaries as JSON for groups larger than one slice."""
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES) * SAMPLES_PER_SLICE
    )
    # JSON truncates timestamps, so sort the keys as `_boundaries_literal` will deserialize them.
    round_tripped_key = F.from_json(
        F.to_json("_place"), ArrayType(df.schema["_place"].dataType)
    )[0]
    sample = (
        df.select("_place")
        .sample(min(1.0, sample_size / max(num_rows, 1)), seed=1)
        .select(round_tripped_key.alias("place"))
        .orderBy("place")
        .limit(2 * sample_size)
        .selectExpr("to_json(struct(place.group)) AS group", "to_json(place) AS place")
        .collect()
    )
    candidates = sample[::SAMPLES_PER_SLICE]
    return [
        curr.place for prev, curr in pairwise(candidates) if prev.group == curr.group
    ]


def _assign_slice_ids(df: DataFrame, boundaries: Sequence[str]) -> DataFrame:
    """Add `_slice`: an increasing non-negative ID for split groups, a negative hash for others."""
    # Binary search for `_passed`, the number of boundaries before the row. Use one projection per
    # level so that Spark can compile it.
    search_df = df.withColumn("_passed", F.lit(0))
    boundary_index = F.col("_passed")
    for power in reversed(range(len(boundaries).bit_length())):
        pivots = _boundaries_literal(boundaries[2**power - 1 :: 2 ** (power + 1)], df)
        is_after_pivot = F.when(
            F.get(pivots, boundary_index) < F.col("_place"), 1
        ).otherwise(0)
        search_df = search_df.withColumn("_passed", 2 * boundary_index + is_after_pivot)

    # The range between two boundaries can hold the end of one large group and the start of the
    # next, so each range gets two slice IDs.
    boundary_groups = _boundaries_literal(boundaries, df)["group"]
    group_key = F.col("_place.group")
    slice_id = (
        F.when(
            F.get(boundary_groups, boundary_index - 1) == group_key, 2 * boundary_index
        )
        .when(
            F.get(boundary_groups, boundary_index) == group_key, 2 * boundary_index + 1
        )
        .otherwise(-1 - F.shiftrightunsigned(F.xxhash64(group_key), 1))
    )
    return with_pushdown_barrier(search_df, {"_slice": slice_id}).drop("_passed")


def _compute_slice_carryover(
    sliced_df: DataFrame,
    boundaries: Sequence[str],
    columns: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Return one row per slice of a split group, with the carryover from its other slices."""
    boundary_index = F.expr("int((_slice - 1) DIV 2)")
    group_key = F.get(
        _boundaries_literal(boundaries, sliced_df)["group"], boundary_index
    )
    summary_window = Window.partitionBy(group_key).orderBy("_slice")
    summary_cols = [func.summary.alias(name) for name, func in columns.items()]
    carryover_cols = [
        func.across(F.col(name), summary_window).alias(f"_carried_{name}")
        for name, func in columns.items()
    ]
    return (
        sliced_df.where("_slice >= 0")
        .groupBy("_slice")
        .agg(*summary_cols)
        .select("_slice", *carryover_cols)
    )


def _boundaries_literal(boundaries: Sequence[str], df: DataFrame) -> Column:
    """Parse JSON boundaries into a constant array whose element type matches `_place` in `df`."""
    return F.from_json(
        F.lit(f"[{','.join(boundaries)}]"), ArrayType(df.schema["_place"].dataType)
    )


def _build_offset_function(
    value: Column, offset_func: Callable, summary_func: Callable
) -> SlicedWindowFunction:
    # Wrap in a struct to distinguish a null value from having no adjacent row in the slice.
    wrapped = F.struct(value.alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_func(wrapped).over(window),
        summary=summary_func(wrapped, "_place"),
        across=lambda summaries, window: offset_func(summaries).over(window),
        combine=lambda local, carryover: F.coalesce(local, carryover)["value"],
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
