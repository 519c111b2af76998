"""Define per-key metrics declaratively and compute them in a single scan.

Catalyst does not merge sibling aggregations, so one DataFrame per metric would scan the source once
per metric. Here every metric is built from sums, minima or maxima. These are associative and
commutative, so the same definitions work in batch, incremental and streaming jobs, and map-side
aggregation handles hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.arrays import lower_median_of


@dataclass(frozen=True, eq=False)
class Metric:
    """A per-key metric computed from mergeable partial aggregates.

    `combine` aggregates each of `values` per key, and `finish` computes the final value from the
    results. If `per_period` is set, `finish` receives arrays of per-period results.
    """

    name: str
    combine: Callable[[Column | str], Column]
    values: tuple[Column, ...]
    finish: Callable[..., Column] = lambda result: result
    per_period: bool = False

    @property
    def parts(self) -> list[str]:
        """The column names of this metric's partial aggregates."""
        return [f"{self.name}_{index}" for index in range(len(self.values))]

    def where(self, condition: Column) -> "Metric":
        """Return a copy that aggregates only rows matching `condition`."""
        return replace(
            self, values=tuple(F.when(condition, value) for value in self.values)
        )

    def or_else(self, default: float) -> "Metric":
        """Return a copy that replaces a null result with `default`."""
        return replace(
            self,
            finish=lambda *partials: F.coalesce(self.finish(*partials), F.lit(default)),
        )

    def median_over_periods(self) -> "Metric":
        """Return a metric for the lower median of each key's non-null per-period values."""
        if len(self.values) != 1:
            raise ValueError(
                f"{self.name} is not a plain sum, count, minimum or maximum"
            )
        return replace(self, finish=lower_median_of, per_period=True)


def sum_metric(name: str, column: str) -> Metric:
    """Sum a column's non-null values; null if there are none."""
    return Metric(name, F.sum, (F.col(column),))


def row_count(name: str) -> Metric:
    """Count rows; null if there are none."""
    return Metric(name, F.sum, (F.lit(1),))


def value_count(name: str, column: str) -> Metric:
    """Count a column's non-null values; null if there are no rows."""
    return Metric(name, F.sum, (F.isnotnull(column).cast("int"),))


def mean(name: str, column: str) -> Metric:
    """Average a column's non-null values."""
    return Metric(
        name, F.sum, (F.col(column), F.isnotnull(column).cast("int")), F.try_divide
    )


def least(name: str, column: str) -> Metric:
    """Take the minimum non-null value of a column."""
    return Metric(name, F.min, (F.col(column),))


def max_metric(name: str, column: str) -> Metric:
    """Take the maximum non-null value of a column."""
    return Metric(name, F.max, (F.col(column),))


def first(name: str, value: Column, order: str) -> Metric:
    """Take `value`, even if null, from the first row when sorted by the `order` column."""
    return Metric(
        name, F.min, (F.struct(order, value.alias("value")),), lambda row: row["value"]
    )


def period_count(name: str, period_col: str) -> Metric:
    """Count the distinct non-null values of `period_col`."""
    has_period = F.when(F.isnotnull(period_col), True)
    return Metric(
        name,
        F.max,
        (has_period,),
        lambda flags: F.size(flags).cast("bigint"),
        per_period=True,
    )


def aggregate(
    df: DataFrame, key: str, metrics: Sequence[Metric], period_col: str | None = None
) -> DataFrame:
    """Return one row per key with one column per metric. Per-period metrics need `period_col`."""
    if period_col is not None:
        return finalize_partials(
            compute_partials(df, [key, period_col], metrics), key, metrics
        )
    if any(metric.per_period for metric in metrics):
        raise ValueError("per-period metrics need a period column")
    return _finalize_metrics(compute_partials(df, [key], metrics), key, metrics)


def aggregate_single_stage(
    df: DataFrame,
    key: str,
    metrics: Sequence[Metric],
    period_col: str,
    periods: Sequence,
) -> DataFrame:
    """Compute the result of `aggregate` in one aggregation, with fixed-size streaming state.

    `periods` must list every possible value of `period_col`, including None.
    """
    period_conditions = [F.col(period_col).eqNullSafe(period) for period in periods]

    def build_agg_expr(metric: Metric, value: Column) -> Column:
        if not metric.per_period:
            return metric.combine(value)
        return F.array_compact(
            F.array(
                [
                    metric.combine(F.when(condition, value))
                    for condition in period_conditions
                ]
            )
        )

    agg_exprs = [
        build_agg_expr(metric, value).alias(part)
        for metric in metrics
        for part, value in zip(metric.parts, metric.values)
    ]
    return _finalize_metrics(df.groupBy(key).agg(*agg_exprs), key, metrics)


def compute_partials(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Compute per-group partial aggregates that can be stored and merged later."""
    agg_exprs = [
        metric.combine(value).alias(part)
        for metric in metrics
        for part, value in zip(metric.parts, metric.values)
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def merge_partials(
    partials_df: DataFrame, keys: Sequence[str], metrics: Sequence[Metric]
) -> DataFrame:
    """Merge partial aggregates that belong to the same group."""
    agg_exprs = [
        metric.combine(part).alias(part) for metric in metrics for part in metric.parts
    ]
    return partials_df.groupBy(*keys).agg(*agg_exprs)


def finalize_partials(
    partials_df: DataFrame, key: str, metrics: Sequence[Metric]
) -> DataFrame:
    """Roll up partial aggregates with one row per key and period into final metrics per key."""
    # Each collected list is bounded by the number of periods, regardless of the key's row count.
    agg_exprs = [
        (F.collect_list if metric.per_period else metric.combine)(part).alias(part)
        for metric in metrics
        for part in metric.parts
    ]
    return _finalize_metrics(partials_df.groupBy(key).agg(*agg_exprs), key, metrics)


def _finalize_metrics(
    aggregated_df: DataFrame, key: str, metrics: Sequence[Metric]
) -> DataFrame:
    metric_cols = [
        metric.finish(*map(F.col, metric.parts)).alias(metric.name)
        for metric in metrics
    ]
    return aggregated_df.select(key, *metric_cols)
