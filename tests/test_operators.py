"""Test the generic operators against native windows and Python loops on small, skewed tables."""

import random
from collections import Counter
from statistics import median_low

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermart.operators import metrics, ordered, shape
from ledgermart.operators.asof import as_of_join
from ledgermart.operators.joins import skew_safe_join
from ledgermart.operators.ranks import lower_median
from ledgermart.operators.runs import assign_run_ids, aggregate_spans
from tests.comparison import assert_same_rows, get_physical_plan

SCHEMA = "id int, key string, time int, value int"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Generate skewed rows: about a third have the key 'hot' and a sixth have a null key."""
    choice = random.Random(3).choice
    keys = ["hot"] * 20 + [None] * 10 + ['"😀"'] * 5 + [f"k{n}" for n in range(25)]
    times = [None, *range(-300, 300)]
    values = [None, None, *range(-3, 6)]
    return [
        (row_id, choice(keys), choice(times), choice(values)) for row_id in range(3000)
    ]


@pytest.mark.parametrize("keys", [["key"], [], ["key", "value"]], ids=str)
def test_sliced_windows_match_native_windows(spark, skewed, keys):
    df = spark.createDataFrame(skewed, SCHEMA)
    value = F.col("value")
    sparse_id = F.when(F.col("id") % 400 == 0, F.col("id"))
    window = Window.partitionBy(*keys).orderBy("time", "id")
    native_columns = {
        "so_far": F.zeroifnull(F.sum(value).over(window)),
        "total": F.sum(value).over(Window.partitionBy(*keys)),
        "peak": F.max(sparse_id).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "known": F.last(sparse_id, True).over(window),
        "before": F.lag(value).over(window),
        "after": F.lead(value).over(window),
    }
    sliced_df = ordered.add_window_columns(
        df,
        keys,
        ["time", "id"],
        so_far=ordered.running_sum(value),
        total=ordered.group_sum(value),
        peak=ordered.max_before(sparse_id),
        known=ordered.last_non_null(sparse_id),
        before=ordered.lag(value),
        after=ordered.lead(value),
    )
    assert_same_rows(sliced_df, df.withColumns(native_columns))


def test_partition_and_sort_keys_keep_microsecond_precision(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "timestamp_micros(id % 2) AS a",
        "id % 3 AS b",
        "timestamp_micros(-id) AS time",
    )
    numbered_df = ordered.add_window_columns(
        df, ["a", "b"], ["time", "id"], n=ordered.running_sum(F.lit(1))
    )
    assert_same_rows(
        numbered_df.select("id", "n"), [(n, 500 - n // 6) for n in range(3000)]
    )


def test_hot_key_is_split_across_window_partitions(spark, skewed):
    row_number_in_slice = ordered.SlicedWindowFunction(
        within=F.row_number().over,
        summary=F.count("*"),
        across=lambda counts, _: counts,
        combine=lambda local_value, _: local_value,
    )
    df = spark.createDataFrame(skewed, SCHEMA)
    numbered_df = ordered.add_window_columns(
        df, ["key"], ["time", "id"], place=row_number_in_slice
    )
    assert numbered_df.agg(F.max("place")).first()[0] < len(skewed) / 12


def test_lower_medians_are_exact(spark, skewed):
    expected = [("none", None, 0)]
    for key in {row[1] for row in skewed}:
        times = [
            time
            for _, row_key, time, _ in skewed
            if row_key == key and time is not None
        ]
        expected.append((key, median_low(times), len(times)))
    df = spark.createDataFrame([*skewed, (-1, "none", None, None)], SCHEMA)
    assert_same_rows(lower_median(df, ["key"], "time", "median"), expected)


def test_as_of_join_returns_latest_match(spark, skewed):
    left_rows, right_rows = skewed[:400], skewed[400:]

    def find_latest_match(key, time) -> tuple:
        matches = [
            (right_time, right_id, value)
            for right_id, right_key, right_time, value in right_rows
            if None not in (key, time, right_time)
            and right_key == key
            and right_time <= time
        ]
        return max(matches)[1:] if matches else (None, None)

    joined_df = as_of_join(
        spark.createDataFrame(left_rows, SCHEMA),
        spark.createDataFrame(
            right_rows, "fact_id int, key string, time int, fact int"
        ),
        ["key"],
        "time",
        "id",
        "fact_id",
    )
    assert_same_rows(
        joined_df, [(*row, *find_latest_match(*row[1:3])) for row in left_rows]
    )


def test_run_ends_only_when_gap_exceeds_max_gap(spark):
    times_df = spark.sql(
        "SELECT 'k' AS key, explode(array(-21, -10, 0, 0, 10, 21, 22)) AS t"
    )
    spans_df = assign_run_ids(
        aggregate_spans(times_df, "key", F.col("t"), max_gap=10), "key", max_gap=10
    )
    runs_df = spans_df.groupBy("run").agg(F.min("start"), F.max("end"))
    assert_same_rows(runs_df, [(1, -21, -21), (2, -10, 10), (3, 21, 22)])


def test_skew_safe_join_matches_null_keys_and_splits_skewed_partition(spark):
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "8k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    df = session.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 9 = 0, id % 100, NULL) AS key"
    )
    joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])

    rows = joined_df.collect()
    assert Counter(row.key for row in rows) == {row.key: row["count"] for row in rows}
    assert len(rows) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_full_merged_and_single_stage_aggregations_match_sql(spark, skewed):
    metric_specs = [
        metrics.sum_metric("gains", "value").where(F.col("value") > 0),
        metrics.row_count("huge").where(F.col("value") > 100).or_else(0),
        metrics.mean("mean", "value"),
        metrics.least("least", "time"),
        metrics.max_metric("greatest", "time"),
        metrics.first("first", F.col("value"), order="id"),
        metrics.sum_metric("typical", "value").median_over_periods(),
        metrics.period_count("periods", "period"),
    ]
    df = spark.createDataFrame(skewed, SCHEMA).withColumn(
        "period", F.expr("pmod(time, 4)")
    )
    expected_df = spark.sql(
        """SELECT key, sum(value) FILTER (WHERE value > 0), count_if(value > 100), avg(value),
                  min(time), max(time), min_by(value, id), max(typical), count(DISTINCT period)
           FROM {rows} JOIN (
               SELECT key AS same_key, percentile_approx(total, 0.5) AS typical
               FROM (SELECT key, sum(value) AS total FROM {rows} GROUP BY key, period) GROUP BY key
           ) ON key <=> same_key GROUP BY key""",
        rows=df,
    )
    group_keys = ["key", "period"]
    partials_df = metrics.compute_partials(
        df.selectExpr("*", "id % 3 AS piece"), [*group_keys, "piece"], metric_specs
    )
    merged_df = metrics.merge_partials(partials_df, group_keys, metric_specs)

    assert_same_rows(metrics.aggregate(df, "key", metric_specs, "period"), expected_df)
    assert_same_rows(
        metrics.finalize_partials(merged_df, "key", metric_specs), expected_df
    )
    single_stage_df = metrics.aggregate_single_stage(
        df, "key", metric_specs, "period", [None, 0, 1, 2, 3]
    )
    assert_same_rows(single_stage_df, expected_df)


def test_invalid_metric_specs_are_rejected(spark):
    with pytest.raises(ValueError, match="not a plain sum"):
        metrics.mean("mean", "id").median_over_periods()
    with pytest.raises(ValueError, match="need a period"):
        metrics.aggregate(
            spark.range(1), "id", [metrics.sum_metric("t", "id").median_over_periods()]
        )


def test_nest_and_flatten_round_trip(spark):
    flat_df = spark.createDataFrame(
        [(1, 2, "x"), (2, None, None)], "id int, `s.a` int, `s.b` string"
    )
    nested_df = shape.nest_columns(flat_df, "s")

    assert_same_rows(nested_df, [(1, (2, "x")), (2, (None, None))])
    assert shape.flatten_structs(nested_df).dtypes == flat_df.dtypes
    assert_same_rows(shape.flatten_structs(nested_df), flat_df)


def test_columns_are_converted_in_place_by_type_or_function(spark):
    df = spark.createDataFrame(
        [("4.5", "kept", "a"), ("x", "", None)], ["n.m", "other", "text"]
    )
    converted_df = shape.convert_columns(df, {"n.m": "int", "text": F.upper})

    assert converted_df.columns == df.columns
    assert_same_rows(converted_df, [(4, "kept", "A"), (None, "", None)])
