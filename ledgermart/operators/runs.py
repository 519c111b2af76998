"""Group event times into *runs* in which no gap exceeds a threshold (gaps and islands).

Sessions, streaks, bursts and active periods are all runs. Rows are first pre-aggregated to one span
per gap-sized time bucket, since times in the same bucket always belong to the same run. Each key's
window partition then has at most one row per bucket, regardless of its input row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_spans(
    df: DataFrame, key: str, event_time: Column, max_gap: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate rows into spans with `start`, `end` and `extra_aggs`, each within a single run.

    `event_time` must be an integer in the same unit as `max_gap`.
    """
    bucket = (event_time - F.pmod(event_time, F.lit(max_gap + 1).cast("bigint"))).alias(
        "_slot"
    )
    bounds = [F.min(event_time).alias("start"), F.max(event_time).alias("end")]
    return df.groupBy(key, bucket).agg(*bounds, *extra_aggs).drop("_slot")


def assign_run_ids(spans_df: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Add a `run` ID, numbered chronologically from 1 per key. Spans may overlap."""
    window = Window.partitionBy(key).orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_same_run = F.col("start").cast("bigint") - max_prev_end <= max_gap
    flagged_df = spans_df.withColumn("_opens", F.when(is_same_run, 0).otherwise(1))
    return flagged_df.withColumn("run", F.sum("_opens").over(window)).drop("_opens")
