"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgermart.storage.files import RunFolder, new_run_id


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermart-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_folder: str | None, prefix: str
) -> str:
    """Return `output_folder` if given, otherwise a new path in the shared folder."""
    return output_folder or f"{get_shared_root(spark)}/{prefix}-{new_run_id()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    return f"{_get_scratch_folder(spark, get_shared_root(spark))}/{new_run_id()}"


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_partitioned(rows: DataFrame, partition_col: str, path: str) -> DataFrame:
    """Like `save`, but partition by a low-cardinality column in a single pass over the rows."""
    rows.write.partitionBy(partition_col).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute an intermediate result once and truncate its lineage.

    The result is written to the shared folder, so it survives executor loss, allows column pruning
    and gives the planner accurate size statistics. It is deleted when the application exits.
    """
    return save(rows, new_scratch_path(rows.sparkSession))


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the rows and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows across actions until the context exits; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_scratch_folder(spark: SparkSession, root: str) -> str:
    folder = RunFolder(spark, root, "scratch", new_run_id())
    folder.remove_at_exit()
    return folder.path
