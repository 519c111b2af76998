"""A customer table with one row per user, upserted on each run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.times import epoch_seconds, in_utc
from ledgermart.operators.joins import skew_safe_join
from ledgermart.plans.customers import (
    STORED_SCHEMA,
    with_plain_names,
    with_stored_names,
)
from ledgermart.storage.tables import KeyedTable


class MergedCustomers:
    """A table of each user's latest record, first load date and previous transaction count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            f"{STORED_SCHEMA}, first_loaded date, previous_no_of_transactions bigint"
        )
        self._table = KeyedTable(spark, path, ["user_id"], schema)

    def merge(self, customers: DataFrame, run_time: datetime) -> None:
        """Upsert a run's customers. `run_time` identifies the batch, so retries are idempotent."""
        batch_id = epoch_seconds(run_time)
        existing_df = self._table.read().selectExpr(
            "user_id",
            "first_loaded",
            "no_of_transactions AS previous_no_of_transactions",
        )
        joined_df = skew_safe_join(
            with_stored_names(customers), existing_df, ["user_id"], "left"
        )
        first_loaded = F.coalesce("first_loaded", F.lit(in_utc(run_time).date()))
        self._table.merge(joined_df.withColumn("first_loaded", first_loaded), batch_id)

    def read(self) -> DataFrame:
        """Return the current customer table."""
        return with_plain_names(self._table.read())
