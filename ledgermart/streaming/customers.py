"""Streaming tables for customer metrics and current user profiles."""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.times import days_before, in_utc, utc_date
from ledgermart.operators.metrics import aggregate_single_stage
from ledgermart.plans import customers
from ledgermart.sources import records, schemas
from ledgermart.streaming.base import AggregatedTable, get_source_schemas

_MONTHS_OF_YEAR = (None, *range(1, 13))


class CustomerTable(AggregatedTable):
    """Compute the batch job's metrics in one streaming aggregation with fixed-size state per user.

    Each micro-batch updates state and writes rows only for the users it contains. The
    `days_since_*` columns are stored relative to that batch's run time; `read` adjusts them for
    all users to `run_time`, which defaults to the current time.
    """

    inputs = get_source_schemas(*schemas.SOURCES)
    keys = ("user_id",)
    schema = customers.STORED_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, run_time: datetime | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._run_time = run_time

    def prepare(
        self, users_df: DataFrame, analytics_df: DataFrame, transactions_df: DataFrame
    ) -> DataFrame:
        entries_df = records.documents(transactions_df, *customers.LEDGER_FIELDS)
        snapshots_df = records.to_typed_records(
            users_df, schemas.USERS
        ).withColumnRenamed("id", "user_id")
        sources = [
            (
                entries_df.withColumn("month", customers.month_of_year()),
                customers.total_metrics() + customers.monthly_metrics(),
            ),
            (snapshots_df, customers.snapshot_metrics()),
            (
                records.to_typed_records(analytics_df, schemas.ANALYTICS),
                [customers.device_metric()],
            ),
        ]
        tagged_dfs, metrics = [], []
        for source_index, (source_df, source_metrics) in enumerate(sources):
            tagged_dfs.append(source_df.withColumn("source", F.lit(source_index)))
            metrics += [
                metric.where(F.col("source") == source_index)
                for metric in source_metrics
            ]
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        )
        return aggregate_single_stage(
            union_df, "user_id", metrics, "month", _MONTHS_OF_YEAR
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        run_time = self._run_time or datetime.now(UTC)
        enriched_df = customers.with_profile_ages(df.select("*", "device.*"), run_time)
        super().store(
            customers.with_stored_names(customers.apply_publishing_rules(enriched_df)),
            batch_id,
        )

    def read(self) -> DataFrame:
        run_time = in_utc(self._run_time or datetime.now(UTC))
        elapsed_days = days_before(run_time, utc_date("created_at"))
        age_columns = ("days_since_last_activity", "days_since_signup")
        updated_columns = {name: F.col(name) + elapsed_days for name in age_columns}
        updated_columns["created_at"] = F.when(F.isnotnull("created_at"), run_time)
        return customers.with_plain_names(super().read()).withColumns(updated_columns)


class OpenAccounts(AggregatedTable):
    """Maintain the current profile of every open account.

    The state store holds each account's latest change, including deletes, so a late-arriving
    older change cannot overwrite a newer one or reopen a closed account.
    """

    inputs = get_source_schemas(schemas.USERS)
    keys = ("document_id",)
    schema = """document_id string, event_id bigint, changed_at timestamp, business_name string,
                business_type string, rating float, user_last_activity timestamp"""

    def prepare(self, users_df: DataFrame) -> DataFrame:
        fields = (schemas.BUSINESS_NAME, schemas.BUSINESS_TYPE, schemas.RATING)
        latest_df = records.get_latest_changes(
            records.parse_changes(users_df, *fields, schemas.LAST_ACTIVITY)
        )
        return latest_df.withColumnRenamed("row_time", "changed_at").withColumn(
            "user_last_activity", F.timestamp_seconds("user_last_activity")
        )
