"""Extract: stage a CSV export as typed Parquet and register it as a temp view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.text import column_named
from ledgermart.operators.fields import READABLE_COLUMN, extract_json_fields
from ledgermart.plans.customers import DEVICE_COLUMNS
from ledgermart.quality.quarantine import unreadable_reason
from ledgermart.sources.csv_files import scan_csv
from ledgermart.sources.schemas import ANALYTICS, TRANSACTIONS, USERS, Source
from ledgermart.storage.stages import EXCLUDED_MARKER, StageStore

# Columns required to build the customer table.
REQUIRED_COLUMNS = {
    USERS: ("data",),
    ANALYTICS: ("user_id", *DEVICE_COLUMNS.values()),
    TRANSACTIONS: ("timestamp", "data"),
}


def check_header(spark: SparkSession, source: Source, path: str) -> None:
    """Raise ValueError if an export is missing a required column. Reads only the header line."""
    columns = {name.lower() for name in scan_csv(spark, path, multi_line=False).columns}
    missing = [name for name in REQUIRED_COLUMNS[source] if name not in columns]
    if missing:
        raise ValueError(
            f"the {source.name} export at {path} lacks columns: {', '.join(missing)}"
        )


def read_export(
    spark: SparkSession, source: Source, path: str, multi_line: bool = True
) -> DataFrame:
    """Read an export and conform it to the source's raw schema.

    Headers are matched case-insensitively. Missing declared columns are filled with nulls, and
    undeclared columns pass through. If the export has no row numbers, increasing but
    non-consecutive ones are assigned in record order.
    """
    csv_df = scan_csv(spark, path, multi_line=multi_line, position="_position")
    columns = {name.lower(): column_named(name) for name in csv_df.columns}
    raw_row_number = columns.pop(source.number_column, columns.pop("_position"))
    null_string = F.lit(None).cast("string")
    declared_cols = [
        columns.pop(name, null_string).alias(name) for name in source.text_columns
    ]
    row_number = raw_row_number.try_cast("bigint").alias(source.number_column)
    return csv_df.select(row_number, *declared_cols, *columns.values())


def extract(
    raw_df: DataFrame, source: Source, stages: StageStore, strict: bool = False
) -> DataFrame:
    """Stage a source with its JSON fields extracted, and register the result as a temp view.

    Rows with an unparseable document are written to the run's quarantine unchanged, along with a
    reason. If `strict` is set, the first such row fails the job instead.
    """
    if not source.fields:
        staged_df = stages.write(source.name, raw_df)
    elif strict:
        typed_df = extract_json_fields(raw_df, source.fields, on_unreadable="fail")
        staged_df = stages.write(source.name, typed_df.drop("data"))
    else:
        staged_df = _stage_readable(raw_df, source, stages)
    staged_df.createOrReplaceTempView(source.name)
    return staged_df


def _stage_readable(raw_df: DataFrame, source: Source, stages: StageStore) -> DataFrame:
    parsed_df = extract_json_fields(raw_df, source.fields, on_unreadable="flag")
    error_record = F.struct(
        *map(column_named, raw_df.columns), unreadable_reason().alias("reason")
    )
    flagged_df = parsed_df.withColumn(
        EXCLUDED_MARKER, F.when(~F.col(READABLE_COLUMN), error_record)
    )
    return stages.write(source.name, flagged_df.drop(READABLE_COLUMN, "data"))
