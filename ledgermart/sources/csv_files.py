"""Read and write CSV files in the export dialect: a header row, and quotes escaped by doubling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermart.functions.csv_text import (
    close_trailing_quote,
    split_records_universal_newlines,
    split_fields,
    unquote,
)
from ledgermart.functions.text import empty_as_null
from ledgermart.sources.csv_splits import read_records

DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
ROWS_PER_FILE = 250_000


def scan_csv(
    spark: SparkSession,
    path: str,
    view: str | None = None,
    multi_line: bool = True,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory as string columns, optionally registering a temp `view`.

    Files are split across tasks and parsed the same way regardless of size. Quoted content is
    preserved exactly. A header mismatch between files fails the job instead of misaligning
    columns. `position` names an extra column that increases in file and record order.

    `multi_line=False` is faster, but requires one record per line; positions then follow the order
    in which Spark reads the splits.
    """
    reader = spark.read.options(
        **DIALECT, header=True, multiLine=multi_line, enforceSchema=False
    )
    df = reader.csv(path)
    if multi_line and df.columns:
        df = _parse_records(read_records(spark, path), df.schema)
    else:
        df = df.withColumn("_position", F.monotonically_increasing_id())
    df = (
        df.withColumnRenamed("_position", position)
        if position
        else df.drop("_position")
    )
    if view:
        df.createOrReplaceTempView(view)
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files whose names sort in row order."""
    df.write.options(**DIALECT, header=True, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def _parse_records(raw_records: DataFrame, schema: StructType) -> DataFrame:
    exploded = F.posexplode_outer(
        split_records_universal_newlines(F.col("records"))
    ).alias("number", "record")
    expected_names = F.lit([name.lower() for name in schema.names])

    def matches_schema(field: Column, index: Column) -> Column:
        """Check a header field, allowing for the index Spark adds to empty or duplicate names."""
        indexed_name = F.concat(
            F.coalesce(empty_as_null(field), F.lit("_c")), index.cast("string")
        )
        return F.get(expected_names, index).isin(field, indexed_name)

    header = F.transform(split_fields(F.lower("record")), unquote)
    is_data = (
        F.when(F.expr("NOT first OR number > 0"), True)
        .when(F.transform(header, matches_schema) == F.lit([True] * len(schema)), False)
        .otherwise(F.raise_error(F.concat(F.lit("a different header in "), "file")))
    )
    record = close_trailing_quote(F.col("record"))
    fields = F.inline(F.array(F.from_csv(record, schema.toDDL(), DIALECT)))
    return (
        raw_records.select("*", exploded)
        .where(is_data)
        .select(fields, F.expr("position + number - 1 AS _position"))
    )
