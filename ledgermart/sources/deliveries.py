"""Parse delivered CSV files, each with its own header, into rows of string columns."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.functions.csv_text import split_fields, split_records, unquote
from ledgermart.functions.text import empty_as_null
from ledgermart.functions.times import utc_month
from ledgermart.operators.shape import convert_columns
from ledgermart.sources.schemas import TRANSACTIONS

LEDGER_COLUMNS = (TRANSACTIONS.number_column, *TRANSACTIONS.text_columns)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in `folder` into the deliveries schema, using path hashes as file IDs."""
    return _as_deliveries(spark.read.format("binaryFile").load(folder))


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of `read_deliveries`."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _as_deliveries(reader.load(folder))


def split_by_landing_month(files: DataFrame) -> Iterator[DataFrame]:
    """Yield each landing month's files in order, using range filters to allow data skipping."""
    landed_at = F.col("landed_at")
    months = files.select(utc_month(landed_at).alias("month")).distinct()
    for (month,) in months.sort("month").collect():
        if month is None:
            yield files.where(landed_at.isNull())
            continue
        start = datetime.combine(month, time(), UTC)
        end = (start + timedelta(days=31)).replace(day=1)
        yield files.where((landed_at >= start) & (landed_at < end))


def body_digest() -> Column:
    """Return the SHA-256 digest of a file's body, used to compare files by content."""
    return F.sha2("body", 256).alias("digest")


def parse_file_records(
    files: DataFrame,
    columns: Sequence[str] = LEDGER_COLUMNS,
    keep: Sequence[str] = ("file_id",),
    spread: bool = False,
) -> DataFrame:
    """Parse each file's `body` into one row per record, passing through the `keep` columns.

    `record_no` is the 1-based record number within the file and `header` lists its column names.
    Each of `columns` is read from the first header field of that name, and is null if empty or
    missing. `shape` is ok, short or long, based on the record's field count relative to the header.

    Each body is read once. If a few files hold most records, set `spread` to repartition the
    records before parsing their fields and avoid skew; otherwise there is no shuffle.
    """
    records = _split_records(files, keep)
    if spread:
        records = records.repartition(*keep, "pos")
    with_fields = records.withColumn("fields", split_fields(F.col("record")))

    def get_field(name: str) -> Column:
        position = F.array_position("header", name).cast("int") - 1
        return F.get("fields", position).alias(name)

    shape = F.expr(
        "CASE sign(size(fields) - size(header)) WHEN 0 THEN 'ok' WHEN 1 THEN 'long' "
        "ELSE 'short' END AS shape"
    )
    record_no = F.expr("pos + 1L AS record_no")
    projected = with_fields.select(
        *keep, record_no, "header", *map(get_field, columns), shape
    )
    unquoted = convert_columns(projected, dict.fromkeys(columns, unquote))
    return convert_columns(unquoted, dict.fromkeys(columns, empty_as_null))


def _split_records(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode files into one row per `record`, with its index `pos` and the file's `header`."""
    lines = F.col("lines")
    with_header = files.select(
        *keep, split_records(F.col("body")).alias("lines")
    ).select(
        *keep,
        F.transform(split_fields(F.get(lines, 0)), unquote).alias("header"),
        F.slice(lines, 2, F.size(lines)).alias("lines"),
    )
    # An inner explode would make Catalyst split every body a second time to filter out empty files.
    records = with_header.select(
        *keep, "header", F.posexplode_outer(lines).alias("pos", "record")
    )
    return records.where("record IS NOT NULL")


def _as_deliveries(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS landed_at",
        "make_valid_utf8(string(content)) AS body",
    )
