"""Store a corpus as bucketed shards so results can be joined back without shuffling the text.

Corpus-wide operators read the text, shuffle small records, and then read the text again. Joining
on ids would shuffle all text each time. Instead, the documents are written once, with no shuffle,
to a bucketed table in shared storage, and only the other side of each join is shuffled. The stored
copy also gives each row a stable identity independent of its id, and survives executor loss.

A *place* is the global id of a row or line: the shard number in the high bits and the index within
the shard in the low bits.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgermart.llm.documents import MAX_DOC_ID, PassthroughColumns
from ledgermart.llm.words import TextBuffer
from ledgermart.storage.files import new_run_id
from ledgermart.storage.workspace import new_scratch_path

SHARD_BYTES = 2**23

_INDEX_BITS = 28
_SHARDS_PER_PARTITION = 2**13
# Per-row overhead added to the text size, which caps the number of rows per shard.
_ROW_BYTES = 64
# Spark's default for spark.sql.sources.bucketing.maxBuckets.
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class Shard:
    """The rows of one shard, in a stable order."""

    number: int
    rows: pa.Table

    def texts(self) -> TextBuffer:
        """Return the `text` column as a `TextBuffer`."""
        return TextBuffer.of(self.rows["text"])

    def seniority(self) -> np.ndarray:
        """Return the document ids as sort keys, with nulls ordered last."""
        return self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()

    def places(self, indices: np.ndarray) -> np.ndarray:
        """Convert shard-local row or line indices to global ids."""
        return (self.number << _INDEX_BITS) + indices


def shard_of(global_ids: np.ndarray | Column) -> np.ndarray | Column:
    """Extract the shard number from each global id."""
    if isinstance(global_ids, Column):
        return F.shiftright(global_ids, _INDEX_BITS).alias("shard")
    return global_ids >> _INDEX_BITS


def index_of(global_ids: np.ndarray) -> np.ndarray:
    """Extract the shard-local index from each global id."""
    return global_ids & (2**_INDEX_BITS - 1)


class ShardedCorpus:
    """Documents stored in shards of about `shard_bytes` of text. Longer documents are not split."""

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> None:
        self.carried = PassthroughColumns(docs)
        observation = Observation()
        total_bytes = F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes")
        df = self.carried.rows.observe(observation, total_bytes)
        schema = df.withColumns(
            {"shard": F.lit(0).cast("long"), "row": F.lit(0)}
        ).schema
        self._rows = _store_bucketed(
            df.mapInArrow(partial(_number_rows, shard_bytes), schema.toNullable())
        )
        self.text_bytes: int = observation.get["bytes"]

    def buckets(self, bytes_per_bucket: int) -> int:
        """Return the bucket count at which each bucket covers about `bytes_per_bucket` of text."""
        return 1 + self.text_bytes // bytes_per_bucket

    def map(self, func: Callable[[Shard], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each shard, passing only the `doc_id` and `text` columns."""

        def process_group(rows):
            return func(_as_shard(rows))

        return self._grouped(whole_rows=False).applyInArrow(process_group, schema)

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[Shard, pa.Table], pa.Table],
        schema: str,
        whole_rows: bool = False,
    ) -> DataFrame:
        """Cogroup the corpus with `messages` on `shard` and apply `func` to each shard."""

        def process_cogroup(rows, shard_messages):
            return func(_as_shard(rows), shard_messages)

        # Re-alias the key to avoid an ambiguous reference when `messages` derives from the corpus.
        grouped_messages = messages.withColumn("shard", F.col("shard")).groupBy("shard")
        return (
            self._grouped(whole_rows)
            .cogroup(grouped_messages)
            .applyInArrow(process_cogroup, schema)
        )

    def _grouped(self, whole_rows: bool):
        df = (
            self._rows
            if whole_rows
            else self._rows.select("doc_id", "text", "shard", "row")
        )
        return df.groupBy("shard")


def _number_rows(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_shard = TaskContext.get().partitionId() * _SHARDS_PER_PARTITION
    byte_offset = row_offset = 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + np.int64(
            _ROW_BYTES
        )
        shards = (
            (byte_offset + np.cumsum(sizes) - sizes)
            // shard_bytes
            % _SHARDS_PER_PARTITION
        )
        row_numbers = np.arange(row_offset, row_offset + len(batch), dtype=np.int32)
        yield batch.append_column("shard", first_shard + shards).append_column(
            "row", row_numbers
        )
        byte_offset = byte_offset + sizes.sum()
        row_offset = row_offset + len(batch)


def _as_shard(rows: pa.Table) -> Shard:
    row_numbers = rows["row"].to_numpy()
    if np.any(row_numbers[1:] < row_numbers[:-1]):
        rows = rows.take(np.argsort(row_numbers))
    return Shard(rows["shard"][0].as_py(), rows.drop_columns(["shard", "row"]))


def _store_bucketed(df: DataFrame) -> DataFrame:
    """Write `df` as a table bucketed by `shard` and read it back.

    Bucketing requires a catalog entry, which can be dropped once the table has been resolved.
    """
    spark = df.sparkSession
    table_name = f"corpus_shards_{new_run_id()}"
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    writer = df.write.bucketBy(num_buckets, "shard")
    writer.saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
