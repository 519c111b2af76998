"""Batch many small records into a few compressed rows to reduce shuffle overhead.

Each shuffled row costs Spark about 30 bytes and a microsecond. With one record per word, that is
several times the corpus size. A *parcel* is a single row holding all records that one task sends to
one destination. Records are byte-transposed (stored as byte planes) to improve compression.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from ledgermart.llm.arrays import find_runs, assign_buckets
from ledgermart.llm.shards import Shard, ShardedCorpus

_HASH_COUNT_DTYPE = np.dtype([("step", "<u8"), ("count", "<u4")])


def serialize_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Compress consecutive records into parcels, with `sizes` giving the record count of each."""
    compressor = zstandard.ZstdCompressor(level=1)
    parcels = []
    record_bytes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize)
    )
    for end, size in zip(np.cumsum(sizes), sizes.tolist()):
        stream = compressor.compressobj(size * records.itemsize)
        blocks = []
        for plane in record_bytes[end - size : end].T.copy():
            blocks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        parcels.append(b"".join([*blocks, stream.flush()]))
    return pa.array(parcels, pa.binary())


def deserialize_records(
    parcels: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress parcels and return all records in order, plus the record count per parcel."""
    decompressor = zstandard.ZstdDecompressor()
    itemsize = np.dtype(dtype).itemsize
    frames = [parcel.as_buffer() for parcel in parcels]
    sizes = np.array(
        [zstandard.frame_content_size(f) // itemsize for f in frames], np.int64
    )
    record_bytes = np.empty((sizes.sum(), itemsize), np.uint8)
    for frame, end, size in zip(frames, np.cumsum(sizes), sizes):
        planes = np.frombuffer(decompressor.decompress(frame), np.uint8)
        record_bytes[end - size : end] = planes.reshape(itemsize, size).T
    return record_bytes.reshape(-1).view(dtype), sizes


def partition_records(
    records: np.ndarray, partition_ids: np.ndarray, column: str, **labels: int
) -> pa.Table:
    """Return one row per partition with its id in `column`, constant `labels` and a `parcel`."""
    # Downcast because NumPy sorts integers of up to 16 bits in linear time.
    sort_keys = partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0)))
    order = np.argsort(sort_keys, stable=True)
    starts, sizes = find_runs(partition_ids[order])
    label_columns = {
        name: np.full(len(starts), label) for name, label in labels.items()
    }
    parcels = serialize_records(records.take(order), sizes)
    return pa.table(
        {column: partition_ids[order[starts]], **label_columns, "parcel": parcels}
    )


def group_by_bucket(df: DataFrame, num_buckets: int, *keys: str) -> GroupedData:
    """Group by `bucket` and `keys`, assigning buckets to tasks round-robin.

    Buckets are equal in size by design. Hash partitioning would skew them across tasks, and
    adaptive query execution would coalesce partitions that are small but expensive to process.
    """
    num_tasks = min(
        num_buckets, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    assigned_df = df.withColumn("task", F.pmod("bucket", F.lit(num_tasks)).cast("int"))
    return assigned_df.repartitionById(num_tasks, "task").groupBy(
        "task", "bucket", *keys
    )


def count_across_shards(
    corpus: ShardedCorpus,
    get_hashes: Callable[[Shard], Iterable[np.ndarray]],
    num_buckets: int,
) -> DataFrame:
    """Compute corpus-wide counts for each shard's hashes; read them with `decode_global_counts`.

    `get_hashes` returns one array per count table. Each table is range-partitioned by hash into
    `num_buckets` buckets. Shards pre-aggregate their hashes, so even a hot key is shuffled only
    once per shard. Each bucket sums the counts and joins the totals back to its input records.
    """

    def count_local(shard: Shard) -> pa.Table:
        tables = []
        for table_id, hashes in enumerate(get_hashes(shard)):
            hashes = np.sort(hashes)
            run_starts, counts = find_runs(hashes)
            hashes = hashes[run_starts]
            bucket_starts, bucket_sizes = find_runs(assign_buckets(hashes, num_buckets))
            # Delta-encode the sorted hashes, since deltas need fewer bits.
            records = np.empty(len(hashes), _HASH_COUNT_DTYPE)
            records["step"][1:], records["count"] = np.diff(hashes), counts
            records["step"][bucket_starts] = hashes[bucket_starts]
            columns = {
                "table": np.full(len(bucket_starts), table_id),
                "bucket": assign_buckets(hashes[bucket_starts], num_buckets),
                "shard": np.full(len(bucket_starts), shard.number),
                "parcel": serialize_records(records, bucket_sizes),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def merge_counts(partial_counts):
        records, sizes = deserialize_records(
            partial_counts["parcel"], _HASH_COUNT_DTYPE
        )
        deltas = np.split(records["step"], np.cumsum(sizes)[:-1])
        hashes = np.concatenate([np.cumsum(shard_deltas) for shard_deltas in deltas])
        order = np.argsort(hashes, stable=True)
        run_starts, run_lengths = find_runs(hashes[order])
        totals = np.add.reduceat(records["count"][order], run_starts, dtype=np.int64)
        global_counts = np.empty(len(hashes), np.int64)
        global_counts[order] = np.repeat(totals, run_lengths)
        keys = partial_counts.select(["table", "bucket", "shard"])
        return keys.append_column("parcel", serialize_records(global_counts, sizes))

    schema = "table long, bucket long, shard long, parcel binary"
    return group_by_bucket(
        corpus.map(count_local, schema), num_buckets, "table"
    ).applyInArrow(merge_counts, schema)


def decode_global_counts(messages: pa.Table, table_id: int = 0) -> np.ndarray:
    """Return corpus-wide counts of a shard's distinct hashes in one table, by ascending hash."""
    count_rows = messages.filter(pc.field("table") == table_id).sort_by("bucket")
    return deserialize_records(count_rows["parcel"], np.int64)[0]
