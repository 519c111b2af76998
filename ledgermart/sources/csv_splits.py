"""Read multiline CSV records in parallel across file splits.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside quotes. Here, a first pass computes each split's final quote state for both
possible initial states, which determines the actual initial state of every split. A second pass
assembles each split's lines into records. Only records that span a split boundary are shuffled.

A record ends at a line feed or carriage return outside quotes. A quote opens a value only at the
start of a field, and an unclosed quote extends to the end of the file.
"""

import sys
from bisect import bisect_left
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.operators.shape import with_pushdown_barrier
from ledgermart.storage.files import read_first_bytes

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the size of a Spark value, in bytes.
LONGEST_RECORD = 2**31

# Match lines that end inside quotes, when starting outside and inside quotes respectively.
_OPEN_QUOTED_FIELD = '"(?:[^"]|"")*'
_UNQUOTED_FIELD = r'(?:[^",\r\n][^,\r\n]*)?'
_UNTIL_OPEN_QUOTE = (
    rf'(?:(?:{_OPEN_QUOTED_FIELD}")?{_UNQUOTED_FIELD}[,\r\n])*{_OPEN_QUOTED_FIELD}$'
)
_OPENS_QUOTES = f"^{_UNTIL_OPEN_QUOTE}"
_STAYS_IN_QUOTES = rf'^(?:[^"]|"")*(?:$|"{_UNQUOTED_FIELD}[,\r\n]{_UNTIL_OPEN_QUOTE})'

_OTHER_LINE_END = {b"\n": r"\r[^\r\n]", b"\r": r"\n[^\r\n]"}
# A position stores the offset within the file in these low bits and the file's rank above them.
_OFFSET_BITS = 42
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SPLIT_COLUMNS = ("file", "start", "length", "size")


class SplitEnd(NamedTuple):
    """Parser state at the end of a split.

    `read` is the cumulative number of bytes read from the file. If the split ends mid-record,
    `open_since` is the start offset of the split in which that record began.
    """

    start: int = -1
    length: int = 0
    read: int = 0
    open_since: int | None = None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV `records` with their `file`, `position` and a flag for each file's `first` row.

    A row holds multiple records if they are separated by a line ending other than the one detected
    for the export. Positions follow file name and record order, with gaps for those extra records.
    """
    files = sorted(spark.read.text(path).inputFiles())
    sample = read_first_bytes(spark, files[0], 2**16) if files else b""
    line_end = "\r" if b"\r" in sample and b"\n" not in sample else "\n"
    # Every scan must produce the same splits. Split size depends on parallelism and the input
    # files, so pin the minimum partition count and block filter pushdown.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    split_metadata = {
        "file": F.col("_metadata.file_path"),
        "start": F.col("_metadata.file_block_start"),
        "length": F.col("_metadata.file_block_length"),
        "size": F.col("_metadata.file_size"),
    }
    scanned = spark.read.text(path, lineSep=line_end).withColumns(split_metadata)
    lines = with_pushdown_barrier(
        scanned, {name: F.col(name) for name in split_metadata}
    )
    lines = lines.selectExpr(*split_metadata, "binary(value) AS line")
    ends = _collect_split_ends(lines.where("start + length < size"))
    boundary_files = [
        file for file in ends if any(e.open_since is not None for e in ends[file])
    ]

    ranks = {_strip_scheme(file): rank for rank, file in enumerate(files)}
    assemble = partial(_assemble_records, line_end.encode(), ends, ranks)
    schema = "file string, position long, first boolean, text binary, begun_at long"
    records = (
        lines.mapInArrow(assemble, schema).where("begun_at IS NULL").drop("begun_at")
    )
    if boundary_files:
        fragments = F.expr(
            "sort_array(collect_list(struct(position, string(text) AS text))).text"
        )
        boundary_records = (
            lines.where(F.col("file").isin(*boundary_files))
            .where(_build_boundary_predicate(ends))
            .mapInArrow(assemble, schema)
            .where("begun_at IS NOT NULL")
            .groupBy("file", "begun_at")
            .agg(
                F.min("position"),
                F.max("first"),
                F.array_join(fragments, line_end).cast("binary"),
            )
        )
        records = records.union(boundary_records.drop("begun_at"))
    return records.selectExpr(
        "file", "position", "first", "make_valid_utf8(string(text)) AS records"
    )


def _collect_split_ends(lines: DataFrame) -> dict[str, list[SplitEnd]]:
    """Collect split summaries to the driver and resolve each split's end state.

    The collect is safe: summaries are small, and the scheduler already lists every split.
    """
    schema = """file string, start long, length long, size long, bytes long,
                ends_inside array<boolean>, closes boolean"""
    ends = {}
    for split in sorted(lines.mapInArrow(_summarize_splits, schema).collect()):
        *_, bytes_read, open_since = ends.setdefault(split.file, [SplitEnd()])[-1]
        if not split.ends_inside[open_since is not None]:
            open_since = None
        elif split.closes or open_since is None:
            open_since = split.start
        elif split.start - open_since > LONGEST_RECORD:
            raise ValueError(
                f"a quote after byte {open_since} of {split.file} is not closed"
            )
        bytes_read += split.bytes
        if split.size - bytes_read == len(BOM_UTF8):
            # The remaining bytes are either a short last line or a BOM that Spark stripped.
            has_bom = (
                read_first_bytes(lines.sparkSession, split.file, len(BOM_UTF8))
                == BOM_UTF8
            )
            bytes_read = split.size if has_bom else bytes_read
        ends[split.file].append(
            SplitEnd(split.start, split.length, bytes_read, open_since)
        )
    return ends


def _build_boundary_predicate(split_ends: Mapping[str, list[SplitEnd]]) -> str:
    """Build a SQL predicate that matches every split starting or ending mid-record."""
    starts = {
        str(end.start)
        for ends in split_ends.values()
        for previous, end in pairwise(ends)
        if previous.open_since is not None or end.open_since is not None
    }
    # The last split of a file has no summary, so always include it.
    return f"start IN ({', '.join(sorted(starts, key=int))}) OR start + length >= size"


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's byte count and final quote state for both possible initial states.

    `closes` indicates whether a quoted record carried over from an earlier split would end here.
    """
    for split, chunks in _group_by_split(batches):
        in_quotes = np.array([False, True])
        closes = False
        byte_count = 0
        for lines in chunks:
            states = _compute_quote_states(lines, in_quotes)
            in_quotes = states[:, -1]
            closes = closes or not states[1].all()
            byte_count += _count_bytes(lines)
        summary = {
            "bytes": byte_count,
            "ends_inside": in_quotes.tolist(),
            "closes": closes,
        }
        yield pa.RecordBatch.from_pylist([dict(zip(_SPLIT_COLUMNS, split)) | summary])


def _assemble_records(
    line_end: bytes,
    split_ends: Mapping[str, list[SplitEnd]],
    ranks: Mapping[str, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assemble each split's lines into records.

    Fragments of a record that spans splits have `begun_at` set to the offset of its first split.
    """
    for (file, start, length, size), chunks in _group_by_split(batches):
        end_states = split_ends.get(file, [SplitEnd()])
        i = bisect_left(end_states, start, key=itemgetter(0))
        (*_, bytes_read, open_since), is_last = (
            end_states[i - 1],
            start + length >= size,
        )
        if [state[:2] for state in end_states[i : i + 1]] != (
            [] if is_last else [(start, length)]
        ):
            raise RuntimeError(f"the splits of {file} have changed since it was opened")
        base_position = position = (
            ranks[_strip_scheme(file)] << _OFFSET_BITS
        ) + bytes_read
        bytes_left = size - bytes_read if is_last or end_states[i].read == size else -1
        for texts, is_closed in _join_quoted_lines(
            chunks, line_end, open_since is not None, bytes_left
        ):
            begun_at = [None] * len(texts)
            if open_since is not None:
                begun_at[0], open_since = open_since, None
            elif not is_closed and not is_last:
                begun_at[0] = start
            extra_record_counts = pc.count_substring_regex(
                texts, _OTHER_LINE_END[line_end]
            )
            end_positions = position + np.cumsum(extra_record_counts.to_numpy() + 1)
            positions = np.append(position, end_positions[:-1])
            position = end_positions[-1]
            columns = {
                "file": pa.repeat(file, len(texts)),
                "position": positions,
                "first": (positions == base_position) & (bytes_read == 0),
                "text": texts,
                "begun_at": pa.array(begun_at, pa.int64()),
            }
            yield pa.record_batch(columns)


def _join_quoted_lines(
    chunks: Iterable[pa.Array], line_end: bytes, in_quotes: bool, bytes_left: int
) -> Iterator[tuple[pa.Array, bool]]:
    """Join lines across quoted line breaks and yield `(texts, is_closed)`, skipping empty records.

    `bytes_left` is the number of unread bytes in the file if these are its last lines, and
    negative otherwise.
    """

    def join_lines(lines: pa.Array, offsets: Iterable[int]) -> pa.Array:
        line_groups = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)
        return pc.binary_join(line_groups, pa.scalar(line_end, lines.type))

    pending = []
    for lines in chunks:
        (states,) = _compute_quote_states(lines, np.array([in_quotes]))
        ends = np.flatnonzero(~states) + 1 + sum(map(len, pending))
        in_quotes = states[-1]
        bytes_left = bytes_left - _count_bytes(lines)
        pending = [*pending, lines]
        if len(ends):
            lines = pa.concat_arrays(pending)
            texts = join_lines(lines, np.append(0, ends))
            pending = [lines[ends[-1] :]]
            if len(texts := texts.filter(pc.match_substring_regex(texts, r"[^\r\n]"))):
                yield texts, True
    if in_quotes:
        # If the lines, line endings and any BOM account for the whole file, it ends with a line
        # break that belongs to the quoted value.
        if bytes_left in (0, len(BOM_UTF8)):
            pending.append(pa.array([b""], pending[0].type))
        yield join_lines(pa.concat_arrays(pending), [0, sum(map(len, pending))]), False


def _count_bytes(lines: pa.Array) -> int:
    return pc.sum(pc.binary_length(lines)).as_py() + len(lines)


def _compute_quote_states(lines: pa.Array, initial_states: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside quotes, for each initial quote state.

    A line either resets the state to a fixed value, preserves it or toggles it.
    """
    opens, stays_open = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in (_OPENS_QUOTES, _STAYS_IN_QUOTES)
    )
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(lines)), -1)
    )
    parity = np.logical_xor.accumulate(opens)
    return parity ^ np.where(
        last_reset < 0, initial_states[:, None], (parity ^ opens)[last_reset]
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterable[pa.Array]]]:
    """Yield each split's `(file, start, length, size)` key and its lines in chunks."""

    def iter_chunks() -> Iterator[tuple[tuple, pa.Array]]:
        for batch in filter(len, batches):
            files, starts = batch["file"], batch["start"]
            key_changed = pc.or_(
                *(pc.not_equal(col[1:], col[:-1]) for col in (files, starts))
            )
            offsets = [
                0,
                *(i + 1 for i in pc.indices_nonzero(key_changed).to_pylist()),
                len(batch),
            ]
            for first, end in pairwise(offsets):
                split = tuple(batch[name][first].as_py() for name in _SPLIT_COLUMNS)
                yield split, batch["line"][first:end]

    for split, group in groupby(iter_chunks(), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _strip_scheme(file: str) -> str:
    return file.partition(":")[2].lstrip("/")
