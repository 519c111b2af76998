"""Exact substring deduplication: remove long repeated strings using per-shard suffix arrays.

A suffix array of the whole corpus does not fit on one machine. Instead, each *window* (a substring
of the target length) is keyed by its *anchor*, or minimizer: the shorter substring within it that
has the smallest hash. Identical windows have the same anchor, so partitioning by anchor co-locates
them. Adjacent windows usually share an anchor and are shuffled together as one *piece*.

Pieces whose anchor occurs only once cannot contain a duplicate and are dropped before the shuffle.
Identical pieces are deduplicated and counted before sorting. To handle skew, pieces whose anchor is
too frequent for one shard are split again using longer anchors, and finally the whole window.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    run_start_mask,
    find_runs,
    to_list_array,
)
from ledgermart.llm.parcels import (
    group_by_bucket,
    count_across_shards,
    decode_global_counts,
)
from ledgermart.llm.shards import SHARD_BYTES, Shard, ShardedCorpus, index_of, shard_of
from ledgermart.llm.suffix_array import permuted_lcp_array, suffix_array
from ledgermart.llm.words import TextBuffer, sliding_uint64_view
from ledgermart.storage.workspace import materialize, materialize_and_measure

# Anchors are computed in batches of 2**_WINDOW_BITS windows; a position needs one extra bit.
_WINDOW_BITS = 16
_PIECE_DTYPE = np.dtype(
    [(name, "i8") for name in ("text", "offset", "windows", "anchor", "anchors")]
)
_PIECE_COLUMNS = "offset long, anchor long, content binary, copies long"


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 200,
    sort_bytes: int = 2**19,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove repeated substrings from `text`, and add `n_bytes`, `removed_spans` and `kept_bytes`.

    A UTF-8 byte is removed if it is part of a `length`-byte substring that also occurs at another
    position, in the same document or a different one. All occurrences are removed, including the
    first. `removed_spans` holds the `start` and `length` of each maximal run of removed bytes.
    `text` is `kept_bytes` decoded, with any partially removed character replaced by U+FFFD.

    Texts are searched in full regardless of length; null and empty texts are returned unchanged.
    Ids are only passed through, so null or duplicate ids have no effect, but a duplicate row counts
    as repeated text. Other columns are preserved unless they share a name with an output column.
    Empty input returns no rows. `sort_bytes` and `shard_bytes` affect performance only.
    """
    if not 8 <= length <= 2**_WINDOW_BITS:
        raise ValueError(f"length must be between 8 and {2**_WINDOW_BITS}")
    corpus = ShardedCorpus(docs, shard_bytes)
    anchor_length, *fallback_lengths = sorted(
        {max(length * n // 12, 8) for n in (4, 10, 12)}
    )

    def get_anchors(shard: Shard) -> list[np.ndarray]:
        return [
            _split_into_pieces(shard.texts(), length, anchor_length)["anchor"].view(
                np.uint64
            )
        ]

    def select_candidates(shard: Shard, counts: pa.Table) -> pa.Table:
        texts = shard.texts()
        pieces = _split_into_pieces(texts, length, anchor_length)
        _, inverse = np.unique(pieces["anchor"].view(np.uint64), return_inverse=True)
        pieces = pieces[
            (decode_global_counts(counts)[inverse] > 1) | (pieces["anchors"] > 1)
        ]
        sources = pa.array(shard.places(np.arange(len(texts))))
        return _piece_rows(
            texts, pieces, length, sources, np.ones(len(texts), np.int64)
        )

    anchor_counts = count_across_shards(
        corpus, get_anchors, corpus.buckets(4 * shard_bytes)
    )
    pieces = corpus.map_with(
        anchor_counts, select_candidates, f"source long, {_PIECE_COLUMNS}"
    )
    spans = _find_repeated_spans(pieces, length, fallback_lengths, sort_bytes).select(
        "*", shard_of(F.col("source"))
    )

    extra_schema = "n_bytes long, removed_spans array<struct<start long, length long>>, kept_bytes binary"
    df = corpus.map_with(
        spans,
        _remove_spans,
        f"{corpus.carried.schema}, {extra_schema}",
        whole_rows=True,
    )
    text = F.concat("text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    extra_columns = ("n_bytes", "removed_spans", "kept_bytes")
    return corpus.carried.restore(
        df.withColumn("text", text), {c: F.col(c) for c in extra_columns}
    )


def _find_repeated_spans(
    pieces: DataFrame, length: int, fallback_lengths: Sequence[int], sort_bytes: int
) -> DataFrame:
    """Return the byte ranges (`start`, `end`) covered by repeated windows in each `source`."""
    pieces = materialize(pieces.withColumn("piece", F.xxhash64("content")))
    merged_df = pieces.groupBy("anchor", "piece", "content").agg(
        F.sum("copies").alias("copies")
    )
    distinct_df, total_bytes = materialize_and_measure(
        merged_df.withColumn("bytes", F.length("content")), F.zeroifnull(F.sum("bytes"))
    )
    keyed_df = distinct_df.selectExpr(
        "struct(anchor, piece) AS source", "anchor", "content", "copies"
    )
    source_schema = "source struct<anchor: long, piece: long>"

    def process_bucket(rows):
        return _find_repeats_in_shard(length, rows)

    def find_spans(df: DataFrame) -> DataFrame:
        num_buckets = 1 + total_bytes // sort_bytes
        grouped = group_by_bucket(
            df.withColumn("bucket", F.pmod("anchor", F.lit(num_buckets))), num_buckets
        )
        schema = f"{source_schema}, start long, end long"
        return materialize(grouped.applyInArrow(process_bucket, schema))

    anchor_sizes = distinct_df.groupBy("anchor").agg(F.sum("bytes").alias("bytes"))
    skewed_anchors = materialize(
        anchor_sizes.where(F.col("bytes") > 2 * sort_bytes).select("anchor")
    )
    if fallback_lengths and not skewed_anchors.isEmpty():
        resplit_df = keyed_df.join(skewed_anchors, "anchor", "left_semi").mapInArrow(
            partial(_resplit_pieces, length, fallback_lengths[0]),
            f"{source_schema}, {_PIECE_COLUMNS}",
        )
        spans = find_spans(keyed_df.join(skewed_anchors, "anchor", "left_anti"))
        spans = spans.union(
            _find_repeated_spans(resplit_df, length, fallback_lengths[1:], sort_bytes)
        )
    else:
        spans = find_spans(keyed_df)
    return pieces.join(
        spans.select("source.*", "start", "end"), ["anchor", "piece"]
    ).selectExpr("source", "offset + start AS start", "offset + end AS end")


def _split_into_pieces(
    texts: TextBuffer, length: int, anchor_length: int
) -> np.ndarray:
    """Split texts into pieces by anchor. `anchors` counts the anchor's occurrences in a piece."""
    parts = [np.empty((2, 0), np.int64)]
    for first_row, chunk in texts.portions(2**_WINDOW_BITS):
        for start in range(0, len(chunk.data) - length, 2**_WINDOW_BITS):
            data = chunk.data[start : start + 2**_WINDOW_BITS + length - 1]
            window_starts, anchors = _find_anchor_changes(
                data, length, anchor_length, chunk.bounds - start
            )
            parts.append([window_starts + start + texts.bounds[first_row], anchors])
    starts, anchors = np.concatenate(parts, axis=1)
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(texts.data)), texts.bounds[text_idx + 1] - length
    )
    starts, ends, text_idx, anchors = (
        arr[starts < ends] for arr in (starts, ends, text_idx, anchors)
    )

    # Periodic text repeats the same anchor, so merge those runs into pieces a few windows long.
    offsets = starts - texts.bounds[text_idx]
    run_starts, run_lengths = find_runs(text_idx, anchors, offsets // (4 * length))
    pieces = np.empty(len(run_starts), _PIECE_DTYPE)
    pieces["text"], pieces["offset"] = text_idx[run_starts], offsets[run_starts]
    pieces["anchor"], pieces["anchors"] = anchors[run_starts], run_lengths
    pieces["windows"] = ends[run_starts + run_lengths - 1] - starts[run_starts]
    return pieces


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchors of windows at `boundaries` or where the anchor changes."""
    hashes = mix64(sliding_uint64_view(data))
    for step in _doubling_steps(8, anchor_length):
        hashes = (
            hashes[:-step] * (GOLDEN_RATIO_64 + np.uint64(2 * step)) + hashes[step:]
        )
    # Pack the hash's top bits above its position, so the minimum is the anchor (leftmost on ties).
    position_mask = np.uint32(2 ** (_WINDOW_BITS + 1) - 1)
    min_keys = (hashes >> 32).astype(np.uint32) & ~position_mask | np.arange(
        len(hashes), dtype="u4"
    )
    for step in _doubling_steps(1, length - anchor_length + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    change_mask = run_start_mask(min_keys)
    change_mask[boundaries[(boundaries >= 0) & (boundaries < len(min_keys))]] = True
    window_starts = np.flatnonzero(change_mask)
    return window_starts, mix64(hashes[min_keys[window_starts] & position_mask]).view(
        np.int64
    )


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield min(width, target_width - width)
        width *= 2


def _piece_rows(
    texts: TextBuffer,
    pieces: np.ndarray,
    length: int,
    sources: pa.Array,
    copies: np.ndarray,
) -> pa.Table:
    data = texts.data.tobytes()
    starts = texts.bounds[pieces["text"]] + pieces["offset"]
    spans = zip(starts.tolist(), (starts + pieces["windows"] + length - 1).tolist())
    columns = {
        "source": sources.take(pieces["text"]),
        "offset": pieces["offset"],
        "anchor": pieces["anchor"],
        "content": pa.array((data[start:end] for start, end in spans), pa.binary()),
        "copies": copies[pieces["text"]],
    }
    return pa.table(columns)


def _resplit_pieces(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first_row, texts in TextBuffer.of(batch["content"]).portions():
            rows = batch.slice(first_row)
            pieces = _split_into_pieces(texts, length, anchor_length)
            table = _piece_rows(
                texts, pieces, length, rows["source"], rows["copies"].to_numpy()
            )
            yield from table.to_batches()


def _find_repeats_in_shard(length: int, pieces: pa.Table) -> pa.Table:
    """Return the byte ranges covered by repeated windows in one shard of pieces.

    Identical windows are adjacent in the suffix array, with a longest common prefix (LCP) of at
    least `length`.
    """
    texts = TextBuffer.of(pieces["content"])
    suffixes = suffix_array(texts.data)
    group_ids = np.cumsum(
        permuted_lcp_array(texts.data, suffixes).take(suffixes) < length
    )

    window_counts = texts.lengths - length + 1
    copies = np.zeros(len(suffixes), np.uint8)
    piece_copies = np.minimum(pieces["copies"].to_numpy(), 2)
    copies[concat_ranges(texts.bounds[:-1], window_counts)] = np.repeat(
        piece_copies, window_counts
    )
    ranks = np.flatnonzero(copies.take(suffixes))
    starts = suffixes[ranks]
    group_ids = group_ids[ranks]
    is_repeated = np.zeros(len(suffixes), bool)
    is_repeated[starts] = np.bincount(group_ids, copies[starts])[group_ids] > 1

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    text_idx = np.searchsorted(texts.bounds, run_starts, "right") - 1
    start = run_starts - texts.bounds[text_idx]
    end = run_ends - texts.bounds[text_idx] + length - 1
    return pa.table(
        {"source": pieces["source"].take(text_idx), "start": start, "end": end}
    )


def _remove_spans(shard: Shard, spans: pa.Table) -> pa.Table:
    """Merge a shard's overlapping spans and remove them, storing the remainder in `kept_bytes`.

    Non-null `text` values are replaced with an empty string.
    """
    texts = shard.texts()
    text_offsets = texts.bounds[index_of(spans["source"].to_numpy())]
    starts, ends = (
        np.sort(text_offsets + spans[name].to_numpy()) for name in ("start", "end")
    )
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, overlaps + 1)
    ends = np.delete(ends, overlaps)
    text_idx = np.searchsorted(texts.bounds, starts, "right") - 1

    kept_bytes = [bytearray(texts[index]) for index in range(len(texts))]
    starts, lengths = starts - texts.bounds[text_idx], ends - starts
    for i, start, length in zip(text_idx[::-1], starts[::-1], lengths[::-1]):
        del kept_bytes[i][start : start + length]

    removed_spans = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    removed_spans = to_list_array(
        removed_spans, np.bincount(text_idx, minlength=len(texts))
    )
    empty_text = pc.utf8_slice_codeunits(shard.rows["text"], 0, 0)
    return (
        shard.rows.set_column(shard.rows.column_names.index("text"), "text", empty_text)
        .append_column("n_bytes", [texts.lengths])
        .append_column("removed_spans", [removed_spans])
        .append_column("kept_bytes", [pa.array(kept_bytes, pa.binary())])
    )
