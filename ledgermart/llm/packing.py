"""Split tokenised documents into pieces and pack them into training sequences (vector bin packing).

Each piece consumes three resources in a sequence: tokens, one document slot, and attention, which
costs the square of the piece length when cross-document attention is masked. Packing uses best-fit
decreasing: pieces are assigned longest first, each to the sequence that fits it in all three
dimensions and minimises the weighted norm of the remaining capacity (Panigrahy et al., 2011).

Pieces of equal length are interchangeable, so a single plan for the whole corpus is computed from
the length histogram. Planning time and memory depend only on the number of distinct lengths.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from ledgermart.llm.documents import select_id_and_text
from ledgermart.llm.tokens import CachingTokenizer
from ledgermart.llm.words import TextBuffer
from ledgermart.llm.workers import broadcast_with_code
from ledgermart.storage.workspace import materialize, materialize_and_measure


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits. `attention` is a fraction of the cost of one full-length document.

    `weights` are the best-fit penalties for unused tokens, document slots and attention.
    """

    tokens: int = 4096
    documents: int = 512
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    length: int = 4096,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and split them into pieces of at most `length` tokens.

    Returns one row per piece with `doc_id`, `piece`, `start`, `length`, `ids_crc32` and, if
    `with_ids` is set, `ids`. The checksum covers the token ids as little-endian 32-bit integers.

    `end_id` is appended to every document, so null or empty text yields one token. Only documents
    longer than `length` are split. Each row is processed independently, even if its id is null or
    duplicated. Other input columns are ignored.
    """
    tokenizer_definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = broadcast_with_code(
        docs.sparkSession, CachingTokenizer(tokenizer_definition)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, texts in TextBuffer.of(batch["text"]).portions():
                ids, sizes = tokenizer.value.encode(texts)
                ids, sizes = (
                    np.insert(ids, np.cumsum(sizes), end_id).astype("<i4"),
                    sizes + 1,
                )
                piece_counts = -(-sizes // length)
                row_idx = parent_indices(piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                lengths = np.minimum(sizes[row_idx] - piece_idx * length, length)
                offsets = sizes_to_offsets(lengths).tolist()
                columns = {
                    "doc_id": batch["doc_id"].take(first_row + row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * length,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(ids[a:b]) for a, b in zip(offsets, offsets[1:])
                    ],
                }
                if with_ids:
                    columns["ids"] = to_list_array(ids, lengths)
                yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return select_id_and_text(docs).mapInArrow(
        tokenize_batches, schema + (", ids array<int>" if with_ids else "")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 2**14,
) -> DataFrame:
    """Add or overwrite `sequence_id` and `offset` on the output of `tokenize_into_pieces`.

    The sequences match `best_fit` over all pieces, longest first. Pools of about `pool_size` rows
    only parallelise the plan lookup. Pieces of equal length are ordered by pool, `doc_id` and
    `piece`. A piece that exceeds the capacity gets its own sequence. Empty input returns no rows.
    """
    # Hash a row id so identical rows spread across pools. Materialize it so that task retries
    # produce the same assignment.
    indexed_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("number")
    )
    indexed_df, num_pieces = materialize_and_measure(indexed_df, F.count("*"))
    num_pools = 1 + num_pieces // pool_size
    pooled_df = indexed_df.select(
        "piece", F.pmod(F.xxhash64("number"), F.lit(num_pools)).alias("pool")
    )
    counts_df = materialize(
        pooled_df.groupBy("pool", F.col("piece.length").alias("length")).count()
    )

    length_desc = [("length", "descending")]
    histogram = (
        counts_df.groupBy("length").agg(F.sum("count")).toArrow().sort_by(length_desc)
    )
    lengths, counts = (column.to_numpy() for column in histogram.columns)
    plan = pieces.sparkSession.sparkContext.broadcast(
        _plan_best_fit(lengths, counts, capacity)
    )

    def assign_sequences(rows, pool_counts):
        sort_keys = [*length_desc, ("doc_id", "ascending"), ("piece", "ascending")]
        ordered = rows["piece"].combine_chunks()
        ordered = ordered.take(pc.sort_indices(ordered, sort_keys))
        pool_counts = pool_counts.sort_by(length_desc)
        num_longer = sizes_to_offsets(counts)[
            np.searchsorted(-lengths, -pool_counts["length"].to_numpy())
        ]
        ranks = concat_ranges(
            num_longer + pool_counts["earlier"].to_numpy(),
            pool_counts["count"].to_numpy(),
        )
        steps = plan.value[np.searchsorted(plan.value[:, 0], ranks, "right") - 1]
        first_rank, first_sequence, per_sequence, base_offset = steps.T
        sequence_delta, slot = np.divmod(ranks - first_rank, per_sequence)
        sequence_ids = first_sequence + sequence_delta
        offsets = base_offset + slot * ordered.field("length").to_numpy()
        return pa.table(
            {"piece": ordered, "sequence_id": sequence_ids, "offset": offsets}
        )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("pool"))
    ranked_df = counts_df.withColumn("earlier", running_count - F.col("count"))
    schema = (
        pooled_df.select("piece").schema.toNullable().toDDL()
        + ", sequence_id long, offset long"
    )
    packed_df = (
        pooled_df.groupBy("pool")
        .cogroup(ranked_df.groupBy("pool"))
        .applyInArrow(assign_sequences, schema)
    )
    return packed_df.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces, which must include `ids`, into one row per sequence.

    Returns `sequence_id`, `ids`, `doc_ids` and `lengths`.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces by best fit in input order and return their sequence ids and offsets."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    weights = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_open = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2], float)
        candidates = np.flatnonzero(remaining[0, :num_open] >= length)
        residual = remaining.take(candidates, axis=1) - demand[:, None]
        norms = np.where(
            (residual[1] >= 0) & (residual[2] >= 0), weights @ residual**2, np.inf
        )
        if len(candidates) and norms[best := norms.argmin()] < np.inf:
            sequence_id = candidates[best]
        else:
            sequence_id, num_open = num_open, num_open + 1
        sequence_ids[i], offsets[i] = (
            sequence_id,
            capacity.tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets


def _plan_best_fit(
    lengths: np.ndarray, counts: np.ndarray, capacity: SequenceCapacity
) -> np.ndarray:
    """Compute the `best_fit` packing from a length histogram.

    Returns steps of (first rank, first sequence, pieces per sequence, start offset). Each step
    assigns the pieces from its rank up to the next step's rank to consecutive sequences. The best
    sequence for a piece remains the best for that length until no more fit, so a *block* of
    consecutive sequences with the same remaining capacity is filled in one step.
    """
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    weights = np.array(capacity.weights) / limits**2
    # Block 0 holds the empty sequences. Each distinct length adds at most two blocks.
    remaining = np.repeat(limits[:, None].astype(float), 2 * len(lengths) + 1, axis=1)
    starts, sizes = np.zeros((2, remaining.shape[1]), np.int64)
    sizes[0], num_blocks, rank, steps = counts.sum() + 1, 1, 0, []
    for length, count in zip(lengths.tolist(), counts.tolist()):
        demand = np.array([length, 1, length**2], float)
        candidates = 1 + np.flatnonzero(
            (remaining[:, 1:num_blocks] >= demand[:, None]).all(axis=0)
        )
        norms = weights @ (remaining.take(candidates, axis=1) - demand[:, None]) ** 2
        ranked_blocks = iter(candidates[np.lexsort((starts[candidates], norms))])
        block = next(ranked_blocks, 0)
        while count:
            max_pieces = int((remaining[demand > 0, block] // demand[demand > 0]).min())
            per_sequence = min(max(max_pieces, 1), count)
            num_filled = min(count // per_sequence, int(sizes[block]))
            steps.append(
                (
                    rank,
                    starts[block],
                    per_sequence,
                    capacity.tokens - int(remaining[0, block]),
                )
            )
            rank = rank + num_filled * per_sequence
            count = count - num_filled * per_sequence
            if num_filled == sizes[block]:
                remaining[:, block] -= per_sequence * demand
                block = next(ranked_blocks, 0)
            else:
                remaining[:, num_blocks] = remaining[:, block] - per_sequence * demand
                starts[num_blocks], sizes[num_blocks] = starts[block], num_filled
                starts[block], sizes[block] = (
                    starts[block] + num_filled,
                    sizes[block] - num_filled,
                )
                num_blocks += 1
    return np.array(steps, np.int64).reshape(-1, 4)
