"""Remove near-duplicate lines using an exact set-similarity join.

Implements PPJoin (Xiao et al., 2008). Each line's distinct tokens are sorted by ascending
frequency, so two similar lines must share one of their first few tokens, their *prefixes*. Only one
*entry* per prefix token is shuffled, and lines are joined only on rare tokens. Pairs that pass the
length, positional and bitmap (Sandes et al., 2020) filters are verified on their full token sets.

One earlier match is enough to remove a line, so the cost stays linear for large clusters:

1. Lines with identical tokens are deduplicated, and only the earliest takes part in the join.
2. Each entry probes its token's posting list until it has a few candidates. The posting list of a
   frequent token is split into blocks, and an entry probes only its own block.
3. The few entries that stopped early, and whose lines are still unmatched, probe all the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    sizes_to_offsets,
    mix64,
    parent_indices,
    portions,
    concat_ranges,
    run_start_mask,
    find_runs,
    assign_buckets,
    to_list_array,
)
from ledgermart.llm.parcels import (
    group_by_bucket,
    partition_records,
    deserialize_records,
)
from ledgermart.llm.shards import SHARD_BYTES, Shard, ShardedCorpus, index_of, shard_of
from ledgermart.llm.similarity import Jaccard
from ledgermart.llm.words import HashedWords
from ledgermart.operators.joins import skew_safe_join
from ledgermart.storage.workspace import materialize

# A bitmap needs about one bit per token to be selective, so each size class is joined separately.
# Each class is (maximum token count, bitmap width in 64-bit words).
_SIZE_CLASSES = (
    (48, 1),
    (144, 2),
    (320, 4),
    (720, 8),
    (1600, 16),
    (3400, 32),
    (2**31, 64),
)
# A token is a 40-bit hash with a 6-bit log frequency above it; the top 18 bits hold the line index.
_HASH_BITS, _TOKEN_BITS = 40, 46
# The token frequency table has a one-byte slot for roughly every 128 bytes of text.
_SLOT_BITS = 16, 26
_PAIR_BATCH_SIZE = 2**16

_COUNTS, _BAGS, _COPIES = range(3)
_COUNT_DTYPE = np.dtype([("slot", "<i4"), ("count", "<i4")])
_BAG_DTYPE = np.dtype([("hashes", "<u8", 2), ("doc_id", "<i8"), ("line", "<i8")])
_ENTRY_FIELDS = [
    ("token", "<i8"),
    ("block", "<i4"),
    ("doc_id", "<i8"),
    ("line", "<i8"),
    ("size", "<i4"),
    ("position", "<i4"),
]
_SEARCH_RESULT_SCHEMA = (
    "token long, block long, doc_id long, line long, size long, position long, size_class long, "
    "blocks long, bitmap array<long>, candidates array<long>, unfinished boolean"
)


@dataclass(frozen=True)
class _SimilarityJoinConfig:
    jaccard: Jaccard
    first_candidates: int
    block_entries: int

    def blocks(self, tokens: np.ndarray) -> np.ndarray:
        """Return the number of blocks in each token's posting list."""
        return -(-(1 << (tokens >> _HASH_BITS)) // self.block_entries)


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    first_candidates: int = 2,
    block_entries: int = 2**17,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove near-duplicate lines from each document's `text`; add `n_lines` and `removed_lines`.

    Text is split into lines on line feeds and into tokens on ASCII whitespace, with A-Z lowercased.
    A line is removed if its token set has a Jaccard similarity of at least `threshold` with any
    earlier input line, ordered by id and line number. `removed_lines` holds 0-based line numbers.

    Lines are never truncated. Blank lines are kept, and null or empty texts are returned unchanged.
    Rows with the same id are processed in read order, so one copy of a duplicate row keeps its
    lines; null ids sort last. Other columns are preserved unless they share a name with a new one.
    Empty input returns no rows. The last three arguments affect performance only.
    """
    corpus = ShardedCorpus(docs, shard_bytes)
    join = _SimilarityJoinConfig(Jaccard(threshold), first_candidates, block_entries)
    buckets = corpus.buckets(2 * shard_bytes)
    slots = 2 ** int(np.clip((corpus.text_bytes // 128).bit_length(), *_SLOT_BITS))

    schema = "bucket long, kind long, parcel binary"
    shard_stats = materialize(
        corpus.map(partial(_compute_shard_stats, slots, buckets), schema)
    )
    log_frequencies = docs.sparkSession.sparkContext.broadcast(
        _compute_log_frequencies(shard_stats, slots)
    )
    duplicates = materialize(_find_duplicate_lines(shard_stats, buckets))

    def search_bucket(bucket_rows):
        return _find_candidates(join, bucket_rows)

    entries = corpus.map_with(
        _with_shard_id(duplicates),
        partial(_build_prefix_entries, join, log_frequencies, buckets),
        schema,
    )
    posting_lists = group_by_bucket(entries, buckets, "kind")
    search_results = materialize(
        posting_lists.applyInArrow(search_bucket, _SEARCH_RESULT_SCHEMA)
    )
    initial_pairs = search_results.select(
        "line", F.explode("candidates").alias("earlier")
    )
    initial_matches = _verify_candidates(corpus, join.jaccard, initial_pairs)
    remaining_matches = _verify_candidates(
        corpus,
        join.jaccard,
        _find_remaining_candidates(join.jaccard, search_results, initial_matches),
    )

    lines_to_remove = _with_shard_id(
        duplicates.union(initial_matches).union(remaining_matches)
    )
    schema = f"{corpus.carried.schema}, n_lines long, removed_lines array<long>"
    deduplicated = corpus.map_with(
        lines_to_remove, _remove_lines, schema, whole_rows=True
    )
    return corpus.carried.restore(
        deduplicated, {name: F.col(name) for name in ("n_lines", "removed_lines")}
    )


def _with_shard_id(lines: DataFrame) -> DataFrame:
    return lines.select(shard_of(F.col("line")), "line")


def _compute_shard_stats(slots: int, buckets: int, shard: Shard) -> pa.Table:
    """Count the shard's tokens by hash slot and fingerprint each line's bag of tokens."""
    lines, line_counts = shard.texts().lines()
    bags = np.zeros(len(lines), _BAG_DTYPE)
    bags["doc_id"] = np.repeat(shard.seniority(), line_counts)
    bags["line"] = shard.places(np.arange(len(lines)))
    token_slots = []
    for batch_start, batch in lines.portions():
        words = batch.words()
        token_slots.append((words.hashes & np.uint64(slots - 1)).astype(np.int32))
        nonblank_idx = np.flatnonzero(words.counts)
        starts = sizes_to_offsets(words.counts)[nonblank_idx]
        for hash_idx, hashes in enumerate((words.hashes, mix64(words.hashes))):
            bags["hashes"][batch_start + nonblank_idx, hash_idx] = np.add.reduceat(
                hashes, starts
            )

    token_slots = np.sort(np.concatenate(token_slots))
    starts, run_lengths = find_runs(token_slots)
    counts = np.empty(len(starts), _COUNT_DTYPE)
    counts["slot"], counts["count"] = token_slots[starts], run_lengths
    unique_bags, duplicates = _split_duplicates(bags[bags["hashes"].any(axis=1)])
    return pa.concat_tables(
        [
            partition_records(
                counts,
                counts["slot"] * np.int64(buckets) // slots,
                "bucket",
                kind=_COUNTS,
            ),
            partition_records(
                unique_bags,
                assign_buckets(unique_bags["hashes"][:, 0], buckets),
                "bucket",
                kind=_BAGS,
            ),
            partition_records(duplicates, shard_of(duplicates), "bucket", kind=_COPIES),
        ]
    )


def _split_duplicates(bags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest occurrence of each token bag and the line ids of the duplicates."""
    bags = bags.take(np.lexsort((bags["line"], bags["doc_id"], *bags["hashes"].T)))
    is_first = run_start_mask(*bags["hashes"].T)
    return bags[is_first], np.sort(bags["line"][~is_first])


def _find_duplicate_lines(shard_stats: DataFrame, buckets: int) -> DataFrame:
    """Return each `line` that has the same tokens as an earlier line in any shard."""

    def read_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"line": deserialize_records(batch["parcel"], np.int64)[0]})
            for batch in batches
        )

    def find_cross_shard_duplicates(bucket_rows):
        return pa.table(
            {
                "line": _split_duplicates(
                    deserialize_records(bucket_rows["parcel"], _BAG_DTYPE)[0]
                )[1]
            }
        )

    local_duplicates = shard_stats.where(F.col("kind") == _COPIES).mapInArrow(
        read_local_duplicates, "line long"
    )
    bags = group_by_bucket(shard_stats.where(F.col("kind") == _BAGS), buckets)
    return local_duplicates.union(
        bags.applyInArrow(find_cross_shard_duplicates, "line long")
    )


def _compute_log_frequencies(shard_stats: DataFrame, slots: int) -> np.ndarray:
    """Return each slot's log frequency, defined as the bit length of its token count.

    Hash collisions overestimate token frequencies. This only affects performance: the prefix
    filter is exact as long as all lines use the same token order.
    """

    def aggregate_counts(bucket_rows):
        counts, _ = deserialize_records(bucket_rows["parcel"], _COUNT_DTYPE)
        first_slot = int(counts["slot"].min())
        _, bit_lengths = np.frexp(
            np.bincount(counts["slot"] - first_slot, counts["count"])
        )
        return pa.table(
            {"first": [first_slot], "digits": [bit_lengths.astype(np.uint8).tobytes()]}
        )

    counts_by_bucket = shard_stats.where(F.col("kind") == _COUNTS).groupBy("bucket")
    log_frequencies = np.zeros(slots, np.uint8)
    for first_slot, bit_lengths in counts_by_bucket.applyInArrow(
        aggregate_counts, "first long, digits binary"
    ).collect():
        log_frequencies[first_slot : first_slot + len(bit_lengths)] = np.frombuffer(
            bit_lengths, np.uint8
        )
    return log_frequencies


def _sort_tokens_by_frequency(
    words: HashedWords, commonness: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct tokens in global frequency order, and each token's line index."""
    log_frequencies = commonness.take(
        (words.hashes & np.uint64(len(commonness) - 1)).view(np.int64)
    )
    keys = parent_indices(words.counts).view(np.uint64) << _TOKEN_BITS
    keys |= log_frequencies.astype(np.uint64) << _HASH_BITS
    keys |= words.hashes >> (64 - _HASH_BITS)
    keys.sort()
    keys = keys[run_start_mask(keys)]
    tokens = keys & np.uint64(2**_TOKEN_BITS - 1)
    return tokens.view(np.int64), (keys >> _TOKEN_BITS).view(np.int64)


def _build_prefix_entries(
    join: _SimilarityJoinConfig,
    commonness: Broadcast,
    buckets: int,
    shard: Shard,
    copies: pa.Table,
) -> pa.Table:
    """Build one entry per prefix token of each line, in every size class where it could match."""
    lines, line_counts = shard.texts().lines()
    doc_ids = np.repeat(shard.seniority(), line_counts)
    keep_mask = np.ones(len(lines), bool)
    keep_mask[index_of(copies["line"].to_numpy())] = False

    entries_by_class = [[] for _ in _SIZE_CLASSES]
    for batch_start, batch in lines.portions(2 ** (64 - _TOKEN_BITS)):
        tokens, token_line_idx = _sort_tokens_by_frequency(
            batch.words(), commonness.value
        )
        sizes = np.bincount(token_line_idx, minlength=len(batch))
        starts = sizes_to_offsets(sizes)
        min_match_sizes = join.jaccard.smallest_partner(sizes)
        max_match_sizes = (
            join.jaccard.largest_partner(sizes, sizes)
            * keep_mask[batch_start : batch_start + len(sizes)]
        )
        for size_class, (lower_bound, upper_bound, width) in enumerate(_size_ranges()):
            member_idx = np.flatnonzero(
                (max_match_sizes > lower_bound) & (min_match_sizes <= upper_bound)
            )
            prefix_lengths = (sizes - min_match_sizes + 1)[member_idx]
            line_idx = np.repeat(member_idx, prefix_lengths)
            position = concat_ranges(0, prefix_lengths)
            entries = np.zeros(len(line_idx), _entry_dtype(size_class))
            entries["token"], entries["position"] = (
                tokens[starts[line_idx] + position],
                position,
            )
            entries["doc_id"], entries["size"] = (
                doc_ids[batch_start + line_idx],
                sizes[line_idx],
            )
            entries["line"] = shard.places(batch_start + line_idx)
            member_tokens = tokens[concat_ranges(starts[member_idx], sizes[member_idx])]
            entries["bitmap"] = np.repeat(
                _build_bitmaps(member_tokens, sizes[member_idx], width),
                prefix_lengths,
                0,
            )
            entries_by_class[size_class].append(entries.view(np.uint8))

    tables = []
    for size_class, chunks in enumerate(entries_by_class):
        entries = np.concatenate(chunks).view(_entry_dtype(size_class))
        block_counts = join.blocks(entries["token"])
        entries["block"] = assign_buckets(
            mix64(entries["line"].view(np.uint64)), block_counts
        )
        tables.append(
            partition_records(
                entries,
                assign_buckets(_posting_list_key(entries), buckets),
                "bucket",
                kind=size_class,
            )
        )
    return pa.concat_tables(tables)


def _size_ranges() -> Iterator[tuple[int, int, int]]:
    lower_bound = 0
    for upper_bound, width in _SIZE_CLASSES:
        yield lower_bound, upper_bound, width
        lower_bound = upper_bound


def _entry_dtype(size_class: int) -> np.dtype:
    return np.dtype(
        [*_ENTRY_FIELDS, ("bitmap", "<u8", (_SIZE_CLASSES[size_class][1],))]
    )


def _posting_list_key(entries: np.ndarray) -> np.ndarray:
    """Hash each entry's token and block into a posting list key."""
    return mix64(
        mix64(entries["token"].view(np.uint64)) + entries["block"].astype(np.uint64)
    )


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
    """Build per-line XOR bitmaps, whose Hamming distance is a lower bound on differing tokens."""
    bitmaps = np.zeros(len(sizes) * width, np.int64)
    word_idx = parent_indices(sizes) * width + ((tokens >> 6) & (width - 1))
    np.bitwise_xor.at(bitmaps, word_idx, 1 << (tokens & 63))
    return bitmaps.view(np.uint64).reshape(-1, width)


def _find_candidates(join: _SimilarityJoinConfig, bucket_rows: pa.Table) -> pa.Table:
    """Return entries with candidates, plus all entries of posting lists not yet fully searched."""
    size_class = bucket_rows["kind"][0].as_py()
    entries, _ = deserialize_records(bucket_rows["parcel"], _entry_dtype(size_class))
    # Sort by posting list and size so the length and positional filters select a contiguous range.
    keys = (_posting_list_key(entries) << 32 >> 1).view(np.int64) + entries["size"]
    sort_idx = np.argsort(keys)
    entries, keys = entries.take(sort_idx), keys[sort_idx]
    sizes = entries["size"].astype(np.int64)
    list_keys = keys - sizes
    suffix_lengths = sizes - entries["position"]
    low = np.searchsorted(keys, list_keys + join.jaccard.smallest_partner(sizes))
    high = np.searchsorted(
        keys, list_keys + join.jaccard.largest_partner(sizes, suffix_lengths), "right"
    )

    lower_bound, upper_bound, _ = list(_size_ranges())[size_class]
    is_probe = (sizes > lower_bound) & (sizes <= upper_bound)
    bitmaps = entries["bitmap"].T.copy()
    candidate_counts = np.zeros(len(entries), np.int64)
    candidate_pairs = [np.empty((2, 0), np.int64)]
    active_idx = np.flatnonzero(is_probe & (low < high))
    step = 2 * join.first_candidates
    while len(active_idx):
        scan_lengths = np.minimum(high[active_idx] - low[active_idx], step)
        for batch in portions(sizes_to_offsets(scan_lengths), _PAIR_BATCH_SIZE):
            probe_idx = np.repeat(active_idx[batch], scan_lengths[batch])
            candidate_idx = concat_ranges(low[active_idx[batch]], scan_lengths[batch])
            pairs = _filter_pairs(
                join.jaccard, entries, sizes, bitmaps, probe_idx, candidate_idx
            )
            candidate_ranks = candidate_counts[pairs[0]] + concat_ranges(
                0, find_runs(pairs[0])[1]
            )
            candidate_pairs.append(pairs[:, candidate_ranks < join.first_candidates])
            np.add.at(candidate_counts, pairs[0], 1)
        low[active_idx] += scan_lengths
        active_idx = active_idx[
            (low[active_idx] < high[active_idx])
            & (candidate_counts[active_idx] < join.first_candidates)
        ]
        step *= 2

    probe_idx, candidate_idx = np.concatenate(candidate_pairs, axis=1)
    block_counts = join.blocks(entries["token"])
    is_unfinished = is_probe & (
        (low < high) | (candidate_counts > join.first_candidates) | (block_counts > 1)
    )
    candidate_counts = np.minimum(candidate_counts, join.first_candidates)
    output_idx = np.flatnonzero(
        (candidate_counts > 0)
        | (block_counts > 1)
        | np.isin(list_keys, list_keys[is_unfinished])
    )
    columns = {
        name: entries[name][output_idx].astype(np.int64) for name, _ in _ENTRY_FIELDS
    }
    bitmap_words = entries["bitmap"][output_idx].view(np.int64).ravel()
    return pa.table(
        columns
        | {
            "size_class": np.full(len(output_idx), size_class),
            "blocks": block_counts[output_idx],
            "bitmap": to_list_array(
                bitmap_words, np.full(len(output_idx), len(bitmaps))
            ),
            "candidates": to_list_array(
                entries["line"][candidate_idx[np.argsort(probe_idx)]],
                candidate_counts[output_idx],
            ),
            "unfinished": is_unfinished[output_idx],
        }
    )


def _filter_pairs(
    jaccard: Jaccard,
    entries: np.ndarray,
    sizes: np.ndarray,
    bitmaps: np.ndarray,
    probe_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Return the entry pairs that pass all filters and whose candidate line precedes the probe."""
    hamming_distances = np.zeros(len(probe_idx), np.int16)
    for word in bitmaps:
        hamming_distances += np.bitwise_count(
            word.take(probe_idx) ^ word.take(candidate_idx)
        )
    total_sizes = sizes.take(probe_idx) + sizes.take(candidate_idx)
    bitmap_match_idx = np.flatnonzero(
        jaccard.reached((total_sizes - hamming_distances) >> 1, total_sizes, 0)
    )
    probe_idx = probe_idx[bitmap_match_idx]
    candidate_idx = candidate_idx[bitmap_match_idx]

    x = entries.take(probe_idx)
    y = entries.take(candidate_idx)
    is_earlier = np.where(
        y["doc_id"] == x["doc_id"], y["line"] < x["line"], y["doc_id"] < x["doc_id"]
    )
    max_overlap = np.minimum(
        sizes[probe_idx] - x["position"], sizes[candidate_idx] - y["position"]
    )
    keep_mask = (
        is_earlier
        & (x["token"] == y["token"])
        & jaccard.reached(max_overlap, total_sizes[bitmap_match_idx], 0)
    )
    return np.stack([probe_idx[keep_mask], candidate_idx[keep_mask]])


def _find_remaining_candidates(
    jaccard: Jaccard, search_results: DataFrame, matched_lines: DataFrame
) -> DataFrame:
    """Find all candidates for unfinished entries of unmatched lines, across posting list blocks."""
    probes = search_results.where("unfinished").join(matched_lines, "line", "left_anti")
    x = probes.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).alias(
        "x"
    )
    xor_bit_counts = "zip_with(x.bitmap, y.bitmap, (a, b) -> bit_count(a ^ b))"
    positional_bound = F.expr("least(x.size - x.position, y.size - y.position)")
    bitmap_bound = F.expr(
        f"(x.size + y.size - aggregate({xor_bit_counts}, 0, (a, b) -> a + b)) DIV 2"
    )
    return (
        x.join(search_results.alias("y"), ["size_class", "token", "block"])
        .where("y.doc_id < x.doc_id OR y.doc_id = x.doc_id AND y.line < x.line")
        .where(jaccard.reached(positional_bound, F.col("x.size"), F.col("y.size")))
        .where(jaccard.reached(bitmap_bound, F.col("x.size"), F.col("y.size")))
        .selectExpr("x.line", "y.line AS earlier")
    )


def _verify_candidates(
    corpus: ShardedCorpus, jaccard: Jaccard, pairs: DataFrame
) -> DataFrame:
    """Return each `line` that matches an `earlier` candidate by exact token Jaccard similarity."""
    pairs = materialize(pairs.distinct())
    if pairs.isEmpty():
        return pairs.select("line")
    line_ids = pairs.select(
        F.explode(F.array("line", "earlier")).alias("line")
    ).distinct()
    schema = "line long, tokens array<string>"
    tokens = materialize(
        corpus.map_with(_with_shard_id(line_ids), _fetch_line_tokens, schema)
    )
    overlap = F.size(F.array_intersect("tokens", "others")).cast("long")
    return materialize(
        skew_safe_join(
            skew_safe_join(pairs, tokens.toDF("earlier", "others"), ["earlier"]),
            tokens,
            ["line"],
        )
        .where(
            jaccard.reached(overlap, F.size("tokens").cast("long"), F.size("others"))
        )
        .select("line")
        .distinct()
    )


def _fetch_line_tokens(shard: Shard, asked: pa.Table) -> pa.Table:
    lines, _ = shard.texts().lines()
    token_sets = [
        list(set(lines[line_idx].lower().split()))
        for line_idx in index_of(asked["line"].to_numpy())
    ]
    tokens = pa.array(token_sets, pa.list_(pa.binary())).view(pa.list_(pa.string()))
    return pa.table({"line": asked["line"], "tokens": tokens})


def _remove_lines(shard: Shard, removed: pa.Table) -> pa.Table:
    lines, line_counts = shard.texts().lines()
    removed_idx = np.unique(index_of(removed["line"].to_numpy()))
    doc_idx = parent_indices(line_counts)[removed_idx]
    removed_counts = np.bincount(doc_idx, minlength=len(line_counts))

    original_text = shard.rows["text"].combine_chunks()
    retained_lines = pc.split_pattern(original_text.fill_null(""), "\n").flatten()
    retained_lines = retained_lines.take(np.delete(np.arange(len(lines)), removed_idx))
    cleaned_text = pc.binary_join(
        to_list_array(retained_lines, line_counts - removed_counts),
        pa.scalar("\n", original_text.type),
    )
    rows = shard.rows.set_column(
        shard.rows.column_names.index("text"),
        "text",
        pc.if_else(original_text.is_null(), original_text, cleaned_text),
    )
    line_numbers = to_list_array(
        removed_idx - sizes_to_offsets(line_counts)[doc_idx], removed_counts
    )
    return rows.append_column("n_lines", [line_counts]).append_column(
        "removed_lines", [line_numbers]
    )
