"""Suffix array construction with SA-IS (Nong, Zhang and Chan, 2009), and permuted LCP arrays.

A suffix is *S-type* if it sorts before the next suffix of the text, and *L-type* otherwise. An
S-type suffix preceded by an L-type one is *leftmost S-type* (LMS). Once the LMS suffixes are
sorted, two passes induce the order of all other suffixes.
"""

import numpy as np

from ledgermart.llm.arrays import sizes_to_offsets, concat_ranges, find_runs
from ledgermart.llm.words import sliding_uint64_view

# Below this many suffixes per bucket, a plain loop is faster than per-bucket NumPy calls.
_LARGE_BUCKET = 400


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    starts, lengths = find_runs(text)
    symbols = text[starts]
    is_s_run = np.append(symbols[:-1] < symbols[1:], False)
    is_s_type = np.repeat(is_s_run, lengths)
    lms_starts = starts[1:][is_s_run[1:] & ~is_s_run[:-1]]

    order = _induced_sort(
        text, is_s_type, lms_starts[np.argsort(text[lms_starts], stable=True)]
    )
    if len(lms_starts) < 2:
        return order
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_starts] = np.arange(len(lms_starts))
    lms_indices = lms_indices.take(order)
    substring_order = lms_indices[lms_indices >= 0]
    ranks = _rank_lms_substrings(text, lms_starts, substring_order)
    lms_order = (
        substring_order if ranks.max() == len(ranks) - 1 else suffix_array(ranks)
    )
    return _induced_sort(text, is_s_type, lms_starts[lms_order])


def permuted_lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in `order`.

    `text` must be a byte array. If both suffixes are preceded by the same byte, the LCP is one less
    than at the previous text position, so only the remaining (irreducible) pairs are compared
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    prev_bytes = np.concatenate(
        [[-1], text[:-1], [-2]], dtype=np.int16, casting="unsafe"
    )
    left = np.flatnonzero(prev_bytes[:size] != prev_bytes.take(predecessors))
    right = predecessors[left]
    blocks = sliding_uint64_view(np.pad(text, (0, 8)))
    max_lcp = size - np.maximum(left, right)

    match_ends, offset = np.zeros(size, np.int64), 0
    while len(left):
        diff_bits = blocks[left + offset] ^ blocks[right + offset]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        match_ends[left] = left + np.minimum(
            offset + equal_bytes.astype(np.int64), max_lcp
        )
        offset += 8
        active = np.flatnonzero((diff_bits == 0) & (max_lcp > offset))
        left = left[active]
        right = right[active]
        max_lcp = max_lcp[active]
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place sorted LMS `seeds` at their bucket tails, then induce L-type and S-type suffixes."""
    sizes = np.bincount(text)
    order = np.zeros(len(text), np.int32)
    bounds = sizes_to_offsets(sizes)
    seed_counts = np.bincount(text[seeds], minlength=len(sizes))
    order[concat_ranges(bounds[1:] - seed_counts, seed_counts)] = seeds
    has_large_buckets = len(text) >= _LARGE_BUCKET * np.count_nonzero(sizes)
    sweep = _sweep_buckets if has_large_buckets else _sweep_suffixes

    # The last suffix is induced by the empty suffix, which always sorts first.
    heads = bounds[:-1].copy()
    order[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    sweep(order, bounds, heads, text, ~is_s_type)
    # The S-type pass reuses the same sweep with the array and alphabet reversed.
    order = order[::-1].copy()
    bounds = sizes_to_offsets(sizes[::-1])
    sweep(order, bounds, bounds[:-1].copy(), text.max() - text, is_s_type)
    return order[::-1]


def _sweep_suffixes(
    order: np.ndarray,
    bounds: np.ndarray,
    heads: np.ndarray,
    text: np.ndarray,
    due: np.ndarray,
) -> None:
    """For each suffix i in `order`, append suffix i - 1 to its bucket if `due[i - 1]` is set."""
    buckets = np.full(bounds[-1] + 1, -1, np.int32)
    np.copyto(buckets[1:], text, "unsafe", where=due)
    slots = memoryview(order)
    prev_buckets = memoryview(buckets)
    heads = heads.tolist()
    for suffix in slots:
        bucket = prev_buckets[suffix]
        if bucket >= 0:
            head = heads[bucket]
            slots[head], heads[bucket] = suffix - 1, head + 1


def _sweep_buckets(
    order: np.ndarray,
    bounds: np.ndarray,
    heads: np.ndarray,
    text: np.ndarray,
    due: np.ndarray,
) -> None:
    """Run a vectorised `_sweep_suffixes`, processing each bucket's pending suffixes as a batch."""
    due = np.append(due, False)
    for bucket in np.flatnonzero(np.diff(bounds)):
        cursor, end = bounds[bucket : bucket + 2]
        while cursor < end:
            batch_end = heads[bucket] if heads[bucket] > cursor else end
            preceding = order[cursor:batch_end] - 1
            cursor = batch_end
            preceding = preceding.compress(due.take(preceding))
            if len(preceding):
                buckets = text.take(preceding)
                counts = np.bincount(buckets, minlength=len(heads))
                order[concat_ranges(heads, counts)] = preceding.take(
                    buckets.argsort(stable=True)
                )
                heads += counts


def _rank_lms_substrings(
    text: np.ndarray, lms_starts: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the substrings between consecutive LMS positions."""
    # The last substring extends to the end of the text and is always unique.
    lengths = np.append(np.diff(lms_starts) + 1, 0)[lms_order]
    starts = lms_starts[lms_order]
    differs = lengths[1:] != lengths[:-1]
    pairs = np.flatnonzero(~differs)
    left, right = (
        text.take(concat_ranges(starts[idx], lengths[pairs]))
        for idx in (pairs, pairs + 1)
    )
    mismatches = np.searchsorted(
        np.cumsum(lengths[pairs]), np.flatnonzero(left != right), "right"
    )
    differs[pairs[mismatches]] = True
    ranks = sizes_to_offsets(differs)
    reduced_text = np.empty(len(ranks), np.min_scalar_type(ranks[-1]))
    reduced_text[lms_order] = ranks
    return reduced_text
