"""NumPy helpers for ragged arrays: many short lists stored contiguously in a flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 32
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 29
    return mixed


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each hash's bucket index, splitting the hash space into equal ranges."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of runs of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def portions(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totaling at most `max_elements`, or one oversized list."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list sizes of an Arrow list column, which must have no nulls."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()).astype(
        np.int64
    )
