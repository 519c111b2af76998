"""The subsequence string kernel (Lodhi et al., 2002) between words and a fixed set of landmarks.

Words are similar if they share three-character subsequences, contiguous or not. A subsequence's
weight decays with each skipped character, so an insertion only slightly reduces similarity.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)

DECAY = 0.7
MAX_SKIPPED = 2
_CELLS_PER_BATCH = 2**17


class StringKernel:
    """Normalised kernel raised to `degree`: 1 for identical words, 0 for no shared subsequences."""

    def __init__(self, landmarks: Sequence[str], degree: int) -> None:
        self.landmarks = list(landmarks)
        self._degree = degree
        parts = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0))]
        for indices in _batch_by_length(landmarks, _CELLS_PER_BATCH):
            rows, subsequences, weights = _embed([landmarks[i] for i in indices])
            parts.append((indices[rows], subsequences, weights))
        landmark_indices, subsequences, weights = map(np.concatenate, zip(*parts))

        # Build an inverted index of landmark subsequences, bucketed by the top bits of the hash.
        order = np.argsort(subsequences)
        self._owners = landmark_indices[order]
        self._weights = weights[order]
        self._subsequences = subsequences[order]
        self._sizes = np.bincount(_slot(subsequences), minlength=2**16)
        self._starts = sizes_to_offsets(self._sizes)

    def blocks(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the kernel matrix in batches of (word indices, matrix rows)."""
        num_landmarks = len(self.landmarks)
        for indices in _batch_by_length(
            words, _CELLS_PER_BATCH // max(num_landmarks, 64)
        ):
            rows, subsequences, weights = _embed([words[i] for i in indices.tolist()])
            slots = _slot(subsequences)
            sizes = self._sizes[slots]
            candidates = concat_ranges(self._starts[slots], sizes)
            products = self._weights[candidates] * np.repeat(weights, sizes)
            products *= self._subsequences[candidates] == np.repeat(subsequences, sizes)
            cells = np.repeat(rows * num_landmarks, sizes) + self._owners[candidates]
            cosines = np.bincount(cells, products, len(indices) * num_landmarks).astype(
                np.float32
            )
            kernel_values = cosines.copy()
            for _ in range(1, self._degree):
                kernel_values *= cosines
            yield indices, kernel_values.reshape(len(indices), num_landmarks)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix with one row per word and one column per landmark."""
        values = np.empty((len(words), len(self.landmarks)))
        for indices, block in self.blocks(words):
            values[indices] = block
        return values


def _batch_by_length(words: Sequence[str], batch_size: int) -> Iterator[np.ndarray]:
    """Yield the indices of equal-length words in batches of at most `batch_size`."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths)
    for start, size in zip(*find_runs(lengths[order])):
        for batch_start in range(start, start + size, batch_size):
            yield order[batch_start : min(batch_start + batch_size, start + size)]


def _embed(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embed equal-length words as sparse unit vectors: (rows, subsequence hashes, weights)."""
    # Pad with spaces to mark word boundaries.
    padded = f" {'  '.join(words)} ".encode("utf-32-le")
    chars = np.frombuffer(padded, "<u4").reshape(len(words), -1).astype(np.uint64)
    parts = []
    for second, third in combinations(
        range(1, min(3 + MAX_SKIPPED, chars.shape[1])), 2
    ):
        codes = chars[:, :-third] << 42 | chars[:, second : second - third] << 21
        # The two lowest bits hold the number of skipped characters.
        parts.append(
            ((codes | chars[:, third:]) * GOLDEN_RATIO_64 << 2) + np.uint64(third - 2)
        )
    keys = np.sort(np.concatenate(parts, axis=1), axis=1)
    rows = np.repeat(np.arange(len(words)), keys.shape[1])
    keys = keys.ravel()
    starts, _ = find_runs(rows, keys >> 2)
    weights = np.add.reduceat(
        (DECAY ** np.arange(4)).take(keys.view(np.int64) & 3), starts
    )
    rows = rows[starts]
    return (
        rows,
        keys[starts] >> 2,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


def _slot(subsequences: np.ndarray) -> np.ndarray:
    return (subsequences >> 46).view(np.int64)
