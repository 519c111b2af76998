"""Split Arrow batches of texts into hashed words and shingles, without a Python object per word.

Word boundaries are defined by a `bytes.translate` table that maps each separator to a space.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    mix64,
    parent_indices,
    portions,
    concat_ranges,
)

# Texts are processed in chunks small enough for their arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
NO_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)


@dataclass(frozen=True)
class TextBuffer:
    """UTF-8 texts in one buffer. Text i starts at `bounds[i]` and is followed by a newline."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty texts."""
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        texts = column.cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(texts, empty, newline)
        if isinstance(terminated, pa.ChunkedArray):
            terminated = terminated.combine_chunks()
        bounds = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8)[: bounds[-1]],
            bounds,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.bounds) - 1

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1] - 1].tobytes()

    def portions(
        self, chunk_bytes: int = CHUNK_BYTES
    ) -> Iterator[tuple[int, TextBuffer]]:
        """Yield (first text index, chunk) pairs, each with about `chunk_bytes` of whole texts."""
        for chunk_slice in portions(self.bounds, chunk_bytes):
            bounds = self.bounds[chunk_slice.start : chunk_slice.stop + 1]
            yield chunk_slice.start, TextBuffer(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )

    def lines(self) -> tuple[TextBuffer, np.ndarray]:
        """Return a buffer with one entry per line, and the line count per text."""
        bounds = np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])
        return TextBuffer(self.data, bounds), np.diff(
            np.searchsorted(bounds, self.bounds)
        )

    def words(self, translation_table: bytes = LOWER_CASE) -> HashedWords:
        """Split all texts into hashed words, preserving order."""
        translated = b" " + self.data.tobytes().translate(translation_table) + b" " * 8
        padded = np.frombuffer(translated, np.uint8)
        is_space = padded == _SPACE
        starts, ends = (
            np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T.copy()
        )
        hashes = _hash_spans(padded[1:], starts, ends - starts)
        return HashedWords(
            hashes, np.diff(np.searchsorted(starts, self.bounds)), starts, ends
        )


@dataclass(frozen=True)
class HashedWords:
    """Word hashes, word counts per text, and each word's byte offsets in the text buffer."""

    hashes: np.ndarray
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `width`-word shingles, and the shingle count per text.

        A text shorter than `width` words yields one shingle, and a text with no words yields none.
        """
        padding, counts = width - 1, self.counts
        starts = sizes_to_offsets(counts + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = self.hashes
        window_hashes = padded[: starts[-1]].copy()
        for offset in range(1, width):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes += padded[offset : offset + starts[-1]]
        sizes = np.maximum(counts - padding, np.minimum(counts, 1))
        return mix64(window_hashes[concat_ranges(starts[:-1], sizes)]), sizes

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, deduplicated shingle hashes, and their count per text."""
        hashes, sizes = self.shingles(width)
        bounds = sizes_to_offsets(sizes)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        duplicate_counts = np.bincount(
            parent_indices(sizes)[~is_first[:-1]], minlength=len(sizes)
        )
        return hashes[is_first[:-1]], sizes - duplicate_counts


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view in which element i is bytes i to i + 7 read as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte blocks. `data` must extend at least 7 bytes past the last span."""
    blocks = sliding_uint64_view(data)
    hashes = blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

    long_spans = np.flatnonzero(lengths > 8)
    num_tail_blocks = (lengths[long_spans] - 1) >> 3
    span = np.repeat(long_spans, num_tail_blocks)
    offset = concat_ranges(1, num_tail_blocks) << 3
    tail = blocks[starts[span] + offset] & _LOW_BYTE_MASKS.take(
        lengths[span] - offset, mode="clip"
    )
    np.add.at(hashes, span, mix64(tail + offset.view(np.uint64) * GOLDEN_RATIO_64))
    return mix64(hashes)
