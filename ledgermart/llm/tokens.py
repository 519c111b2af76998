"""Encode Arrow batches of texts as token ids using a `tokenizers` definition."""

import os
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from ledgermart.llm.arrays import sizes_to_offsets, concat_ranges, assign_buckets
from ledgermart.llm.words import PRESERVE_CASE, TextBuffer

# Detects whether a tokenizer's output depends on whitespace or on the preceding word.
_PROBE_TEXT = " It's  a\ttest,\n\nisn't it? 12 3 \u0301e \x0b\x0c\r\nΟΔΟΣ 文 字 . "
_CACHE_ENTRY_DTYPE = np.dtype([("hash", "u8"), ("start", "i4"), ("size", "i4")])


class CachingTokenizer:
    """A tokenizer with a bounded cache of token ids per word.

    If the tokenizer drops whitespace, texts are encoded word by word and most words are cache hits.
    Otherwise the cache is bypassed and texts are encoded whole. When an instance is broadcast, each
    worker reuses its cache across tasks.
    """

    def __init__(self, tokenizer_json: str, slots: int = 2**22) -> None:
        self._definition = tokenizer_json
        self._slots = slots
        self._tokenizer = None

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the count per text."""
        if self._tokenizer is None:
            self._load()
        if not self._by_word:
            return self._tokenize([texts[index] for index in range(len(texts))])

        if self._used > 4 * self._slots:
            self._forget()
        words = texts.words(PRESERVE_CASE)
        entries = self._table.take(assign_buckets(words.hashes, self._slots))
        misses = np.flatnonzero(entries["hash"] != words.hashes)
        hashes, first_indices, inverse = np.unique(
            words.hashes[misses], return_index=True, return_inverse=True
        )
        data = texts.data.tobytes()
        unique_misses = misses[first_indices]
        spans = zip(
            words.starts[unique_misses].tolist(), words.ends[unique_misses].tolist()
        )
        entries[misses] = self._remember(
            hashes, [data[start:end] for start, end in spans]
        )[inverse]

        ids = self._ids.take(concat_ranges(entries["start"], entries["size"]))
        return ids, np.diff(
            sizes_to_offsets(entries["size"])[sizes_to_offsets(words.counts)]
        )

    def _load(self) -> None:
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        probe = _PROBE_TEXT.encode()
        (full_ids, _), (per_word_ids, _) = self._tokenize([probe]), self._tokenize(
            probe.split()
        )
        self._by_word = np.array_equal(full_ids, per_word_ids)
        self._forget()

    def _forget(self) -> None:
        self._table = np.zeros(self._slots, _CACHE_ENTRY_DTYPE)
        self._ids, self._used = np.empty(self._slots, np.int32), 0

    def _remember(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        ids, sizes = self._tokenize(words)
        end = self._used + len(ids)
        if end > len(self._ids):
            self._ids = np.resize(self._ids, end + self._slots)
        self._ids[self._used : end] = ids
        entries = np.empty(len(hashes), _CACHE_ENTRY_DTYPE)
        entries["hash"], entries["size"] = hashes, sizes
        entries["start"] = self._used + sizes_to_offsets(sizes)[:-1]
        self._table[assign_buckets(hashes, self._slots)], self._used = entries, end
        return entries

    def _tokenize(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for start in range(0, len(texts), 4096):
            batch = [
                text.decode(errors="replace") for text in texts[start : start + 4096]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return np.fromiter(chain.from_iterable(id_lists), np.int32, sizes.sum()), sizes
