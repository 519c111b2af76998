"""Test that sequence packing preserves token IDs and respects all capacity constraints."""

import os
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgermart.llm.packing import (
    SequenceCapacity,
    best_fit,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from ledgermart.llm.tokens import CachingTokenizer
from ledgermart.llm.words import TextBuffer
from tests.llm.corpora import Prose, documents, sort_rows, make_edge_case_rows


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_tokenizer_matches_reference_under_cache_eviction(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    gen = Prose(5)
    caching_tokenizer = CachingTokenizer(tokenizer.to_str(), slots=64)
    fragments = [
        "'s",
        "\u0301",
        "\u00a0",
        "\x1c",
        "\x00",
        "Σ",
        "İ",
        "12",
        "<|endoftext|>",
        *" \n\ta.",
    ]
    for _ in range(40):
        texts = [gen.text(30), "", "".join(gen.choices(fragments, k=60))]
        ids, sizes = caching_tokenizer.encode(TextBuffer.of(pa.array(texts)))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected


def test_sequences_contain_every_token_once_without_gaps(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    gen = Prose(6)
    rows = [
        (i, gen.text(gen.randint(1, 90))) for i in range(500)
    ] + make_edge_case_rows(gen)
    rows += [(600, "a " * 255), (601, "a " * 256)]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), 256)):
            piece_tokens = ids[start : start + 256]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), checksum, piece_tokens)
            )

    pieces_df = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(), end_id=1, length=256
    )
    packed_df = pack_pieces(pieces_df, SequenceCapacity(tokens=256), pool_size=500)
    packed_rows = packed_df.orderBy("offset").collect()
    rows_by_sequence = defaultdict(list)
    assert sort_rows(row[:6] for row in packed_rows) == sort_rows(expected)
    for row in packed_rows:
        rows_by_sequence[row.sequence_id].append(row)
    for sequence in assemble_sequences(packed_df).collect():
        sequence_rows = rows_by_sequence[sequence.sequence_id]
        assert [row.offset for row in sequence_rows] == [
            0,
            *accumulate(sequence.lengths),
        ][:-1]
        assert sequence.ids == [token for row in sequence_rows for token in row.ids]
        assert len(sequence.ids) <= 256
    assert len(rows_by_sequence) <= 1.03 * sum(row.length for row in packed_rows) / 256


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(tokens=64), SequenceCapacity(64, 4, 0.5, (1, 1, 1))]
)
def test_multi_pool_packing_matches_global_best_fit(spark, capacity):
    lengths = np.sort(np.random.default_rng(2).geometric(0.06, 2000))[::-1]
    rows = [(i, 0, length) for i, length in enumerate(lengths.tolist())]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed_rows = pack_pieces(pieces_df, capacity, pool_size=50).collect()
    sequence_ids, offsets = best_fit(lengths, capacity)
    assert sorted(row[:3] for row in packed_rows) == rows
    assert len({row.sequence_id for row in packed_rows}) == sequence_ids.max() + 1
    assert sorted(row[2:] for row in packed_rows) == sorted(
        zip(lengths, sequence_ids, offsets)
    )


def test_best_fit_respects_all_capacity_constraints():
    lengths = np.sort(np.random.default_rng(1).geometric(0.06, 600).clip(max=70))[::-1]
    sequence_ids, _ = best_fit(
        lengths, SequenceCapacity(100, documents=4, attention=0.5, weights=(1, 1, 1))
    )
    assert np.bincount(sequence_ids, lengths).max() == 100
    assert np.bincount(sequence_ids).max() == 4
    assert 4900 <= np.bincount(sequence_ids, lengths**2).max() <= 5000


def test_best_fit_picks_tightest_sequence_and_isolates_oversized_piece():
    sequence_ids, offsets = best_fit(
        np.array([12, 6, 5, 4, 3, 2]), SequenceCapacity(tokens=10)
    )
    assert sequence_ids.tolist() == [0, 1, 2, 1, 2, 2]
    assert offsets.tolist() == [0, 0, 0, 6, 5, 8]


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), get_tokenizer_path(), end_id=1)
    ).isEmpty()
