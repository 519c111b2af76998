"""Test word and shingle hashing against string operations, and record serialization round trips."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from ledgermart.llm.parcels import partition_records, deserialize_records
from ledgermart.llm.words import TextBuffer
from tests.llm.corpora import tokenize_ascii, shingles

TEXTS = st.lists(
    st.none() | st.text("aAbé\x00 \n\x0b", max_size=60), min_size=1, max_size=8
)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = TextBuffer.of(pa.array(texts, pa.string())).words()
    expected = [word for text in texts for word in tokenize_ascii(text)]
    assert words.counts.tolist() == [len(tokenize_ascii(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_and_overlaps_match_reference(texts, width):
    hashes, sizes = (
        TextBuffer.of(pa.array(texts, pa.string())).words().shingle_sets(width)
    )
    actual = [set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])]
    expected = [shingles(tokenize_ascii(text), width) for text in texts]
    assert sizes.tolist() == [len(s) for s in expected]
    assert [len(s & actual[0]) for s in actual] == [
        len(s & expected[0]) for s in expected
    ]


@given(TEXTS)
def test_batches_and_lines_cover_all_texts_in_sliced_column(texts):
    buffer = TextBuffer.of(pa.array(["skipped", *texts], pa.string())[1:])
    encoded = [(text or "").encode() for text in texts]
    assert [
        batch[i] for _, batch in buffer.portions(20) for i in range(len(batch))
    ] == encoded
    lines, counts = buffer.lines()
    assert [lines[i] for i in range(len(lines))] == b"\n".join(encoded).split(b"\n")
    assert counts.tolist() == [text.count(b"\n") + 1 for text in encoded]


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-(2**63), 2**63 - 1))))
def test_partition_records_groups_by_destination_and_preserves_order(rows):
    records = np.array(rows, [("to", "<i4"), ("value", "<i8")])
    partitions = partition_records(records, records["to"].astype(np.int64), "to")
    deserialized, sizes = deserialize_records(partitions["parcel"], records.dtype)
    assert deserialized.tolist() == sorted(rows, key=lambda row: row[0])
    assert np.array_equal(
        np.repeat(partitions["to"].to_numpy(), sizes), deserialized["to"]
    )
