"""Test suffix arrays against sorted suffixes and substring dedup against sliding-window counts."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermart.llm.substring_dedup import remove_repeated_strings
from ledgermart.llm.suffix_array import permuted_lcp_array, suffix_array
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    Prose,
    documents,
    sort_rows,
    make_edge_case_rows,
)


def assert_valid_suffix_array(data: bytes):
    text = np.frombuffer(data, np.uint8)
    suffix_order = suffix_array(text)
    assert suffix_order.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [b"", *(data[start:] for start in suffix_order)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert permuted_lcp_array(text, suffix_order)[suffix_order].tolist() == expected_lcp


@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"b", b"\x00", b"\xff", b"abaab" * 3]), min_size=1
    )
)
def test_suffix_array_handles_short_texts(parts):
    assert_valid_suffix_array(b"".join(parts))


def test_suffix_array_handles_large_buckets_and_deep_recursion():
    previous, fibonacci = b"a", b"ab"
    while len(fibonacci) < 5000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert_valid_suffix_array(fibonacci)
    assert_valid_suffix_array(bytes(Prose(8).choices(b"aaab\x00\xff", k=9000)))


def deduplicate_brute_force(rows, length):
    def get_windows(data):
        return [data[start : start + length] for start in range(len(data) - length + 1)]

    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(window for data in texts for window in get_windows(data))
    for (doc_id, _), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(get_windows(data)):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


@pytest.mark.parametrize(
    "length, options", [(200, {}), (48, {"sort_bytes": 500, "shard_bytes": 20_000})]
)
def test_substring_dedup_matches_brute_force(spark, length, options):
    gen = Prose(9)
    passage = gen.text(60)

    def sample_excerpt():
        start = gen.randrange(20)
        return passage[start : start + gen.randint(length - 25, length + 25)]

    texts = [
        f"{gen.text(i % 30)}{sample_excerpt()}{gen.text(i % 7)}" for i in range(150)
    ]
    texts += [passage] * 70 + [
        "y" * length,
        "z" * (length + 1),
        "ab" * length,
        gen.text(50) * 2,
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(gen)]
    long_text = rows[-1][1]
    rows += [(800, long_text[59_000:67_000]), (801, long_text[-length:])]
    actual = remove_repeated_strings(
        documents(spark, rows), length, **options
    ).collect()
    assert sort_rows(
        (
            row.doc_id,
            row.n_bytes,
            [tuple(span) for span in row.removed_spans],
            bytes(row.kept_bytes),
        )
        for row in actual
    ) == sort_rows(deduplicate_brute_force(rows, length))


def test_matches_do_not_cross_documents_and_output_is_valid_utf8(spark):
    rows = [
        (1, "abcde"),
        (2, "fghij"),
        (3, "abcde\nfghij"),
        (4, "12345678é!"),
        (5, "12345678ê"),
    ]
    docs_df = documents(spark, [*rows, (6, None)], partitions=1)
    actual = remove_repeated_strings(docs_df, 8).orderBy("doc_id").collect()
    unchanged_texts = [text for _, text in rows[:3]]
    assert [row.text for row in actual] == [*unchanged_texts, "\ufffd!", "\ufffd", None]
    assert all(
        actual[0][name] == name for name in CONFLICTING_COLUMNS if name != "n_bytes"
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()
