"""Test tree-based exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest

from ledgermart.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import Prose, documents, sort_rows, make_edge_case_rows


def reference_exact_dedup(rows, select_id):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_id((x for x in ids if x is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text
            ).hexdigest()


@pytest.mark.parametrize(
    "keep, partitions, fan_in",
    [("smallest", 7, 2), ("largest", 11, 3), ("largest", 1, 16)],
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, keep, partitions, fan_in
):
    gen = Prose(1)
    texts = (
        [gen.text(5) for _ in range(60)]
        + ["Hot text", "HOT TEXT"] * 15
        + ["é", "É", "Éa"]
    )
    rows = [(i, gen.choice(texts)) for i in range(400)] + make_edge_case_rows(gen)
    result_df = find_exact_duplicates(
        documents(spark, rows, partitions), keep, fan_in=fan_in
    )
    expected = reference_exact_dedup(rows, {"smallest": min, "largest": max}[keep])
    assert sort_rows(result_df.collect()) == sort_rows(expected)


def test_case_sensitive_mode_keeps_case_variants(spark):
    result_df = find_exact_duplicates(
        documents(spark, [(1, "a"), (2, "A")]), ignore_case=False
    )
    assert [row.kept for row in result_df.collect()] == [True, True]


def test_empty_input_returns_no_rows_with_expected_types(spark):
    result_df = find_exact_duplicates(documents(spark, []))
    assert result_df.isEmpty()
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
        "string",
    ]
