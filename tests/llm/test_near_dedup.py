"""Test near-duplicate detection (signatures, blocking, union-find) against all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from ledgermart.llm.arrays import GOLDEN_RATIO_64, mix64
from ledgermart.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from ledgermart.llm.superminhash import compute_signatures
from ledgermart.llm.union_find import find_connected_components
from tests.llm.corpora import (
    Prose,
    tokenize_ascii,
    documents,
    sort_rows,
    make_edge_case_rows,
    shingles,
)


def brute_force_near_dedup(rows, width):
    shingle_sets = [shingles(tokenize_ascii(text), width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for member in merged:
                groups[member] = merged
    for index, (doc_id, _) in enumerate(rows):
        keep_index = min(
            groups[index], key=lambda i: (rows[i][0] is None, rows[i][0] or 0, i)
        )
        yield doc_id, len(shingle_sets[index]), rows[keep_index][0], keep_index == index


@pytest.mark.parametrize("width, block_size", [(5, 256), (4, 3)])
def test_duplicate_groups_match_brute_force(spark, width, block_size):
    gen = Prose(7)
    frequent_text = gen.text(100)
    passage = gen.text(60)
    edit_chain = [gen.text(120)]
    for _ in range(40):
        edit_chain.append(gen.edited(edit_chain[-1], 3))
    texts = edit_chain + [
        gen.edited(frequent_text, gen.randint(0, 4)) for _ in range(120)
    ]
    texts += [f"{passage} {gen.text(gen.randint(4, 25))}" for _ in range(80)]
    texts += [
        "a b",
        "A\tB",
        "a b c",
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i",
    ]
    gen.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(gen), (None, frequent_text)]
    result_df = find_near_duplicates(
        documents(spark, rows), width=width, block_size=block_size
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_near_dedup(rows, width)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(2, "a b c"), (1, "A b c"), (1, "A b c"), (3, None), (4, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [1, 3, 4]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_finds_chain_and_star_components_across_tasks(spark):
    edges = [(i, i + 1) for i in range(150)] + [(1000, 1001 + i) for i in range(150)]
    components = find_connected_components(
        spark.createDataFrame(edges, "source long, target long"), 60
    ).collect()
    assert len(components) == 302
    assert len({row.root for row in components}) == 2
    assert len({(row.node < 1000, row.root) for row in components}) == 2


def test_early_termination_matches_full_permutation_signatures():
    def compute_reference_signature(elements, length):
        signature = [2**64 - 1] * length
        for element in elements:
            permutation = list(range(length))
            for rank, random_bits in enumerate(
                mix64(element + np.arange(length, dtype="u8") * GOLDEN_RATIO_64)
            ):
                high, low = divmod(int(random_bits), 2**32)
                swap_index = rank + (high * (length - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 32 | low
                )
        return signature

    sizes = np.array([1, 0, 3, 40, 400])
    elements = mix64(np.arange(1, 1 + sizes.sum(), dtype=np.uint64))
    expected = [
        compute_reference_signature(subset, 16)
        for subset in np.split(elements, np.cumsum(sizes)[:-1])
    ]
    assert compute_signatures(elements, sizes, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    union = mix64(np.arange(1, 1 + 2000 * 40, dtype=np.uint64)).reshape(2000, 40)
    subsets = union[:, :30], union[:, 10:]
    left, right = (
        compute_signatures(subset.ravel(), np.full(2000, 30), 64) for subset in subsets
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 64
