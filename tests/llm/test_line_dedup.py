"""Test filtered-join line deduplication against a brute-force comparison with all earlier lines."""

from fractions import Fraction

import pytest

from ledgermart.llm.line_dedup import remove_similar_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    Prose,
    tokenize_ascii,
    documents,
    sort_rows,
    make_edge_case_rows,
)


def brute_force_line_dedup(rows, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_token_sets = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        lines, removed = (text or "").split("\n"), []
        for line_index, line in enumerate(lines):
            tokens = set(tokenize_ascii(line))
            overlaps = (
                (len(tokens & seen), len(tokens) + len(seen))
                for seen in seen_token_sets
            )
            if tokens and any(
                denominator * shared >= numerator * (total - shared)
                for shared, total in overlaps
            ):
                removed.append(line_index)
            seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, None if text is None else deduped_text, len(lines), removed


def run_line_dedup(docs_df, **options):
    result_df = remove_similar_lines(docs_df, **options)
    return sort_rows(
        result_df.select("doc_id", "text", "n_lines", "removed_lines").collect()
    )


def make_similar_lines(gen):
    """Generate lines of varied length, many near the threshold and a third from one base line."""
    originals = [
        gen.text(size) for size in [1, 2, 4, 5, 9, 20, 55, 70, 190, 230, 800] * 3
    ]
    originals += [originals[5]] * 16

    def make_line():
        original = gen.choice(originals)
        return gen.edited(original, gen.randint(0, 1 + original.count(" ") // 6))

    return [
        (i, "\n".join(make_line() for _ in range(gen.randint(1, 6))))
        for i in range(250)
    ]


@pytest.mark.parametrize(
    "threshold, options",
    [
        (0.8, {}),
        (0.8, {"first_candidates": 1, "block_entries": 64, "shard_bytes": 40_000}),
        (0.55, {"shard_bytes": 200_000}),
    ],
)
def test_line_dedup_matches_brute_force(spark, threshold, options):
    gen = Prose(2)
    rows = make_similar_lines(gen) + make_edge_case_rows(gen)
    expected = sort_rows(brute_force_line_dedup(rows, threshold))
    assert (
        run_line_dedup(documents(spark, rows), threshold=threshold, **options)
        == expected
    )


def test_threshold_is_inclusive_and_removed_lines_still_match_later_lines(spark):
    rows = [
        (1, "a b c d\n\nq r s"),
        (2, "E D C B A\n\nq r s t"),
        (3, "a b c d e f\nnew"),
    ]
    actual = remove_similar_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["a b c d\n\nq r s", "\nq r s t", "new"]
    assert all(
        actual[0][name] == name for name in CONFLICTING_COLUMNS if name != "n_lines"
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_corpus_without_words_is_unchanged(spark, rows):
    assert run_line_dedup(documents(spark, rows)) == sort_rows(
        brute_force_line_dedup(rows, 0.8)
    )
