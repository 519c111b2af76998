"""Test that sketches and filters introduce no false negatives compared with a brute-force search."""

import re
from fractions import Fraction

import pytest

from ledgermart.llm.decontamination import find_contained_items, decontaminate
from tests.llm.corpora import Prose, documents, sort_rows, make_edge_case_rows, shingles


def make_benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS item"
    )


def brute_force_contamination(rows, items, threshold):
    def tokenize_rows(text_rows):
        words = {
            row: re.findall(r"[^\s!]+", (row[1] or "").lower()) for row in text_rows
        }
        return [(row[0], words[row]) for row in words if words[row]]

    shingled_items = [
        (item_id, min(len(tokens), 5), shingles(tokens, 5))
        for item_id, tokens in tokenize_rows(items)
    ]
    for doc_id, words in tokenize_rows(rows):
        shingles_by_width = {width: shingles(words, width) for width in range(1, 6)}
        for item_id, width, item_shingles in shingled_items:
            doc_shingles = shingles_by_width[width]
            if len(item_shingles & doc_shingles) >= Fraction(str(threshold)) * len(
                item_shingles
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


@pytest.mark.parametrize("threshold", [0.8, 0.3, 1.0])
def test_contained_items_match_brute_force(spark, threshold):
    generator = Prose(4)
    items = list(
        enumerate(
            generator.text(size) for size in [3, 5, 6, 9, 14, 20, 21, 37, 68, 300] * 2
        )
    )

    def make_leaked_passage():
        passage = generator.edited(generator.choice(items)[1], generator.randint(0, 3))
        return generator.choice(
            [passage, passage.replace("é", "É").replace(" ", "!! ")]
        )

    rows = [
        (i, f"{generator.text(i % 90)} {make_leaked_passage()} {generator.text(i % 3)}")
        for i in range(300)
    ]
    rows += make_edge_case_rows(generator)
    rows += [(None, items[7][1]), (1, items[8][1]), (1, items[8][1]), (2, items[0][1])]
    items += [
        (50, None),
        (51, ""),
        (None, items[4][1]),
        items[5],
        (52, rows[-5][1][9000:9400]),
    ]
    matches_df = find_contained_items(
        documents(spark, rows), make_benchmark(spark, items), threshold
    )
    expected = sort_rows(brute_force_contamination(rows, items, threshold))
    assert len(expected) > 50
    assert sort_rows(matches_df.drop("text_key").collect()) == expected


def test_removes_only_contaminated_rows_and_preserves_columns(spark):
    item = "what is the capital of the moon"
    rows = [(1, f"Quiz: {item}?"), (1, "clean"), (None, item), (None, None), (2, "")]
    docs_df = documents(spark, rows)
    clean_df = decontaminate(docs_df, make_benchmark(spark, [(7, item)]))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == [
        (1, "clean"),
        (2, ""),
        (None, None),
    ]


def test_finds_items_shorter_than_shingle_width_in_longer_documents(spark):
    items = [
        (1, "one"),
        (2, "two b"),
        (3, "three b c"),
        (4, "four b c d"),
        (5, "five b c d e"),
    ]
    rows = [
        (item_id, f"it says that {item.upper()}, and more") for item_id, item in items
    ]
    rows += [
        (6, "at the very end comes two b"),
        (7, "someone has b two three b x c"),
        (8, "two"),
    ]
    matches_df = find_contained_items(
        documents(spark, rows), make_benchmark(spark, items)
    ).drop("text_key")
    assert sort_rows(matches_df.collect()) == [
        *((item_id, item_id, 1.0) for item_id, _ in items),
        (6, 2, 1.0),
    ]


def test_removes_full_passage_matches_and_keeps_shorter_overlaps(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [
        (start, f"so {' '.join(words[start : start + 13])} it goes")
        for start in range(49)
    ]
    benchmark_df = make_benchmark(spark, [(1, " ".join(words)), (2, None)])
    clean_df = decontaminate(documents(spark, rows), benchmark_df, passage=13)
    assert [row.doc_id for row in clean_df.collect()] == [48]


def test_empty_inputs_produce_no_matches(spark):
    assert find_contained_items(
        documents(spark, []), make_benchmark(spark, [(1, "a b")])
    ).isEmpty()
    assert (
        decontaminate(documents(spark, [(1, "a b")]), make_benchmark(spark, [])).count()
        == 1
    )
