"""Test the string kernel against its definition and the toxicity model on unseen text.

The insults and their obfuscated variants are synthetic test data.
"""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgermart.llm.jobs import read_table, toxicity_scores
from ledgermart.llm.string_kernel import DECAY, MAX_SKIPPED, StringKernel
from ledgermart.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import CONFLICTING_COLUMNS, Prose, documents, make_edge_case_rows

INSULTS = ["blockhead", "dunderpate", "fopdoodle", "lickspittle", "tölpé"]
WORD_LISTS = st.lists(st.text("abé", min_size=1, max_size=9), min_size=1, max_size=6)


@given(WORD_LISTS, WORD_LISTS)
def test_kernel_sums_over_all_common_subsequences(words, landmarks):
    def get_subsequence_weights(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights[tuple(padded[i] for i in indices)] += DECAY**skipped
        return weights

    def dot(left, right):
        return sum(
            weight * get_subsequence_weights(right)[key]
            for key, weight in get_subsequence_weights(left).items()
        )

    def cosine(left, right):
        return dot(left, right) / math.sqrt(dot(left, left) * dot(right, right))

    expected = [
        [cosine(word, landmark) ** 2 for landmark in landmarks] for word in words
    ]
    assert np.allclose(StringKernel(landmarks, 2).matrix(words), expected, atol=1e-5)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").selectExpr(
        "*", "'' AS text"
    )


@pytest.fixture(scope="module")
def model(spark):
    gen = Prose(14)
    sentences = [
        (i, f"{gen.text(6)} {gen.choice(INSULTS) * (i % 4 == 0)} {gen.text(4)}.")
        for i in range(400)
    ]
    label_rows = [(i, int(i % 4 == 0)) for i in range(400)]
    label_rows += [
        (0, 1),
        (0, 0),
        (None, 1),
        (1, None),
        *((i, 0) for i in range(9001, 9008)),
    ]
    return fit_toxicity(
        documents(spark, sentences + make_edge_case_rows(gen)),
        labels(spark, label_rows),
    )


def test_detects_obfuscated_insults_at_any_position(spark, model):
    gen = Prose(15)
    obfuscated = ["BLOCKHEAD!", "b.l.o.c.k.h.e.a.d", "f o p d o o d l e"]
    obfuscated += [
        "dunnderpate",
        "lick*spitxtle",
        "t ö l p é",
        "t1ö2l3pé",
        "\u200b".join("tölpé"),
    ]
    toxic_texts = [f"{gen.text(20)} {insult} {gen.text(20)}" for insult in obfuscated]
    toxic_texts.append(f"{gen.text(100_000)} fopdoodle")
    rows = list(enumerate(toxic_texts + [gen.text(40) for _ in range(50)]))
    scored = score_toxicity(documents(spark, rows), model).orderBy("doc_id").collect()
    assert [row.predicted for row in scored] == [1] * len(toxic_texts) + [0] * 50


def test_edge_case_rows_score_low_and_preserve_columns(spark, model):
    rows = [*make_edge_case_rows(Prose(16)), (1, "\u200b 7 \u200b\xad")]
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert [0 <= row.score < 0.5 for row in scored] == [True] * len(rows)
    assert all(
        scored[0][name] == name for name in CONFLICTING_COLUMNS if name != "score"
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 0)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, marks):
    docs_df = documents(spark, [(1, "you block-head")])
    assert (
        score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, marks)))
        .first()
        .predicted
        == 0
    )


def test_held_out_recall_and_specificity_meet_thresholds(spark, large_dir):
    scores_df = toxicity_scores(spark, large_dir).where("held_out")
    rows = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id").collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in rows)
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 99 * confusion_matrix[0, 1]
