"""Test backoff scores from partitioned count tables against an in-memory n-gram model."""

import math
import re
from collections import Counter

import pytest

from ledgermart.llm.lm_scoring import compute_backoff_scores
from tests.llm.corpora import Prose, documents, make_edge_case_rows


def reference_lm_scores(rows, order, backoff_factor):
    def count_ngrams(words):
        ends = range(1, len(words) + 1)
        return Counter(
            words[end - n : end] for end in ends for n in range(min(order, end) + 1)
        )

    tokenized = [
        tuple(re.findall(rb"[^\s.,]+", (text or "").encode().lower()))
        for _, text in rows
    ]
    corpus_counts = Counter()
    for words in tokenized:
        corpus_counts.update(count_ngrams(words))
    for (doc_id, _), words in zip(rows, tokenized):
        doc_counts = count_ngrams(words)

        def count_in_other_docs(ngram):
            return corpus_counts[ngram] - doc_counts[ngram]

        def score(ngram):
            if not ngram:
                return 1 / max(count_in_other_docs(ngram), 1)
            return (
                count_in_other_docs(ngram) / count_in_other_docs(ngram[:-1])
                if count_in_other_docs(ngram)
                else backoff_factor * score(ngram[1:])
            )

        scores = [
            score(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        ]
        oov_count = sum(not count_in_other_docs((word,)) for word in words)
        yield doc_id, len(words), oov_count, sum(map(math.log10, scores))


@pytest.mark.parametrize("order, shard_bytes", [(3, 20_000), (1, 2**20), (5, 2**20)])
def test_scores_match_reference_model(spark, order, shard_bytes):
    gen = Prose(3)
    shared_text = gen.text(12)
    rows = [
        (i, f"{gen.text(i % 40)}. {gen.edited(shared_text, 2).title()}")
        for i in range(300)
    ]
    rows += make_edge_case_rows(gen)
    actual = compute_backoff_scores(
        documents(spark, rows), order, shard_bytes=shard_bytes
    ).collect()
    actual, expected = (
        sorted(result, key=lambda row: repr(tuple(row[:3])))
        for result in (actual, reference_lm_scores(rows, order, 0.4))
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
    assert all((row.perplexity is None) == (row.n_words == 0) for row in actual)


def test_shared_ngrams_lower_perplexity(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "d c b a"), (4, "w x y z")]
    actual = compute_backoff_scores(documents(spark, rows)).orderBy("doc_id").collect()
    assert (
        actual[0].perplexity
        == actual[1].perplexity
        < actual[2].perplexity
        < actual[3].perplexity
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_backoff_scores(documents(spark, [])).isEmpty()


def test_corpus_without_words_scores_zero(spark):
    assert tuple(compute_backoff_scores(documents(spark, [(1, None)])).first()) == (
        1,
        0,
        0,
        0.0,
        None,
    )
