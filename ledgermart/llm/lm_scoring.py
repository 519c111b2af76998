"""Score documents with a stupid-backoff n-gram model of the corpus (Brants et al., 2007).

Each shard explodes its documents into n-grams, which are aggregated into one hash-partitioned count
table per n-gram length. The counts are joined back to the n-grams, and word scores are summed per
document. The model stays distributed and is never pruned.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from ledgermart.llm.documents import select_id_and_text
from ledgermart.llm.parcels import count_across_shards, decode_global_counts
from ledgermart.llm.shards import SHARD_BYTES, Shard, ShardedCorpus
from ledgermart.llm.words import NO_PUNCTUATION


def compute_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    penalty: float = 0.4,
    shard_bytes: int = 2 * SHARD_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_unseen`, `log10_score` and `perplexity` for each row.

    Scoring uses leave-one-out counts, since a document would otherwise find all of its own n-grams
    in the model. A word scores count(context, word) / count(context) for the longest context of
    fewer than `order` words it was seen after, multiplied by `penalty` for each backoff step. A
    word that appears in no other row is *unseen* and scores `penalty` times as much as a word seen
    once. Words are split on ASCII whitespace and punctuation, with A-Z lowercased.

    Texts are never truncated; null or empty texts get a score of 0 and a null perplexity. Ids are
    passed through, so null or duplicate ids have no effect, but duplicate rows count toward each
    other's scores. Other columns are ignored. Empty input returns no rows.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be at least 1, and penalty above 0 and at most 1")
    corpus = ShardedCorpus(select_id_and_text(docs), shard_bytes)

    def extract_ngrams(shard: Shard) -> Iterator[np.ndarray]:
        return (
            ngrams[is_complete]
            for ngrams, is_complete in _iter_ngrams(*_hash_words(shard), order)
        )

    counts = count_across_shards(corpus, extract_ngrams, corpus.buckets(shard_bytes))
    schema = "doc_id long, n_words long, n_unseen long, log10_score double"
    scores = corpus.map_with(counts, partial(_score_shard, order, penalty), schema)
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _hash_words(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's word hashes and the word count of each document."""
    batches = (texts.words(NO_PUNCTUATION) for _, texts in shard.texts().portions())
    word_hashes, word_counts = zip(*((words.hashes, words.counts) for words in batches))
    return np.concatenate(word_hashes), np.concatenate(word_counts)


def _iter_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 0 to `order`, yield the hash of the n-gram ending at each word and a validity mask.

    The mask is true where all n words are in the same document. The empty n-gram is the context of
    a unigram, so its count is the number of words in the corpus.
    """
    position = concat_ranges(1, word_counts).astype(np.int32)
    ngrams = np.zeros(len(word_hashes), np.uint64)
    for length in range(order + 1):
        if length:
            ngrams = mix64(np.roll(ngrams, 1) * GOLDEN_RATIO_64 + word_hashes)
        yield ngrams, position >= length


def _score_shard(
    order: int, penalty: float, shard: Shard, counts: pa.Table
) -> pa.Table:
    word_hashes, word_counts = _hash_words(shard)
    doc_idx = parent_indices(word_counts).astype(np.int32)
    for length, (ngrams, is_complete) in enumerate(
        _iter_ngrams(word_hashes, word_counts, order)
    ):
        ngram_counts = np.zeros(len(word_hashes))
        ngram_counts[is_complete] = _leave_one_out_counts(
            ngrams[is_complete],
            doc_idx[is_complete],
            decode_global_counts(counts, length),
        )
        if length == 0:
            scores = penalty / np.maximum(ngram_counts, 1)
            context_counts = ngram_counts
            continue
        if length == 1:
            unseen_counts = np.bincount(
                doc_idx[ngram_counts == 0], minlength=len(word_counts)
            )
        else:
            np.multiply(scores, penalty, out=scores, where=is_complete)
        np.divide(ngram_counts, context_counts, out=scores, where=ngram_counts > 0)
        context_counts = np.roll(ngram_counts, 1)
    log_scores = np.bincount(doc_idx, np.log10(scores), len(word_counts)).astype(float)
    columns = {
        "n_words": word_counts,
        "n_unseen": unseen_counts,
        "log10_score": log_scores,
    }
    return pa.table({"doc_id": shard.rows["doc_id"], **columns})


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_idx: np.ndarray, global_counts: np.ndarray
) -> np.ndarray:
    """Merge-join n-grams to `global_counts` (one per distinct n-gram), minus in-document counts."""
    sort_idx = np.argsort(ngrams)
    # Re-sort by rank and position so that occurrences within a document are contiguous.
    sort_idx |= (np.cumsum(run_start_mask(ngrams[sort_idx])) - 1) << 32
    sort_idx.sort()
    ranks = (sort_idx >> 32).astype(np.int32)
    sort_idx &= 2**32 - 1
    starts, in_doc_counts = find_runs(ranks, doc_idx[sort_idx])
    ngram_counts = np.empty(len(ngrams))
    ngram_counts[sort_idx] = np.repeat(
        global_counts[ranks[starts]] - in_doc_counts, in_doc_counts
    )
    return ngram_counts
