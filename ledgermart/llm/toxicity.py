"""Score texts for toxicity with a string-kernel support vector machine on Nyström landmarks.

A few toxic words make a text toxic regardless of its length, so the SVM scores words and a text's
score is pooled from its top k. Labels apply to whole sentences or documents; word-level labels are
inferred (multiple-instance learning). The kernel matches toxic words even with letters inserted,
and fragmented words such as "i.d.i.o.t" or "i d i o t" are also rejoined and scored.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
    assign_buckets,
)
from ledgermart.llm.documents import PassthroughColumns, select_id_and_text
from ledgermart.llm.string_kernel import StringKernel
from ledgermart.llm.words import NO_PUNCTUATION, TextBuffer, HashedWords
from ledgermart.llm.workers import broadcast_with_code

TOP_K_WORDS = 3
# A word contributes nothing below the first margin, and its contribution is capped at the second.
_LEAST_MARGIN, _FULL_MARGIN = -0.5, 0.5
# Longer words take the maximum margin over overlapping windows of this length.
_MAX_WORD_LENGTH = 32
_STEM_LENGTHS = (5, 7, _MAX_WORD_LENGTH)
# Assumed frequency of a toxic word in clean texts, relative to toxic texts.
_BENIGN_USE_RATE = 0.02
_HARD_NEGATIVE_COUNT = 4000
_WORD_CACHE_SIZE = 2**22
# Matches a digit, soft hyphen or zero-width character between two letters.
_FILLER = re.compile(r"[0-9\xad\u200b-\u200d\u2060\ufeff](?<=[^\W\d].)(?=[^\W\d])")
# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = np.digitize(np.arange(256), [0x00, 0xC0, 0xE0, 0xF0])


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM with margin `kernel values @ weights + bias`; a positive margin is toxic.

    `pooling` holds the slope and intercept that map a text's top word margins to its log odds.
    """

    kernel: StringKernel
    weights: np.ndarray
    bias: float
    pooling: tuple[float, float] = (0.0, 0.0)

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """Return the SVM margin of each lowercase word."""
        margins = np.empty(len(words), np.float32)
        for indices, block in self.kernel.blocks(
            [word[:_MAX_WORD_LENGTH] for word in words]
        ):
            margins[indices] = block @ self.weights + self.bias
        for index, word in enumerate(words):
            if len(word) > _MAX_WORD_LENGTH:
                starts = range(
                    0, len(word) - _MAX_WORD_LENGTH // 2, _MAX_WORD_LENGTH // 2
                )
                windows = [word[start : start + _MAX_WORD_LENGTH] for start in starts]
                margins[index] = self.margins(windows).max()
        return margins

    def scores(self, texts: TextBuffer) -> np.ndarray:
        """Return the probability that each text is toxic."""
        slope, intercept = self.pooling
        return _sigmoid(slope * self.evidence(texts) + intercept)

    def evidence(self, texts: TextBuffer) -> np.ndarray:
        """Sum each text's top-k word margins, clipped and measured from `_LEAST_MARGIN`."""
        evidence = np.zeros(len(texts))
        for offset, chunk in texts.portions(2**20):
            words = chunk.words(NO_PUNCTUATION)
            starts, ends = _find_fragmented_words(chunk, words)
            rejoined_margins = self.margins(_normalize_spans(chunk, starts, ends))
            margins = np.concatenate(
                [self._remembered_margins(chunk, words), rejoined_margins]
            )
            candidates = np.flatnonzero(margins > _LEAST_MARGIN)
            positions = np.concatenate([words.starts, starts])[candidates]
            text_ids = np.searchsorted(chunk.bounds, positions, "right") - 1
            top_k = _top_k_per_group(text_ids, margins[candidates], TOP_K_WORDS)
            excess = (
                np.minimum(margins[candidates[top_k]], _FULL_MARGIN) - _LEAST_MARGIN
            )
            np.add.at(evidence, offset + text_ids[top_k], excess)
        return evidence

    def _remembered_margins(self, texts: TextBuffer, words: HashedWords) -> np.ndarray:
        cached = self._memory.take(assign_buckets(words.hashes, _WORD_CACHE_SIZE))
        misses = np.flatnonzero(cached["hash"] != words.hashes)
        hashes, first_indices, inverse = np.unique(words.hashes[misses], True, True)
        entries = np.empty(len(hashes), cached.dtype)
        uncached = misses[first_indices]
        entries["hash"] = hashes
        entries["margin"] = self.margins(
            _normalize_spans(texts, words.starts[uncached], words.ends[uncached])
        )
        self._memory[assign_buckets(hashes, _WORD_CACHE_SIZE)], cached[misses] = (
            entries,
            entries[inverse],
        )
        return cached["margin"]

    @cached_property
    def _memory(self) -> np.ndarray:
        return np.zeros(_WORD_CACHE_SIZE, [("hash", "u8"), ("margin", "f4")])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and `predicted` (1 if the score is at least 0.5, else 0).

    The score depends only on the text, which is never truncated. Null or empty texts score the same
    as texts with no toxic words. Null ids and duplicate rows do not affect scoring. Other columns
    are preserved unless they share a name with an output column. Empty input returns no rows.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.scores(TextBuffer.of(texts)))

    # Mark the UDF as nondeterministic so that a filter on the score does not evaluate it twice.
    passthrough = PassthroughColumns(docs)
    scored_df = passthrough.rows.withColumn("score", score.asNondeterministic()("text"))
    predicted = (F.col("score") >= 0.5).cast("int")
    return passthrough.restore(
        scored_df, {"score": F.col("score"), "predicted": predicted}
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 12 * 2**20,
    num_landmarks: int = 512,
) -> ToxicityModel:
    """Train on sentences or documents joined by `doc_id` to `labels`, where `toxic` is 0 or 1.

    Each class is sampled pseudo-randomly, up to `max_examples` whole texts and `max_bytes`. Null
    ids, texts and labels are dropped, ids and texts are deduplicated, and conflicting labels
    resolve to 1. If either class has no examples, the model predicts every text as clean.
    """
    labels_df = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    labels_df = labels_df.groupBy("doc_id").agg(F.expr("max(int(toxic)) AS toxic"))
    clean_df, toxic_df = (
        labels_df.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
        for label in (0, 1)
    )
    size = F.octet_length("text")
    window = Window.partitionBy("toxic").orderBy(F.xxhash64("text"))
    sample = (
        select_id_and_text(docs)
        .where(size <= max_bytes)
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("so_far", F.sum(size).over(window))
        .where(F.col("so_far") <= max_bytes)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("so_far", "ascending")])
    )
    return fit_to_texts(
        TextBuffer.of(sample["text"]), sample["toxic"].to_numpy() == 1, num_landmarks
    )


def fit_to_texts(
    texts: TextBuffer,
    is_toxic: np.ndarray,
    num_landmarks: int = 512,
    degree: int = 2,
    cost: float = 30.0,
) -> ToxicityModel:
    """Fit a model to labelled texts in memory."""
    positives, negatives = _select_training_words(texts, is_toxic)
    if not positives or not negatives:
        return ToxicityModel(StringKernel([], degree), np.empty(0), -1.0, (0.0, -10.0))
    model = _fit_word_classifier(positives, negatives, num_landmarks, degree, cost)
    return replace(model, pooling=_fit_pooling(model.evidence(texts), is_toxic))


def _select_training_words(
    texts: TextBuffer, is_toxic: np.ndarray
) -> tuple[list[str], list[str]]:
    """Return the toxic words and the benign words (hard negatives, then the most frequent)."""
    vocabulary, text_ids, word_ids = _distinct_words(texts)
    positive_ids = _rank_toxic_words(vocabulary, text_ids, word_ids, is_toxic)
    clean_counts = np.bincount(word_ids[~is_toxic[text_ids]], minlength=len(vocabulary))
    clean_counts[positive_ids] = 0
    negatives = vocabulary[
        np.argsort(-clean_counts, stable=True)[: np.count_nonzero(clean_counts)]
    ]
    positives = vocabulary[positive_ids].tolist()
    hard_negatives = negatives[
        np.argsort(-_max_similarity(negatives, positives), stable=True)[
            :_HARD_NEGATIVE_COUNT
        ]
    ]
    return positives, list(
        dict.fromkeys([*hard_negatives, *negatives[: _HARD_NEGATIVE_COUNT // 4]])
    )


def _fit_word_classifier(
    positives: list[str],
    negatives: list[str],
    num_landmarks: int,
    degree: int,
    cost: float,
) -> ToxicityModel:
    """Fit the word-level SVM. Up to half the landmarks are toxic words, the rest hard negatives."""
    toxic_landmarks = positives[: num_landmarks // 2]
    kernel = StringKernel(
        toxic_landmarks + negatives[: num_landmarks - len(toxic_landmarks)], degree
    )
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(kernel.landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    # Augment toxic words by inserting an unknown character; weight these lower than real words.
    augmented = [
        f"{word[:i]}\0{word[i:]}"
        for word in toxic_landmarks
        for i in range(1, len(word))
    ]
    sizes = [len(positives), len(augmented), len(negatives)]
    labels, costs = np.repeat([[1, 1, -1], [cost, cost / 10, cost]], sizes, axis=1)
    features = np.empty((len(labels), whitening.shape[1]))
    for indices, block in kernel.blocks(positives + augmented + negatives):
        features[indices] = block @ whitening
    weights, bias = _fit_svm(features, labels, costs)
    return ToxicityModel(kernel, (whitening @ weights).astype(np.float32), bias)


def _normalize_spans(
    texts: TextBuffer, starts: np.ndarray, ends: np.ndarray
) -> list[str]:
    """Return the given spans lowercased, with whitespace, punctuation and fillers removed."""
    data = texts.data.tobytes().translate(NO_PUNCTUATION)
    spans = b"\n".join(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    normalized = spans.replace(b" ", b"").decode(errors="replace").lower()
    return _FILLER.sub("", normalized).split("\n")[: len(starts)]


def _find_fragmented_words(
    texts: TextBuffer, words: HashedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Find spans of words separated by one punctuation mark, or of single letters by one space."""
    is_single_char = words.ends - words.starts == _CHARACTER_BYTES.take(
        texts.data.take(words.starts)
    )
    separators = texts.data.take(words.ends[:-1])
    linked = (separators > ord(" ")) | (separators == ord(" ")) & is_single_char[
        :-1
    ] & is_single_char[1:]
    linked &= words.starts[1:] == words.ends[:-1] + 1
    first, last = (
        np.flatnonzero(np.diff(linked, prepend=False, append=False)).reshape(-1, 2).T
    )
    return words.starts[first], words.ends[last]


def _top_k_per_group(group_ids: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` largest values in each group."""
    order = np.lexsort((-values, group_ids))
    return order[concat_ranges(0, find_runs(group_ids[order])[1]) < k]


def _distinct_words(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (text id, word id) pairs as two parallel arrays."""
    word_to_id: dict[str, int] = {}
    pairs = [np.empty((2, 0), np.int32)]
    for offset, chunk in texts.portions():
        words = chunk.words(NO_PUNCTUATION)
        _, first_indices, inverse = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        normalized = _normalize_spans(
            chunk, words.starts[first_indices], words.ends[first_indices]
        )
        word_ids = [
            word_to_id.setdefault(word[:_MAX_WORD_LENGTH], len(word_to_id))
            for word in normalized
        ]
        pairs.append(
            _distinct_pairs(
                offset + parent_indices(words.counts), np.array(word_ids, int)[inverse]
            )
        )
    return np.array(list(word_to_id), object), *np.concatenate(pairs, axis=1)


def _distinct_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Sort and deduplicate int32 pairs by packing each into an int64; return a 2 x n array."""
    pairs = np.stack([low, high], axis=1, dtype="<i4").view("<i8").ravel()
    pairs.sort()
    return pairs[run_start_mask(pairs)].view("<i4").reshape(-1, 2).T[::-1]


def _rank_toxic_words(
    vocabulary: np.ndarray,
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    is_toxic: np.ndarray,
) -> np.ndarray:
    """Return the ids of the words that best explain the toxic labels, by descending vote count.

    Each toxic text votes for its top word, scored by the log-likelihood ratios of the word and its
    stems. Up to two more words per text are included if they are statistically significant or
    similar to a word with multiple votes.
    """
    if is_toxic.all() or not is_toxic.any():
        return np.empty(0, np.int64)

    def compute_llr(stem_ids: np.ndarray) -> np.ndarray:
        """Return, for each word, the log-likelihood ratio (LLR) that its stem is toxic."""
        pair_texts, pair_stems = _distinct_pairs(text_ids, stem_ids[word_ids])
        log_ratios = np.log([_BENIGN_USE_RATE, 1]) - np.log(
            np.where(is_toxic, 1, _BENIGN_USE_RATE).mean()
        )
        totals = np.zeros(len(stem_ids), np.float32)
        np.add.at(
            totals,
            pair_stems,
            log_ratios.astype(np.float32)[is_toxic.astype(int)][pair_texts],
        )
        return totals[stem_ids]

    def get_stem_ids(length: int) -> np.ndarray:
        stem_to_id: dict[str, int] = {}
        return np.array(
            [
                stem_to_id.setdefault(word[:length], len(stem_to_id))
                for word in vocabulary
            ],
            "i4",
        )

    *stem_llrs, word_llr = (
        compute_llr(get_stem_ids(length)) for length in _STEM_LENGTHS
    )
    is_candidate = is_toxic[text_ids] & (word_llr > 0)[word_ids]
    text_ids, word_ids = text_ids[is_candidate], word_ids[is_candidate]
    scores = (word_llr + np.log1p(np.maximum(np.max(stem_llrs, axis=0) - word_llr, 0)))[
        word_ids
    ]
    top_1, top_k = (_top_k_per_group(text_ids, scores, k) for k in (1, TOP_K_WORDS))
    positive_ids, votes = np.unique(word_ids[top_1], return_counts=True)
    positive_ids = positive_ids[np.argsort(-votes, stable=True)]
    extra_ids = np.setdiff1d(word_ids[top_k], positive_ids)
    is_significant = word_llr > np.log(10 * len(vocabulary) + 1)
    multi_vote_ids = positive_ids[: np.count_nonzero(votes > 1)]
    is_similar = (
        _max_similarity(vocabulary[extra_ids], vocabulary[multi_vote_ids]) > 0.5
    )
    return np.concatenate(
        [positive_ids, extra_ids[is_significant[extra_ids] | is_similar]]
    )


def _max_similarity(words: Sequence[str], reference_words: Sequence[str]) -> np.ndarray:
    """Return each word's maximum kernel similarity to any of `reference_words`."""
    similarities = np.empty(len(words))
    for indices, block in StringKernel(reference_words, degree=1).blocks(words):
        similarities[indices] = block.max(axis=1, initial=0)
    return similarities


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss by Newton's method (Keerthi and DeCoste, 2005).

    The bias is fixed so that a word with no similarity to any landmark is classified as benign.
    """
    bias = -1.0
    weights = np.zeros(features.shape[1])
    active = labels > 0
    for _ in range(50):
        weighted = features[active].T * costs[active]
        hessian = weighted @ features[active] + np.eye(len(weights))
        direction = (
            np.linalg.solve(hessian, weighted @ (labels[active] - bias)) - weights
        )
        if np.abs(direction).max() < 1e-6:
            break
        candidates = weights[:, None] + direction[:, None] * 0.5 ** np.arange(10)
        slacks = np.maximum(1 - labels[:, None] * (features @ candidates + bias), 0)
        best = np.argmin((candidates**2).sum(axis=0) + costs @ slacks**2)
        weights = candidates[:, best]
        active = slacks[:, best] > 0
    return weights, bias


def _fit_pooling(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a lightly regularised logistic regression and return its slope and intercept."""
    features = np.stack([evidence, np.ones(len(evidence))], axis=1)
    coefs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (probs * (1 - probs)) @ features + 0.1 * np.eye(2)
        coefs += np.linalg.solve(hessian, features.T @ (is_toxic - probs) - 0.1 * coefs)
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
