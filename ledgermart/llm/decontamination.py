"""Find short benchmark items inside long documents by MinHash containment search.

The *containment* of an item in a document is the fraction of the item's shingles that appear in the
document. Comparing two MinHash signatures estimates Jaccard similarity, which approaches zero as
documents grow. Instead, only items are sketched, using their smallest shingle hashes, and documents
are scanned for those hashes. Each matches with a probability equal to the containment, regardless
of document length (Koslicki and Zabeti, 2019).

Items are bucketed by size, and each bucket has its own sketch length and minimum hit count. Both
account for the maximum number of shingles a matching item may be missing, so there are no false
negatives. Candidate pairs with enough hits are verified against the item's full shingle set.

A long quotation leaks an item even if it covers only a small fraction of it. Documents can therefore
also be checked for *passages*: word n-grams long enough that one match counts as contamination.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.arrays import parent_indices, find_runs, to_list_array
from ledgermart.llm.documents import select_id_and_text, text_key, exclude_documents
from ledgermart.llm.similarity import as_fraction
from ledgermart.llm.words import NO_PUNCTUATION, TextBuffer, HashedWords
from ledgermart.operators.joins import skew_safe_join
from ledgermart.storage.workspace import materialize, materialize_and_measure

# The Bloom filter uses one 64-bit word per benchmark shingle, clamped to between 1 and 64 MB.
_BLOOM_WORD_LIMITS = 2**17, 2**23
# A hash's low bits select the word; the 6-bit groups at these shifts select the bits within it.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)
_DOCUMENT_KEYS = ["doc_id", "text_key"]


def find_contained_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return `doc_id`, `text_key`, `item_id` and `containment` for each document-item match.

    `benchmark` has `item_id` and `text`. Shingles are `width` words long, ignoring case and ASCII
    punctuation. A shorter item is treated as one shingle and matches any document that contains its
    words consecutively, no matter how common they are.

    Texts are searched without truncation; null and empty texts never match. Rows are deduplicated
    by id and text, and null ids are preserved. Other columns are ignored, and empty input returns
    no rows.
    """
    min_containment = as_fraction(threshold)
    items, candidate_docs = _prefilter_documents(
        docs, _prepare_benchmark_items(benchmark, width)
    )
    candidate_pairs = (
        candidate_docs.select(*_DOCUMENT_KEYS, F.explode("found").alias("shingle"))
        .join(_build_sketches(items, min_containment), "shingle")
        .groupBy(*_DOCUMENT_KEYS, "item", "least_hits")
        .count()
        .where("count >= least_hits")
    )
    overlap = F.size(F.array_intersect("shingles", "found")).cast("long")
    item_size = F.size("shingles")
    return (
        skew_safe_join(candidate_pairs, candidate_docs, _DOCUMENT_KEYS)
        .join(items, "item")
        .where(
            overlap * min_containment.denominator
            >= item_size.cast("long") * min_containment.numerator
        )
        .select(*_DOCUMENT_KEYS, "item_id", (overlap / item_size).alias("containment"))
    )


def find_passage_matches(
    docs: DataFrame, benchmark: DataFrame, passage: int = 13
) -> DataFrame:
    """Return `doc_id` and `text_key` of documents sharing `passage` consecutive words with an item.

    Tokenization and edge cases follow `find_contained_items`. Shorter items never match.
    """
    eligible_items = _prepare_benchmark_items(benchmark, passage).where(
        F.col("width") == passage
    )
    items, candidate_docs = _prefilter_documents(docs, eligible_items)
    return (
        candidate_docs.select(*_DOCUMENT_KEYS, F.explode("found").alias("shingle"))
        .join(
            items.select(F.explode("shingles").alias("shingle")), "shingle", "left_semi"
        )
        .select(_DOCUMENT_KEYS)
        .distinct()
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    passage: int | None = None,
) -> DataFrame:
    """Drop documents matched by `find_contained_items`, preserving all columns.

    If `passage` is set, also drop documents that share that many consecutive words with an item.
    """
    matches = find_contained_items(docs, benchmark, threshold, width).select(
        _DOCUMENT_KEYS
    )
    if passage is not None:
        matches = matches.union(find_passage_matches(docs, benchmark, passage))
    return exclude_documents(docs, materialize(matches))


def _prepare_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return distinct items with at least one word, with their `shingles` and shingle `width`."""
    distinct_items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    return distinct_items.withColumn("item", F.xxhash64("item_id", "text")).mapInArrow(
        partial(_item_shingles, width),
        "item long, item_id long, width long, shingles array<long>",
    )


def _prefilter_documents(
    docs: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the items and the candidate documents, with Bloom filter hits in `found`."""
    items, (num_shingles, widths) = materialize_and_measure(
        items, F.struct(F.sum(F.size("shingles")), F.collect_set("width"))
    )
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, num_shingles or 0)
    )
    schema = "doc_id long, text_key long, found array<long>"
    return items, materialize(
        select_id_and_text(docs)
        .select("*", text_key())
        .mapInArrow(partial(_probe_bloom_filter, sorted(widths), bloom), schema)
        .distinct()
    )


def _build_sketches(items: DataFrame, min_containment: Fraction) -> DataFrame:
    """Return each item's bottom-k hashes and the minimum number a document must match.

    Each size bucket holds items with up to `largest` shingles, a power of two. A match may be
    missing up to `spare` shingles; the sketch is twice that long, so about half of it must match.
    """
    max_missing = 1 - min_containment
    return (
        items.withColumn(
            "largest", F.expr("shiftleft(1L, int(ceil(log2(size(shingles)))))")
        )
        .withColumn(
            "spare",
            F.expr(f"largest * {max_missing.numerator} DIV {max_missing.denominator}"),
        )
        .withColumn("sketch", F.expr("slice(shingles, 1, int(2 * spare + 1))"))
        .selectExpr(
            "item", "size(sketch) - spare AS least_hits", "explode(sketch) AS shingle"
        )
    )


def _tokenize_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, HashedWords]]:
    """Yield chunks of a batch without the text column, each paired with its hashed words."""
    for offset, texts in TextBuffer.of(pc.utf8_lower(batch["text"])).portions():
        yield batch.drop_columns("text").slice(offset, len(texts)), texts.words(
            NO_PUNCTUATION
        )


def _item_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, words in _tokenize_batch(batch):
            widths = np.minimum(words.counts, width)
            items = chunk.select(["item", "item_id"]).append_column(
                "width", pa.array(widths)
            )
            for item_width in np.unique(widths[widths > 0]).tolist():
                hashes, sizes = words.shingle_sets(item_width)
                shingles = to_list_array(hashes.view(np.int64), sizes)
                yield items.append_column("shingles", shingles).filter(
                    widths == item_width
                )


def _build_bloom_filter(items: DataFrame, num_shingles: int) -> np.ndarray:
    """Build a size-capped Bloom filter. Undersizing increases shuffle but never drops a match."""
    num_words = int(np.clip(2 ** num_shingles.bit_length(), *_BLOOM_WORD_LIMITS))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(col, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_words = (
        items.select(F.explode("shingles"))
        .groupBy(F.expr(f"int(col & {num_words - 1}) AS word"))
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(
    widths: list[int], bloom: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate documents with their shingles that pass the benchmark's Bloom filter."""
    for batch in batches:
        for chunk, words in _tokenize_batch(batch):
            hits = [np.empty((2, 0), np.int64)]
            for width in widths:
                hashes, sizes = words.shingles(width)
                hashes = hashes.view(np.int64)
                doc_indices = parent_indices(sizes)
                for shift in _BLOOM_HASH_SHIFTS:
                    bloom_words = bloom.value[hashes & (len(bloom.value) - 1)]
                    hit_indices = np.flatnonzero(
                        (bloom_words >> ((hashes >> shift) & 63)) & 1
                    )
                    hashes = hashes[hit_indices]
                    doc_indices = doc_indices[hit_indices]
                hits.append(np.stack([doc_indices, hashes]))
            doc_indices, hashes = np.unique(np.hstack(hits), axis=1)
            starts, counts = find_runs(doc_indices)
            yield chunk.take(doc_indices[starts]).append_column(
                "found", to_list_array(hashes.copy(), counts)
            )
