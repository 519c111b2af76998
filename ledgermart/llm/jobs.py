"""Corpus jobs over a folder with `documents.parquet`, `labels.parquet` and `benchmark.parquet`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.decontamination import find_contained_items
from ledgermart.llm.exact_dedup import find_exact_duplicates
from ledgermart.llm.line_dedup import remove_similar_lines
from ledgermart.llm.lm_scoring import compute_backoff_scores
from ledgermart.llm.near_dedup import find_near_duplicates
from ledgermart.llm.packing import SequenceCapacity, pack_pieces, tokenize_into_pieces
from ledgermart.llm.substring_dedup import remove_repeated_strings
from ledgermart.llm.toxicity import fit_toxicity, score_toxicity

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE = SequenceCapacity(tokens=4096)


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the newest document in each group."""
    return find_exact_duplicates(read_table(spark, folder), keep="largest")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a toxicity model trained without the 20% holdout set."""
    docs = read_table(spark, folder).select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted"
    )


def held_out() -> Column:
    """Flag a deterministic 20% of document ids as the holdout set for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return remove_similar_lines(read_table(spark, folder).select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a benchmark item, along with the matching item."""
    leaks = find_contained_items(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return leaks.drop("text_key")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.8 on 4-word shingles, and keep the oldest."""
    return find_near_duplicates(read_table(spark, folder), threshold=0.8, width=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics from removing all repeated 200-byte substrings."""
    docs = read_table(spark, folder).select("doc_id", "text")
    return remove_repeated_strings(docs, length=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return compute_backoff_scores(read_table(spark, folder))


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign every piece of every document to a training sequence and offset."""
    return build_packing_plan(read_table(spark, folder), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the tokenizer in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE.tokens, with_ids=False
    )
    return pack_pieces(pieces, SEQUENCE)
