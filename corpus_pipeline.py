"""Build a packing plan for training sequences from a directory of raw documents.

Toxicity filtering runs first so that deduplication never keeps a line or document from a toxic
source at the expense of a later copy. Decontamination is the last filter, so it checks the final
training text. Each stage is materialized to shared storage, so losing an executor only requires
recomputing part of one stage.

All stages treat null text as empty, treat each row as a document even if its id is null or
duplicated, break ties by id, and return no rows for empty input. All but the last preserve the
input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.decontamination import decontaminate
from ledgermart.llm.documents import PassthroughColumns
from ledgermart.llm.jobs import held_out, build_packing_plan, read_table
from ledgermart.llm.line_dedup import remove_similar_lines
from ledgermart.llm.near_dedup import drop_near_duplicates
from ledgermart.llm.toxicity import fit_toxicity, score_toxicity
from ledgermart.storage.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on `labels`; keep null and empty text."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    passthrough = PassthroughColumns(docs)
    return passthrough.restore(
        score_toxicity(passthrough.rows, model).where("predicted = 0")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute `n_chars` if present.

    Documents left with no words are dropped, including the second of two duplicate rows. Documents
    that had no words to begin with are kept.
    """
    passthrough = PassthroughColumns(docs)
    is_emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    deduped_df = passthrough.restore(
        remove_similar_lines(passthrough.rows).where(~is_emptied)
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(length, "n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item or share a word 13-gram with one.

    The n-gram check is needed because line dedup may have removed only some of an item's lines.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontaminate(docs, benchmark, threshold=0.8, width=5, passage=13)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a sequence and an offset; empty text counts as one token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
