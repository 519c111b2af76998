"""Find exact duplicates with a tree merge of sorted digest runs. Uses only DataFrame operations.

Each input partition is a *run* of digests. At each level, partition groups grow by a factor of
`fan_in` and shuffle within the group, so each partition holds one shard of the group's digests. A
partition therefore exchanges data with `fan_in` partitions per level instead of all of them, and
never holds more than its shard. Equal digests are aggregated at every level, so even a text with a
billion duplicates sends at most `fan_in` rows to any partition.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.documents import select_id_and_text
from ledgermart.operators.joins import skew_safe_join
from ledgermart.storage.workspace import materialize_and_measure


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = True,
    fan_in: int = 16,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Each duplicate group keeps the smallest or largest id. `ignore_case` folds only A-Z. To detect
    hash collisions, text lengths and a second hash are compared before merging; the job fails if
    they differ for the same digest.

    Texts are hashed without truncation, and null text is treated as empty. A null id is kept only
    if its group has no other id. Rows with the same id and text each count toward `group_size` and
    get the same result. Other columns are ignored, and empty input returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    keep_id_agg = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce("text", F.lit(""))
    normalized_df = select_id_and_text(docs).withColumn(
        "text", _lower_ascii(text) if ignore_case else text
    )
    digests_df, max_run_id = materialize_and_measure(
        normalized_df.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.struct(F.octet_length("text"), F.xxhash64("text")).alias("witness"),
            F.spark_partition_id().alias("run"),
        ),
        F.max("run"),
    )

    def merge_digests(df: DataFrame) -> DataFrame:
        # Aggregating a struct makes Spark use sort-based aggregation, merging adjacent digests.
        is_collision_free = F.min("witness") == F.max("witness")
        collision_error = F.raise_error(
            F.concat(F.lit("different texts share "), F.hex("digest"))
        )
        return df.groupBy("run", "digest").agg(
            F.when(is_collision_free, keep_id_agg("keep_id"))
            .otherwise(collision_error)
            .alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.min("witness").alias("witness"),
        )

    merged_df = merge_digests(
        digests_df.withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1)})
    )
    num_partitions, levels = _plan_merge_tree((max_run_id or 0) + 1, fan_in)
    for stride, num_partners in levels:
        routed_df = merged_df.withColumn("run", _partner_run(stride, num_partners))
        merged_df = merge_digests(routed_df.repartitionById(num_partitions, "run"))

    duplicates_df = merged_df.where("group_size > 1").select(
        "digest", "keep_id", "group_size"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return skew_safe_join(
        digests_df.select("doc_id", "digest"), duplicates_df, ["digest"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _plan_merge_tree(num_runs: int, fan_in: int) -> tuple[int, list[tuple[int, int]]]:
    """Return the merge tree's partition count and each level's stride and partner count."""
    stride, levels = 1, []
    while stride < num_runs:
        num_partners = min(fan_in, -(-num_runs // stride))
        levels.append((stride, num_partners))
        stride *= num_partners
    return stride, levels


def _partner_run(stride: int, num_partners: int) -> Column:
    """Compute the target run id by replacing this level's mixed-radix digit with the digest's."""
    digest_prefix = "bigint(conv(hex(substring(digest, 1, 7)), 16, 10))"
    digit_delta = f"({digest_prefix} DIV {stride}) % {num_partners} - (run DIV {stride}) % {num_partners}"
    return F.expr(f"int(run + ({digit_delta}) * {stride})")


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z. `lower` is much faster than `translate`, but only safe for all-ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )
