"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are merged into one *node*. Nodes with a matching signature
band share a bucket, whose smallest node is its *leader*. All buckets with the same leader are
verified together on the full sets, so each set is shuffled once for each of its few leaders. Only a
spanning forest is returned; candidate pairs are not materialized.

If a leader has too many candidates, they are verified in blocks. Any edges missed between blocks
are then recovered exactly by a prefix filter over just those candidates.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.arrays import (
    sizes_to_offsets,
    flatten_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from ledgermart.llm.documents import select_id_and_text
from ledgermart.llm.shards import Shard, ShardedCorpus, index_of, shard_of
from ledgermart.llm.similarity import Jaccard
from ledgermart.llm.superminhash import band_hashes, compute_signatures
from ledgermart.llm.union_find import find_connected_components, replace_with_roots
from ledgermart.llm.words import TextBuffer
from ledgermart.operators.joins import skew_safe_join
from ledgermart.storage.workspace import materialize

ROWS_PER_BAND = 5
# Maximum probability that a pair exactly at the threshold shares no band; sets the number of bands.
FALSE_NEGATIVE_RATE = 4e-6
_SHINGLES_PER_BLOCK = 2**20


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, block_size: int = 256
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest connected id) and `kept` per row.

    Two documents are connected if their sets of `width`-word shingles have a Jaccard similarity of
    at least `threshold`; connections are transitive. Words are split on ASCII whitespace, with A-Z
    lowercased. Texts are never truncated. A text with fewer than `width` words is a single shingle,
    and null or blank texts match nothing.

    Exactly one row per component is kept: the one with the smallest id, with nulls last and ties
    broken arbitrarily. Other columns are ignored. Empty input returns no rows.
    `block_size` affects performance only.
    """
    corpus = ShardedCorpus(select_id_and_text(docs))
    return _assign_components(corpus, threshold, width, block_size).drop("place")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, block_size: int = 256
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as kept, with all their columns."""
    corpus = ShardedCorpus(docs)
    duplicates = _assign_components(corpus, threshold, width, block_size).where(
        "NOT kept"
    )

    def drop_rows(shard: Shard, duplicate_rows: pa.Table) -> pa.Table:
        keep_idx = np.delete(
            np.arange(len(shard.rows)), index_of(duplicate_rows["place"].to_numpy())
        )
        return shard.rows.take(keep_idx)

    duplicates_with_shard = duplicates.select(shard_of(F.col("place")), "place")
    deduplicated = corpus.map_with(
        duplicates_with_shard, drop_rows, corpus.carried.schema, whole_rows=True
    )
    return corpus.carried.restore(deduplicated)


def _assign_components(
    corpus: ShardedCorpus, threshold: float, width: int, block_size: int
) -> DataFrame:
    jaccard = Jaccard(threshold)
    band_miss_probability = max(1 - threshold**ROWS_PER_BAND, FALSE_NEGATIVE_RATE)
    bands = int(np.ceil(np.log(FALSE_NEGATIVE_RATE) / np.log(band_miss_probability)))
    schema = "place long, doc_id long, size long, set_hash long, set_check long, bands array<long>"
    signatures = materialize(
        corpus.map(partial(_compute_shard_signatures, width, bands), schema)
    )
    fingerprint_cols = ["set_hash", "set_check", "size"]
    nodes = materialize(
        signatures.where("size > 0")
        .groupBy(fingerprint_cols)
        .agg(F.min("place").alias("node"), F.first("bands").alias("bands"))
    )

    def find_block_edges(block):
        return _find_spanning_edges(jaccard, block)

    block_assignments = materialize(_assign_candidate_blocks(nodes, block_size))
    # The collected list is bounded: each node has at most two blocks per band.
    blocks_by_node = block_assignments.groupBy("node").agg(
        F.collect_list(F.struct("leader", "block")).alias("to")
    )
    shingle_sets = _with_shingles(corpus, width, blocks_by_node).select(
        "node", "shingles", F.inline("to")
    )
    blocks = shingle_sets.groupBy("leader", "block")
    components = find_connected_components(
        blocks.applyInArrow(find_block_edges, "source long, target long")
    )

    members = skew_safe_join(
        signatures.drop("bands"), nodes.drop("bands"), fingerprint_cols, "left"
    )
    members = replace_with_roots(
        members.withColumn("root", F.coalesce("node", "place")), "root", components
    )
    unresolved_nodes = materialize(
        _find_unresolved_nodes(block_assignments, components)
    )
    if not unresolved_nodes.isEmpty():
        missed_edges = _find_cross_component_edges(
            jaccard, _with_shingles(corpus, width, unresolved_nodes)
        )
        members = replace_with_roots(
            members, "root", find_connected_components(missed_edges)
        )

    members = materialize(members.select("place", "doc_id", "size", "root"))
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "place")).alias(
        "first"
    )
    return skew_safe_join(
        members, members.groupBy("root").agg(representative), ["root"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "first.place = place AS kept",
        "place",
    )


def _compute_shard_signatures(width: int, bands: int, shard: Shard) -> pa.Table:
    tables = []
    for batch_start, texts in shard.texts().portions():
        shingles, sizes = texts.words().shingle_sets(width)
        hashes = band_hashes(
            compute_signatures(shingles, sizes, bands * ROWS_PER_BAND), bands
        )
        offsets = sizes_to_offsets(sizes)
        set_hash, set_check = (
            np.diff(sizes_to_offsets(values.view(np.int64))[offsets])
            for values in (shingles, mix64(shingles))
        )
        columns = {
            "place": shard.places(batch_start + np.arange(len(texts))),
            "doc_id": shard.rows["doc_id"].slice(batch_start, len(texts)),
            "size": sizes,
            "set_hash": set_hash,
            "set_check": set_check,
            "bands": to_list_array(
                hashes.view(np.int64).ravel(), np.full(len(texts), bands)
            ),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables).combine_chunks()


def _assign_candidate_blocks(nodes: DataFrame, block_size: int) -> DataFrame:
    """Pair each `node` with each bucket's `leader` and assign a `block` of the leader's `blocks`.

    If there are several blocks, each node draws two at random so that overlapping blocks keep a
    cluster connected.
    """
    buckets = nodes.select("node", "size", F.explode("bands").alias("band"))
    leaders = buckets.groupBy("band").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    candidates = skew_safe_join(buckets, leaders.where("n > 1"), ["band"]).select(
        "leader", "node", "size"
    )
    candidates = materialize(candidates.distinct())
    load_expr = f"greatest(count(*) / {block_size}, sum(size) / {_SHINGLES_PER_BLOCK})"
    block_counts = candidates.groupBy("leader").agg(
        F.expr(f"bigint(ceil({load_expr})) AS blocks")
    )
    block_ids = F.array(
        [F.pmod(F.xxhash64("leader", "node", F.lit(salt)), "blocks") for salt in (1, 2)]
    )
    return skew_safe_join(candidates, block_counts, ["leader"]).select(
        "leader",
        "node",
        "blocks",
        F.explode(F.array_distinct(block_ids)).alias("block"),
    )


def _with_shingles(corpus: ShardedCorpus, width: int, nodes: DataFrame) -> DataFrame:
    """Add a `shingles` column containing the shingle hashes of each `node`."""

    def fetch_shingles(shard: Shard, requested_nodes: pa.Table) -> pa.Table:
        texts = TextBuffer.of(
            shard.rows["text"].take(index_of(requested_nodes["node"].to_numpy()))
        )
        hashes, sizes = texts.words().shingle_sets(width)
        return requested_nodes.append_column(
            "shingles", [to_list_array(hashes.view(np.int64), sizes)]
        )

    nodes_with_shard = nodes.select("*", shard_of(F.col("node")))
    schema = f"{nodes_with_shard.schema.toNullable().toDDL()}, shingles array<long>"
    return corpus.map_with(materialize(nodes_with_shard), fetch_shingles, schema).drop(
        "shard"
    )


def _find_spanning_edges(jaccard: Jaccard, block: pa.Table) -> pa.Table:
    """Return edges connecting a block's similar sets, skipping pairs that are already connected."""
    shingles, sizes = flatten_list_array(block["shingles"])
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    shingle_ids = shingle_ids[is_shared]
    shared_counts = np.bincount(parent_indices(sizes)[is_shared], minlength=len(sizes))
    starts = sizes_to_offsets(shared_counts)
    roots = np.arange(len(sizes))
    is_pending = shared_counts >= jaccard.smallest_partner(sizes)
    last_probe_by_shingle = np.full(len(frequencies), -1)
    for probe_idx in np.flatnonzero(is_pending):
        is_pending[probe_idx] = False
        candidate_idx = np.flatnonzero(is_pending & (roots != roots[probe_idx]))
        if len(candidate_idx):
            last_probe_by_shingle[
                shingle_ids[starts[probe_idx] : starts[probe_idx + 1]]
            ] = probe_idx
            hits = (
                last_probe_by_shingle[
                    shingle_ids[
                        concat_ranges(
                            starts[candidate_idx], shared_counts[candidate_idx]
                        )
                    ]
                ]
                == probe_idx
            )
            overlap = np.add.reduceat(
                hits,
                sizes_to_offsets(shared_counts[candidate_idx])[:-1],
                dtype=np.int64,
            )
            match_idx = candidate_idx[
                jaccard.reached(overlap, sizes[candidate_idx], sizes[probe_idx])
            ]
            roots[np.isin(roots, roots[match_idx])] = roots[probe_idx]
    nodes = block["node"].to_numpy()
    return pa.table({"source": nodes, "target": nodes[roots]})


def _find_unresolved_nodes(
    block_assignments: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each `node` and its `root` for multi-block leaders that span several components."""
    multi_block_nodes = block_assignments.where("blocks > 1").selectExpr(
        "leader", "node", "node AS root"
    )
    multi_block_nodes = replace_with_roots(multi_block_nodes, "root", components)
    leader_status = multi_block_nodes.groupBy("leader").agg(
        F.expr("min(root) != max(root) AS divided")
    )
    return (
        skew_safe_join(multi_block_nodes, leader_status.where("divided"), ["leader"])
        .select("node", "root")
        .distinct()
    )


def _find_cross_component_edges(jaccard: Jaccard, shingle_sets: DataFrame) -> DataFrame:
    """Find all edges between the roots of `shingle_sets` by prefix filtering, without signatures.

    Only shingles present in several components can connect them. With shingles sorted by ascending
    frequency, two similar sets must share a shingle in their short prefixes; sets that only have a
    passage in common do not. The largest component for each shingle is never joined with itself.
    """
    shingle_sets = materialize(
        shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    )
    postings = shingle_sets.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.expr("min(root) != max(root) AS mixed")
    )
    suffix_length = F.expr(
        "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle))"
    )
    prefixes = materialize(
        skew_safe_join(postings, shingle_stats.where("mixed"), ["shingle"])
        .select("shingle", "node", "root", "size", suffix_length.alias("rest"))
        .where(jaccard.in_prefix(F.col("rest"), F.col("size")))
    )
    root_counts = prefixes.groupBy("shingle", "root").count().groupBy("shingle")
    largest_components = root_counts.agg(
        F.expr("max(struct(count, root)).root AS largest")
    )
    prefixes = materialize(skew_safe_join(prefixes, largest_components, ["shingle"]))

    # The smaller set of a similar pair must match within an even shorter prefix. Nodes in the
    # largest component probe only nodes outside it; all other nodes probe both inside and outside.
    probe_prefixes = prefixes.where(
        jaccard.reached(F.col("rest"), F.col("size"), F.col("size"))
    )
    probe_targets = F.expr(
        "explode(if(root = largest, array(true), array(true, false)))"
    )
    x = probe_prefixes.withColumn("outsider", probe_targets).alias("x")
    y = prefixes.withColumn("outsider", F.expr("root != largest")).alias("y")
    candidates = (
        x.join(y, ["shingle", "outsider"])
        .where(
            "x.root != y.root AND (x.size < y.size OR x.size = y.size AND x.node < y.node)"
        )
        .where(
            jaccard.reached(
                F.least("x.rest", "y.rest"), F.col("x.size"), F.col("y.size")
            )
        )
        .selectExpr("x.node", "y.node AS other")
        .distinct()
    )
    target_sets = shingle_sets.selectExpr(
        "node AS other", "root AS target", "shingles AS others"
    )
    overlap = F.size(F.array_intersect("shingles", "others")).cast("long")
    return (
        candidates.join(target_sets, "other")
        .join(shingle_sets, "node")
        .where(jaccard.reached(overlap, F.col("size"), F.size("others")))
        .selectExpr("root AS source", "target")
        .distinct()
    )
