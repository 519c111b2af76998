"""Find connected components of documents by running union-find on task-sized edge partitions."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.arrays import mix64
from ledgermart.operators.joins import skew_safe_join
from ledgermart.storage.workspace import materialize, materialize_and_measure


def find_connected_components(
    links: DataFrame, links_per_task: int = 2**20, step: int = 0
) -> DataFrame:
    """Map each `node` of the (`source`, `target`) edges to the `root` of its connected component.

    Edges are hash-partitioned evenly, regardless of node degree. Each task runs union-find locally,
    each node takes its candidate root with the lowest random rank, and the algorithm recurses on
    the edges between those roots. Even a path graph shrinks by a constant factor in each step.
    """
    links, num_links = materialize_and_measure(
        links.where("source != target"), F.count("*")
    )
    num_tasks = 1 + num_links // links_per_task
    union_edges = partial(_union_edges, step)
    bucketed_df = links.withColumn(
        "task", F.pmod(F.xxhash64("source", "target"), F.lit(num_tasks))
    )
    local_roots = bucketed_df.groupBy("task").applyInArrow(
        lambda table: union_edges(table), "node long, root long, rank long"
    )
    if num_tasks == 1:
        return materialize(local_roots.drop("rank"))
    roots = materialize(
        local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
    )
    root_links = replace_with_roots(
        replace_with_roots(links, "source", roots), "target", roots
    ).distinct()
    root_components = find_connected_components(root_links, links_per_task, step + 1)
    return materialize(replace_with_roots(roots, "root", root_components))


def replace_with_roots(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their component roots; unmatched nodes are unchanged."""
    roots = components.select(F.col("node").alias(column), F.col("root").alias("_root"))
    joined_df = skew_safe_join(df, roots, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_root", column)).drop("_root")


def _union_edges(step: int, links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["source"].to_numpy(), links["target"].to_numpy()])
    hashes = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(step)).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    parents = np.arange(len(ranks))
    edges = inverse.reshape(2, -1)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    nodes = endpoints[first_indices]
    return pa.table({"node": nodes, "root": nodes[parents], "rank": ranks[parents]})
