"""Connected components and PageRank over edge lists with `source` and `target` columns.

Each iteration is materialized to shared storage, so losing an executor costs at most one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.joins import skew_safe_join
from ledgermart.storage.workspace import cached, materialize, materialize_and_measure


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`, identified by a representative node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node merges into the
    lowest-hash node among itself and its neighbours. This roughly halves a path, so the number of
    iterations is logarithmic in its length. Fully contracted components drop out of the edge list
    immediately.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_choose_neighbours(edges, salt=len(mappings)))
        mappings.append(mapping)
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "source", mapping), "target", mapping
        )
        edges = materialize(_normalize_edges(contracted_edges))

    labelled_nodes = nodes.withColumn("component", F.col("node"))
    if not mappings:
        return labelled_nodes
    # Mappings shrink each iteration, so composing them in reverse keeps all but one join small.
    composed_mapping = mappings.pop()
    while mappings:
        composed_mapping = _relabel_nodes(mappings.pop(), "into", composed_mapping)
    return _relabel_nodes(labelled_nodes, "component", composed_mapping)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank `score` to each `node`, running fixed iterations from uniform scores.

    Scores propagate along edges in proportion to `weight`; dangling nodes distribute theirs to all
    nodes. Each score is stored as a shared base score plus incoming contributions, so an iteration
    only processes nodes with edges. Both inputs are evaluated more than once.
    """
    num_nodes = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = skew_safe_join(edges, out_weights, ["source"]).selectExpr(
        "source AS node",
        "target",
        f"{damping}D * double(weight) / double(total) AS share",
    )

    def add_scores(df: DataFrame) -> DataFrame:
        joined_df = df.join(contributions, "node", "left")
        return joined_df.withColumn("score", F.zeroifnull("arrived") + base_score).drop(
            "arrived"
        )

    base_score, contributions = 1 / num_nodes, nodes.selectExpr(
        "node", "0D AS arrived"
    ).limit(0)
    with cached(materialize(transitions)) as transitions:
        for _ in range(iterations):
            by_target = add_scores(transitions).groupBy(F.col("target").alias("node"))
            contributions, total_contribution = materialize_and_measure(
                by_target.agg(F.expr("sum(score * share) AS arrived")), F.sum("arrived")
            )
            base_score = (1 - (total_contribution or 0.0)) / num_nodes
    return add_scores(nodes)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = [
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    ]
    return edges.where("source != target").selectExpr(*endpoints).distinct()


def _choose_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    min_hash_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(salt), endpoint).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy(F.col("col").alias("merged")).agg(
        F.min("offer")["node"].alias("into")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Map node IDs in `column` from `merged` to `into`, leaving unmapped IDs unchanged."""
    lookup_df = mapping.select(
        F.col("merged").alias(column), F.col("into").alias("_new_name")
    )
    joined_df = skew_safe_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_new_name", column)).drop(
        "_new_name"
    )
