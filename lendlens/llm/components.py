"""Connected components by repeated contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from lendlens.operators.materialize import checkpoint


def connected_components(edges: DataFrame, max_broadcast: int = 250_000) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component`` representative.

    Each iteration merges a node into the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of the nodes even from a long chain, so the iteration count is
    logarithmic in the size of the largest component. High-degree nodes are only processed in a
    partial aggregate and in joins that Spark can split. Every iteration is checkpointed.

    Nodes are 64-bit integers. Nodes that have only self-loops are omitted.
    """

    def broadcast_if_small(nodes: DataFrame, n_edges: int) -> DataFrame:
        """Broadcast ``nodes`` if its upper bound of two rows per edge is within the limit."""
        return broadcast(nodes) if 2 * n_edges <= max_broadcast else nodes

    edges = checkpoint(_distinct_links(edges, col("a"), col("b")))
    n_edges = edges.count()
    iterations = []
    while n_edges:
        merge_map = checkpoint(_merge_targets(edges, seed=len(iterations)))
        for endpoint in ("a", "b"):
            edges = edges.join(
                broadcast_if_small(merge_map, n_edges).toDF(
                    endpoint, f"merged_{endpoint}"
                ),
                endpoint,
            )
        edges = checkpoint(_distinct_links(edges, col("merged_a"), col("merged_b")))
        n_edges = edges.count()
        iterations.append((merge_map, n_edges))

    labels = edges.toDF("node", "component").limit(0)
    for merge_map, n_remaining_edges in reversed(iterations):
        target_labels = broadcast_if_small(labels, n_remaining_edges).toDF(
            "target", "component"
        )
        joined = merge_map.join(target_labels, "target", "left")
        labels = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return checkpoint(labels)


def _distinct_links(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = [least(src, dst).alias("a"), greatest(src, dst).alias("b")]
    return edges.filter(src != dst).select(endpoints).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str) -> Column:
        return xxhash64(lit(seed), node)

    target = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), target.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )
