"""Connected components, computed locally within a task or across tasks by graph contraction."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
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

from hazecast.llm.tables import stored

# Summary that a comparison task emits instead of its matching pairs: for each linked item, the
# number of rows it links to within the task and the minimum id of its local component.
LINK_SUMMARY_SCHEMA = "id long, n_links long, root long"


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's component, for nodes 0 to ``n_nodes - 1``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def merge_link_summaries(summaries: DataFrame) -> DataFrame:
    """Merge materialized task summaries into ``id``, ``n_links`` and ``component`` per item."""
    counts = summaries.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(summaries.select("id", "root"))
    return counts.join(components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every non-isolated node.

    ``links`` is an edge list with two id columns. In each iteration every node picks the
    lowest-ranked of itself and its neighbours as its leader, and the graph is contracted. The first
    iteration ranks by id, which resolves groups of duplicates immediately. Later iterations rank
    randomly, which shrinks any graph by a constant factor, so even a chain converges in O(log n)
    iterations. Edges of high-degree nodes are partially aggregated before the shuffle, and the
    joins are plain equi-joins that Spark can split when skewed.
    """
    leader_mappings = []
    edges = _deduplicate_edges(links)
    while not edges.isEmpty():
        leaders = _select_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        relabeled_edges = edges.join(leaders.toDF("a", "leader_a"), "a")
        relabeled_edges = relabeled_edges.join(leaders.toDF("b", "leader_b"), "b")
        edges = _deduplicate_edges(relabeled_edges.select("leader_a", "leader_b"))
    if len(leader_mappings) < 2:
        return (leader_mappings[0] if leader_mappings else edges).toDF(
            "id", "component"
        )

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined = leaders.join(labels.toDF("leader", "later"), "leader", "left")
        labels = joined.select("id", coalesce("later", "leader").alias("leader"))
    labels = stored(labels, "labels")
    min_ids = stored(
        labels.groupBy("leader").agg(F.min("id").alias("component")), "least-ids"
    )
    return labels.join(min_ids, "leader").select("id", "component")


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    pairs = links.toDF("x", "y").where("x != y")
    ordered = pairs.select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    return stored(ordered.distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    edge_leader = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("id"), edge_leader.alias("leader")
    )
    leaders = candidates.groupBy("id").agg(
        min_by("leader", sort_key("leader")).alias("leader")
    )
    return stored(leaders, "leaders")
