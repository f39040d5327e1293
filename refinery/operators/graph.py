"""Iterative algorithms on an undirected graph, given as an edge list without duplicates or self-loops.

The neighbours of a high-degree node are never collected in one task: each step is a partial aggregation or
a skew-aware join. Intermediate results are checkpointed to shared storage to truncate lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from refinery.operators.joins import join_on
from refinery.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edge_list: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest node reachable from it.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star around its smallest node. This takes
    a polylogarithmic number of steps even on long paths, and no step increases the number of edges.
    """
    edges = materialize(
        edge_list.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select(col("parent").alias("node"), "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def page_rank(
    edge_list: DataFrame, src: str, dst: str, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``degree`` and ``rank`` of each ``node`` in the edge list. Ranks start at 1 and keep a mean of 1."""
    edges = materialize(_symmetrize_edges(edge_list, src, dst))
    ranks = edges.groupBy("node").agg(
        count("*").alias("degree"), lit(1.0).alias("rank")
    )
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            ranks = materialize(ranks)
        contributions = ranks.select(
            "node", (col("rank") / col("degree")).alias("share")
        )
        incoming = join_on(edges, contributions, ["node"], match_nulls=True).groupBy(
            col("neighbour").alias("node")
        )
        ranks = incoming.agg(
            count("*").alias("degree"),
            (1 - damping + damping * F.sum("share")).alias("rank"),
        )
    return ranks


def _symmetrize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    forward = struct(col(src).alias("node"), col(dst).alias("neighbour"))
    reverse = struct(col(dst).alias("node"), col(src).alias("neighbour"))
    return edges.select(inline(array(forward, reverse)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", "parent")
    )
    joined = join_on(edges, min_parents, ["parent"], "left", match_nulls=True)
    return joined.select(
        "node", coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = join_on(edges, min_parents, ["node"], match_nulls=True)
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    nodes = _symmetrize_edges(edges, "node", "parent").groupBy("node")
    summary = nodes.agg(
        count("*").alias("degree"),
        F.max(col("neighbour") < col("node")).alias("has_parent"),
    )
    return summary.filter(col("has_parent") & (col("degree") > 1)).isEmpty()
