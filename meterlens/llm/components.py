"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.scratch import Scratch


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (columns ``a`` and ``b``) with the smallest
    node that they reach.

    Returns ``node`` and ``component``, one row for each node of an edge; an
    empty table gives an empty result.  In every round each node with a smaller
    neighbour takes the smallest one as its parent, and nodes are replaced by
    their parents' parents.  Edges within a label are dropped, so each round has
    at most half the nodes.  Minima are combined before they are shuffled and
    the joins may be split, so a node may have any number of neighbours.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = scratch.save(edges.where("a <> b").select(high, low).distinct())
    labels = scratch.save(edges.select(F.col("high").alias("node")).union(edges.select("low")).distinct().withColumn("component", F.col("node")))
    while edges.head(1):
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        above = parents.select(F.col("high").alias("parent"), F.col("parent").alias("further"))
        moved = scratch.save(parents.join(above, "parent", "left").select(F.col("high").alias("old"), F.coalesce("further", "parent").alias("new")))
        relabelled = labels.join(moved, labels.component == moved.old, "left").select("node", F.coalesce("new", "component").alias("component"))
        ends = edges.join(moved, edges.high == moved.old).select(F.col("new").alias("a"), "low")
        ends = ends.join(moved, ends.low == moved.old, "left").select("a", F.coalesce("new", "low").alias("b"))
        fewer, relabelled = scratch.save(ends.where("a <> b").select(high, low).distinct()), scratch.save(relabelled)
        for done in (edges, labels, moved):
            scratch.drop(done)
        edges, labels = fewer, relabelled
    return labels
