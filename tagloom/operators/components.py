"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b).

    A component is named by its smallest node.  Each step gives a node the
    smallest name among its neighbours' and then the name that the named node
    has itself, so distances halve from step to step.  Minima are taken before
    the shuffle, and a node with very many edges is split by the join.
    """
    both = cut_lineage(edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct())
    names = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
                        .select("node", F.least("node", "near").alias("component")))
    while True:
        near = (both.join(names.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        moved = names.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        there = names.select(F.col("node").alias("component"), F.col("component").alias("further"))
        named = cut_lineage(moved.join(there, "component").select("node", "old", F.col("further").alias("component")))
        names = named.select("node", "component")
        if named.filter("old <> component").isEmpty():
            return names
