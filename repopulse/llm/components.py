"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.staging import staged


def _follow(pointers: DataFrame) -> DataFrame:
    """Replace each pointer (node, to), with ``to < node``, by the end of its chain; doubles each time."""
    while True:
        onward = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
        joined = staged(pointers.join(onward, "to", "left")
                        .select("node", F.coalesce("next", "to").alias("to"), F.col("next").isNotNull().alias("moved")),
                        "pointers")
        pointers = joined.select("node", "to")
        if joined.where("moved").isEmpty():
            return pointers


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b), as (node, component).

    Every node points to its smallest neighbour below it; following the pointers merges nodes
    into their targets, and the edges left between merged nodes are handled in the next pass.
    Only minima are gathered at a node, so one node with very many edges is no burden. Nodes
    without an edge to another are not listed.
    """
    left = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    left = staged(left, "edges")
    found = None
    while not left.isEmpty():
        merged = _follow(left.groupBy("a").agg(F.min("b").alias("to")).withColumnRenamed("a", "node"))
        onward = merged.select(F.col("node").alias("component"), F.col("to").alias("next"))
        if found is None:
            found = merged.withColumnRenamed("to", "component")
        else:
            # A component found before may have been merged into another one.
            found = staged(found.join(onward, "component", "left")
                           .select("node", F.coalesce("next", "component").alias("component"))
                           .unionByName(merged.withColumnRenamed("to", "component")), "components")
        ends = left
        for side in ("a", "b"):
            ends = ends.join(merged.select(F.col("node").alias(side), F.col("to").alias(f"{side}_to")), side, "left")
        ends = ends.select(*[F.coalesce(f"{x}_to", x).alias(x) for x in ("a", "b")]).where("a <> b")
        left = staged(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).where(F.lit(False))
    # Components point to themselves.
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    return found.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
