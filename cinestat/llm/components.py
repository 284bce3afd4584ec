"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is one of its nodes.

    Each round points every node to its smallest neighbour and replaces the
    edges by those between the pointed-to nodes, until none is left.  Node
    numbers should be hashes: falling runs along a path are then short, and the
    rounds grow with the logarithm of the graph.  An edge table without rows
    gives none.
    """
    edges = edges.select("a", "b")
    steps = []
    while not (edges := stored(edges.where("a <> b").distinct(), "edges")).isEmpty():
        both = edges.union(edges.select("b", "a"))
        steps.append(stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("b")), "parents"))
        to_a, to_b = (steps[-1].select(F.col("a").alias(c), F.col("b").alias(f"new_{c}")) for c in "ab")
        edges = edges.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0].select(F.col("a").alias("node"), F.col("b").alias("component"))
    for step in steps[1:]:
        step = step.select(F.col("a").alias("component"), F.col("b").alias("next"))
        found = found.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return found
