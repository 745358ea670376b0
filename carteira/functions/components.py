"""Connected components of a graph held as a table of edges.

Each round, every node hooks onto the smallest node among itself and its
neighbours, and every edge is replaced by the edge between the two hooks.
Only nodes smaller than all their neighbours survive a round, which is at
most half of them, so the edges are used up after log2(nodes) rounds however
long the chains are. The hooks of the rounds are then followed back to front.

Neighbours are reduced with ``min``, never listed, and the hooks of a round
are read back from a written table: both sides of every join are plain
shuffles, which adaptive execution can split when one node has a large share
of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carteira.session import materialize


def _hooked(edges: DataFrame, hooks: DataFrame) -> DataFrame:
    """The edges between the hooks of both ends, without loops and repeats."""
    first = hooks.select(F.col("node").alias("a"), F.col("hook").alias("ha"))
    second = hooks.select(F.col("node").alias("b"), F.col("hook").alias("hb"))
    return (edges.join(first, "a").join(second, "b").filter("ha != hb")
            .select(F.least("ha", "hb").alias("a"), F.greatest("ha", "hb").alias("b")).distinct())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every end of an edge; ``component`` is its smallest node.

    Edges with a NULL end are ignored; an edge from a node to itself makes the
    node a component. An empty table of edges gives an empty result.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).na.drop()
    left = materialize(ends.distinct(), "edges")
    rounds = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("hook"))
        rounds.append(materialize(hooks, "hooks"))
        left = materialize(_hooked(left, rounds[-1]), "edges")
    if not rounds:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds.pop().withColumnRenamed("hook", "component")
    while rounds:
        hooks = rounds.pop()
        later = found.select(F.col("node").alias("hook"), F.col("component").alias("later"))
        found = materialize(hooks.join(later, "hook", "left")
                            .select("node", F.coalesce("later", "hook").alias("component")),
                            "components")
    return found
