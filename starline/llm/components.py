"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starline.session import freeze


def _neighbour_minimum(pairs: DataFrame) -> DataFrame:
    """Each node ``a`` of the pairs with the least of itself and its neighbours."""
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node that has an edge: (node, component), the least node reachable.

    ``edges`` has columns ``a`` and ``b`` of type long. Nodes are hung below ever smaller
    neighbours in alternating steps until every component is a star around its least
    node, which takes about the logarithm of the longest path in rounds. A node with
    very many neighbours costs one partial minimum per task and a join that Spark may
    split. Loops and repeated edges do no harm; no edges give an empty result.
    """
    edges = freeze(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_neighbour_minimum(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _neighbour_minimum(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        edges = freeze(small.filter("a <> b").distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
