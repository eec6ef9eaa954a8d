"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from poststream.llm.joins import skew_safe_join
from poststream.llm.saved import saved


def _stars(edges: DataFrame) -> DataFrame:
    """One round: hang all neighbours of a node under its smallest neighbour,
    first those above the node, then those below it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    large = (skew_safe_join(both, least, ["a"]).where("b > a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    below = skew_safe_join(large, least, ["a"]).where("b != m").select("b", "m")
    return below.union(least.select("a", "m")).toDF("a", "b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges (columns a, b).

    A component is named by its smallest node. Rounds go on until the edges no
    longer change, each node then pointing at its component; their number grows
    with the logarithm of the longest path.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, edges = now, saved(_stars(edges), "edges")
    return (edges.toDF("node", "component")
            .union(edges.select("b", "b").distinct()).toDF("node", "component"))
