"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored


def star_edges(members: DataFrame, node: str, hub: list[str]) -> DataFrame:
    """Edges (a, b) that connect all nodes of each hub: every node with the hub's smallest.

    The edges grow with the members, not with the pairs among them, however common a hub is.
    """
    smallest = members.groupBy(*hub).agg(F.min(node).alias("a"), F.max(node).alias("_last")).filter("a < _last")
    return members.join(smallest.drop("_last"), hub).filter(F.col("a") < F.col(node)) \
        .select("a", F.col(node).alias("b")).distinct()


def connected(edges: DataFrame) -> DataFrame:
    """The group of each node that has an edge: (node, label), one label per component.

    In each turn every node joins the neighbour that a new random order ranks lowest, if that ranks
    below itself, and edges inside a group vanish.  So chains of any length and hubs of
    any size shrink by a constant share a turn, and the number of turns grows only with the
    logarithm of the graph.
    """
    edges = stored(edges.filter("a <> b").select("a", "b").distinct(), "edges")
    groups = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("label", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1

        def rank(c):
            return F.struct(F.xxhash64(c, F.lit(turn)), F.col(c))
        both = edges.union(edges.select("b", "a"))
        moves = stored(both.groupBy("a").agg(F.min_by("b", rank("b")).alias("b")).filter(rank("b") < rank("a"))
                       .select(F.col("a").alias("old"), F.col("b").alias("new")), "moves")
        for end in ("a", "b"):
            edges = edges.join(moves, F.col(end) == F.col("old"), "left") \
                .withColumn(end, F.coalesce("new", end)).drop("old", "new")
        edges = stored(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "edges")
        groups = stored(groups.join(moves, F.col("label") == F.col("old"), "left")
                        .select("node", F.coalesce("new", "label").alias("label")), "groups")
    return groups
