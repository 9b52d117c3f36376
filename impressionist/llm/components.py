"""Connected components of a graph held in DataFrames.

Each round every node joins the neighbour with the least random priority, and the graph shrinks
to the nodes that were joined. The number of nodes falls by a constant factor a round on any
graph, chains included, and neither a task nor the driver ever holds a component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from impressionist.sources.storage import cut_lineage


def _priority(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edge list (columns a, b) to one node of its component.

    Returns node and root. Loops and repeated edges do no harm. Each round is written to the
    session's checkpoint folder, so a lost executor costs one round at most.
    """
    edges = cut_lineage(edges.where("a <> b").distinct())
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = roots.withColumn("root", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(_priority("b", turn)).alias("best"))
        joins = cut_lineage(
            nearest.select(
                F.col("a").alias("old"), F.least("best", _priority("a", turn))["node"].alias("new")
            )
        )
        roots = roots.join(joins, roots["root"] == joins["old"], "left").select(
            "node", F.coalesce("new", "root").alias("root")
        )
        for end in ("a", "b"):
            edges = edges.join(joins, edges[end] == joins["old"]).drop(end, "old")
            edges = edges.withColumnRenamed("new", end)
        edges = cut_lineage(
            edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        turn += 1
    return cut_lineage(roots)
