"""Connected components of a graph given by its links, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.session import cut_lineage


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node (all larger ones, or all smaller ones and the node) at its least neighbour."""
    if larger_only:
        around = links.union(links.select("b", "a"))
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        out = around.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), "least")
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        out = links.join(least, "a").select(F.col("b").alias("a"), "least").union(least)
    return out.toDF("a", "b").filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of longs); a component is named by its least node.

    Each round hangs neighbours on the least node near them, first from above and then from below, until all links are
    stars.  The number of rounds grows with the logarithm of the longest path.  Links are kept in the checkpoint folder
    after each round.  Links with a null and links of a node to itself have no effect.
    """
    a, b = links.columns
    now = cut_lineage(links.filter(F.col(a) != F.col(b))
                      .select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b")).distinct())
    state = None
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if summary == state or summary[0] == 0:
            return now.toDF("node", "component").union(now.select("b", F.col("b").alias("component")).distinct())
        state = summary
        now = cut_lineage(_to_least(_to_least(now, True), False))
