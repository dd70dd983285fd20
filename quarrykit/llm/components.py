"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrykit.llm.scratch import saved


def _least(links: DataFrame) -> DataFrame:
    """Each node with the smallest of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for every node of a link (a, b: bigint).

    Each round points a node's larger neighbours, then its smaller ones, to the smallest node it
    knows; the number of rounds grows with the logarithm of the longest path.  Minima are combined
    before the shuffle, so a node may have any number of links.  Links with a null are left out.
    """
    now = saved(links.select("a", "b").where("a is not null and b is not null").distinct())
    nodes = now.select(F.col("a").alias("node")).union(now.select("b")).distinct()
    state = None
    while True:
        both = now.where("a != b")
        both = both.union(both.select("b", "a"))
        large = (both.join(_least(both), F.col("a") == F.col("node")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct())
        small = large.join(_least(large), F.col("a") == F.col("node"))
        now = saved(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                    .union(small.select("a", "least")).where("a != b").distinct())
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return nodes.join(now.select("a", F.col("b").alias("component")), F.col("node") == F.col("a"), "left").select(
        "node", F.coalesce("component", "node").alias("component"))
