"""Connected components of a link table, by joins that shorten all paths in every round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.skew import spread_join
from shelfspark.session import checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the links (a, b): the smallest node it is connected to.

    Each round links all larger neighbours of a node to the smallest one, then all smaller
    neighbours. The rounds end when every node is linked only to its component's smallest
    node, after about the logarithm of the longest path. The links of a node are never
    gathered in one row: its smallest neighbour is an aggregate that is joined back.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours of every node move to the smallest node around it.
        large = (spread_join(both.where("b > a"), least, "a", by="b").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        # Smaller neighbours, and the node itself, move to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = spread_join(large, least, "a", by="b")
        links = (small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).where("a > b").distinct().checkpoint())
        # The links change in every round but the last, and with them their count or this sum.
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
