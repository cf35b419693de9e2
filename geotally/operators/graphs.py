"""Connected parts of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.sinks.tables import stored


def connected_parts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, part)`` for every one of ``nodes``; a part is named by its smallest node.

    ``nodes`` has a column ``node`` and ``links`` has ``a`` and ``b``, in either
    order. Each round gives a node the smallest name among its own and its
    neighbours', then the name which that one has by now. The second step
    doubles the distance that a name travels, so a chain of n links takes about
    log2(n) rounds. Names are combined before they are shuffled; every
    round is written to the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    named = stored(nodes.select("node", F.col("node").alias("part")).distinct(), "parts")
    while True:
        heard = both.join(named.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "part")
        # A node's name is itself a node: it hears what its followers hear, and so whole groups merge at once.
        passed = heard.join(named.withColumnRenamed("part", "leader"), "node").select(F.col("leader").alias("node"), "part")
        lowest = named.union(heard).union(passed).groupBy("node").agg(F.min("part").alias("part"))
        leaders = lowest.select(F.col("node").alias("part"), F.col("part").alias("leader"))
        following = stored(lowest.join(leaders, "part").select("node", F.col("leader").alias("part")), "parts")
        if following.join(named, ["node", "part"], "left_anti").isEmpty():
            return following
        named = following
