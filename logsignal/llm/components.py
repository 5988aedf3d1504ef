"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.llm.frames import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Alternates two steps until no link changes: every larger neighbour of a
    node moves to the node's smallest neighbour, then every smaller one does.
    The links end as stars around the smallest nodes, after a number of
    rounds that grows with the logarithm of the graph's size.  A node with
    very many links is no single group anywhere: its minimum is aggregated
    before the shuffle and joined back, which adaptive execution can split.
    Links with a null end and links from a node to itself join nothing.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .where("a is not null and b is not null and a <> b").distinct())
    state = None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == tuple(found) or found[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = tuple(found)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = checkpointed(moved.union(least).distinct())
