"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (long columns ``a`` and ``b``) with its component's smallest node.

    Returns ``node`` and ``component``. Each round hangs a node's larger
    neighbours, then its smaller ones, under its smallest neighbour, until
    every component is a star; the number of rounds grows with the logarithm
    of the longest chain. A round works on minima per node and joins, so a
    node with very many neighbours needs no task of its own. Nulls and links
    of a node to itself are ignored.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        upper = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        upper = materialize(upper.distinct(), "links")
        smallest = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(lower.union(smallest).distinct(), "links")
