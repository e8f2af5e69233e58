"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b`` without nulls.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    the smallest one it knows, then its smaller ones. Both keep the components and end
    in stars; the number of passes grows with the logarithm of the longest chain. The
    smallest neighbour is found by partial aggregation and joined back, so the links of a
    node with very many of them never have to meet in one task.
    """

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            edges = edges.union(edges.select("b", "a"))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
        keep = edges.where("b > a") if larger else edges.union(edges.select("a", "a", "least"))
        return keep.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()

    state = lambda edges: edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    before = state(edges)
    while before[0]:
        edges = star(star(edges, larger=True), larger=False).checkpoint()
        after = state(edges)
        if tuple(after) == tuple(before):
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
