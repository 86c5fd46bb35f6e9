"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urnaflow.session import materialize


def _to_least(edges: DataFrame, above: bool) -> DataFrame:
    """Link neighbours of each node to the least node among them and itself:
    the larger neighbours (``above``), or the node and its smaller ones.  Only
    the least neighbour is gathered for a node, so a hub needs no large group."""
    if above:
        edges = edges.union(edges.select("v", "u")).toDF("u", "v")
    least = edges.groupBy("u").agg(F.min("v").alias("low"))
    linked = edges.join(least, "u").select("u", "v", F.least("u", "low").alias("low"))
    if above:
        linked = linked.where("v > u").select("v", "low")
    else:
        linked = linked.select("v", "low").union(linked.select("u", "low"))
    return linked.toDF("u", "v").where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node (``node``) can reach
    (``component``), from edges (u, v).

    Alternates two steps that replace edges by shorter ones to smaller nodes,
    until every component is a star around its smallest node; the number of
    rounds grows with the logarithm of the longest path.  Each round is
    checkpointed, so a lost executor costs one round at most."""
    edges = materialize(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                        .where("u > v").distinct())
    digest = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))]
    before = None
    while (now := tuple(edges.agg(*digest).first())) != before:
        before = now
        edges = materialize(_to_least(_to_least(edges, above=True), above=False))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
