"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import stash


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or the node itself).

    With ``larger``, each node does this for its larger neighbours, else for the smaller ones and itself.
    """
    both = links.union(links.select("b", "a")) if larger else links.select(F.greatest("a", "b"), F.least("a", "b"))
    near = both.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = near.filter("other > node") if larger else near
    hung = moved.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        hung = hung.union(least.select("node", "least"))
    return hung.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node in ``links`` (a, b).

    Rounds of two star steps pull all nodes under the smallest one, about a logarithm of the component's size
    many. No component is ever held in one task, and each round is written down.
    """
    links = stash(links.filter("a != b").distinct(), "links")
    before = None
    while True:
        links = stash(_star(_star(links, larger=True), larger=False), "links")
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
