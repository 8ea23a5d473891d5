"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.batches import stored


def connected_components(links: DataFrame, job: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids) but the smallest of each component.

    ``component`` is the smallest id that links lead to. Each round points the
    neighbours of every node at the smallest of them, first the larger ones, then
    the smaller ones, which halves the paths; it ends when nothing changes. A node
    with very many links only ever meets their minimum.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct()
    before = None
    while True:
        edges = stored(edges, job)
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return edges
        before = state
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where(F.col("component") > F.col("node"))
        larger = larger.select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where(F.col("component") != F.col("least")).select(F.col("component").alias("node"), F.col("least").alias("component"))
        edges = smaller.union(least.select("node", F.col("least").alias("component"))).distinct()
