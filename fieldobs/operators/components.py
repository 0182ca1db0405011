"""Connected components of an undirected graph held as DataFrames, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either direction is enough). Each round moves
    every node's larger neighbours to its smallest one, and then its smaller neighbours, which halves long chains
    as it goes: the rounds grow with the logarithm of a chain's length. Only minima are gathered per node, so a hub
    needs no memory of its own. Links are checkpointed to the shared checkpoint folder each round, so a lost
    executor recomputes one round only. Returns ``id`` and ``label``.
    """
    a, b = F.col("a"), F.col("b")
    links = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    links = links.filter(a != b).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        links = both.filter(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").select(b.alias("a"), F.col("low").alias("b")).filter(a != b)
        links = moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    ids = nodes.select("id").distinct()
    return ids.join(links, ids["id"] == links["a"], "left").select("id", F.coalesce(b, F.col("id")).alias("label"))
