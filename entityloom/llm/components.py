"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut


def _towards_smallest(edges: DataFrame, large: bool) -> DataFrame:
    """Re-hang neighbours of every node on the smallest of them: the larger ones (``large``) or the rest."""
    pairs = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if large:
        pairs = pairs.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = pairs.join(least, "u")
    if large:
        hung = joined.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        own = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        hung = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(own)
    return hung.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of comparable values).

    The component is its smallest node. Edges with a null end and loops are ignored. Each round hangs nodes on
    smaller neighbours, so the number of rounds grows with the logarithm of the longest chain, a hub costs no more
    than its edges, and no component is ever gathered in one place. Every round is checkpointed.
    """
    a, b = edges.columns[:2]
    now = cut(
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b")))
        .distinct()
    )
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        now = cut(_towards_smallest(_towards_smallest(now, large=True), large=False))
    # Every edge now leads from a node to its component's smallest node.
    hung = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return hung.unionByName(roots)
