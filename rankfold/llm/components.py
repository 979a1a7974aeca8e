"""Connected components of an edge table, by alternating star contractions.

Every round links each node's larger neighbours to its smallest one, then its smaller
neighbours likewise; both are grouped minima and joins, so a hub's edges are never
gathered in one row.  Rounds are written as tables and repeat until nothing moves, about
log(nodes) times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.session import materialize


def _stars(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``low``: the smallest of ``a`` and all its ``b``."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(lowest, "a").select("a", "b", F.least("a", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)`` except the roots, the smallest of their components.

    Nodes are integers.  Loops and repeated edges are harmless; null ends are dropped.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = materialize(large, "large-stars")
        small = _stars(large)
        links = materialize(small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
                            .unionByName(small.select("a", F.col("low").alias("b"))).distinct(), "small-stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
