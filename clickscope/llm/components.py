"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import release, stage


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    Each pass points every node's larger neighbours, then its smaller ones, at
    the smallest node known nearby.  Passes end when nothing changes, after
    about log2 of the longest chain.  All minima are combined before they are
    shuffled, so a node with very many links is no hot spot.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    edges = stage(links.select(high.alias("hi"), low.alias("lo")).where("hi <> lo").distinct(), "links")
    seen = None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = stage(both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct(), "links")
        least = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        before, edges = edges, stage(smaller.union(least).distinct(), "links")
        release(before, larger)
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return stars.union(edges.select("lo", "lo")).distinct()
