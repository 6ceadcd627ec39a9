"""Connected components of large graphs by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.common import saved


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest neighbour of every node, or the node itself if it is smaller. Partial sums keep nodes
    with very many links out of single tasks; the saved result lets the join that follows split them."""
    return saved(links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star_round(edges: DataFrame) -> DataFrame:
    """Edges (a, b) with a > b, rewired towards smaller nodes without changing what is connected."""
    links = _both_ways(edges)
    wide = links.join(_nearest(links), "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    wide = saved(wide.filter("a != b").distinct())
    low = _nearest(wide)
    near = wide.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return saved(near.union(low.select("a", F.col("low").alias("b"))).filter("a != b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node of its component, for every node of the edges (a, b)
    except the roots. Loops and repeated edges are allowed; without edges the result is empty."""
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    before, now = None, _fingerprint(edges)
    while now != before:
        edges = _star_round(edges)
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
