"""Connected components of a link table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.workspace import discard, written


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour ``m`` of every node ``u``.

    Written, so that joins with it shuffle the links by themselves: Spark then splits
    the links of a node that has very many over several tasks.
    """
    return written(edges.groupBy("u").agg(F.min("v").alias("m")), "components")


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest one around it."""
    both = _both_ways(edges)
    return (both.join(least, "u").filter("v > u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _small_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    near = edges.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return near.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b",
                         max_rounds: int = 60) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has one undirected link per row in the integer columns ``a`` and
    ``b``; repeated links, loops and rows with nulls change nothing.  Returns
    ``(node, component)`` for each node with a link to another; an empty link
    table gives an empty result.

    Each round rewrites the link table with grouped minima and equi-joins
    only, so a node with very many links is an ordinary skewed join key and
    no component ever gathers in one task.  Rounds grow with the logarithm of
    the component size; after the last one all links point at the smallest
    node.  Raises if ``max_rounds`` do not suffice.
    """
    edges = (links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct())
    edges = written(edges, "components")
    seen = None
    for _ in range(max_rounds):
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                        F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == seen or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = now
        around = _smallest(_both_ways(edges))
        larger = written(_large_star(edges, around), "components")
        below = _smallest(larger)
        discard(edges, around)
        edges = written(_small_star(larger, below), "components")
        discard(larger, below)
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
