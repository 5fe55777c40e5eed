"""Connected components by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.lineage import staged


def link_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``; a link to itself or to NULL adds
    nothing. Each round points every node's larger neighbours, then its
    smaller ones, at the smallest node it knows, so the distance to the
    smallest node of a component shrinks geometrically: a chain of a thousand
    links needs about ten rounds, a star one. A round moves at most two rows
    per link and never pairs up the neighbours of a busy node. Returns
    ``node`` and ``component`` for every node that has a link.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = staged(edges.where("a is not null and b is not null and a <> b").distinct(), "links")
    before = None
    while (state := _fingerprint(edges)) != before:
        before = state
        edges = staged(_small_star(_large_star(edges)).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free hash of the edges: equal when nothing moved."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``key``: two
    nodes are linked when they share a key, and links chain. Each key links
    its nodes to its smallest one, so a key shared by a third of all nodes
    gives one link per node. Returns ``node`` and ``component``.
    """
    edges = edges.select("node", "key").where("key is not null")
    lowest = edges.groupBy("key").agg(F.min("node").alias("lowest"))
    links = edges.join(lowest, "key").select(F.col("node").alias("a"), F.col("lowest").alias("b"))
    labels = link_components(links)
    return (
        nodes.select("node")
        .distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
