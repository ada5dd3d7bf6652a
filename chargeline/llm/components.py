"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from chargeline.llm.tables import stored


def star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step.  Every node links its larger (``large``) or smaller
    neighbours to the smallest node it knows."""
    pairs = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    known = pairs.join(least, "a")
    moved = known.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if large:
        moved = known.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of the
    edges (``a``, ``b``) and of the components ``known`` before, which the edges may join.

    Edges turn into stars around the smallest nodes by alternating large-star and
    small-star steps; their number grows with the logarithm of the size of a component.
    Known components enter as finished stars.  No node's neighbours ever have to fit into
    one task."""
    if known is not None:
        edges = edges.select("a", "b").unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b")))
    edges = edges.filter("a <> b").select("a", "b").distinct()
    while True:
        edges = stored(star(star(edges, large=True), large=False), "component-stars")
        # All edges are finished stars when no centre is linked on and no node has two centres.
        linked_on = edges.select("a", F.lit(1).alias("links"), F.lit(0).alias("centre")).unionByName(
            edges.select(F.col("b").alias("a"), F.lit(0).alias("links"), F.lit(1).alias("centre")))
        if linked_on.groupBy("a").agg((F.sum("links") + F.max("centre")).alias("roles"), F.sum("links").alias("links")).filter(
                "links > 0 and roles > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
