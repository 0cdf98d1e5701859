"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorebook.session import cut_lineage


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Ties the neighbours that ``keep`` picks, and ``u``, to the smallest of all."""
    least = (edges.where("v < u" if keep == "smaller" else "true")
             .groupBy(F.col("u").alias("c")).agg(F.min("v").alias("m")))
    least = least.select("c", F.least("c", "m").alias("m"))
    near = edges.where("v < u" if keep == "smaller" else "v > u")
    moved = near.join(least, near.u == least.c).select(F.col("v").alias("u"), F.col("m").alias("v"))
    if keep == "smaller":
        moved = moved.unionByName(least.select(F.col("c").alias("u"), F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of all ends of edges.

    ``edges`` has the columns ``a`` and ``b``. In turn, larger and smaller
    neighbours of each vertex are tied to the smallest vertex around it, until
    every vertex hangs on its component's smallest one. The edges never become more
    than twice as many, and the number of steps grows with the logarithm of the
    longest path.
    """
    links = cut_lineage(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct())
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1000003)).first())
        if state == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("id"), F.col("v").alias("component"))).distinct()
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = cut_lineage(_to_smallest(_to_smallest(both, "larger"), "smaller"))
