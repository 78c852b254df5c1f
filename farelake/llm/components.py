"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import RunTables


def connected_components(links: DataFrame, tables: RunTables) -> DataFrame:
    """Give each node of ``links`` (``a``, ``b``) the smallest node it can
    reach: ``node, component``, one row per node that has a link.

    Alternates the large-star and small-star steps: every node hands its
    neighbours to its smallest neighbour until each component is a star
    around its smallest node.  The number of links never grows, and a hub's
    neighbours are only ever aggregated to their minimum, never gathered.
    The number of steps grows with the logarithm of the longest chain."""
    edges = tables.save(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("u") != F.col("v")).distinct()
    )
    while not _all_stars(edges):
        for larger in (True, False):
            following = tables.save(_star(edges, larger))
            tables.drop(edges)
            edges = following
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour or only larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("smaller")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("smaller")))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.count(F.lit(1)).alias("all")).where(
        "smaller > 1 or smaller = 1 and all > 1").isEmpty()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones, or only the smaller
    ones and itself) to the smallest of the node and its neighbours."""
    if larger:
        sides = edges.select(F.col("u").alias("node"), F.col("v").alias("other")).unionByName(
            edges.select(F.col("v").alias("node"), F.col("u").alias("other")))
    else:
        sides = edges.select(F.col("u").alias("node"), F.col("v").alias("other"))
    smallest = sides.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    joined = sides.join(smallest, "node")
    if larger:
        moved = joined.where(F.col("other") > F.col("node")).select(F.col("other").alias("u"), F.col("least").alias("v"))
    else:
        moved = joined.select(F.col("other").alias("u"), F.col("least").alias("v")).unionByName(
            smallest.select(F.col("node").alias("u"), F.col("least").alias("v")))
    return moved.where(F.col("u") != F.col("v")).distinct()
