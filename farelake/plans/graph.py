"""Graph queries over the zone flow graph of a data folder's silver trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import graph as G
from farelake.operators.routes import FASTEST_ROUTES_SQL, ROUTE_VIEWS, direct_routes, fastest_routes
from farelake.plans.context import TripTables
from farelake.plans.marts import SILVER_VIEWS
from farelake.session import shared_root
from farelake.sql_text import with_views


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)
    return G.flow_edges(TripTables(spark, data_dir).silver).checkpoint(eager=True)


def zone_pagerank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of zones in the trip flow graph."""
    ranks = G.pagerank(_edges(spark, data_dir))
    return ranks.select(F.col("id").cast("int").alias("locationid"), "rank")


def zone_flow_components_query(spark: SparkSession, data_dir: str, min_trips: int = 1) -> DataFrame:
    """Connected components of the undirected trip graph (edges with at
    least ``min_trips`` trips), labelled by their smallest zone id."""
    edges = _edges(spark, data_dir)
    comps = G.connected_components(G.flow_vertices(edges), G.undirected_links(edges, min_trips))
    return comps.select(F.col("id").cast("int").alias("locationid"), F.col("component").cast("int").alias("component"))


def zone_communities_query(spark: SparkSession, data_dir: str, min_trips: int = 1) -> DataFrame:
    """Communities of zones: label propagation over links whose trips exceed
    what the zones' totals predict, with each community's size."""
    edges = _edges(spark, data_dir)
    links = G.modularity_links(G.undirected_links(edges, min_trips)).checkpoint(eager=True)
    comm = G.label_propagation(G.flow_vertices(edges), links)
    sizes = comm.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return comm.join(sizes, "community").select(
        F.col("id").cast("int").alias("locationid"), F.col("community").cast("int").alias("community"), "community_size"
    )


def zone_fastest_routes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel minutes between zones, filled in through other zones where
    direct trips are too few or slower."""
    shared_root(spark)
    return fastest_routes(direct_routes(TripTables(spark, data_dir).silver))


# Reference SQL (DuckDB).

ZONE_FASTEST_ROUTES_SQL = with_views(SILVER_VIEWS + ROUTE_VIEWS, FASTEST_ROUTES_SQL)
