"""Approximate-summary queries over the silver trips of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import approx as A
from farelake.operators.enrich import enrich_trips
from farelake.plans.context import TripTables
from farelake.schema import SILVER_COLUMNS
from farelake.session import shared_root


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).silver


def approx_fare_quantiles_by_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare median, p90 and p99 per pickup month."""
    return A.fare_quantiles_by_month(_silver(spark, data_dir))


def approx_distinct_zone_pairs_by_day_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone pairs per pickup day."""
    return A.distinct_pairs_by_day(_silver(spark, data_dir))


def approx_trip_duration_median_by_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median trip minutes per pickup zone."""
    return A.trip_minutes_median_by_zone(_silver(spark, data_dir))


def heavy_hitter_zone_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone pairs with at least one percent of all trips."""
    shared_root(spark)
    return A.heavy_hitter_pairs(_silver(spark, data_dir))


def stratified_trip_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded one-percent Bernoulli sample of silver.  Silver holds trips row
    by row, so the trips are sampled at the scan and then enriched."""
    tables = TripTables(spark, data_dir)
    return enrich_trips(A.bernoulli_sample(tables.bronze), tables.zone_dimension).select(*SILVER_COLUMNS)
