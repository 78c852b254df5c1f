"""What leaves the trip tables: counts to publish, and a comparison of seasons
for those who reuse a model or threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.drift import column_drift
from farelake.operators.release import PUBLISHABLE_COUNTS_SQL, RELEASE_VIEWS, publishable_counts
from farelake.plans.context import TripTables
from farelake.plans.marts import SILVER_VIEWS
from farelake.sources.tables import SUMMER_TRIPS
from farelake.sources.trips import read_bronze
from farelake.sql_text import with_views


def public_trip_release_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of silver trips in which no place and time stands for fewer than
    ten trips."""
    return publishable_counts(TripTables(spark, data_dir).silver)


def season_drift_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the summer's trips differs from the winter's."""
    tables = TripTables(spark, data_dir)
    return column_drift(tables.bronze, read_bronze(spark, tables.path(SUMMER_TRIPS)))


# Reference SQL (DuckDB).

PUBLIC_TRIP_RELEASE_SQL = with_views(SILVER_VIEWS + RELEASE_VIEWS, PUBLISHABLE_COUNTS_SQL)
