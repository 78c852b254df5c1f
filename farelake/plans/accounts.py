"""Accounting and fleet figures: settled trips, trips under way at once, and
waiting times between passengers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.ledger import SETTLED, distinct_trips, monthly_ledger, settle_trips
from farelake.operators.occupancy import TRIPS_UNDER_WAY_SQL, trips_under_way
from farelake.operators.waiting import NEXT_PICKUPS_SQL, next_pickups
from farelake.plans.context import TripTables
from farelake.plans.marts import SILVER_VIEWS
from farelake.schema import BRONZE_COLUMNS
from farelake.session import RunTables, new_run_dir
from farelake.sources.tables import SUMMER_TRIPS
from farelake.sources.trips import read_bronze
from farelake.sql_text import with_views


def write_ledger(trips: DataFrame, path: str) -> DataFrame:
    """Settle ``trips`` and replace the ledger at ``path``, whose folder
    ``entry=settled`` is the table of settled trips; return it read back."""
    spark = trips.sparkSession
    tables = RunTables(spark, "distinct-trips")
    rows = tables.save(distinct_trips(trips))
    ledger = settle_trips(rows)
    ledger.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("entry").parquet(path)
    tables.drop(rows)
    return spark.read.schema(ledger.schema).parquet(path)


def settled_trips(spark: SparkSession, path: str) -> DataFrame:
    """The settled trips of a ledger, without repeats and cancelled trips."""
    return spark.read.parquet(path).where(f"entry = '{SETTLED}'").select(*BRONZE_COLUMNS)


def settled_trip_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle the trips of all seasons together and report each pickup month,
    so that repeats and refunds don't count as revenue."""
    tables = TripTables(spark, data_dir)
    trips = tables.bronze.unionByName(read_bronze(spark, tables.path(SUMMER_TRIPS)).select(*BRONZE_COLUMNS))
    return monthly_ledger(write_ledger(trips, f"{new_run_dir(spark, 'ledger')}/trips"))


def trips_under_way_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak and average number of silver trips under way in each hour."""
    return trips_under_way(TripTables(spark, data_dir).silver)


def next_pickup_after_dropoff_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each silver trip, how long after its dropoff someone is picked up
    in that zone."""
    return next_pickups(TripTables(spark, data_dir).silver)


# Reference SQL (DuckDB).

NEXT_PICKUP_AFTER_DROPOFF_SQL = with_views(SILVER_VIEWS, NEXT_PICKUPS_SQL)

TRIPS_UNDER_WAY_BY_HOUR_SQL = with_views(SILVER_VIEWS, TRIPS_UNDER_WAY_SQL)

SETTLED_TRIP_LEDGER_SQL = f"""
WITH landed AS (
    SELECT {', '.join(BRONZE_COLUMNS)}, count(*) AS copies
    FROM (SELECT {', '.join(BRONZE_COLUMNS)} FROM trip_records UNION ALL SELECT {', '.join(BRONZE_COLUMNS)} FROM summer_trips) GROUP BY ALL
), keyed AS (
    SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, copies, total_amount, TRY_CAST(total_amount AS DECIMAL(18,2)) AS cents,
           coalesce(total_amount < 0, false) AS refund,
           CASE WHEN VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
                     AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND total_amount != 0 AND TRY_CAST(total_amount AS DECIMAL(18,2)) IS NOT NULL
                THEN (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, abs(TRY_CAST(total_amount AS DECIMAL(18,2)))) END AS pair_key
    FROM landed
), pairs AS (
    SELECT pair_key, least(count(*) FILTER (refund), count(*) FILTER (NOT refund)) AS pairs FROM keyed WHERE pair_key IS NOT NULL GROUP BY pair_key
), entries AS (
    SELECT k.*, coalesce(row_number() OVER (PARTITION BY k.pair_key, k.refund) <= p.pairs, false) AS cancelled FROM keyed k LEFT JOIN pairs p ON k.pair_key = p.pair_key
)
SELECT pickup_month, CAST(sum(copies) AS BIGINT) AS landed_rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (cancelled AND NOT refund) AS cancelled_trips, count(*) FILTER (refund AND NOT cancelled) AS open_refunds,
       count(*) FILTER (NOT refund AND NOT cancelled) AS settled_trips, CAST(sum(cents) FILTER (NOT cancelled) AS DOUBLE) AS net_revenue
FROM entries GROUP BY pickup_month
"""
