"""Queries that expose single operators over the whole tables of a data
folder: column functions, one join role, the tagged trip ends, the published
mart orders (with a ``position`` column, since row order is otherwise not
part of a result), the passenger filter and a glob scan of written silver.
Each has reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions import decode_payment_type, decode_rate_code, distance_bucket, month_bucket
from farelake.operators.enrich import attach_zone_role, drop_unknown_passengers
from farelake.operators.marts import MART_BUILDERS, mart_order, trip_ends
from farelake.plans.batch import SILVER_SCHEMA, run_silver_job
from farelake.plans.context import TripTables
from farelake.plans.marts import LABELLED_VIEWS, SILVER_VIEWS
from farelake.operators.zones import ZONE_VIEWS
from farelake.schema import BRONZE_COLUMNS, PICKUP_PREFIX, PICKUP_TS, SILVER_COLUMNS, ZONE_ATTRIBUTES
from farelake.session import new_run_dir
from farelake.sql_text import with_views


def month_bucket_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's pickup time and its wall-clock 'yyyy-MM' month."""
    return TripTables(spark, data_dir).bronze.select(PICKUP_TS, month_bucket(PICKUP_TS).alias("pickup_month"))


def decode_payment_type_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's payment code and label (NULL when unmapped)."""
    return TripTables(spark, data_dir).bronze.select("payment_type", decode_payment_type().alias("payment_name"))


def decode_rate_code_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's rate code and label (NULL when unmapped)."""
    return TripTables(spark, data_dir).bronze.select("RatecodeID", decode_rate_code().alias("rate_code_name"))


def distance_bucket_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's distance and bucket label."""
    return TripTables(spark, data_dir).bronze.select("trip_distance", distance_bucket().alias("distance_bucket"))


def filter_not_null_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a known passenger count, before any join."""
    return drop_unknown_passengers(TripTables(spark, data_dir).bronze)


def join_pickup_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips joined to their pickup zone only."""
    tables = TripTables(spark, data_dir)
    return attach_zone_role(drop_unknown_passengers(tables.bronze), tables.zone_dimension, "PULocationID",
                            PICKUP_PREFIX)


def union_trip_ends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each silver trip twice, tagged pickup and dropoff, in its pickup month."""
    return trip_ends(TripTables(spark, data_dir).silver).select("pickup_month", "zone_name", "type")


def _ordered(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    mart = MART_BUILDERS[name](TripTables(spark, data_dir).silver)
    # A window over the mart's rows (months times labels) numbers them in
    # published order.
    return mart.withColumn("position", F.row_number().over(Window.orderBy(*mart_order(name))))


def sort_month_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment-type mart numbered by month, then count descending."""
    return _ordered(spark, data_dir, "payment_type")


def sort_month_label_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance mart numbered by month, then bucket label as text."""
    return _ordered(spark, data_dir, "fare_by_distance")


def sort_month_avg_tip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tip mart numbered by month, then mean tip descending."""
    return _ordered(spark, data_dir, "tip_by_payment")


def scan_parquet_glob_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver as flat files, then read it back through a ``*.parquet``
    glob."""
    tables = TripTables(spark, data_dir)
    path = f"{new_run_dir(spark, 'silver_glob')}/silver"
    run_silver_job(tables.bronze, tables.zone_dimension, path)
    return spark.read.schema(SILVER_SCHEMA).parquet(f"{path}/*.parquet").select(*SILVER_COLUMNS)


_M = "strftime(tpep_pickup_datetime, '%Y-%m')"

MONTH_BUCKET_SQL = f"SELECT tpep_pickup_datetime, {_M} AS pickup_month FROM trip_records"

DECODE_PAYMENT_TYPE_SQL = with_views((("silver", "SELECT * FROM trip_records"),),
                                     "SELECT payment_type, payment_name FROM (" + LABELLED_VIEWS[-1][1] + ")")

DECODE_RATE_CODE_SQL = with_views((("silver", "SELECT * FROM trip_records"),),
                                  "SELECT RatecodeID, rate_code_name FROM (" + LABELLED_VIEWS[-1][1] + ")")

DISTANCE_BUCKET_SQL = with_views((("silver", "SELECT * FROM trip_records"),),
                                 "SELECT trip_distance, distance_bucket FROM (" + LABELLED_VIEWS[-1][1] + ")")

FILTER_NOT_NULL_SQL = f"SELECT {', '.join(BRONZE_COLUMNS)} FROM trip_records WHERE passenger_count IS NOT NULL"

JOIN_PICKUP_ZONE_SQL = with_views(ZONE_VIEWS, f"""
SELECT {', '.join('t.' + c for c in BRONZE_COLUMNS)},
       {', '.join(f'p.{a} AS PU_{a}' for a in ZONE_ATTRIBUTES)}
FROM trip_records t JOIN zones p ON t.PULocationID = p.locationid
WHERE t.passenger_count IS NOT NULL
""")

UNION_TRIP_ENDS_SQL = with_views(LABELLED_VIEWS, """
SELECT pickup_month, PU_zone AS zone_name, 'pickup' AS type FROM labelled
UNION ALL
SELECT pickup_month, DO_zone AS zone_name, 'dropoff' AS type FROM labelled
""")


def _positioned(mart_sql_body: str, order: str) -> str:
    return with_views(LABELLED_VIEWS, f"""
SELECT *, row_number() OVER (ORDER BY {order}) AS position FROM ({mart_sql_body})
""")


SORT_MONTH_COUNT_SQL = _positioned(
    "SELECT pickup_month, payment_name, count(*) AS count, CAST(sum(total) AS DOUBLE) AS total_amount "
    "FROM labelled GROUP BY ALL",
    "pickup_month ASC NULLS FIRST, count DESC, payment_name ASC NULLS FIRST",
)

SORT_MONTH_LABEL_SQL = _positioned(
    "SELECT pickup_month, distance_bucket, count(*) AS trip_count, "
    "CAST(sum(fare) AS DOUBLE) / nullif(count(fare), 0) AS avg_fare, "
    "CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS avg_total FROM labelled GROUP BY ALL",
    "pickup_month ASC NULLS FIRST, distance_bucket ASC",
)

SORT_MONTH_AVG_TIP_SQL = _positioned(
    "SELECT pickup_month, payment_name, count(*) AS trip_count, "
    "CAST(sum(tip) AS DOUBLE) / nullif(count(tip), 0) AS avg_tip, CAST(sum(tip) AS DOUBLE) AS total_tip "
    "FROM labelled GROUP BY ALL",
    "pickup_month ASC NULLS FIRST, avg_tip DESC NULLS LAST, payment_name ASC NULLS FIRST",
)

SILVER_GLOB_SQL = with_views(SILVER_VIEWS, "SELECT * FROM silver")
