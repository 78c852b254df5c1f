"""Queries: the five gold marts and the clean-row count, each over the raw
tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.enrich import SILVER_SQL
from farelake.functions import pickup_month
from farelake.operators.marts import MART_BUILDERS, sort_mart
from farelake.operators.zones import ZONE_VIEWS
from farelake.plans.context import TripTables
from farelake.schema import PAYMENT_TYPE_NAMES, RATE_CODE_NAMES
from farelake.sql_text import with_views

SILVER_VIEWS = ZONE_VIEWS + (("silver", SILVER_SQL),)


def _case(col: str, names: dict[int, str]) -> str:
    arms = " ".join(f"WHEN {k} THEN '{v}'" for k, v in sorted(names.items()))
    return f"CASE {col} {arms} END"


LABELLED_SQL = f"""
SELECT *,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       {_case('payment_type', PAYMENT_TYPE_NAMES)} AS payment_name,
       {_case('RatecodeID', RATE_CODE_NAMES)} AS rate_code_name,
       CASE WHEN trip_distance < 1 THEN '<1 mile' WHEN trip_distance < 3 THEN '1-3 miles'
            WHEN trip_distance < 6 THEN '3-6 miles' WHEN trip_distance < 10 THEN '6-10 miles'
            ELSE '10+ miles' END AS distance_bucket,
       TRY_CAST(fare_amount AS DECIMAL(18,2)) AS fare,
       TRY_CAST(tip_amount AS DECIMAL(18,2)) AS tip,
       TRY_CAST(total_amount AS DECIMAL(18,2)) AS total
FROM silver
"""

LABELLED_VIEWS = SILVER_VIEWS + (("labelled", LABELLED_SQL),)

PAYMENT_TYPE_MART_SQL = with_views(LABELLED_VIEWS, """
SELECT pickup_month, payment_name, count(*) AS count, CAST(sum(total) AS DOUBLE) AS total_amount
FROM labelled GROUP BY ALL
""")

RATE_CODE_TYPE_MART_SQL = with_views(LABELLED_VIEWS, """
SELECT pickup_month, rate_code_name, count(*) AS count, CAST(sum(total) AS DOUBLE) AS total_amount
FROM labelled GROUP BY ALL
""")

LOCATION_FREQUENCY_MART_SQL = with_views(LABELLED_VIEWS, """
SELECT pickup_month, zone_name, type, count(*) AS count
FROM (SELECT pickup_month, PU_zone AS zone_name, 'pickup' AS type FROM labelled
      UNION ALL
      SELECT pickup_month, DO_zone AS zone_name, 'dropoff' AS type FROM labelled)
GROUP BY ALL
""")

FARE_BY_DISTANCE_MART_SQL = with_views(LABELLED_VIEWS, """
SELECT pickup_month, distance_bucket, count(*) AS trip_count,
       CAST(sum(fare) AS DOUBLE) / nullif(count(fare), 0) AS avg_fare,
       CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS avg_total
FROM labelled GROUP BY ALL
""")

TIP_BY_PAYMENT_MART_SQL = with_views(LABELLED_VIEWS, """
SELECT pickup_month, payment_name, count(*) AS trip_count,
       CAST(sum(tip) AS DOUBLE) / nullif(count(tip), 0) AS avg_tip,
       CAST(sum(tip) AS DOUBLE) AS total_tip
FROM labelled GROUP BY ALL
""")

CLEAN_ROW_COUNT_SQL = """
SELECT count(passenger_count) AS clean_rows, count(*) - count(passenger_count) AS dropped_rows
FROM trip_records
"""


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    silver = TripTables(spark, data_dir).silver
    return sort_mart(name, MART_BUILDERS[name](silver))


def payment_type_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and money charged per pickup month and payment type."""
    return _mart(spark, data_dir, "payment_type")


def rate_code_type_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and money charged per pickup month and rate code."""
    return _mart(spark, data_dir, "rate_code_type")


def location_frequency_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups and dropoffs per zone name and pickup month."""
    return _mart(spark, data_dir, "location_frequency")


def fare_by_distance_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean total per pickup month and distance bucket."""
    return _mart(spark, data_dir, "fare_by_distance")


def tip_by_payment_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean tip and total tip per pickup month and payment type."""
    return _mart(spark, data_dir, "tip_by_payment")


def clean_row_count(bronze: DataFrame) -> DataFrame:
    """Rows kept and dropped by the passenger-count filter, in one pass."""
    known = F.col("passenger_count").isNotNull()
    return bronze.agg(
        F.count_if(known).alias("clean_rows"),
        F.count_if(~known).alias("dropped_rows"),
    )


def clean_row_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips surviving the passenger-count filter, before zones are joined."""
    return clean_row_count(TripTables(spark, data_dir).bronze)


def mart_reconciliation(silver: DataFrame) -> DataFrame:
    """Per pickup month, silver rows beside the trips each gold mart
    accounts for (location frequency counts every trip twice, so its total
    is halved); ``consistent`` is true when all agree.  Built from the same
    single-scan aggregate the gold job writes (checkpointed once); the silver
    rows come from a separate count, so the check is independent of it."""
    from farelake.operators.marts import mart_measures, marts_from_measures
    from farelake.session import shared_root

    shared_root(silver.sparkSession)
    m = marts_from_measures(mart_measures(silver).checkpoint(eager=True))
    totals = [
        ("payment_type_trips", m["payment_type"], F.sum("count")),
        ("rate_code_type_trips", m["rate_code_type"], F.sum("count")),
        ("location_frequency_trips", m["location_frequency"], F.sum("count") / 2),
        ("fare_by_distance_trips", m["fare_by_distance"], F.sum("trip_count")),
        ("tip_by_payment_trips", m["tip_by_payment"], F.sum("trip_count")),
    ]
    out = silver.groupBy(pickup_month()).agg(F.count(F.lit(1)).alias("silver_rows"))
    for name, mart, total in totals:
        per_month = mart.groupBy(F.col("pickup_month").alias("_month")).agg(total.cast("bigint").alias(name))
        out = out.join(per_month, F.col("pickup_month").eqNullSafe(F.col("_month")), "left").drop("_month")
    agree = None
    for name, _, _ in totals:
        c = F.col(name).eqNullSafe(F.col("silver_rows"))
        agree = c if agree is None else (agree & c)
    return out.withColumn("consistent", agree)


def mart_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per month, that every gold mart accounts for every silver trip."""
    return mart_reconciliation(TripTables(spark, data_dir).silver)


MART_RECONCILIATION_SQL = with_views(LABELLED_VIEWS, """
SELECT pickup_month, count(*) AS silver_rows, count(*) AS payment_type_trips, count(*) AS rate_code_type_trips,
       count(*) AS location_frequency_trips, count(*) AS fare_by_distance_trips, count(*) AS tip_by_payment_trips,
       true AS consistent
FROM labelled GROUP BY ALL
""")
