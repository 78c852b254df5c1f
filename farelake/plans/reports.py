"""Reporting queries over the silver trips of a data folder, each with its
reference SQL (DuckDB dialect, over the raw tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import reports as R
from farelake.plans.context import TripTables
from farelake.plans.marts import LABELLED_VIEWS, SILVER_VIEWS
from farelake.sql_text import with_views


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).silver


def monthly_revenue_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline monthly totals of trips, passengers, miles and money."""
    return R.monthly_revenue_summary(_silver(spark, data_dir))


def daily_trip_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and money charged per pickup day."""
    return R.daily_trip_totals(_silver(spark, data_dir))


def hourly_pickups_by_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup demand per zone by weekday and hour."""
    return R.hourly_pickups_by_zone(_silver(spark, data_dir))


def zone_pair_flows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix of trips and money."""
    return R.zone_pair_flows(_silver(spark, data_dir))


def top_zone_pairs_by_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest zone pairs per month, ties kept."""
    return R.top_zone_pairs_by_month(_silver(spark, data_dir))


def borough_flow_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and money between boroughs per month."""
    return R.borough_flow_matrix(_silver(spark, data_dir))


def airport_trips_by_rate_code_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport trips per month, rate code and airport end."""
    return R.airport_trips_by_rate_code(_silver(spark, data_dir))


def trip_duration_by_distance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip duration statistics per month and distance bucket."""
    return R.trip_duration_by_distance(_silver(spark, data_dir))


def tip_rate_by_pickup_zone_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card tip rate per pickup zone."""
    return R.tip_rate_by_pickup_zone(_silver(spark, data_dir))


def vendor_monthly_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's monthly share of trips."""
    return R.vendor_monthly_share(_silver(spark, data_dir))


def passenger_count_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count per month."""
    return R.passenger_count_distribution(_silver(spark, data_dir))


def zone_pickup_rank_by_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones ranked within each month."""
    return R.zone_pickup_rank_by_month(_silver(spark, data_dir))


def running_daily_revenue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with month-to-date totals."""
    return R.running_daily_revenue(_silver(spark, data_dir))


def rolling_7day_trips_by_borough_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips per borough with a trailing seven-day total."""
    return R.rolling_7day_trips_by_borough(_silver(spark, data_dir))


def zone_month_over_month_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in zone pickups from the previous month."""
    return R.zone_month_over_month(_silver(spark, data_dir))


def rate_code_location_mismatch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-rate trips that touch no airport zone."""
    return R.rate_code_location_mismatch(_silver(spark, data_dir))


def weekday_hour_fare_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fares by weekday and hour."""
    return R.weekday_hour_fare_matrix(_silver(spark, data_dir))


def congestion_surcharge_by_borough_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion surcharge per month and pickup borough."""
    return R.congestion_surcharge_by_borough(_silver(spark, data_dir))


# Reference SQL -----------------------------------------------------------------

_M = "strftime(tpep_pickup_datetime, '%Y-%m')"
_C = "TRY_CAST({} AS DECIMAL(18,2))"


def _xsum(col: str) -> str:
    return f"CAST(sum({_C.format(col)}) AS DOUBLE)"


def _xmean(col: str) -> str:
    return f"CAST(sum({_C.format(col)}) AS DOUBLE) / nullif(count({_C.format(col)}), 0)"


_WEEKDAY = "CAST(isodow(tpep_pickup_datetime) AS INTEGER)"
_HOUR = "CAST(hour(tpep_pickup_datetime) AS INTEGER)"
_AIRPORT_PU = "coalesce(PU_service_zone = 'Airport', false)"
_AIRPORT_DO = "coalesce(DO_service_zone = 'Airport', false)"
_SECS = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"

MONTHLY_REVENUE_SUMMARY_SQL = with_views(SILVER_VIEWS, f"""
SELECT {_M} AS pickup_month, count(*) AS trips, sum(passenger_count) AS passengers,
       sum(trip_distance) FILTER (WHERE NOT isnan(trip_distance)) AS miles,
       {_xsum('fare_amount')} AS fare, {_xsum('tip_amount')} AS tips, {_xsum('tolls_amount')} AS tolls,
       CAST(sum({' + '.join(f'coalesce({_C.format(c)}, 0)' for c in R.SURCHARGE_COMPONENTS)}) AS DOUBLE) AS surcharges,
       {_xsum('total_amount')} AS total
FROM silver GROUP BY ALL
""")

DAILY_TRIP_TOTALS_SQL = with_views(SILVER_VIEWS, f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       {_xsum('total_amount')} AS total_amount, {_xmean('total_amount')} AS avg_total
FROM silver GROUP BY ALL
""")

HOURLY_PICKUPS_BY_ZONE_SQL = with_views(SILVER_VIEWS, f"""
SELECT PULocationID, {_WEEKDAY} AS weekday, {_HOUR} AS hour, count(*) AS pickups
FROM silver WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
""")

ZONE_PAIR_FLOWS_SQL = with_views(SILVER_VIEWS, f"""
SELECT PULocationID, DOLocationID, count(*) AS trips, {_xsum('total_amount')} AS total_amount,
       avg(trip_distance) FILTER (WHERE NOT isnan(trip_distance)) AS avg_distance
FROM silver GROUP BY ALL
""")

TOP_ZONE_PAIRS_BY_MONTH_SQL = with_views(SILVER_VIEWS, f"""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY pickup_month ORDER BY trips DESC) AS INTEGER) AS rank
  FROM (SELECT {_M} AS pickup_month, PULocationID, DOLocationID, count(*) AS trips
        FROM silver WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
""")

BOROUGH_FLOW_MATRIX_SQL = with_views(SILVER_VIEWS, f"""
SELECT {_M} AS pickup_month, PU_borough, DO_borough, count(*) AS trips, {_xsum('total_amount')} AS total_amount
FROM silver GROUP BY ALL
""")

AIRPORT_TRIPS_BY_RATE_CODE_SQL = with_views(LABELLED_VIEWS, f"""
SELECT pickup_month, rate_code_name,
       CASE WHEN {_AIRPORT_PU} AND {_AIRPORT_DO} THEN 'both' WHEN {_AIRPORT_PU} THEN 'pickup' ELSE 'dropoff' END
         AS airport_end,
       count(*) AS trips, {_xmean('total_amount')} AS avg_total
FROM labelled WHERE {_AIRPORT_PU} OR {_AIRPORT_DO} GROUP BY ALL
""")

TRIP_DURATION_BY_DISTANCE_SQL = with_views(LABELLED_VIEWS, f"""
SELECT pickup_month, distance_bucket, count(*) AS trips,
       CAST(sum({_SECS}) AS DOUBLE) / count(*) / 60.0 AS avg_minutes,
       CAST(max({_SECS}) AS DOUBLE) / 60.0 AS max_minutes
FROM labelled WHERE {_SECS} > 0 GROUP BY ALL
""")

TIP_RATE_BY_PICKUP_ZONE_SQL = with_views(SILVER_VIEWS, f"""
SELECT *, tips / fares AS tip_rate FROM (
  SELECT PULocationID, count(*) AS trips, {_xsum('tip_amount')} AS tips, {_xsum('fare_amount')} AS fares
  FROM silver WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL GROUP BY ALL)
""")

VENDOR_MONTHLY_SHARE_SQL = with_views(SILVER_VIEWS, f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month) AS share FROM (
  SELECT {_M} AS pickup_month, VendorID, count(*) AS trips FROM silver GROUP BY ALL)
""")

PASSENGER_COUNT_DISTRIBUTION_SQL = with_views(SILVER_VIEWS, f"""
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_month) AS share FROM (
  SELECT {_M} AS pickup_month, passenger_count, count(*) AS trips FROM silver GROUP BY ALL)
""")

ZONE_PICKUP_RANK_BY_MONTH_SQL = with_views(SILVER_VIEWS, f"""
SELECT pickup_month, PULocationID, pickups,
       CAST(rank() OVER (PARTITION BY pickup_month ORDER BY pickups DESC) AS INTEGER) AS rank,
       pickups / sum(pickups) OVER (PARTITION BY pickup_month) AS share
FROM (SELECT {_M} AS pickup_month, PULocationID, count(*) AS pickups FROM silver GROUP BY ALL)
""")

RUNNING_DAILY_REVENUE_SQL = with_views(SILVER_VIEWS, f"""
SELECT pickup_date, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date) AS DOUBLE)
         AS month_to_date
FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
             coalesce(sum({_C.format('total_amount')}), 0) AS rev
      FROM silver WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
""")

ROLLING_7DAY_TRIPS_BY_BOROUGH_SQL = with_views(SILVER_VIEWS, """
SELECT PU_borough, pickup_date, trips,
       sum(trips) OVER (PARTITION BY PU_borough ORDER BY pickup_date
                        RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trips_7d
FROM (SELECT PU_borough, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
      FROM silver WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
""")

ZONE_MONTH_OVER_MONTH_SQL = with_views(SILVER_VIEWS, f"""
, counts AS (
  SELECT PULocationID, {_M} AS pickup_month, count(*) AS pickups
  FROM silver WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL)
SELECT c.PULocationID, c.pickup_month, c.pickups, coalesce(p.pickups, 0) AS prev_pickups,
       c.pickups - coalesce(p.pickups, 0) AS change
FROM counts c LEFT JOIN counts p
  ON p.PULocationID = c.PULocationID
 AND p.pickup_month = strftime(CAST(c.pickup_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
""")

RATE_CODE_LOCATION_MISMATCH_SQL = with_views(SILVER_VIEWS, f"""
SELECT {_M} AS pickup_month, RatecodeID, PULocationID, count(*) AS trips, {_xsum('total_amount')} AS total_amount
FROM silver WHERE RatecodeID IN (2, 3) AND NOT {_AIRPORT_PU} AND NOT {_AIRPORT_DO} GROUP BY ALL
""")

WEEKDAY_HOUR_FARE_MATRIX_SQL = with_views(SILVER_VIEWS, f"""
SELECT {_WEEKDAY} AS weekday, {_HOUR} AS hour, count(*) AS trips,
       {_xmean('fare_amount')} AS avg_fare, {_xmean('total_amount')} AS avg_total
FROM silver WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
""")

CONGESTION_SURCHARGE_BY_BOROUGH_SQL = with_views(SILVER_VIEWS, f"""
SELECT {_M} AS pickup_month, PU_borough, count(*) AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips,
       {_xsum('congestion_surcharge')} AS surcharge
FROM silver GROUP BY ALL
""")
