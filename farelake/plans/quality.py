"""Data-quality queries over the raw tables of a data folder, each with its
reference SQL (DuckDB dialect)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import quality as Q
from farelake.operators.enrich import SizedDimension, enrich_trips
from farelake.plans.batch import run_silver_job
from farelake.plans.context import TripTables
from farelake.plans.marts import SILVER_VIEWS
from farelake.operators.zones import ZONE_VIEWS
from farelake.schema import BRONZE_COLUMNS, FARE_COMPONENTS, SILVER_COLUMNS
from farelake.session import new_run_dir
from farelake.sinks.files import write_files
from farelake.sql_text import with_views


def run_quarantine_job(bronze: DataFrame, zones: DataFrame | SizedDimension, path: str) -> None:
    """Replace ``path`` with the bronze rows that cannot reach silver."""
    write_files(Q.quarantine_reasons(bronze, zones), path)


def quarantine_bad_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and, beside it, the quarantined rows with their reasons;
    return the quarantine read back."""
    tables = TripTables(spark, data_dir)
    run = new_run_dir(spark, "quarantine")
    run_silver_job(tables.bronze, tables.zone_dimension, f"{run}/silver")
    run_quarantine_job(tables.bronze, tables.zone_dimension, f"{run}/quarantine")
    return spark.read.parquet(f"{run}/quarantine").select(*BRONZE_COLUMNS, "reasons")


def late_trip_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered in a file for another month than their pickup."""
    return Q.late_trip_rows(TripTables(spark, data_dir).bronze)


def trip_quality_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, rows breaking each data-quality rule."""
    tables = TripTables(spark, data_dir)
    return Q.trip_quality_report(tables.bronze, tables.zone_dimension)


def duplicate_trip_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows occurring more than once, with their copy counts."""
    return Q.duplicate_rows(TripTables(spark, data_dir).bronze)


def dedupe_silver(bronze: DataFrame, zones) -> DataFrame:
    """Distinct silver rows.  The zone attributes are a function of the two
    location ids, so collapsing repeats among the clean bronze rows before
    the (broadcast) zone joins gives the same rows while the shuffle carries
    only the trip columns."""
    return enrich_trips(Q.exact_row_counts(bronze.select(*BRONZE_COLUMNS)).drop("copies"), zones).select(*SILVER_COLUMNS)


def dedupe_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with exact repeated rows collapsed to one."""
    tables = TripTables(spark, data_dir)
    return dedupe_silver(tables.bronze, tables.zone_dimension)


def orphan_location_ids_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids used by trips that the zone table does not know."""
    tables = TripTables(spark, data_dir)
    return Q.orphan_location_ids(tables.bronze, tables.zone_dimension)


def total_amount_mismatch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose total is not the sum of its components."""
    return Q.total_amount_mismatch(TripTables(spark, data_dir).bronze)


def implausible_speed_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose distance and duration imply more than 100 mph."""
    return Q.implausible_speed_trips(TripTables(spark, data_dir).bronze)


def refund_reversal_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rows with the number of positive rows each reverses."""
    return Q.refund_reversal_pairs(TripTables(spark, data_dir).bronze)


def file_arrival_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download attempts per requested trip file."""
    tables = TripTables(spark, data_dir)
    return Q.file_arrival_audit(tables.file_arrivals, tables.bronze)


# Reference SQL -----------------------------------------------------------------

_ALL = ", ".join(BRONZE_COLUMNS)
_M = "strftime(tpep_pickup_datetime, '%Y-%m')"
_FM = "nullif(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})', 1), '')"
_KNOWN = """
, flagged AS (
  SELECT t.*, p.locationid IS NOT NULL AS pu_known, d.locationid IS NOT NULL AS do_known
  FROM trip_records t
  LEFT JOIN zones p ON t.PULocationID = p.locationid
  LEFT JOIN zones d ON t.DOLocationID = d.locationid)
"""

QUARANTINE_SQL = with_views(ZONE_VIEWS, _KNOWN + f"""
SELECT {_ALL},
       list_filter([CASE WHEN passenger_count IS NULL THEN 'null_passenger_count' END,
                    CASE WHEN NOT do_known THEN 'unknown_dropoff_zone' END,
                    CASE WHEN NOT pu_known THEN 'unknown_pickup_zone' END], lambda x: x IS NOT NULL) AS reasons
FROM flagged
WHERE passenger_count IS NULL OR NOT pu_known OR NOT do_known
""")

LATE_TRIP_ROWS_SQL = f"""
SELECT source_file, {_FM} AS file_month, pickup_month, rows, pickup_month < {_FM} AS earlier
FROM (SELECT source_file, {_M} AS pickup_month, count(*) AS rows FROM trip_records GROUP BY ALL)
WHERE pickup_month IS NULL OR pickup_month IS DISTINCT FROM {_FM}
"""

TRIP_QUALITY_REPORT_SQL = with_views(ZONE_VIEWS, _KNOWN + f"""
, distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (SELECT DISTINCT {_ALL} FROM trip_records) GROUP BY ALL)
SELECT f.source_file, count(*) AS rows,
       count(*) FILTER (WHERE passenger_count IS NULL) AS null_passenger_count,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup_time,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                        AND {_M} IS DISTINCT FROM {_FM.replace('source_file', 'f.source_file')}) AS outside_file_month,
       count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_not_after_pickup,
       count(*) FILTER (WHERE trip_distance IS NULL OR isnan(trip_distance) OR trip_distance <= 0) AS bad_distance,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE NOT pu_known OR NOT do_known) AS unknown_zone,
       count(*) - any_value(d.n) AS repeated_rows
FROM flagged f LEFT JOIN distinct_rows d ON f.source_file = d.source_file
GROUP BY f.source_file
""")

DUPLICATE_TRIP_ROWS_SQL = f"""
SELECT {_ALL}, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPE_SILVER_SQL = with_views(SILVER_VIEWS, "SELECT DISTINCT * FROM silver")

ORPHAN_LOCATION_IDS_SQL = with_views(ZONE_VIEWS, """
SELECT location_id, count(*) FILTER (WHERE role = 'pickup') AS pickup_rows,
       count(*) FILTER (WHERE role = 'dropoff') AS dropoff_rows
FROM (SELECT PULocationID AS location_id, 'pickup' AS role FROM trip_records
      UNION ALL SELECT DOLocationID, 'dropoff' FROM trip_records)
WHERE location_id IS NULL OR location_id NOT IN (SELECT locationid FROM zones)
GROUP BY location_id
""")

_EXPECTED = " + ".join(f"coalesce({c}, 0.0)" for c in FARE_COMPONENTS)

TOTAL_AMOUNT_MISMATCH_SQL = f"""
SELECT {_ALL}, {_EXPECTED} AS expected_total, total_amount - ({_EXPECTED}) AS difference
FROM trip_records
WHERE total_amount IS NULL OR abs(total_amount - ({_EXPECTED})) > 0.005
"""

IMPLAUSIBLE_SPEED_TRIPS_SQL = f"""
SELECT * FROM (
  SELECT {_ALL}, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS duration_s,
         trip_distance / (date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0) AS mph
  FROM trip_records)
WHERE duration_s > 0 AND trip_distance > 0 AND NOT isnan(trip_distance) AND NOT isinf(trip_distance) AND mph > 100
"""

REFUND_REVERSAL_PAIRS_SQL = f"""
WITH positives AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
         TRY_CAST(total_amount AS DECIMAL(18,2)) AS cents, count(*) AS n
  FROM trip_records
  WHERE total_amount > 0 AND VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    AND tpep_dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
  GROUP BY ALL)
SELECT {', '.join('r.' + c for c in BRONZE_COLUMNS)}, coalesce(p.n, 0) AS matches
FROM trip_records r LEFT JOIN positives p
  ON r.VendorID = p.VendorID AND r.tpep_pickup_datetime = p.tpep_pickup_datetime
 AND r.tpep_dropoff_datetime = p.tpep_dropoff_datetime AND r.PULocationID = p.PULocationID
 AND r.DOLocationID = p.DOLocationID AND TRY_CAST(-r.total_amount AS DECIMAL(18,2)) = p.cents
WHERE r.total_amount < 0
"""

FILE_ARRIVAL_AUDIT_SQL = """
SELECT a.file_name, count(*) AS attempts,
       count(*) FILTER (WHERE http_status <> 200) AS error_pages,
       count(*) FILTER (WHERE http_status = 200) AS successes,
       arg_min(arrival_id, (arrived_at, arrival_id)) FILTER (WHERE http_status = 200) AS first_success_id,
       arg_min(arrived_at, (arrived_at, arrival_id)) FILTER (WHERE http_status = 200) AS first_success_at,
       coalesce(any_value(t.n), 0) AS trip_rows
FROM file_arrivals a
LEFT JOIN (SELECT source_file, count(*) AS n FROM trip_records GROUP BY ALL) t ON a.file_name = t.source_file
GROUP BY a.file_name
"""

