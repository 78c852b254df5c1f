"""Streaming queries over a data folder.

Each query streams the folder's ``trip_records`` (or ``file_arrivals``) file
with Structured Streaming, runs to the end of the available input, is then
started a second time on the same checkpoint (a restart, which must add
nothing), and returns its sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.context import TripTables
from farelake.plans.landing import BronzeLayout, landed_file_summary
from farelake.session import new_run_dir
from farelake.sources.tables import FILE_ARRIVALS, TRIP_RECORDS
from farelake.streaming import jobs as S
from farelake.streaming.silence import ACTIVITY_KEYS, ACTIVITY_SCHEMA, vendor_activity, vendor_silences
from farelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS
from farelake.plans.batch import SILVER_ROWS_SQL
from farelake.plans.marts import PAYMENT_TYPE_MART_SQL
from farelake.plans.landing import LANDED_FILES_SQL


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.stream_table(spark, data_dir, TRIP_RECORDS, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def _twice(start) -> None:
    for _ in range(2):
        S.run_to_end(start())


def stream_bronze_to_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trips into a silver folder; return the folder."""
    run = new_run_dir(spark, "stream_silver")
    zones = TripTables(spark, data_dir).zone_dimension
    _twice(lambda: S.start_silver_stream(_trips(spark, data_dir), zones, f"{run}/silver", f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/silver").select(*SILVER_COLUMNS)


def stream_monthly_payment_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running monthly payment-type totals over streamed, enriched trips."""
    from farelake.operators.enrich import enrich_trips

    run = new_run_dir(spark, "stream_payments")
    zones = TripTables(spark, data_dir).zone_dimension

    def start():
        agg = S.payment_totals_aggregate(enrich_trips(_trips(spark, data_dir), zones))
        return S.start_changelog(agg, f"{run}/changes", f"{run}/_checkpoint")

    _twice(start)
    return S.current_from_changelog(spark, f"{run}/changes", S.PAYMENT_TOTALS_SCHEMA, ["pickup_month", "payment_name"])


def stream_zone_activity_windows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact pickups per zone and hour over streamed trips."""
    run = new_run_dir(spark, "stream_zone_hours")
    _twice(lambda: S.start_changelog(S.zone_hour_counts(_trips(spark, data_dir)), f"{run}/changes",
                                     f"{run}/_checkpoint"))
    return S.current_from_changelog(spark, f"{run}/changes", S.ZONE_WINDOW_SCHEMA, ["window_start", "PULocationID"])


def stream_hourly_pickups_watermarked_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone, windows closed behind a watermark."""
    run = new_run_dir(spark, "stream_watermarked")
    _twice(lambda: S.start_append_parquet(S.watermarked_zone_hours(_trips(spark, data_dir)), f"{run}/windows",
                                          f"{run}/_checkpoint"))
    return spark.read.schema(S.ZONE_WINDOW_SCHEMA).parquet(f"{run}/windows")


def stream_vendor_silence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of more than an hour in which a meter vendor sent no trips, to
    notice outages."""
    run = new_run_dir(spark, "stream_vendors")
    _twice(lambda: S.start_changelog(vendor_activity(_trips(spark, data_dir)), f"{run}/changes", f"{run}/_checkpoint"))
    return vendor_silences(S.current_from_changelog(spark, f"{run}/changes", ACTIVITY_SCHEMA, ACTIVITY_KEYS))


def stream_dedupe_trips_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed trip rows with exact repeats dropped."""
    run = new_run_dir(spark, "stream_dedupe")
    _twice(lambda: S.start_append_parquet(S.distinct_trip_rows(_trips(spark, data_dir)), f"{run}/rows",
                                          f"{run}/_checkpoint"))
    return spark.read.parquet(f"{run}/rows").select(*BRONZE_COLUMNS)


def stream_file_landing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land files as the download log streams in; one row per landed file."""
    run = new_run_dir(spark, "stream_landing")
    layout = BronzeLayout(f"{run}/bronze")
    contents = TripTables(spark, data_dir).bronze

    def start():
        arrivals = S.stream_table(spark, data_dir, FILE_ARRIVALS, S.ARRIVALS_SCHEMA)
        return S.start_file_landing(arrivals, contents, layout, f"{run}/_checkpoint")

    _twice(start)
    return landed_file_summary(spark, layout)


# Reference SQL (DuckDB).

STREAMED_SILVER_SQL = SILVER_ROWS_SQL
STREAMED_PAYMENT_TOTALS_SQL = PAYMENT_TYPE_MART_SQL
ZONE_HOUR_COUNTS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID, count(*) AS pickups
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""
DISTINCT_TRIP_ROWS_SQL = f"SELECT DISTINCT {', '.join(BRONZE_COLUMNS)} FROM trip_records"
STREAMED_LANDED_FILES_SQL = LANDED_FILES_SQL

