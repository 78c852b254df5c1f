"""A folder of named Parquet tables: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
ZONE_LOOKUP = "zone_lookup"
FILE_ARRIVALS = "file_arrivals"
SUMMER_TRIPS = "summer_trips"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
