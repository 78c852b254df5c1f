"""Incremental silver: merge newly landed files into a silver table
partitioned by source file.

Each merge enriches the bronze rows of a batch of landed files and writes
them with dynamic partition overwrite: the folders of the files in the
batch are replaced, every other file's folder is untouched, and merging the
same batch again changes nothing.  Silver is never rewritten whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.enrich import SizedDimension, enrich_trips
from farelake.plans.batch import SILVER_SCHEMA
from farelake.plans.context import TripTables
from farelake.plans.landing import BronzeLayout, land_folder, read_ledger, read_landed
from farelake.schema import BRONZE_COLUMNS, SILVER_COLUMNS, SOURCE_FILE
from farelake.session import new_run_dir
from farelake.sinks.files import empty_partitions


def merge_into_silver(bronze: DataFrame, zones: DataFrame | SizedDimension, silver_path: str, files: Sequence[str] = ()) -> None:
    """Replace the silver rows of every file present in ``bronze`` with the
    enrichment of its rows there.  Files named in ``files`` that leave no
    clean row lose their older silver rows too."""
    silver = enrich_trips(bronze.select(*BRONZE_COLUMNS), zones)
    (silver.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(SOURCE_FILE).parquet(silver_path))
    if files:
        spark = bronze.sparkSession
        written = {r[0] for r in silver.select(SOURCE_FILE).distinct().collect()}
        stale = [f for f in files if f not in written]
        if stale:
            empty_partitions(spark, silver_path, SILVER_SCHEMA, SOURCE_FILE, stale)


def read_partitioned_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*SILVER_COLUMNS)


def merge_landed_files(spark: SparkSession, layout: BronzeLayout, files: Sequence[str],
                       zones: DataFrame | SizedDimension, silver_path: str) -> None:
    """Merge the named landed files into silver."""
    batch = read_landed(spark, layout).where(F.col(SOURCE_FILE).isin(*files))
    merge_into_silver(batch, zones, silver_path, files)


def silver_incremental_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the folder's files, merge them into silver in two batches (the
    second repeating files of the first), and return silver."""
    tables = TripTables(spark, data_dir)
    layout = land_folder(spark, data_dir)
    files = [r["file_name"] for r in read_ledger(spark, layout).orderBy("landed_at", "landed_by").collect()]
    silver_path = f"{new_run_dir(spark, 'silver_merge')}/silver"
    half = max(1, len(files) // 2)
    merge_landed_files(spark, layout, files[:half], tables.zone_dimension, silver_path)
    merge_landed_files(spark, layout, files[max(0, half - 1):], tables.zone_dimension, silver_path)
    return read_partitioned_silver(spark, silver_path)
