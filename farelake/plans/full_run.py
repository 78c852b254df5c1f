"""The whole chain in one run: land new files, load zones, rebuild silver
and gold, and report per landed file how many rows reached silver.

Every step is idempotent (ledgered landing, insert-if-absent zones,
overwriting writes), so a run stopped at any point and started again over
the same folders ends with the same tables and the same report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans.batch import read_silver, run_gold_job, run_silver_job
from farelake.plans.landing import BronzeLayout, land_arrivals, read_ledger, read_landed
from farelake.plans.zone_load import load_zone_deliveries, new_catalog_store
from farelake.plans.context import TripTables
from farelake.schema import BRONZE_COLUMNS, SOURCE_FILE
from farelake.session import new_run_dir
from farelake.sinks.zone_store import ZoneStore
from farelake.plans.landing import FIRST_SUCCESS_SQL
from farelake.operators.zones import ZONE_VIEWS
from farelake.operators.enrich import SILVER_SQL
from farelake.sql_text import with_views


@dataclass(frozen=True)
class RunFolders:
    root: str

    @property
    def bronze(self) -> BronzeLayout:
        return BronzeLayout(f"{self.root}/bronze")

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def run_chain(spark: SparkSession, arrivals: DataFrame, contents: DataFrame, zone_lookup: DataFrame,
              folders: RunFolders, zone_store: ZoneStore) -> DataFrame:
    """Land, load zones, write silver and gold; return the per-file report:
    ``source_file, landed_by, bronze_rows, clean_rows, silver_rows``."""
    land_arrivals(arrivals, contents, folders.bronze)
    load_zone_deliveries(zone_store, zone_lookup)
    bronze = read_landed(spark, folders.bronze)
    run_silver_job(bronze.select(*BRONZE_COLUMNS), zone_store.read(), folders.silver)
    run_gold_job(read_silver(spark, folders.silver), folders.gold).collect()
    per_file = bronze.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count("passenger_count").alias("clean_rows")
    )
    in_silver = read_silver(spark, folders.silver).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("silver_rows"))
    ledger = read_ledger(spark, folders.bronze).select(F.col("file_name").alias(SOURCE_FILE), "landed_by")
    return (
        ledger.join(per_file, SOURCE_FILE, "left")
        .join(in_silver, SOURCE_FILE, "left")
        .select(
            SOURCE_FILE,
            "landed_by",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("bronze_rows", "clean_rows", "silver_rows")],
        )
    )


def trips_to_gold_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole chain over the folder's tables into new folders."""
    tables = TripTables(spark, data_dir)
    folders = RunFolders(new_run_dir(spark, "chain"))
    store = new_catalog_store(spark, "chain_zones")
    return run_chain(spark, tables.file_arrivals, tables.bronze, tables.zone_lookup, folders, store)


# Reference SQL (DuckDB).

CHAIN_REPORT_SQL = with_views(ZONE_VIEWS + (("silver", SILVER_SQL), ("landed", FIRST_SUCCESS_SQL)), """
SELECT l.file_name AS source_file, l.landed_by,
       (SELECT count(*) FROM trip_records t WHERE t.source_file = l.file_name) AS bronze_rows,
       (SELECT count(passenger_count) FROM trip_records t WHERE t.source_file = l.file_name) AS clean_rows,
       (SELECT count(*) FROM silver s WHERE s.source_file = l.file_name) AS silver_rows
FROM landed l
""")
