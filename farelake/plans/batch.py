"""Batch jobs: bronze to silver, silver to gold, and month backfills.

``run_silver_job`` reads landed trips under the declared schema, drops trips
with an unknown passenger count, enriches them with both zone roles and
replaces the silver folder.  The clean-row and silver-row counts are taken
with ``DataFrame.observe`` during the write, so bronze is scanned once.

``run_gold_job`` reads silver once for all five marts (grouping sets),
keeps that small aggregate, and replaces each mart folder, partitioned by
pickup month.  ``backfill_gold_months`` recomputes chosen months only,
reading just those months of silver and overwriting just their partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import wall_clock
from farelake.operators.enrich import SizedDimension, attach_zones, drop_unknown_passengers, sized_dimension
from farelake.operators.marts import MART_COLUMNS, mart_measures, marts_from_measures
from farelake.plans.context import TripTables
from farelake.plans.zone_load import load_zone_deliveries, new_catalog_store
from farelake.schema import BRONZE_SCHEMA, GOLD_MARTS, PICKUP_TS, SILVER_COLUMNS, ZONE_ATTRIBUTES
from farelake.session import new_run_dir, shared_root
from farelake.sinks.files import empty_partitions, partition_counts, replace_month_partitions, write_files, write_month_partitions
from farelake.sources.trips import read_trips
from farelake.plans.marts import (
    FARE_BY_DISTANCE_MART_SQL,
    LOCATION_FREQUENCY_MART_SQL,
    PAYMENT_TYPE_MART_SQL,
    RATE_CODE_TYPE_MART_SQL,
    SILVER_VIEWS,
    TIP_BY_PAYMENT_MART_SQL,
)
from farelake.schema import TRIP_COLUMNS
from farelake.sql_text import with_views

SILVER_SCHEMA = T.StructType(
    list(BRONZE_SCHEMA.fields)
    + [T.StructField(p + a, T.StringType()) for p in ("PU_", "DO_") for a in ZONE_ATTRIBUTES]
)

_MART_TYPES = {
    "count": T.LongType(), "trip_count": T.LongType(), "total_amount": T.DoubleType(), "avg_fare": T.DoubleType(),
    "avg_total": T.DoubleType(), "avg_tip": T.DoubleType(), "total_tip": T.DoubleType(),
}


def mart_file_schema(name: str) -> T.StructType:
    """Schema of a mart folder as read back: data columns, then pickup_month."""
    cols = [c for c in MART_COLUMNS[name] if c != "pickup_month"]
    return T.StructType(
        [T.StructField(c, _MART_TYPES.get(c, T.StringType())) for c in cols]
        + [T.StructField("pickup_month", T.StringType())]
    )


@dataclass(frozen=True)
class SilverRun:
    path: str
    clean_rows: int
    silver_rows: int


def run_silver_job(
    bronze: DataFrame,
    zones: DataFrame | SizedDimension,
    silver_path: str,
    files: int | None = None,
) -> SilverRun:
    """Clean and enrich ``bronze`` and replace ``silver_path`` with the result.

    ``bronze`` holds the 19 trip columns (and ``source_file`` if present);
    ``files`` caps the number of output files."""
    dim = zones if isinstance(zones, SizedDimension) else sized_dimension(zones)
    clean_obs, silver_obs = Observation("clean_rows"), Observation("silver_rows")
    clean = drop_unknown_passengers(bronze).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    silver = attach_zones(clean, dim).observe(silver_obs, F.count(F.lit(1)).alias("rows"))
    write_files(silver, silver_path, files)
    return SilverRun(silver_path, _observed_rows(clean_obs, clean), _observed_rows(silver_obs, silver))


def _observed_rows(obs: Observation, df: DataFrame) -> int:
    """Row count observed during the write.  When the optimizer removed the
    observed branch (an empty zone table empties the join), the count is
    taken directly instead."""
    try:
        return int(obs.get["rows"])
    except Exception:
        return df.count()


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path)


def month_filter(months: Iterable[str | None]) -> F.Column:
    """Pickup-time ranges for whole months, so the filter reaches the scan;
    None stands for trips without a pickup time."""
    months = set(months)
    cond = F.col(PICKUP_TS).isNull() if None in months else None
    for m in sorted(months - {None}):
        start = dt.datetime.strptime(m, "%Y-%m")
        end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
        c = (F.col(PICKUP_TS) >= wall_clock(start)) & (F.col(PICKUP_TS) < wall_clock(end))
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def compute_marts(silver: DataFrame) -> dict[str, DataFrame]:
    """The five marts from a single scan of ``silver``.  The aggregate is
    checkpointed (it is small: months times labels) so the five writes reuse
    it instead of rescanning silver."""
    measures = mart_measures(silver).checkpoint(eager=True)
    return marts_from_measures(measures)


def run_gold_job(silver: DataFrame, gold_path: str) -> DataFrame:
    """Replace the five mart folders under ``gold_path``; return the rows per
    written partition, read back from storage (``mart, pickup_month, rows``)."""
    spark = silver.sparkSession
    shared_root(spark)
    marts = compute_marts(silver)
    for name in GOLD_MARTS:
        write_month_partitions(marts[name], f"{gold_path}/{name}")
    return partition_counts(spark, [(n, f"{gold_path}/{n}", mart_file_schema(n)) for n in GOLD_MARTS])


def backfill_gold_months(silver: DataFrame, gold_path: str, months: Iterable[str]) -> DataFrame:
    """Recompute the marts for ``months`` only and overwrite just those month
    partitions; return rows per rewritten partition.  A month without silver
    rows ends up without mart rows."""
    months = sorted(set(months))
    spark = silver.sparkSession
    shared_root(spark)
    marts = compute_marts(silver.where(month_filter(months)))
    for name in GOLD_MARTS:
        replace_month_partitions(marts[name], f"{gold_path}/{name}")
        written = {r[0] for r in marts[name].select("pickup_month").distinct().collect()}
        stale = [m for m in months if m not in written]
        if stale:
            empty_partitions(spark, f"{gold_path}/{name}", mart_file_schema(name), "pickup_month", stale)
    counts = partition_counts(spark, [(n, f"{gold_path}/{n}", mart_file_schema(n)) for n in GOLD_MARTS])
    return counts.where(F.col("pickup_month").isin(*months))


# Queries over a data folder ---------------------------------------------------


def _zones_from_store(spark: SparkSession, tables: TripTables) -> DataFrame:
    store = new_catalog_store(spark, "zones")
    load_zone_deliveries(store, tables.zone_lookup)
    return store.read()


def build_silver(spark: SparkSession, data_dir: str, files: int | None = None) -> tuple[str, SilverRun]:
    """Load zones into a new zone table, run the silver job into a new folder."""
    tables = TripTables(spark, data_dir)
    run = new_run_dir(spark, "silver")
    result = run_silver_job(tables.bronze, _zones_from_store(spark, tables), f"{run}/silver", files)
    return run, result


def silver_enrichment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver from the folder's trips and zones; return it read back."""
    _, result = build_silver(spark, data_dir)
    return read_silver(spark, result.path).select(*SILVER_COLUMNS)


def write_silver_files_query(spark: SparkSession, data_dir: str, files: int = 5) -> DataFrame:
    """Write silver as at most ``files`` files; return the folder read back."""
    tables = TripTables(spark, data_dir)
    silver = tables.silver
    path = f"{new_run_dir(spark, 'silver_files')}/silver"
    write_files(silver, path, files)
    return read_silver(spark, path).select(*SILVER_COLUMNS)


def gold_marts_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver, then rebuild the five gold marts from the silver folder;
    return rows per written partition."""
    run, result = build_silver(spark, data_dir)
    return run_gold_job(read_silver(spark, result.path), f"{run}/gold")


def gold_month_backfill_query(spark: SparkSession, data_dir: str, months: Iterable[str] = ("2024-02",)) -> DataFrame:
    """Build gold, then recompute only ``months``; return rewritten partitions."""
    run, result = build_silver(spark, data_dir)
    silver = read_silver(spark, result.path)
    run_gold_job(silver, f"{run}/gold").collect()
    return backfill_gold_months(silver, f"{run}/gold", months)


def scan_declared_schema_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's trip rows read under the fixed 19-column trip schema."""
    return read_trips(spark, TripTables(spark, data_dir).path("trip_records"))


# Reference SQL (DuckDB) ---------------------------------------------------------


SILVER_ROWS_SQL = with_views(SILVER_VIEWS, "SELECT * FROM silver")

DECLARED_TRIP_COLUMNS_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM trip_records"


def _partition_rows_sql(month_filter: str = "") -> str:
    parts = []
    for name, sql in (
        ("payment_type", PAYMENT_TYPE_MART_SQL),
        ("rate_code_type", RATE_CODE_TYPE_MART_SQL),
        ("location_frequency", LOCATION_FREQUENCY_MART_SQL),
        ("fare_by_distance", FARE_BY_DISTANCE_MART_SQL),
        ("tip_by_payment", TIP_BY_PAYMENT_MART_SQL),
    ):
        parts.append(f"SELECT '{name}' AS mart, pickup_month, count(*) AS rows FROM ({sql}) {month_filter} GROUP BY ALL")
    return "\nUNION ALL\n".join(parts)


GOLD_PARTITION_ROWS_SQL = _partition_rows_sql()
BACKFILLED_PARTITION_ROWS_SQL = _partition_rows_sql("WHERE pickup_month IN ('2024-02')")
