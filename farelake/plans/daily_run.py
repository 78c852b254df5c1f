"""The daily run: take in the files that landed on one day, and refresh only
the gold months that their trips touch.

Every step can be repeated.  A file is landed once and its silver rows replace
its own earlier ones.  Each run keeps the mart measures of the rows that it
adds, and a month's mart partitions are added up from those of all runs, so a
run reads the day's trips and not the months that they belong to.  A run that
broke off is simply started again, and running a date a second time changes
nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import pickup_month
from farelake.operators.enrich import SILVER_SQL, SizedDimension, enrich_trips, sized_dimension
from farelake.operators.marts import MEASURE_TYPES, add_measures, mart_measures, marts_from_measures, month_totals
from farelake.operators.zones import ZONE_VIEWS
from farelake.plans.batch import SILVER_SCHEMA
from farelake.plans.context import TripTables
from farelake.plans.full_run import RunFolders
from farelake.plans.incremental import merge_into_silver
from farelake.plans.landing import first_successes, land_arrivals, read_landed, read_ledger
from farelake.schema import GOLD_MARTS, SOURCE_FILE
from farelake.session import new_run_dir, run_together
from farelake.sinks.files import create_if_absent, replace_month_partitions
from farelake.sql_text import with_views

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("pickup_month", T.StringType()),
        T.StructField("files", T.LongType()),
        T.StructField("added_rows", T.LongType()),
        T.StructField("month_rows", T.LongType()),
        T.StructField("month_total", T.DoubleType()),
        T.StructField("run_date", T.DateType()),
    ]
)


def run_day(arrivals: DataFrame, contents: DataFrame, zones: DataFrame | SizedDimension, folders: RunFolders, run_date: dt.date) -> None:
    """Land what arrived until the end of ``run_date``, merge that day's files
    into silver, and replace the mart partitions of the months they touch.
    The silver and gold folders are to be filled by daily runs alone.

    The run's report goes to ``daily_report`` under the root folder: per touched
    month the day's ``files`` and ``added_rows``, and ``month_rows`` and
    ``month_total`` of the month as it is now in silver."""
    spark = arrivals.sparkSession
    _land_day(arrivals, contents, folders, run_date)
    _refresh_months(spark, folders, run_date, _merge_day(spark, zones, folders, run_date))


def _land_day(arrivals: DataFrame, contents: DataFrame, folders: RunFolders, run_date: dt.date) -> None:
    land_arrivals(arrivals, contents, folders.bronze, until=dt.datetime.combine(run_date, dt.time.max))


def _merge_day(spark: SparkSession, zones: DataFrame | SizedDimension, folders: RunFolders, run_date: dt.date) -> list[Row]:
    """Merge the files that landed on a date into silver and keep the measures
    of their rows; the number of files and rows per pickup month."""
    landed = read_ledger(spark, folders.bronze).where(F.to_date("landed_at") == F.lit(run_date)).select("file_name").collect()
    bronze = read_landed(spark, folders.bronze).where(F.col(SOURCE_FILE).isin(*(r[0] for r in landed)))
    zones = zones if isinstance(zones, SizedDimension) else sized_dimension(zones)
    added = enrich_trips(bronze, zones)
    counts = added.groupBy(pickup_month()).agg(F.count_distinct(SOURCE_FILE).alias("files"), F.count(F.lit(1)).alias("added_rows"))
    return run_together(
        counts.collect,
        lambda: merge_into_silver(bronze, zones, folders.silver),
        lambda: _replace_date(mart_measures(added), f"{folders.root}/daily_measures", run_date),
    )[0]


def _refresh_months(spark: SparkSession, folders: RunFolders, run_date: dt.date, added: list[Row]) -> None:
    """Replace the mart partitions of the months in ``added`` as of a date, and
    report them."""
    if not added:
        return
    month, months = F.col("pickup_month"), [r["pickup_month"] for r in added]
    touched = month.isin(*(m for m in months if m is not None)) | (month.isNull() if None in months else F.lit(False))
    kept = spark.read.schema(f"{MEASURE_TYPES}, run_date date").parquet(f"{folders.root}/daily_measures")
    # A few hundred rows a month and run, for six small writes.
    measures = add_measures(kept.where(touched & (F.col("run_date") <= F.lit(run_date))).coalesce(1)).persist()
    marts, totals = marts_from_measures(measures), month_totals(measures)
    report = spark.createDataFrame(added, "pickup_month string, files long, added_rows long").coalesce(1).join(
        F.broadcast(totals.withColumnRenamed("pickup_month", "month")), month.eqNullSafe(F.col("month"))).drop("month")
    run_together(
        lambda: _replace_date(report, f"{folders.root}/daily_report", run_date),
        *[partial(replace_month_partitions, marts[name], f"{folders.gold}/{name}") for name in GOLD_MARTS],
    )
    measures.unpersist()


def _replace_date(rows: DataFrame, path: str, run_date: dt.date) -> None:
    """Replace what a table partitioned by run date holds for this date."""
    replace_month_partitions(rows.withColumn("run_date", F.lit(run_date)).coalesce(1), path, "run_date")


def read_daily_report(spark: SparkSession, folders: RunFolders) -> DataFrame:
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{folders.root}/daily_report")
    return report.select("run_date", *[c for c in REPORT_SCHEMA.fieldNames() if c != "run_date"])


def run_days(arrivals: DataFrame, contents: DataFrame, zones: DataFrame | SizedDimension, folders: RunFolders) -> DataFrame:
    """A run for every date on which a file first arrived, in order; the report
    of all runs.  While one date's months are refreshed, the next date's files
    are merged and those of the date after it are landed."""
    spark = arrivals.sparkSession
    create_if_absent(spark, folders.silver, SILVER_SCHEMA, SOURCE_FILE)
    create_if_absent(spark, f"{folders.root}/daily_report", REPORT_SCHEMA, "run_date")
    zones = zones if isinstance(zones, SizedDimension) else sized_dimension(zones)
    days = [r[0] for r in first_successes(arrivals).select(F.to_date("landed_at").alias("day")).distinct().orderBy("day").collect()]
    added: dict[dt.date, list[Row]] = {}

    def merge(day: dt.date) -> None:
        added[day] = _merge_day(spark, zones, folders, day)

    steps = (
        lambda day: _land_day(arrivals, contents, folders, day),
        merge,
        lambda day: _refresh_months(spark, folders, day, added.pop(day)),
    )
    for turn in range(len(days) + len(steps) - 1 if days else 0):
        run_together(*[partial(step, days[turn - k]) for k, step in enumerate(steps) if 0 <= turn - k < len(days)])
    return read_daily_report(spark, folders)


def daily_gold_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the download log day by day, from empty silver and gold."""
    tables = TripTables(spark, data_dir)
    return run_days(tables.file_arrivals, tables.bronze, tables.zone_dimension, RunFolders(new_run_dir(spark, "daily")))


# Reference SQL (DuckDB): what each day adds, and the month as it is then.
DAILY_RUN_REPORT_SQL = with_views(ZONE_VIEWS + (("silver", SILVER_SQL), ("dated", """
SELECT s.*, strftime(s.tpep_pickup_datetime, '%Y-%m') AS pickup_month, a.run_date
FROM silver s JOIN (SELECT file_name, CAST(min(arrived_at) AS DATE) AS run_date FROM file_arrivals WHERE http_status = 200 GROUP BY file_name) a
ON s.source_file = a.file_name
""")), """
SELECT d.run_date, d.pickup_month, d.files, d.added_rows, count(*) AS month_rows,
       CAST(sum(TRY_CAST(s.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS month_total
FROM (SELECT run_date, pickup_month, count(DISTINCT source_file) AS files, count(*) AS added_rows FROM dated GROUP BY ALL) d
JOIN dated s ON s.pickup_month IS NOT DISTINCT FROM d.pickup_month AND s.run_date <= d.run_date
GROUP BY ALL
""")
