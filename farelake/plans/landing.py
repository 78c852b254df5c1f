"""Landing monthly trip files into bronze, exactly once.

The download log (``file_arrivals``) says which files were fetched, when and
with what HTTP status.  An arrival with status 200 lands its file unless the
file is already landed; any other status stored an error page, which is
quarantined and lands nothing.

State lives in two append-only Parquet tables beside bronze: the landing
ledger (one row per landed file: ``file_name, landed_by, landed_at``) and
the arrival quarantine.  A run

1. reads the ledger and picks, per file not yet landed, its first 200
   arrival (by ``arrived_at``, then ``arrival_id``) among the arrivals seen
   so far;
2. writes those files' rows into bronze, one folder per file, with dynamic
   partition overwrite, so writing a file again replaces it rather than
   adding to it;
3. only then appends the new landings to the ledger.

A run stopped between steps 2 and 3 is repeated by the next run with the
same choice of arrivals, overwriting the same folders: no file lands twice
and none is lost.  The file contents are joined to the (small) set of new
landings with a broadcast join on the file name.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions import wall_clock
from farelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SOURCE_FILE
from farelake.session import run_together, shared_root
from farelake.sinks.files import create_if_absent

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_by", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("byte_size", T.LongType()),
    ]
)
LANDED_SCHEMA = T.StructType(list(BRONZE_SCHEMA.fields) + [T.StructField("landed_by", T.LongType())])


@dataclass(frozen=True)
class BronzeLayout:
    """Folders of one bronze area: data, landing ledger and quarantine."""

    root: str

    @property
    def data(self) -> str:
        return f"{self.root}/trips"

    @property
    def ledger(self) -> str:
        return f"{self.root}/_landed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/_quarantine"


def ensure_layout(spark: SparkSession, layout: BronzeLayout) -> None:
    """Create the bronze data folder, ledger and quarantine when absent."""
    create_if_absent(spark, layout.data, LANDED_SCHEMA, SOURCE_FILE)
    create_if_absent(spark, layout.ledger, LEDGER_SCHEMA)
    create_if_absent(spark, layout.quarantine, QUARANTINE_SCHEMA)


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType, partition: str | None = None) -> DataFrame:
    create_if_absent(spark, path, schema, partition)
    return spark.read.schema(schema).parquet(path)


def read_ledger(spark: SparkSession, layout: BronzeLayout) -> DataFrame:
    return _read_or_empty(spark, layout.ledger, LEDGER_SCHEMA)


def read_landed(spark: SparkSession, layout: BronzeLayout) -> DataFrame:
    """Landed bronze rows: the trip columns, ``source_file`` and ``landed_by``."""
    return _read_or_empty(spark, layout.data, LANDED_SCHEMA, SOURCE_FILE).select(*BRONZE_COLUMNS, "landed_by")


def first_successes(arrivals: DataFrame) -> DataFrame:
    """Per file, its first arrival with status 200: ``file_name, landed_by, landed_at``."""
    ordered = F.struct("arrived_at", "arrival_id")
    return (
        arrivals.where(F.col("http_status") == 200)
        .groupBy("file_name")
        .agg(F.min_by(F.struct("arrival_id", "arrived_at"), ordered).alias("_first"))
        .select(
            "file_name",
            F.col("_first.arrival_id").cast("bigint").alias("landed_by"),
            F.col("_first.arrived_at").alias("landed_at"),
        )
    )


#: Up to this many new files are fetched, and named in the filter on the contents' scan.
PUSHED_FILES = 1000


@dataclass(frozen=True)
class LandingRun:
    landed_files: int
    quarantined_arrivals: int


def land_arrivals(
    arrivals: DataFrame,
    contents: DataFrame,
    layout: BronzeLayout,
    until: dt.datetime | None = None,
) -> LandingRun:
    """Land every file whose first successful arrival is not landed yet.

    ``arrivals`` is the download log; ``contents`` holds the rows of every
    fetched file, named by ``source_file``.  With ``until`` only arrivals up
    to that time count, as in a run made at that moment."""
    spark = arrivals.sparkSession
    ensure_layout(spark, layout)
    seen = arrivals if until is None else arrivals.where(F.col("arrived_at") <= wall_clock(until))
    return LandingRun(*run_together(lambda: _land_new_files(spark, seen, contents, layout), lambda: _quarantine_errors(spark, seen, layout)))


def _held(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, list[Row] | None, int]:
    """Rows that stay as they are while the tables behind them grow, and their
    number.  A few, as a run usually has, are fetched and returned too."""
    few = rows.limit(PUSHED_FILES + 1).collect()
    if len(few) <= PUSHED_FILES:
        return spark.createDataFrame(few, rows.schema).coalesce(1), few, len(few)
    shared_root(spark)
    rows = rows.checkpoint(eager=True)
    return rows, None, rows.count()


def _land_new_files(spark: SparkSession, seen: DataFrame, contents: DataFrame, layout: BronzeLayout) -> int:
    landed = read_ledger(spark, layout).select("file_name")
    new, few, n_new = _held(spark, first_successes(seen).join(landed, "file_name", "left_anti"))
    if n_new:
        if few is not None:
            # As a filter on the scan, the names keep other files from being read.
            contents = contents.where(F.col(SOURCE_FILE).isin(*(r["file_name"] for r in few)))
        rows = contents.join(
            F.broadcast(new.select(F.col("file_name").alias(SOURCE_FILE), "landed_by")), SOURCE_FILE
        ).select(*BRONZE_COLUMNS, "landed_by")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SOURCE_FILE).parquet(layout.data))
        new.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(layout.ledger)
    return n_new


def _quarantine_errors(spark: SparkSession, seen: DataFrame, layout: BronzeLayout) -> int:
    errors = seen.where(F.col("http_status") != 200).select(*QUARANTINE_SCHEMA.fieldNames())
    known = _read_or_empty(spark, layout.quarantine, QUARANTINE_SCHEMA).select("arrival_id")
    fresh, _, n_fresh = _held(spark, errors.join(known, "arrival_id", "left_anti"))
    if n_fresh:
        fresh.write.mode("append").parquet(layout.quarantine)
    return n_fresh


def landed_file_summary(spark: SparkSession, layout: BronzeLayout) -> DataFrame:
    """One row per landed file: ``file_name, landed_by, rows``.  Row counts
    come from the landed folder (Parquet footers, no data pages)."""
    counts = read_landed(spark, layout).groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return read_ledger(spark, layout).join(counts, "file_name", "left").select(
        "file_name", "landed_by", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


# Queries over a data folder -----------------------------------------------------


def land_folder(spark: SparkSession, data_dir: str, layout: BronzeLayout | None = None,
                until: dt.datetime | None = None) -> BronzeLayout:
    """Land the folder's trip files, following its download log."""
    from farelake.plans.context import TripTables
    from farelake.session import new_run_dir

    tables = TripTables(spark, data_dir)
    layout = layout or BronzeLayout(f"{new_run_dir(spark, 'bronze')}/bronze")
    land_arrivals(tables.file_arrivals, tables.bronze, layout, until)
    return layout


def bronze_landing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each successfully downloaded file once; return bronze read back."""
    return read_landed(spark, land_folder(spark, data_dir))


# Reference SQL (DuckDB).
FIRST_SUCCESS_SQL = """
SELECT file_name, arg_min(arrival_id, (arrived_at, arrival_id)) AS landed_by
FROM file_arrivals WHERE http_status = 200 GROUP BY file_name
"""

LANDED_ROWS_SQL = f"""
WITH landed AS ({FIRST_SUCCESS_SQL})
SELECT {', '.join('t.' + c for c in BRONZE_COLUMNS)}, l.landed_by
FROM trip_records t JOIN landed l ON t.source_file = l.file_name
"""

LANDED_FILES_SQL = f"""
WITH landed AS ({FIRST_SUCCESS_SQL})
SELECT l.file_name, l.landed_by, count(t.source_file) AS rows
FROM landed l LEFT JOIN trip_records t ON t.source_file = l.file_name
GROUP BY l.file_name, l.landed_by
"""
