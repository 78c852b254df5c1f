"""Lay trips out by pickup time and zone together, and find the files to read.

Files form a grid: equal shares of the trips by pickup time, each cut into
equal shares by pickup zone.  A day then lies in one row of the grid and a
zone in about one file of each row, so either lookup reads a fraction of the
files.  Where to cut comes from quantile sketches, which Spark merges from
all tasks; a random part of the sort value cuts through busy zones and
moments, so that no file outgrows the others.
"""

from __future__ import annotations

import datetime as dt
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import wall_clock, wall_clock_seconds
from farelake.schema import PICKUP_TS

ZONE = "PULocationID"
_EPOCH = dt.datetime(1970, 1, 1)
#: Sort values of trips without a time or zone, below all others.
_NO_TIME, _NO_ZONE = -(2**40), -(2**31)


def _part(value: str, cuts: Column) -> Column:
    """How many cuts lie below a value."""
    return F.size(F.filter(cuts, lambda cut: cut < F.col(value)))


def _cuts(value: str, shares: list[float]) -> Column:
    return F.percentile_approx(value, shares) if shares else F.array().cast("array<long>")


def _longs(values: list[int] | None) -> Column:
    return F.array(*(F.lit(v) for v in values or [])).cast("array<long>")


def write_clustered(trips: DataFrame, path: str, files: int = 64) -> None:
    """Replace ``path`` with ``trips``, unchanged, in up to ``files`` Parquet
    files of about equal size.  Trips without a pickup time or zone go to the
    files of the earliest times and smallest zones."""
    tall = max(1, math.isqrt(files))
    widths = [files // tall + (row < files % tall) for row in range(tall)]
    ends = list(accumulate(widths))
    mixed = F.xxhash64(F.monotonically_increasing_id())
    seconds = F.coalesce(wall_clock_seconds(wall_clock(_EPOCH), F.col(PICKUP_TS)), F.lit(_NO_TIME))
    zone = F.coalesce(F.col(ZONE).cast("long"), F.lit(_NO_ZONE))
    placed = trips.select("*", (seconds * 2**20 + F.pmod(mixed, F.lit(2**20))).alias("_time"), (zone * 2**31 + F.pmod(mixed, F.lit(2**31))).alias("_zone"))

    by_time = placed.agg(_cuts("_time", [end / files for end in ends[:-1]])).first()[0]
    placed = placed.withColumn("_row", _part("_time", _longs(by_time)))
    # One set of cuts for each width that a row of the grid can have.
    cut = {w: _cuts("_zone", [k / w for k in range(1, w)]).alias(f"w{w}") for w in set(widths)}
    found = {r["_row"]: r for r in placed.groupBy("_row").agg(*cut.values()).collect()}
    by_zone = F.array(*(_longs(found[row][f"w{w}"] if row in found else None) for row, w in enumerate(widths)))
    first_file = F.array(*(F.lit(end - w) for end, w in zip(ends, widths)))
    file = F.get(first_file, F.col("_row")) + _part("_zone", F.get(by_zone, F.col("_row")))
    (placed.withColumn("_file", file).repartitionById(files, F.col("_file").cast("int")).sortWithinPartitions(ZONE, PICKUP_TS)
     .select(*trips.columns).write.mode("overwrite").parquet(path))


def file_index(spark: SparkSession, path: str) -> DataFrame:
    """What each file of a trip folder holds: ``file, rows, first_pickup,
    last_pickup, min_zone, max_zone``.  NULLs are passed over; a file without
    any other value has NULL there."""
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(PICKUP_TS).alias("first_pickup"), F.max(PICKUP_TS).alias("last_pickup"),
        F.min(ZONE).alias("min_zone"), F.max(ZONE).alias("max_zone"))


def look_up(spark: SparkSession, path: str, index: DataFrame, day: dt.date | None = None, zone: int | None = None) -> DataFrame:
    """Trips picked up on a day, in a zone, or both, read from only those
    files that the index doesn't rule out."""
    may_hold, wanted = F.lit(True), F.lit(True)
    if day is not None:
        start = dt.datetime.combine(day, dt.time())
        start, end = wall_clock(start), wall_clock(start + dt.timedelta(days=1))
        may_hold &= (F.col("last_pickup") >= start) & (F.col("first_pickup") < end)
        wanted &= (F.col(PICKUP_TS) >= start) & (F.col(PICKUP_TS) < end)
    if zone is not None:
        may_hold &= F.lit(zone).between(F.col("min_zone"), F.col("max_zone"))
        wanted &= F.col(ZONE) == zone
    files = [f"{path}/{r['file']}" for r in index.where(may_hold).select("file").collect()]
    schema = spark.read.parquet(path).schema
    return spark.read.schema(schema).parquet(*files).where(wanted) if files else spark.createDataFrame([], schema)
