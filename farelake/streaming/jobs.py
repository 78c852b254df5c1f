"""Streaming jobs.

Sources are file streams over Parquet folders (new files are new input).
Sinks are exactly-once: the Parquet file sink commits through its metadata
log, and ``foreachBatch`` sinks write each micro-batch into a folder named by
its batch id with overwrite, so a batch replayed after a failure replaces
its own output instead of adding to it.

Aggregations in update mode write only the groups that changed in a batch
(a change log); the current result is, per group, the row of the latest
batch that touched it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farelake.functions import (
    decode_payment_type,
    exact_sum,
    instant_wall_clock,
    pickup_month,
    wall_clock_instant,
)
from farelake.operators.enrich import SizedDimension, enrich_trips
from farelake.plans.landing import BronzeLayout, land_arrivals
from farelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, PICKUP_TS, SILVER_COLUMNS
from farelake.sinks.files import read_partitioned
from farelake.sources.tables import table_path

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("arrival_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("byte_size", T.LongType()),
    ]
)


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of ``folder`` (optionally only
    names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """The table ``name`` of a data folder as a stream, be it one Parquet file
    or a folder of part files.  A table that isn't there is an error."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
    if status.isDirectory():
        return stream_folder(spark, table_path(folder, name), schema)
    return stream_folder(spark, folder, schema, file_glob=path.getName())


def stream_trips(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed trip rows as a stream: the 19 trip columns and ``source_file``."""
    return stream_folder(spark, folder, BRONZE_SCHEMA, file_glob, max_files_per_trigger).select(*BRONZE_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Silver ---------------------------------------------------------------------------


def start_silver_stream(trips: DataFrame, zones: DataFrame | SizedDimension, sink: str, checkpoint: str) -> StreamingQuery:
    """Enrich streamed trips (a stream-static broadcast join with the zone
    table) and append them to a Parquet silver folder."""
    silver = enrich_trips(trips, zones).select(*SILVER_COLUMNS)
    return (
        silver.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Change-log sinks for update-mode aggregations -----------------------------------


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return write


def start_changelog(aggregate: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Run an aggregation in update mode, writing each batch's changed groups."""
    return (
        aggregate.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_from_changelog(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Latest row per group of a change log written by ``start_changelog``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = read_partitioned(spark, path, full)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


PAYMENT_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("pickup_month", T.StringType()),
        T.StructField("payment_name", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)


def payment_totals_aggregate(silver: DataFrame) -> DataFrame:
    """Running trips and exact money per pickup month and payment type."""
    return silver.groupBy(pickup_month(), decode_payment_type().alias("payment_name")).agg(
        F.count(F.lit(1)).alias("count"), exact_sum("total_amount").alias("total_amount")
    )


ZONE_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("pickups", T.LongType()),
    ]
)


def zone_hour_counts(trips: DataFrame) -> DataFrame:
    """Pickups per zone and wall-clock hour, no row dropped for lateness:
    groups stay open for the life of the query."""
    timed = trips.where(F.col(PICKUP_TS).isNotNull())
    counts = timed.groupBy(F.window(PICKUP_TS, "1 hour"), "PULocationID").agg(F.count(F.lit(1)).alias("pickups"))
    return counts.select(F.col("window.start").alias("window_start"), "PULocationID", "pickups")


def watermarked_zone_hours(trips: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Pickups per zone in hourly tumbling windows closed behind a watermark
    of ``delay``; rows arriving after their window closed are dropped, and
    each window is emitted once, when it closes."""
    timed = trips.where(F.col(PICKUP_TS).isNotNull()).withColumn("_event", wall_clock_instant(PICKUP_TS))
    counts = timed.withWatermark("_event", delay).groupBy(F.window("_event", "1 hour"), "PULocationID").agg(
        F.count(F.lit(1)).alias("pickups")
    )
    return counts.select(instant_wall_clock(F.col("window.start")).alias("window_start"), "PULocationID", "pickups")


def start_append_parquet(df: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.outputMode("append").format("parquet")
        .option("path", sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def distinct_trip_rows(trips: DataFrame) -> DataFrame:
    """Streamed trip rows with exact repeats dropped; the seen rows are
    streaming state kept in the checkpoint."""
    return trips.dropDuplicates(list(BRONZE_COLUMNS))


# File landing from the download log --------------------------------------------


def start_file_landing(arrivals: DataFrame, contents: DataFrame, layout: BronzeLayout,
                       checkpoint: str) -> StreamingQuery:
    """Land files as their arrivals stream in.  Each micro-batch of arrivals
    runs the ledgered landing of ``farelake.plans.landing``, which skips
    files already landed, so a replayed batch lands nothing twice."""
    def land(batch: DataFrame, batch_id: int) -> None:
        land_arrivals(batch, contents, layout)

    return (
        arrivals.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
