"""Times stay wall-clock in any session time zone, partitions without new rows
are emptied, and tables of one file or several give the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelake.functions import trip_seconds
from farelake.plans.approx import stratified_trip_sample_query
from farelake.plans.batch import backfill_gold_months, run_gold_job
from farelake.plans.context import TripTables
from farelake.plans.incremental import merge_into_silver, read_partitioned_silver
from farelake.plans.streams import stream_file_landing_query, stream_hourly_pickups_watermarked_query, stream_zone_activity_windows_query
from farelake.session import RunTables, new_run_dir
from tests.helpers import bag


@pytest.fixture
def in_new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    return RunTables(spark, "silver").save(TripTables(spark, small_dir).silver)


def test_backfill_leaves_other_months_alone(spark, silver, in_new_york):
    gold = new_run_dir(spark, "gold")
    before = bag(run_gold_job(silver, gold).collect())
    kept = {name: bag(spark.read.parquet(f"{gold}/{name}").collect()) for name in ("payment_type", "location_frequency")}
    backfill_gold_months(silver, gold, ["2024-02"]).collect()
    assert {name: bag(spark.read.parquet(f"{gold}/{name}").collect()) for name in kept} == kept
    without = silver.where(F.date_format("tpep_pickup_datetime", "yyyy-MM") != "2024-02")
    assert backfill_gold_months(without, gold, ["2024-02"]).count() == 0
    left = spark.read.parquet(f"{gold}/payment_type").groupBy("pickup_month").count().collect()
    assert {r[0] for r in left if r[0]} == {r[1] for r in before if r[0] == "payment_type" and r[1]} - {"2024-02"}


def test_file_without_clean_rows_loses_its_silver(spark, small_dir):
    tables, path = TripTables(spark, small_dir), new_run_dir(spark, "silver")
    files = [r[0] for r in tables.bronze.select("source_file").distinct().orderBy("source_file").limit(2).collect()]
    batch = tables.bronze.where(F.col("source_file").isin(*files))
    merge_into_silver(batch, tables.zone_dimension, path, files)
    emptied = batch.where(F.col("source_file") == files[0]).withColumn("passenger_count", F.lit(None).cast("long"))
    merge_into_silver(emptied, tables.zone_dimension, path, files[:1])
    assert [r[0] for r in read_partitioned_silver(spark, path).select("source_file").distinct().collect()] == files[1:]


def test_durations_across_a_clock_change(spark, in_new_york):
    times = spark.sql("SELECT timestamp_ntz'2024-03-10 02:10:00' AS tpep_pickup_datetime, timestamp_ntz'2024-03-10 03:10:00' AS tpep_dropoff_datetime")
    assert times.select(trip_seconds()).first()[0] == 3600


def test_streams_and_sample_do_not_depend_on_files(spark, small_dir, tmp_path_factory, in_new_york):
    several = str(tmp_path_factory.mktemp("several"))
    for name in ("trip_records", "zone_lookup", "file_arrivals"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{several}/{name}.parquet")
    for query in (stream_zone_activity_windows_query, stream_file_landing_query):
        assert bag(query(spark, several).collect()) == bag(query(spark, small_dir).collect())
    assert stream_hourly_pickups_watermarked_query(spark, several).count() > 0
    hours = stream_zone_activity_windows_query(spark, several).select(F.hour("window_start")).distinct().count()
    assert hours == 24
    with pytest.raises(Exception, match="FileNotFound|does not exist"):
        stream_zone_activity_windows_query(spark, several + "/nowhere")


def test_sample_does_not_depend_on_splits(spark, small_dir):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    for size in ("128m", "20k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(bag(stratified_trip_sample_query(spark, small_dir).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1] and found[0]
