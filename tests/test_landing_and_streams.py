"""Landing and streaming: exactly-once landing across stops, incremental
silver merges, and streaming queries restarted on their checkpoints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farelake.plans.context import TripTables
from farelake.plans.incremental import merge_landed_files, read_partitioned_silver
from farelake.plans.landing import BronzeLayout, land_arrivals, landed_file_summary, read_landed, read_ledger
from farelake.schema import BRONZE_COLUMNS, SILVER_COLUMNS
from farelake.streaming import jobs as S
from tests.helpers import bag, spark_rows


def _arrival_times(tables):
    return [r[0] for r in tables.file_arrivals.select("arrived_at").orderBy("arrived_at").collect()]


def test_landing_resumed_after_stops_equals_one_run(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    one = BronzeLayout(str(tmp_path / "one"))
    land_arrivals(tables.file_arrivals, tables.bronze, one)
    steps = BronzeLayout(str(tmp_path / "steps"))
    for t in _arrival_times(tables):
        land_arrivals(tables.file_arrivals, tables.bronze, steps, until=t)
    land_arrivals(tables.file_arrivals, tables.bronze, steps)
    assert bag(spark_rows(read_landed(spark, steps))) == bag(spark_rows(read_landed(spark, one)))
    ledger = read_ledger(spark, steps)
    assert ledger.count() == ledger.select("file_name").distinct().count()


def test_landing_repeated_after_a_crash_before_the_ledger_lands_nothing_twice(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    layout = BronzeLayout(str(tmp_path / "crash"))
    land_arrivals(tables.file_arrivals, tables.bronze, layout)
    # A crash after the data write but before the ledger append leaves data
    # without ledger rows; rebuild that state by rewriting only the data.
    only_data = BronzeLayout(str(tmp_path / "crash2"))
    read_landed(spark, layout).write.partitionBy("source_file").parquet(only_data.data)
    land_arrivals(tables.file_arrivals, tables.bronze, only_data)
    assert read_landed(spark, only_data).count() == read_landed(spark, layout).count()


def test_error_pages_are_quarantined_once(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    layout = BronzeLayout(str(tmp_path / "q"))
    first = land_arrivals(tables.file_arrivals, tables.bronze, layout)
    again = land_arrivals(tables.file_arrivals, tables.bronze, layout)
    errors = tables.file_arrivals.where("http_status <> 200").count()
    assert first.quarantined_arrivals == errors and again.quarantined_arrivals == 0 and again.landed_files == 0


def test_incremental_merge_replaces_only_batch_files(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    layout = BronzeLayout(str(tmp_path / "b"))
    land_arrivals(tables.file_arrivals, tables.bronze, layout)
    files = sorted(r[0] for r in read_ledger(spark, layout).select("file_name").collect())
    path = str(tmp_path / "silver")
    for batch in ([files[0]], files, files[-1:], files):
        merge_landed_files(spark, layout, batch, tables.zone_dimension, path)
    assert bag(spark_rows(read_partitioned_silver(spark, path))) == bag(
        spark_rows(tables.silver.select(*SILVER_COLUMNS))
    )


def test_silver_stream_restarted_with_new_files_neither_loses_nor_repeats(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    layout = BronzeLayout(str(tmp_path / "bronze"))
    times = _arrival_times(tables)
    land_arrivals(tables.file_arrivals, tables.bronze, layout, until=times[len(times) // 2])
    sink, ck = str(tmp_path / "silver"), str(tmp_path / "ck")

    def run():
        stream = S.stream_trips(spark, layout.data, max_files_per_trigger=1)
        S.run_to_end(S.start_silver_stream(stream, tables.zone_dimension, sink, ck))

    run()
    land_arrivals(tables.file_arrivals, tables.bronze, layout)
    run()
    run()
    got = spark.read.parquet(sink).select(*SILVER_COLUMNS)
    assert bag(spark_rows(got)) == bag(spark_rows(tables.silver.select(*SILVER_COLUMNS)))


def test_streamed_payment_totals_over_several_batches(spark, small_dir, tmp_path):
    from farelake.operators.enrich import enrich_trips
    from farelake.operators.marts import payment_type_mart

    tables = TripTables(spark, small_dir)
    layout = BronzeLayout(str(tmp_path / "bronze"))
    land_arrivals(tables.file_arrivals, tables.bronze, layout)
    changes, ck = str(tmp_path / "changes"), str(tmp_path / "ck")
    stream = S.stream_trips(spark, layout.data, max_files_per_trigger=1)
    agg = S.payment_totals_aggregate(enrich_trips(stream, tables.zone_dimension))
    S.run_to_end(S.start_changelog(agg, changes, ck))
    batches = spark.read.parquet(changes).select("batch_id").distinct().count()
    assert batches >= 2
    got = S.current_from_changelog(spark, changes, S.PAYMENT_TOTALS_SCHEMA, ["pickup_month", "payment_name"])
    assert bag(spark_rows(got)) == bag(spark_rows(payment_type_mart(tables.silver)))


def test_stream_dedupe_across_batches(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    layout = BronzeLayout(str(tmp_path / "bronze"))
    land_arrivals(tables.file_arrivals, tables.bronze, layout)
    sink, ck = str(tmp_path / "rows"), str(tmp_path / "ck")
    for _ in range(2):
        stream = S.stream_trips(spark, layout.data, max_files_per_trigger=1)
        S.run_to_end(S.start_append_parquet(S.distinct_trip_rows(stream), sink, ck))
    got = spark.read.parquet(sink).select(*BRONZE_COLUMNS)
    assert bag(spark_rows(got)) == bag(spark_rows(tables.bronze.distinct()))


def test_watermark_drops_rows_behind_closed_windows(spark, tmp_path):
    from farelake.schema import BRONZE_SCHEMA

    def batch(rows, name):
        data = [(None, dt.datetime.fromisoformat(p), None, 1, 1.0, 1, None, z, 1, 1, 1.0, None, None, None, None,
                 None, 1.0, None, None, name) for p, z in rows]
        spark.createDataFrame(data, BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    # Made-up trips: a first file, then a file with one row far behind the
    # watermark (dropped) and one row in a still-open window (kept).
    batch([("2024-01-01 10:05:00", 1), ("2024-01-01 14:00:00", 1)], "a")
    sink, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = S.stream_trips(spark, str(tmp_path / "in"), max_files_per_trigger=1)
        S.run_to_end(S.start_append_parquet(S.watermarked_zone_hours(stream, "1 hour"), sink, ck))

    run()
    batch([("2024-01-01 10:30:00", 1), ("2024-01-01 13:30:00", 2), ("2024-01-01 18:00:00", 3)], "b")
    run()
    got = {(r["window_start"].hour, r["PULocationID"]): r["pickups"]
           for r in spark.read.parquet(sink).collect()}
    assert got[(10, 1)] == 1
    assert got[(13, 2)] == 1


def test_file_landing_stream_restart_lands_once(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    layout = BronzeLayout(str(tmp_path / "bronze"))
    ck = str(tmp_path / "ck")
    for _ in range(2):
        arrivals = S.stream_folder(spark, small_dir, S.ARRIVALS_SCHEMA, file_glob="file_arrivals.parquet")
        S.run_to_end(S.start_file_landing(arrivals, tables.bronze, layout, ck))
    summary = landed_file_summary(spark, layout)
    total = summary.agg(F.sum("rows")).first()[0]
    assert total == tables.bronze.count()
    assert summary.count() == tables.file_arrivals.where("http_status = 200").select("file_name").distinct().count()
