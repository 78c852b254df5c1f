"""Batch jobs through files: silver written twice, gold replaced whole,
month backfills, and the whole chain restarted over the same folders."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from farelake.operators.marts import MART_BUILDERS
from farelake.plans.batch import  read_silver, run_silver_job
from farelake.plans.context import TripTables
from farelake.plans.full_run import RunFolders, run_chain
from farelake.plans.landing import land_arrivals
from farelake.plans.zone_load import new_catalog_store
from tests.helpers import bag, spark_rows


def _data_files(path):
    return [f for f in glob.glob(f"{path}/**/*.parquet", recursive=True)]


def test_silver_job_counts_rows_during_the_write(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    run = run_silver_job(tables.bronze, tables.zone_dimension, str(tmp_path / "silver"))
    assert run.clean_rows == tables.bronze.where("passenger_count IS NOT NULL").count()
    assert run.silver_rows == read_silver(spark, run.path).count()


def test_chain_restarted_after_a_stop_ends_the_same(spark, small_dir, tmp_path):
    tables = TripTables(spark, small_dir)
    whole = RunFolders(str(tmp_path / "whole"))
    report = run_chain(spark, tables.file_arrivals, tables.bronze, tables.zone_lookup, whole,
                       new_catalog_store(spark, "chain_test"))
    expected = bag(spark_rows(report))
    # Stopped after landing part of the files, then started again.
    stopped = RunFolders(str(tmp_path / "stopped"))
    first = tables.file_arrivals.agg(F.min("arrived_at")).first()[0]
    land_arrivals(tables.file_arrivals, tables.bronze, stopped.bronze, until=first)
    store = new_catalog_store(spark, "chain_test2")
    run_chain(spark, tables.file_arrivals, tables.bronze, tables.zone_lookup, stopped, store).collect()
    again = run_chain(spark, tables.file_arrivals, tables.bronze, tables.zone_lookup, stopped, store)
    assert bag(spark_rows(again)) == expected
    assert bag(spark_rows(read_silver(spark, stopped.silver))) == bag(spark_rows(read_silver(spark, whole.silver)))
    for r in again.collect():
        assert r["silver_rows"] <= r["clean_rows"] <= r["bronze_rows"]
