"""Daily runs that refresh only what they touch, and reports of full refreshes."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from farelake.operators.marts import MART_BUILDERS
from farelake.plans.context import TripTables
from farelake.plans.mart_refresh import refresh_gold_with_report
from farelake.schema import GOLD_MARTS, PICKUP_TS


def _files(folder):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_refresh_reports_written_rows_and_removed_months(spark, small_dir, tmp_path):
    silver, gold = TripTables(spark, small_dir).silver, str(tmp_path / "gold")
    timeless = silver.limit(5).withColumn(PICKUP_TS, F.lit(None).cast("timestamp_ntz"))
    january = silver.where(f"{PICKUP_TS} >= '2024-01-01' and {PICKUP_TS} < '2024-02-01'")
    february = silver.where(f"{PICKUP_TS} >= '2024-02-01' and {PICKUP_TS} < '2024-03-01'")
    reports = [refresh_gold_with_report(rows, gold).collect() for rows in (january.unionByName(timeless), february, february.limit(0), january)]
    for report, removed in zip(reports, ([], ["2024-01", "NULL"], ["2024-02"], [])):
        assert sorted(r["mart"] for r in report) == sorted(GOLD_MARTS)
        assert all(r["months_removed"] == removed for r in report)
    assert {r["rows_written"] for r in reports[2]} == {0}
    assert {r["mart"]: r["rows_written"] for r in reports[3]} == {name: MART_BUILDERS[name](january).count() for name in GOLD_MARTS}
