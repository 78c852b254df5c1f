"""Physical plans: filters reach the scan, zone lookups are broadcast,
marts read silver once, and no Python runs per row."""

from __future__ import annotations

import contextlib
import io

from farelake.operators.marts import mart_measures
from farelake.operators import quality
from farelake.operators.quality import exact_row_counts, refund_reversal_pairs
from farelake.plans.context import TripTables
from farelake.plans.marts import payment_type_mart_query
from farelake.plans.quality import dedupe_silver_query, trip_quality_report_query
from tests.helpers import bag, spark_rows


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_silver_filter_is_pushed_and_columns_pruned(spark, small_dir):
    plan = plan_of(payment_type_mart_query(spark, small_dir))
    assert "PushedFilters: [IsNotNull(passenger_count), IsNotNull(PULocationID), IsNotNull(DOLocationID)]" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,passenger_count:bigint,PULocationID:int," \
           "DOLocationID:int,payment_type:bigint,total_amount:double>" in plan


def test_both_zone_joins_are_broadcast(spark, small_dir):
    plan = plan_of(TripTables(spark, small_dir).silver)
    assert plan.count("BroadcastHashJoin Inner") == 2
    assert "SortMergeJoin" not in plan


def test_all_marts_come_from_one_scan(spark, small_dir):
    plan = plan_of(mart_measures(TripTables(spark, small_dir).silver))
    assert plan.count("trip_records.parquet") == 1
    assert "Expand" in plan


def test_no_python_evaluation_in_the_hot_path(spark, small_dir):
    for df in (TripTables(spark, small_dir).silver, payment_type_mart_query(spark, small_dir),
               refund_reversal_pairs(TripTables(spark, small_dir).bronze)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_refund_matching_pre_aggregates_positives(spark, small_dir):
    plan = plan_of(refund_reversal_pairs(TripTables(spark, small_dir).bronze))
    assert "HashAggregate" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_only_rows_that_share_a_hash_are_grouped_whole(spark, monkeypatch):
    nan = float("nan")
    rows = [(1, nan, None), (1, nan, None), (None, 1.0, "a"), (2, None, "a"), (2, None, "a"), (2, None, "b"), (None, None, None)]
    df = spark.createDataFrame(rows, "a int, b double, c string")
    wanted = bag([(1, nan, None, 2), (None, 1.0, "a", 1), (2, None, "a", 2), (2, None, "b", 1), (None, None, None, 1)])
    found = exact_row_counts(df)
    plan = plan_of(found)
    assert "BroadcastHashJoin LeftSemi" in plan and "BroadcastHashJoin LeftAnti" in plan
    assert bag(spark_rows(found)) == wanted
    monkeypatch.setattr(quality, "BROADCAST_HASHES", 1)
    assert bag(spark_rows(exact_row_counts(df))) == wanted


def test_distinct_silver_groups_only_rows_that_share_a_hash(spark, small_dir):
    assert "BroadcastHashJoin LeftAnti" in plan_of(dedupe_silver_query(spark, small_dir))


def test_quality_report_groups_only_rows_that_share_a_hash(spark, small_dir):
    assert "BroadcastHashJoin LeftAnti" in plan_of(trip_quality_report_query(spark, small_dir))
