"""Approximate results checked against exact brute force, and the laws
the marts and reports obey."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farelake.functions import pickup_month, trip_seconds
from farelake.operators import approx as A
from farelake.operators import marts as M
from farelake.plans.context import TripTables


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    cached = TripTables(spark, small_dir).silver.cache()
    yield cached
    cached.unpersist()


def _rank_ok(values, q, p, slack=0.01):
    n = len(values)
    le = sum(1 for v in values if v <= q)
    ge = sum(1 for v in values if v >= q)
    return le >= (p - slack) * n and ge >= (1 - p - slack) * n and q in values


def test_fare_quantiles_meet_rank_bounds(silver):
    got = {r["pickup_month"]: r for r in A.fare_quantiles_by_month(silver).collect()}
    exact = {}
    for r in silver.select(pickup_month(), "fare_amount").collect():
        v = r["fare_amount"]
        exact.setdefault(r["pickup_month"], [])
        if v is not None and not math.isnan(v):
            exact[r["pickup_month"]].append(v)
    assert set(got) == set(exact)
    for m, vals in exact.items():
        assert got[m]["n"] == len(vals)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if vals:
                assert _rank_ok(vals, got[m][col], p), (m, col)
            else:
                assert got[m][col] is None


def test_duration_median_meets_rank_bounds(silver):
    got = {r["PULocationID"]: r for r in A.trip_minutes_median_by_zone(silver).collect()}
    exact = {}
    for r in silver.select("PULocationID", trip_seconds().alias("s")).where("s > 0").collect():
        exact.setdefault(r["PULocationID"], []).append(r["s"] / 60.0)
    assert set(got) == set(exact)
    for z, vals in exact.items():
        med = got[z]["median_minutes"]
        n = len(vals)
        assert sum(v <= med for v in vals) >= 0.49 * n and sum(v >= med for v in vals) >= 0.49 * n


def test_distinct_pairs_within_five_percent(silver):
    got = {r["pickup_date"]: r for r in A.distinct_pairs_by_day(silver).collect()}
    exact = (silver.where(F.col("tpep_pickup_datetime").isNotNull())
             .groupBy(F.to_date("tpep_pickup_datetime").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("PULocationID", "DOLocationID").alias("k"))
             .collect())
    for r in exact:
        assert got[r["d"]]["trips"] == r["n"]
        assert abs(got[r["d"]]["distinct_pairs"] - r["k"]) <= 0.05 * r["k"]


def test_heavy_hitters_match_brute_force(silver):
    n = silver.count()
    counts = {(r[0], r[1]): r[2] for r in silver.groupBy("PULocationID", "DOLocationID").count().collect()}
    got = {(r[0], r[1]): r[2] for r in A.heavy_hitter_pairs(silver, share=0.002).collect()}
    must = {k for k, c in counts.items() if c >= 0.002 * n}
    assert must <= set(got)
    assert all(counts[k] >= 0.001 * n for k in got)
    assert all(abs(got[k] - counts[k]) <= 0.001 * n for k in got)


def test_sample_is_seeded_and_within_bounds(silver):
    a = A.bernoulli_sample(silver, 0.2, seed=7)
    b = A.bernoulli_sample(silver, 0.2, seed=7)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    per_month = {r[0]: r[1] for r in silver.groupBy(pickup_month()).count().collect()}
    sampled = {r[0]: r[1] for r in a.groupBy(pickup_month()).count().collect()}
    for m, total in per_month.items():
        got = sampled.get(m, 0)
        assert abs(got - 0.2 * total) <= 4 * math.sqrt(0.2 * 0.8 * total) + 1


def test_mart_counts_sum_to_silver_rows(silver):
    n = silver.count()
    for name in ("payment_type", "rate_code_type"):
        assert M.MART_BUILDERS[name](silver).agg(F.sum("count")).first()[0] == n
    for name in ("fare_by_distance", "tip_by_payment"):
        assert M.MART_BUILDERS[name](silver).agg(F.sum("trip_count")).first()[0] == n
    assert M.location_frequency_mart(silver).agg(F.sum("count")).first()[0] == 2 * n


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    from farelake.plans.reports import daily_trip_totals_query, hourly_pickups_by_zone_query

    def snapshot():
        return (sorted(map(tuple, M.payment_type_mart(TripTables(spark, small_dir).silver).collect()),
                       key=str),
                sorted(map(tuple, hourly_pickups_by_zone_query(spark, small_dir).collect()), key=str),
                sorted(map(tuple, daily_trip_totals_query(spark, small_dir).collect()), key=str))

    base = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    from farelake.plans.reports import zone_pickup_rank_by_month_query

    base = sorted(map(tuple, zone_pickup_rank_by_month_query(spark, small_dir).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(map(tuple, zone_pickup_rank_by_month_query(spark, small_dir).collect()), key=str) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
