"""Hand-worked edge cases: a few trips and zones built in the test, and
the mart rows worked out by hand, in published order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from farelake.operators.enrich import enrich_trips
from farelake.operators.marts import MART_BUILDERS, compute_marts_single_pass, sort_mart
from farelake.schema import BRONZE_SCHEMA, ZONE_SCHEMA
from tests.helpers import norm

N = None


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


ZONES = [(1, "North", "Alpha", "Core"), (2, "North", "Alpha", "Outer"), (3, "South", "Beta", "Core"), (4, "Unknown", N, N)]

# pickup, passengers, distance, rate code, PU, DO, payment, fare, tip, total
TRIPS = [
    ("2024-01-01 00:00:00", 1, 0.99, 1, 1, 3, 1, 10.0, 2.0, 12.0),
    ("2024-01-31 23:59:59", 0, 1.0, 2, 2, 3, 1, 20.0, N, 20.0),
    ("2024-01-15 12:00:00", 2, 3.0, 99, 3, 1, 2, 30.0, 0.0, 30.0),
    ("2024-01-16 12:00:00", 1, N, N, 4, 4, 0, 40.0, N, 40.0),
    ("2024-02-01 00:00:00", 1, 6.0, 7, 1, 1, 4, -5.0, 0.0, -5.0),
    ("2024-02-29 12:00:00", 1, 10.0, 1, 3, 2, N, 50.0, 5.0, 55.0),
    (N, 1, -1.0, 1, 1, 3, 5, 8.0, 1.0, 9.0),
    ("2024-01-10 12:00:00", N, 2.0, 1, 1, 3, 1, 99.0, 9.0, 108.0),
    ("2024-01-11 12:00:00", 1, 2.0, 1, 999, 3, 1, 99.0, 9.0, 108.0),
    ("2024-01-12 12:00:00", 1, 2.0, 1, 1, N, 1, 99.0, 9.0, 108.0),
]

EXPECTED = {
    "payment_type": [
        (N, "Unknown", 1, 9.0), ("2024-01", "Credit card", 2, 32.0), ("2024-01", N, 1, 40.0),
        ("2024-01", "Cash", 1, 30.0), ("2024-02", N, 1, 55.0), ("2024-02", "Dispute", 1, -5.0),
    ],
    "rate_code_type": [
        (N, "Standard rate", 1, 9.0), ("2024-01", N, 1, 40.0), ("2024-01", "JFK", 1, 20.0),
        ("2024-01", "Null/unknown", 1, 30.0), ("2024-01", "Standard rate", 1, 12.0),
        ("2024-02", N, 1, -5.0), ("2024-02", "Standard rate", 1, 55.0),
    ],
    "location_frequency": [
        (N, "Alpha", "pickup", 1), (N, "Beta", "dropoff", 1), ("2024-01", "Alpha", "pickup", 2),
        ("2024-01", "Beta", "dropoff", 2), ("2024-01", N, "dropoff", 1), ("2024-01", N, "pickup", 1),
        ("2024-01", "Alpha", "dropoff", 1), ("2024-01", "Beta", "pickup", 1), ("2024-02", "Alpha", "dropoff", 2),
        ("2024-02", "Alpha", "pickup", 1), ("2024-02", "Beta", "pickup", 1),
    ],
    "fare_by_distance": [
        (N, "<1 mile", 1, 8.0, 9.0), ("2024-01", "1-3 miles", 1, 20.0, 20.0), ("2024-01", "10+ miles", 1, 40.0, 40.0),
        ("2024-01", "3-6 miles", 1, 30.0, 30.0), ("2024-01", "<1 mile", 1, 10.0, 12.0),
        ("2024-02", "10+ miles", 1, 50.0, 55.0), ("2024-02", "6-10 miles", 1, -5.0, -5.0),
    ],
    "tip_by_payment": [
        (N, "Unknown", 1, 1.0, 1.0), ("2024-01", "Credit card", 2, 2.0, 2.0), ("2024-01", "Cash", 1, 0.0, 0.0),
        ("2024-01", N, 1, N, N), ("2024-02", N, 1, 5.0, 5.0), ("2024-02", "Dispute", 1, 0.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def silver(spark):
    rows = []
    for p, pc, dist, rc, pu, do, pay, fare, tip, total in TRIPS:
        rows.append((N, ts(p), N, pc, dist, rc, N, pu, do, pay, fare, N, N, tip, N, N, total, N, N, "f"))
    trips = spark.createDataFrame(rows, BRONZE_SCHEMA)
    zones = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    return enrich_trips(trips, zones)


def test_silver_keeps_seven_trips(silver):
    assert silver.count() == 7


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_mart_rows_in_published_order(silver, name):
    got = [tuple(norm(x) for x in r) for r in sort_mart(name, MART_BUILDERS[name](silver)).collect()]
    assert got == [tuple(norm(x) for x in r) for r in EXPECTED[name]]


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_single_pass_marts_equal_single_marts(silver, name):
    combined = compute_marts_single_pass(silver)[name]
    got = [tuple(norm(x) for x in r) for r in sort_mart(name, combined).collect()]
    assert got == [tuple(norm(x) for x in r) for r in EXPECTED[name]]


def test_zone_with_null_attributes_keeps_trip(silver):
    row = silver.where("PULocationID = 4").collect()[0]
    assert row["PU_borough"] == "Unknown" and row["PU_zone"] is None and row["DO_service_zone"] is None


def test_duplicate_zone_key_is_refused(spark):
    from farelake.operators.enrich import DuplicateZoneKeyError, sized_dimension

    zones = spark.createDataFrame(ZONES + [(1, "X", "Y", "Z")], ZONE_SCHEMA)
    with pytest.raises(DuplicateZoneKeyError):
        sized_dimension(zones)


def test_money_sums_are_exact_to_the_cent(spark):
    from pyspark.sql import functions as F

    from farelake.functions import exact_sum

    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,), (None,)], T.StructType([T.StructField("m", T.DoubleType())]))
    assert df.agg(exact_sum("m")).first()[0] == 0.6
    empty = df.where(F.col("m").isNull())
    assert empty.agg(exact_sum("m")).first()[0] is None


def test_zone_table_over_the_broadcast_limit_joins_without_the_hint(spark):
    from farelake.operators.enrich import sized_dimension

    rows = []
    for p, pc, dist, rc, pu, do, pay, fare, tip, total in TRIPS:
        rows.append((N, ts(p), N, pc, dist, rc, N, pu, do, pay, fare, N, N, tip, N, N, total, N, N, "f"))
    trips = spark.createDataFrame(rows, BRONZE_SCHEMA)
    zones = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    small = sized_dimension(zones)
    large = sized_dimension(zones, max_broadcast_rows=2)
    assert small.broadcast and not large.broadcast and large.rows == 4
    got = sorted(map(tuple, enrich_trips(trips, large).collect()), key=str)
    assert got == sorted(map(tuple, enrich_trips(trips, small).collect()), key=str)
