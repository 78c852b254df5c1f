"""Settled trips, trips under way and next pickups on small made-up trips,
against plain loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelake.operators.ledger import monthly_ledger
from farelake.operators.occupancy import trips_under_way
from farelake.operators.quality import late_trip_rows
from farelake.operators.reports import monthly_revenue_summary
from farelake.operators.waiting import next_pickups
from farelake.plans.accounts import settled_trips, write_ledger
from farelake.schema import BRONZE_SCHEMA
from tests.helpers import bag, spark_rows

START = dt.datetime(2024, 3, 10, 0, 0)


def trip(vendor=1, pickup=START, dropoff=START + dt.timedelta(minutes=9), zone=1, to=2, total=10.0, note="N", flag=1):
    return (vendor, pickup, dropoff, flag, 1.0, 1, note, zone, to, 1, total, 0.0, 0.0, 0.0, 0.0, 0.0, total, 0.0, 0.0, "yellow_tripdata_2024-03.parquet")


def test_each_refund_cancels_at_most_one_trip(spark, tmp_path):
    nan = float("nan")
    rows = [trip(note=n) for n in "abc"] + [trip(total=-10.0, note=n) for n in "de"]       # three trips, two refunds
    rows += [trip(total=20.0), trip(total=-20.0, note="f"), trip(total=-20.0, note="g")]    # one trip, two refunds
    rows += [trip(total=20.0)] * 3 + [trip(total=30.0), trip(total=-30.01), trip(total=0.0), trip(total=nan), trip(total=nan), trip(total=None)]
    rows += [trip(vendor=None, total=5.0), trip(vendor=None, total=-5.0), trip(pickup=None, total=7.5), trip(zone=9, total=-10.0)]
    path = str(tmp_path / "ledger")
    for _ in range(2):
        ledger = write_ledger(spark.createDataFrame(rows, BRONZE_SCHEMA), path)
    found = {r["pickup_month"]: tuple(r)[1:] for r in monthly_ledger(ledger).collect()}
    # Settled: 10, 30, 0, NaN, NULL and 5; open: -20, -30.01, -5 and -10.
    assert found == {"2024-03": (len(rows) - 1, 4, 3, 4, 6, -20.01), None: (1, 0, 0, 0, 1, 7.5)}
    settled = settled_trips(spark, path).select("total_amount")
    assert bag(spark_rows(settled)) == bag([(10.0,), (30.0,), (0.0,), (nan,), (None,), (5.0,), (7.5,)])


@pytest.fixture(scope="module")
def some_trips():
    """Trips of seconds to days, some on full hours, one across a week without
    any other, and times that some time zones skip."""
    random = np.random.default_rng(8)
    rows = []
    for _ in range(300):
        pickup = START + dt.timedelta(seconds=int(random.integers(0, 40)) * 900)
        rows.append(trip(pickup=pickup, dropoff=pickup + dt.timedelta(seconds=int(random.choice([-60, 0, 1, 900, 2700, 3600, 5000, 90_000]))),
                         zone=int(random.integers(1, 6)), to=int(random.integers(1, 8))))
    away = START + dt.timedelta(days=30)
    rows += rows[:30] + [trip(pickup=away, dropoff=away + dt.timedelta(days=7, seconds=5)), trip(pickup=None), trip(dropoff=None)]
    return rows


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_trips_under_way_match_a_count_by_seconds(spark, some_trips, zone):
    steps = Counter()
    for row in some_trips:
        if row[1] and row[2] and row[2] > row[1]:
            steps[row[1]] += 1
            steps[row[2]] -= 1
    peak, seconds, running, moments = defaultdict(int), defaultdict(int), 0, sorted(steps)
    for moment, until in zip(moments, moments[1:]):
        running += steps[moment]
        while running and moment < until:
            hour = moment.replace(minute=0, second=0)
            end = min(until, hour + dt.timedelta(hours=1))
            peak[hour] = max(peak[hour], running)
            seconds[hour] += running * (end - moment).total_seconds()
            moment = end
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = spark_rows(trips_under_way(spark.createDataFrame(some_trips, BRONZE_SCHEMA)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert bag(found) == bag([(h, peak[h], seconds[h] / 3600) for h in peak])
    assert max(peak) - START > dt.timedelta(days=36)


def test_next_pickups_match_a_search(spark, some_trips):
    pickups = defaultdict(list)
    for row in some_trips:
        if row[1]:
            pickups[row[7]].append(row[1])
    wanted = []
    for row in some_trips + [some_trips[0]] * 2500:
        if row[1] and row[2] and row[2] > row[1]:
            following = min((p for p in pickups[row[8]] if p >= row[2]), default=None)
            wanted.append((row[8], row[2], following, following and (following - row[2]).total_seconds() / 60))
    found = spark_rows(next_pickups(spark.createDataFrame(some_trips + [some_trips[0]] * 2500, BRONZE_SCHEMA)))
    assert bag(found) == bag(wanted)
    assert next_pickups(spark.createDataFrame([], BRONZE_SCHEMA)).count() == 0


def test_odd_values_leave_the_rest_of_a_row(spark):
    """A surcharge that is no number, and a file and trip without a month."""
    odd = list(trip())
    odd[11], odd[12] = float("nan"), 0.5
    timeless = (*trip(pickup=None)[:-1], "trips.parquet")
    rows = spark.createDataFrame([tuple(odd), trip(), timeless], BRONZE_SCHEMA)
    assert {r["pickup_month"]: r["surcharges"] for r in monthly_revenue_summary(rows).collect()} == {"2024-03": 0.5, None: 0.0}
    assert spark_rows(late_trip_rows(rows)) == [("trips.parquet", None, None, 1, None)]
