"""Clustered files, fastest routes and vendor silences on small made-up trips,
against plain searches."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import defaultdict

import numpy as np
import pytest

from farelake.operators.layout import file_index, look_up, write_clustered
from farelake.operators.routes import direct_routes, fastest_routes
from farelake.schema import BRONZE_COLUMNS, BRONZE_SCHEMA
from farelake.session import shared_root
from farelake.streaming import jobs as S
from farelake.streaming.silence import ACTIVITY_KEYS, ACTIVITY_SCHEMA, vendor_activity, vendor_silences
from tests.helpers import bag, spark_rows
from tests.test_ledger_and_fleet import START, trip


@pytest.mark.parametrize("n, files", [(20, 64), (6000, 64), (500, 7), (0, 64)])
def test_clustered_files_keep_all_trips_and_are_even(spark, tmp_path, n, files):
    random, path = np.random.default_rng(n), str(tmp_path / "trips")
    rows = []
    for _ in range(n):
        # A third of the trips start in one zone, and a fifth at one moment.
        zone = 161 if random.random() < 1 / 3 else int(random.integers(1, 200))
        minutes = 5000 if random.random() < 0.2 else int(random.integers(0, 90 * 1440))
        rows.append(trip(pickup=START + dt.timedelta(minutes=minutes), zone=zone))
    rows += [trip(pickup=None), trip(zone=None), trip(), trip()] if n > 100 else []
    trips = spark.createDataFrame(rows, BRONZE_SCHEMA)
    for _ in range(2):
        write_clustered(trips, path, files)
    assert bag(spark_rows(spark.read.parquet(path).select(*BRONZE_COLUMNS))) == bag(rows)
    index = file_index(spark, path)
    sizes = [r["rows"] for r in index.collect() if r["rows"]]
    assert len(sizes) <= files and max(sizes, default=0) <= 2 * sum(sizes) / max(len(sizes), 1)
    if n == 6000:
        held = index.collect()
        zones, days = {r[7] for r in rows if r[7]}, {r[1].date() for r in rows if r[1]}
        read = sum(r["min_zone"] <= z <= r["max_zone"] for z in zones for r in held if r["min_zone"])
        assert read <= 0.3 * len(zones) * len(held)
        read = sum(r["first_pickup"].date() <= d <= r["last_pickup"].date() for d in days for r in held if r["first_pickup"])
        assert read <= 0.3 * len(days) * len(held)
        day = START.date() + dt.timedelta(days=3)
        found = look_up(spark, path, index, day=day, zone=161)
        assert bag(spark_rows(found.select(*BRONZE_COLUMNS))) == bag([r for r in rows if r[7] == 161 and r[1] and r[1].date() == day])
        assert len(found.inputFiles()) <= 8
        assert look_up(spark, path, index, zone=999).count() == 0


def test_fastest_routes_match_a_search(spark):
    shared_root(spark)
    random, rows, times = np.random.default_rng(2), [], defaultdict(list)
    for _ in range(900):
        u = int(random.integers(1, 30))
        v = u + int(random.integers(-1, 4))
        seconds = int(random.choice([0, 60, 600, 1000, 7000]))
        rows.append(trip(zone=u, to=v, dropoff=START + dt.timedelta(seconds=seconds)))
        if seconds and u != v:
            times[u, v].append(seconds)
    rows += [trip(zone=90, to=91)] * 5 + [trip(zone=91, to=92)] * 4 + [trip(zone=None), trip(pickup=None)]
    times[90, 91] = [540] * 5
    direct = {pair: sum(s) / len(s) / 60 for pair, s in times.items() if len(s) >= 5}
    expected = []
    for start in {u for u, _ in direct}:
        best, queue = {}, [(0.0, start)]
        while queue:
            minutes, zone = heapq.heappop(queue)
            if zone not in best:
                best[zone] = minutes
                for (u, v), more in direct.items():
                    if u == zone:
                        heapq.heappush(queue, (minutes + more, v))
        expected += [(start, zone, direct.get((start, zone)), minutes) for zone, minutes in best.items() if zone != start]
    assert bag(spark_rows(fastest_routes(direct_routes(spark.createDataFrame(rows, BRONZE_SCHEMA))))) == bag(expected)
    assert any(r[2] is None for r in expected) and any(r[2] and r[3] < r[2] for r in expected)
    assert fastest_routes(direct_routes(spark.createDataFrame([], BRONZE_SCHEMA))).count() == 0


def test_silences_survive_late_rows_and_restarts(spark, tmp_path):
    random = np.random.default_rng(4)
    rows = [trip(vendor=int(random.integers(1, 4)), pickup=START + dt.timedelta(minutes=int(random.integers(0, 6000)))) for _ in range(200)]
    rows += [trip(vendor=8), trip(vendor=9), trip(vendor=9, pickup=START + dt.timedelta(minutes=60)), trip(vendor=None), trip(pickup=None)] + rows[:20]
    source, changes, state = (str(tmp_path / x) for x in ("source", "changes", "state"))
    # Each part holds rows of all times, so later parts fill earlier silences; the stream stops after each.
    for k in range(3):
        spark.createDataFrame(rows[k::3], BRONZE_SCHEMA).write.mode("append").parquet(source)
        S.run_to_end(S.start_changelog(vendor_activity(S.stream_trips(spark, source, max_files_per_trigger=3)), changes, state))
    expected = []
    for vendor in {r[0] for r in rows if r[0]}:
        pickups = sorted({r[1] for r in rows if r[0] == vendor and r[1]})
        expected += [(vendor, a, b, (b - a).total_seconds() / 60) for a, b in zip(pickups, pickups[1:]) if b - a > dt.timedelta(hours=1)]
    found = vendor_silences(S.current_from_changelog(spark, changes, ACTIVITY_SCHEMA, ACTIVITY_KEYS))
    assert len(expected) > 20 and bag(spark_rows(found)) == bag(expected)
