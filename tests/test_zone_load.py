"""Zone loading: insert-if-absent, first row wins, rejected deliveries,
reruns, upserts and history, on rows built here."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import types as T

from farelake.operators.zones import normalize_zone_rows, stored_zones, upserted_zones, zone_history
from farelake.plans.zone_load import load_zone_deliveries, upsert_zone_deliveries
from farelake.sinks.zone_store import CatalogZoneStore

RAW = T.StructType(
    [T.StructField("delivery", T.IntegerType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ("LocationID", "Borough", "Zone", "service_zone")]
)

FIRST = [
    (1, 2, "1", "North", "Alpha", "Core"),
    (1, 3, "2", "North", "Alpha", "Outer"),
    (1, 4, "3", "South", "Beta", "Core"),
    (1, 5, "4", "Unknown", "", "N/A"),
]
RELOAD = [
    (2, 2, "1", "Changed", "Changed", "Changed"),
    (2, 3, "5", "East", "Gamma, Upper", "N/A"),
    (2, 4, "5", "East", "Second copy", "Core"),
    (2, 5, " 6 ", "Unknown", "", "NA"),
]
BAD = [(3, 2, "7", "West", "Delta", "Core"), (3, 3, "", "West", "Keyless", "Core"), (3, 4, "8x", "West", "Typo", "Core")]
LATER = [(4, 2, "0007", "West", "Delta", "Core"), (4, 3, "1", "North", "Alpha", "Core")]


def _store(spark, tmp_path):
    ns = f"zones_{uuid.uuid4().hex[:8]}"
    return CatalogZoneStore(spark, ns, location=str(tmp_path / f"{ns}.db"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_reload_inserts_only_new_keys_first_row_wins(spark, tmp_path):
    store = _store(spark, tmp_path)
    load_zone_deliveries(store, spark.createDataFrame(FIRST, RAW))
    load_zone_deliveries(store, spark.createDataFrame(RELOAD, RAW))
    assert _rows(store.read()) == [
        (1, "North", "Alpha", "Core"),
        (2, "North", "Alpha", "Outer"),
        (3, "South", "Beta", "Core"),
        (4, "Unknown", None, None),
        (5, "East", "Gamma, Upper", None),
        (6, "Unknown", None, None),
    ]


def test_rejected_delivery_stores_nothing_and_later_ones_apply(spark, tmp_path):
    store = _store(spark, tmp_path)
    raw = spark.createDataFrame(FIRST + BAD + LATER, RAW)
    reports = load_zone_deliveries(store, raw)
    accepted = {r.delivery: r.accepted for r in reports}
    assert accepted == {1: True, 3: False, 4: True}
    keys = [r[0] for r in _rows(store.read())]
    assert keys == [1, 2, 3, 4, 7]
    assert [r for r in reports if r.delivery == 3][0].invalid_keys == 2


def test_loading_again_changes_nothing(spark, tmp_path):
    store = _store(spark, tmp_path)
    raw = spark.createDataFrame(FIRST + RELOAD + BAD + LATER, RAW)
    load_zone_deliveries(store, raw)
    before = _rows(store.read())
    reports = load_zone_deliveries(store, raw)
    assert _rows(store.read()) == before
    assert all(r.written == 0 for r in reports)


def test_incremental_load_equals_declarative_table(spark, tmp_path):
    store = _store(spark, tmp_path)
    raw = spark.createDataFrame(FIRST + RELOAD + BAD + LATER, RAW)
    load_zone_deliveries(store, raw)
    assert _rows(store.read()) == _rows(stored_zones(normalize_zone_rows(raw)))


def test_missing_value_tokens_are_exact_and_case_sensitive(spark):
    raw = spark.createDataFrame(
        [(1, 2, "1", "n/a", "Unknown", "N/a"), (1, 3, "2", " NA", "nan", "None")], RAW
    )
    got = _rows(normalize_zone_rows(raw).select("locationid", "borough", "zone", "service_zone"))
    assert got == [(1, None, "Unknown", "N/a"), (2, " NA", None, None)]


def test_upsert_overwrites_and_twice_is_once(spark, tmp_path):
    store = _store(spark, tmp_path)
    raw = spark.createDataFrame(FIRST + RELOAD + BAD + LATER, RAW)
    upsert_zone_deliveries(store, raw)
    once = _rows(store.read())
    assert (1, "North", "Alpha", "Core") in once
    assert (5, "East", "Gamma, Upper", None) in once
    assert once == _rows(upserted_zones(normalize_zone_rows(raw)))
    upsert_zone_deliveries(store, spark.createDataFrame(LATER, RAW))
    assert _rows(store.read()) == once


def test_history_closes_versions(spark):
    raw = spark.createDataFrame(FIRST + RELOAD + BAD + LATER, RAW)
    hist = {(r["locationid"], r["valid_from"]): r for r in zone_history(normalize_zone_rows(raw)).collect()}
    assert hist[(1, 1)]["valid_to"] == 2 and not hist[(1, 1)]["is_current"]
    assert hist[(1, 2)]["valid_to"] == 4
    assert hist[(1, 4)]["is_current"] and hist[(1, 4)]["zone"] == "Alpha"
    assert (3, 1) in hist and hist[(3, 1)]["is_current"]
    current = sorted((k[0], r["borough"], r["zone"], r["service_zone"]) for k, r in hist.items() if r["is_current"])
    assert current == _rows(upserted_zones(normalize_zone_rows(raw)))


def test_create_if_absent_keeps_existing_rows(spark, tmp_path):
    store = _store(spark, tmp_path)
    store.create_if_absent()
    assert store.read().count() == 0
    load_zone_deliveries(store, spark.createDataFrame(FIRST, RAW))
    store.create_if_absent()
    assert store.read().count() == 4


@pytest.mark.parametrize("text,key", [("0269", 269), (" 268 ", 268), ("", None), ("27a", None), ("99999999999", None)])
def test_key_parsing(spark, text, key):
    raw = spark.createDataFrame([(1, 2, text, "b", "z", "s")], RAW)
    assert normalize_zone_rows(raw).first()["locationid"] == key
