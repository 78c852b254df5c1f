"""Readers: declared-schema scans, drifting file schemas and zone CSV
files, on files written by the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from farelake.schema import BRONZE_COLUMNS, TRIP_COLUMNS
from farelake.sources.trips import read_drifting_trips, read_trips
from farelake.sources.zone_csv import ZoneFileHeaderError, read_zone_csv


def test_declared_scan_matches_names_ignoring_case_and_fills_missing(spark, tmp_path):
    path = str(tmp_path / "trips")
    spark.sql(
        "SELECT 1 AS vendorid, TIMESTAMP_NTZ '2024-02-01 00:30:00' AS TPEP_PICKUP_DATETIME, "
        "CAST(2 AS BIGINT) AS passenger_count, double('NaN') AS trip_distance, 'x' AS extra_column"
    ).write.parquet(path)
    df = read_trips(spark, path)
    assert tuple(df.columns) == TRIP_COLUMNS
    row = df.first()
    assert row["VendorID"] == 1 and row["passenger_count"] == 2
    assert row["tpep_pickup_datetime"] == dt.datetime(2024, 2, 1, 0, 30)
    assert row["trip_distance"] != row["trip_distance"]
    assert row["fare_amount"] is None


def test_declared_scan_fails_on_a_type_it_cannot_widen(spark, tmp_path):
    path = str(tmp_path / "bad")
    spark.sql("SELECT 1.5D AS passenger_count").write.parquet(path)
    with pytest.raises(Exception):
        read_trips(spark, path).collect()


def test_drifting_files_are_read_under_the_declared_schema(spark, tmp_path):
    root = tmp_path / "drift"
    base = "SELECT {pc} AS passenger_count, {rc} AS RatecodeID, 1 AS {vid}, 0.5D AS {fee}, 'f{i}' AS source_file"
    spark.sql(base.format(pc="CAST(3 AS BIGINT)", rc="CAST(1 AS BIGINT)", vid="VendorID", fee="airport_fee", i=0)) \
        .write.parquet(str(root / "a"))
    spark.sql(base.format(pc="3.0D", rc="CAST(NULL AS DOUBLE)", vid="vendorid", fee="Airport_fee", i=1)) \
        .write.parquet(str(root / "b"))
    df = read_drifting_trips(spark, str(root))
    assert tuple(df.columns) == BRONZE_COLUMNS
    got = sorted((r["source_file"], r["passenger_count"], r["RatecodeID"], r["VendorID"], r["airport_fee"])
                 for r in df.collect())
    assert got == [("f0", 3, 1, 1, 0.5), ("f1", 3, None, 1, 0.5)]
    assert dict(df.dtypes)["passenger_count"] == "bigint"


def test_drifting_files_refuse_a_fractional_code(spark, tmp_path):
    root = tmp_path / "drift_bad"
    spark.sql("SELECT 2.5D AS passenger_count, 'f' AS source_file").write.parquet(str(root / "a"))
    with pytest.raises(Exception):
        read_drifting_trips(spark, str(root)).collect()


def _write_csv(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_zone_csv_keeps_text_positions_and_quotes(spark, tmp_path):
    root = tmp_path / "zones"
    _write_csv(root / "delivery=1" / "zones.csv",
               "LocationID,Borough,Zone,service_zone\n"
               "1,North,\"Gamma, Upper\",N/A\n"
               " 2 ,Søndre, Harbor Point ,\n"
               "3,\"Two\nLines\",x,\"\"\n"
               "4,a,b,c\n")
    _write_csv(root / "delivery=2" / "zones.csv", "LocationID,Borough,Zone,service_zone\r\n5,e,f,g\r\n")
    got = sorted(tuple(r) for r in read_zone_csv(spark, str(root)).collect())
    assert got == [
        (1, 2, "1", "North", "Gamma, Upper", "N/A"),
        (1, 3, " 2 ", "Søndre", " Harbor Point ", None),
        (1, 4, "3", "Two\nLines", "x", None),
        (1, 6, "4", "a", "b", "c"),
        (2, 2, "5", "e", "f", "g"),
    ]


def test_zone_csv_header_is_checked(spark, tmp_path):
    root = tmp_path / "zones_bad"
    _write_csv(root / "delivery=1" / "zones.csv", "id,borough\n1,x\n")
    with pytest.raises(ZoneFileHeaderError):
        read_zone_csv(spark, str(root))

