"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
table folders; it has no default.
"""

from __future__ import annotations

import os
import sys

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("farelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys;
    it sits beside the scale folders."""
    path = os.path.join(os.path.dirname(data_root), "odd") if not os.path.isdir(f"{data_root}/odd") else f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder beside the scale folders")
    return path


@pytest.fixture(scope="session")
def odd_trips_dir(odd_dir, small_dir, tmp_path_factory) -> str:
    """The odd trips and download log with the small folder's zone
    deliveries (whose keys are valid), so odd trips reach silver."""
    import shutil

    folder = tmp_path_factory.mktemp("odd_trips")
    shutil.copy(f"{odd_dir}/trip_records.parquet", folder / "trip_records.parquet")
    shutil.copy(f"{odd_dir}/file_arrivals.parquet", folder / "file_arrivals.parquet")
    shutil.copy(f"{odd_dir}/summer_trips.parquet", folder / "summer_trips.parquet")
    shutil.copy(f"{small_dir}/zone_lookup.parquet", folder / "zone_lookup.parquet")
    return str(folder)


def duck_for(folder: str):
    con = duckdb.connect()
    for t in ("trip_records", "zone_lookup", "file_arrivals", "summer_trips"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
