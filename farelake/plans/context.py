"""The raw tables of a data folder and the views derived from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.enrich import SizedDimension, enrich_trips, sized_dimension
from farelake.operators.zones import normalize_zone_rows, stored_zones
from farelake.schema import BRONZE_COLUMNS
from farelake.session import shared_root
from farelake.sources.tables import FILE_ARRIVALS, TRIP_RECORDS, ZONE_LOOKUP, read_table, table_path
from farelake.sources.trips import read_bronze


# Derived zone tables by (application, zone file versions).
_ZONE_DIMENSIONS: dict[tuple, SizedDimension] = {}


def _file_versions(spark: SparkSession, path: str) -> tuple:
    """Path, size and modification time of every file under ``path``
    (file metadata only; contents are not read)."""
    listing = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    return tuple(sorted((r[0], r[1], str(r[2])) for r in listing.collect()))


class TripTables:
    """Lazily read raw tables under ``data_dir`` and derive silver.

    ``bronze`` reads ``trip_records`` under the declared trip schema plus
    ``source_file``; ``zones`` is the zone table an insert-if-absent load of
    every ``zone_lookup`` delivery stores; ``silver`` is bronze enriched with
    both zone roles.  Nothing is cached: each query plans its own scan and
    Parquet prunes it to the columns that query uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @property
    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.path(TRIP_RECORDS)).select(*BRONZE_COLUMNS)

    @property
    def zone_lookup(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, ZONE_LOOKUP)

    @property
    def file_arrivals(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, FILE_ARRIVALS)

    @property
    def zone_rows(self) -> DataFrame:
        return normalize_zone_rows(self.zone_lookup)

    @cached_property
    def zone_dimension(self) -> SizedDimension:
        """The stored zone table, derived once per session and version of the
        zone_lookup files, checkpointed to the shared folder: the size check
        and both join roles read a few hundred stored rows instead of
        re-deriving them from every delivery."""
        key = (self.spark.sparkContext.applicationId, _file_versions(self.spark, self.path(ZONE_LOOKUP)))
        cached = _ZONE_DIMENSIONS.get(key)
        if cached is None:
            shared_root(self.spark)
            cached = sized_dimension(stored_zones(self.zone_rows).checkpoint(eager=True))
            _ZONE_DIMENSIONS[key] = cached
        return cached

    @property
    def zones(self) -> DataFrame:
        return self.zone_dimension.table

    @property
    def silver(self) -> DataFrame:
        return enrich_trips(self.bronze, self.zone_dimension)


__all__ = ["TripTables"]
