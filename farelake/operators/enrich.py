"""Bronze to silver: drop trips with an unknown passenger count and attach
the pickup and dropoff zone attributes.

The zone table is a dimension of a few hundred rows that does not grow with
the trips, so both lookups are broadcast hash joins: the trips are never
shuffled, and a zone holding a large share of the trips costs nothing
extra.  The broadcast is decided from a measured row count of the zone table
(``sized_dimension``); a table above the limit is joined without the hint and
left to the planner and adaptive execution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.schema import (
    DROPOFF_PREFIX,
    PICKUP_PREFIX,
    SILVER_ZONE_COLUMNS,
    ZONE_ATTRIBUTES,
    ZONE_KEY,
)

# Largest zone table that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


class DuplicateZoneKeyError(ValueError):
    """The zone table holds a key twice, so a join would repeat trips."""


@dataclass(frozen=True)
class SizedDimension:
    table: DataFrame
    rows: int
    broadcast: bool


def sized_dimension(zones: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> SizedDimension:
    """Count the zone table and its distinct keys in one small job; refuse a
    table whose keys repeat, and mark it for broadcast when small enough."""
    stats = zones.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(ZONE_KEY).alias("k"),
                      F.count(ZONE_KEY).alias("nn")).first()
    if stats["n"] != stats["k"] or stats["nn"] != stats["n"]:
        raise DuplicateZoneKeyError(
            f"zone table has {stats['n']} rows but {stats['k']} distinct non-NULL keys"
        )
    return SizedDimension(zones, int(stats["n"]), int(stats["n"]) <= max_broadcast_rows)


def drop_unknown_passengers(trips: DataFrame) -> DataFrame:
    """Keep trips whose passenger_count is known; zero passengers stay."""
    return trips.where(F.col("passenger_count").isNotNull())


def zone_role(zones: DataFrame, prefix: str) -> DataFrame:
    """The zone table with its columns renamed for one join role."""
    return zones.select(
        F.col(ZONE_KEY).alias(f"{prefix}{ZONE_KEY}"), *[F.col(a).alias(f"{prefix}{a}") for a in ZONE_ATTRIBUTES]
    )


def attach_zone_role(trips: DataFrame, zones: DataFrame | SizedDimension, key: str, prefix: str) -> DataFrame:
    """Inner-join trips to the zone table on one location column, adding the
    zone attributes under ``prefix``."""
    dim = zones if isinstance(zones, SizedDimension) else sized_dimension(zones)
    role = zone_role(dim.table, prefix)
    if dim.broadcast:
        role = F.broadcast(role)
    joined = trips.join(role, F.col(key) == F.col(f"{prefix}{ZONE_KEY}"))
    return joined.select(*[F.col(c) for c in trips.columns], *[F.col(f"{prefix}{a}") for a in ZONE_ATTRIBUTES])


def attach_zones(trips: DataFrame, zones: DataFrame | SizedDimension) -> DataFrame:
    """Inner-join trips to the zone table as pickup and as dropoff zone.

    A NULL or unknown location id at either end drops the trip; a matched
    zone with NULL attributes keeps it.  Output: the trip columns unchanged,
    then PU_borough, PU_zone, PU_service_zone, DO_borough, DO_zone,
    DO_service_zone."""
    dim = zones if isinstance(zones, SizedDimension) else sized_dimension(zones)
    pickup = zone_role(dim.table, PICKUP_PREFIX)
    dropoff = zone_role(dim.table, DROPOFF_PREFIX)
    if dim.broadcast:
        pickup, dropoff = F.broadcast(pickup), F.broadcast(dropoff)
    joined = trips.join(pickup, F.col("PULocationID") == F.col(f"{PICKUP_PREFIX}{ZONE_KEY}")).join(
        dropoff, F.col("DOLocationID") == F.col(f"{DROPOFF_PREFIX}{ZONE_KEY}")
    )
    return joined.select(*[F.col(c) for c in trips.columns], *[F.col(c) for c in SILVER_ZONE_COLUMNS])


def enrich_trips(bronze: DataFrame, zones: DataFrame | SizedDimension) -> DataFrame:
    """Silver rows: bronze trips with a known passenger count and known
    pickup and dropoff zones, each with the zones' attributes."""
    return attach_zones(drop_unknown_passengers(bronze), zones)


# Reference SQL for silver over ``trip_records`` and a ``zones`` view.
SILVER_SQL = """
SELECT t.*,
       p.borough AS PU_borough, p.zone AS PU_zone, p.service_zone AS PU_service_zone,
       d.borough AS DO_borough, d.zone AS DO_zone, d.service_zone AS DO_service_zone
FROM trip_records t
JOIN zones p ON t.PULocationID = p.locationid
JOIN zones d ON t.DOLocationID = d.locationid
WHERE t.passenger_count IS NOT NULL
"""
