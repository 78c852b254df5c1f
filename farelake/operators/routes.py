"""Travel times between zones, through other zones where that is faster.

Trips are reduced to one mean time per zone pair first.  Routes then double
in length each round: a route of up to 2n steps is two routes of up to n
steps that meet in a zone.  Times are whole ticks of a ten-billionth of a
minute, so their sums are exact and the rounds end when nothing changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import trip_seconds
from farelake.schema import DROPOFF_TS, PICKUP_TS

TICKS = 10**10


def direct_routes(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """``from_zone, to_zone, ticks``: the mean time of the trips between two
    different zones with at least ``min_trips`` of them.  Trips without both
    times, or whose dropoff isn't after the pickup, don't count."""
    timed = trips.where((F.col(DROPOFF_TS) > F.col(PICKUP_TS)) & (F.col("PULocationID") != F.col("DOLocationID")))
    pairs = timed.groupBy(F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("to_zone")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(trip_seconds()).alias("seconds"))
    return pairs.where(F.col("trips") >= min_trips).select(
        "from_zone", "to_zone", F.round(F.col("seconds") / 60 * TICKS).cast("long").alias("ticks"))


def fastest_routes(direct: DataFrame) -> DataFrame:
    """``from_zone, to_zone, direct_minutes, minutes`` for every ordered pair
    of different zones that some chain of direct routes joins.

    ``minutes`` is the least that any chain takes; ``direct_minutes`` is NULL
    for pairs without a direct route.  The tables here have at most a row per
    zone pair, whatever the number of trips."""
    direct = direct.checkpoint(eager=True)
    routes, before = direct, None
    while True:
        state = tuple(routes.agg(F.count(F.lit(1)), F.sum(F.col("ticks").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        onward = routes.select(F.col("from_zone").alias("through"), F.col("to_zone").alias("end"), F.col("ticks").alias("more"))
        longer = routes.join(onward, F.col("to_zone") == F.col("through")).where(F.col("from_zone") != F.col("end")).select(
            "from_zone", F.col("end").alias("to_zone"), (F.col("ticks") + F.col("more")).alias("ticks"))
        routes = routes.unionByName(longer).groupBy("from_zone", "to_zone").agg(F.min("ticks").alias("ticks")).checkpoint(eager=True)
    return routes.join(direct.withColumnRenamed("ticks", "direct"), ["from_zone", "to_zone"], "left").select(
        "from_zone", "to_zone", (F.col("direct") / TICKS).alias("direct_minutes"), (F.col("ticks") / TICKS).alias("minutes"))


# Reference SQL over a ``silver`` view: nine doublings reach 512 steps, more
# than a fastest route between 276 zones can have.
ROUTE_VIEWS = (
    ("routes_0", """
SELECT PULocationID AS from_zone, DOLocationID AS to_zone, avg(epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 60 AS minutes
FROM silver WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND PULocationID != DOLocationID GROUP BY ALL HAVING count(*) >= 5
"""),
    *((f"routes_{n + 1}", f"""
SELECT from_zone, to_zone, min(minutes) AS minutes FROM (
    SELECT from_zone, to_zone, minutes FROM routes_{n}
    UNION ALL
    SELECT a.from_zone, b.to_zone, a.minutes + b.minutes FROM routes_{n} a JOIN routes_{n} b ON a.to_zone = b.from_zone WHERE a.from_zone != b.to_zone
) GROUP BY ALL
""") for n in range(9)),
)
FASTEST_ROUTES_SQL = """
SELECT from_zone, to_zone, d.minutes AS direct_minutes, r.minutes FROM routes_9 r LEFT JOIN routes_0 d USING (from_zone, to_zone)
"""
