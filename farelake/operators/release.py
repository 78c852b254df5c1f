"""Trip counts that are safe to publish: no group is smaller than a limit.

Trips that are too few for their day and zones are counted again by day and
boroughs, then by month and boroughs.  Each step adds up the counts that the
step before could not publish, so the trips themselves are grouped once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import pickup_month
from farelake.schema import DROPOFF_TS, PICKUP_TS
from farelake.session import RunTables

_PLACES = ["PU_borough", "DO_borough"]


def publishable_counts(silver: DataFrame, least: int = 10) -> DataFrame:
    """``level, period, pickup_place, dropoff_place, trips``: every group of at
    least ``least`` trips at the finest of three levels that allows it.

    Level 1 is a pickup day and two zones, 2 a day and two boroughs, 3 a month
    and two boroughs.  Level 4 is one row with the number of trips that are
    withheld, absent if there are none.  Rows that agree in vendor, times and
    zones are one trip; NULL is a value like any other."""
    trips = silver.select("VendorID", PICKUP_TS, DROPOFF_TS, "PULocationID", "DOLocationID", *_PLACES).distinct()
    day = F.date_format(PICKUP_TS, "yyyy-MM-dd").alias("day")
    counts = trips.groupBy(day, pickup_month().alias("month"), "PULocationID", "DOLocationID", *_PLACES).agg(F.count(F.lit(1)).alias("trips"))
    by_zone = RunTables(silver.sparkSession, "published-counts").save(counts)
    enough, few = F.col("trips") >= least, F.col("trips") < least
    by_borough = by_zone.where(few).groupBy("day", "month", *_PLACES).agg(F.sum("trips").alias("trips"))
    by_month = by_borough.where(few).groupBy("month", *_PLACES).agg(F.sum("trips").alias("trips"))
    withheld = by_month.where(few).agg(F.sum("trips").alias("trips")).where("trips IS NOT NULL")

    def published(groups: DataFrame, level: int, period: str | None, places: list[str] | None) -> DataFrame:
        places = [F.col(p).cast("string") for p in places] if places else [F.lit(None).cast("string")] * 2
        period = F.col(period) if period else F.lit(None).cast("string")
        return groups.select(F.lit(level).alias("level"), period.alias("period"), places[0].alias("pickup_place"), places[1].alias("dropoff_place"), "trips")

    return (
        published(by_zone.where(enough), 1, "day", ["PULocationID", "DOLocationID"])
        .unionByName(published(by_borough.where(enough), 2, "day", _PLACES))
        .unionByName(published(by_month.where(enough), 3, "month", _PLACES))
        .unionByName(published(withheld, 4, None, None))
    )


# Reference SQL over a ``silver`` view.
RELEASE_VIEWS = (
    ("released_trips", """
SELECT DISTINCT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, PU_borough, DO_borough FROM silver
"""),
    ("levels", """
SELECT *, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS day, strftime(tpep_pickup_datetime, '%Y-%m') AS month,
       count(*) OVER (PARTITION BY tpep_pickup_datetime::DATE, PULocationID, DOLocationID) >= 10 AS at_1 FROM released_trips
"""),
    ("levels_2", "SELECT *, NOT at_1 AND count(*) FILTER (NOT at_1) OVER (PARTITION BY day, PU_borough, DO_borough) >= 10 AS at_2 FROM levels"),
    ("levels_3", """
SELECT *, NOT at_1 AND NOT at_2 AND count(*) FILTER (NOT at_1 AND NOT at_2) OVER (PARTITION BY month, PU_borough, DO_borough) >= 10 AS at_3 FROM levels_2
"""),
)
PUBLISHABLE_COUNTS_SQL = """
SELECT CASE WHEN at_1 THEN 1 WHEN at_2 THEN 2 WHEN at_3 THEN 3 ELSE 4 END AS level,
       CASE WHEN at_1 OR at_2 THEN day WHEN at_3 THEN month END AS period,
       CASE WHEN at_1 THEN PULocationID::VARCHAR WHEN at_2 OR at_3 THEN PU_borough END AS pickup_place,
       CASE WHEN at_1 THEN DOLocationID::VARCHAR WHEN at_2 OR at_3 THEN DO_borough END AS dropoff_place, count(*) AS trips
FROM levels_3 GROUP BY ALL
"""
