"""How many trips are under way at once, hour by hour.

A trip is a step up at its pickup and a step down at its dropoff.  Steps are
added per moment first, so what follows depends on the time covered, not on
the number of trips.  A running total over whole hours says how many trips
each hour begins with; another within the hour does the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.functions.columns import wall_clock_seconds
from farelake.schema import DROPOFF_TS, PICKUP_TS

_HOUR = "INTERVAL '1' HOUR"


def trips_under_way(trips: DataFrame) -> DataFrame:
    """``hour_start, peak_trips, avg_trips`` for every clock hour in which a
    trip is under way, from its pickup to just before its dropoff.

    Trips without both times, or whose dropoff isn't after the pickup, are
    left out; repeated rows count each.  Times are wall-clock."""
    timed = trips.where(F.col(DROPOFF_TS) > F.col(PICKUP_TS)).select(PICKUP_TS, DROPOFF_TS)
    steps = timed.unpivot([], [PICKUP_TS, DROPOFF_TS], "end", "moment")
    steps = steps.groupBy("moment").agg(F.sum(F.when(F.col("end") == PICKUP_TS, 1).otherwise(-1)).alias("step"))
    steps = steps.withColumn("hour_start", F.window("moment", "1 hour")["start"])

    # One row per hour from here on; an hour without steps is filled in below.
    in_time = Window.orderBy("hour_start")
    hours = steps.groupBy("hour_start").agg(F.sum("step").alias("change"), F.min("moment").alias("first_moment"))
    hours = hours.withColumn("after", F.sum("change").over(in_time)).withColumn("next_hour", F.lead("hour_start").over(in_time))
    hours = hours.withColumn("before", F.col("after") - F.col("change"))

    so_far = Window.partitionBy("hour_start").orderBy("moment")
    moments = steps.select("hour_start", "moment", F.sum("step").over(so_far).alias("change"),
                           F.coalesce(F.lead("moment").over(so_far), F.expr(f"hour_start + {_HOUR}")).alias("until"))
    within = moments.groupBy("hour_start").agg(
        F.max("change").alias("highest"), F.sum(F.col("change") * wall_clock_seconds(F.col("moment"), F.col("until"))).alias("seconds"))
    # What an hour begins with counts towards its peak unless a step falls on its first moment.
    begins = F.when(F.col("first_moment") > F.col("hour_start"), F.col("before")).otherwise(0)
    waited = wall_clock_seconds(F.col("hour_start"), F.expr(f"hour_start + {_HOUR}"))
    busy = hours.join(within, "hour_start").select(
        "hour_start", F.greatest(begins, F.col("before") + F.col("highest")).alias("peak_trips"),
        ((F.col("before") * waited + F.col("seconds")) / 3600).alias("avg_trips"))
    between = hours.where((F.col("after") > 0) & (F.expr(f"hour_start + {_HOUR}") < F.col("next_hour"))).select(
        F.explode(F.expr(f"sequence(hour_start + {_HOUR}, next_hour - {_HOUR}, {_HOUR})")).alias("hour_start"),
        F.col("after").alias("peak_trips"), F.col("after").cast("double").alias("avg_trips"))
    return busy.unionByName(between).where("peak_trips > 0")


# Reference SQL over a ``silver`` view: the number of trips between one step
# and the next, cut at full hours.
TRIPS_UNDER_WAY_SQL = """
SELECT hour_start, CAST(max(n) AS BIGINT) AS peak_trips,
       sum(n * epoch(least(until, hour_start + INTERVAL 1 HOUR) - greatest(moment, hour_start))) / 3600 AS avg_trips
FROM (
    SELECT moment, until, n, unnest(generate_series(date_trunc('hour', moment), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start
    FROM (
        SELECT moment, lead(moment) OVER (ORDER BY moment) AS until, sum(step) OVER (ORDER BY moment) AS n
        FROM (
            SELECT moment, sum(step) AS step FROM (
                SELECT tpep_pickup_datetime AS moment, 1 AS step FROM silver WHERE tpep_dropoff_datetime > tpep_pickup_datetime
                UNION ALL
                SELECT tpep_dropoff_datetime, -1 FROM silver WHERE tpep_dropoff_datetime > tpep_pickup_datetime
            ) GROUP BY moment
        )
    ) WHERE n > 0
) GROUP BY hour_start
"""
