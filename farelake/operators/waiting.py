"""How long after a dropoff the next passenger is picked up in that zone.

Events are counted per zone and second first, so that a busy zone or many
copies of a trip don't make a large group.  The next pickup is then looked for
within the hour, and beyond it in a table of each hour's first pickup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.functions.columns import wall_clock_seconds
from farelake.schema import DROPOFF_TS, PICKUP_TS

#: Copies of a dropoff that are put out at once.
_CHUNK = 1000


def next_pickups(trips: DataFrame) -> DataFrame:
    """For every trip with a dropoff after its pickup, ``DOLocationID``, its
    dropoff time, ``next_pickup`` (the first pickup in that zone at or after
    the dropoff, however much later, NULL if there is none) and
    ``wait_minutes``.  Repeated trips give repeated rows.  Pickups of all trips
    count, also of those with an odd dropoff time."""
    def event(zone: str, moment: Column, dropoff: int) -> Column:
        return F.struct(F.col(zone).alias("zone"), moment.alias("moment"), F.lit(dropoff).alias("dropoff"))

    moments = trips.select(F.inline(F.array(
        event("PULocationID", F.col(PICKUP_TS), 0), event("DOLocationID", F.when(F.col(DROPOFF_TS) > F.col(PICKUP_TS), F.col(DROPOFF_TS)), 1))))
    moments = moments.where("zone is not null and moment is not null").groupBy("zone", "moment").agg(
        F.sum("dropoff").alias("dropoffs"), F.max(F.when(F.col("dropoff") == 0, F.col("moment"))).alias("pickup"))
    moments = moments.withColumn("hour", F.window("moment", "1 hour")["start"])

    later = Window.partitionBy("zone").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("zone", "hour").agg(F.min("pickup").alias("first")).select("zone", "hour", F.min("first").over(later).alias("beyond"))
    from_here = Window.partitionBy("zone", "hour").orderBy(F.desc("moment"))
    found = moments.withColumn("within", F.min("pickup").over(from_here)).where("dropoffs > 0").join(hours, ["zone", "hour"])

    chunks = found.withColumn("chunk", F.explode(F.expr(f"sequence(0, (dropoffs - 1) div {_CHUNK})")))
    copies = F.array_repeat(F.lit(0), F.least(F.lit(_CHUNK), F.col("dropoffs") - _CHUNK * F.col("chunk")).cast("int"))
    out = chunks.select(
        F.col("zone").alias("DOLocationID"), F.col("moment").alias(DROPOFF_TS), F.coalesce("within", "beyond").alias("next_pickup"), F.explode(copies).alias("copy"))
    return out.drop("copy").withColumn("wait_minutes", wall_clock_seconds(F.col(DROPOFF_TS), F.col("next_pickup")) / 60)


# Reference SQL over a ``silver`` view.
NEXT_PICKUPS_SQL = """
SELECT d.DOLocationID, d.tpep_dropoff_datetime, p.moment AS next_pickup, epoch(p.moment - d.tpep_dropoff_datetime) / 60 AS wait_minutes
FROM (SELECT * FROM silver WHERE tpep_dropoff_datetime > tpep_pickup_datetime) d
ASOF LEFT JOIN (SELECT DISTINCT PULocationID AS zone, tpep_pickup_datetime AS moment FROM silver WHERE tpep_pickup_datetime IS NOT NULL) p
ON d.DOLocationID = p.zone AND d.tpep_dropoff_datetime <= p.moment
"""
