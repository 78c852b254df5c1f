"""Periods in which a meter vendor sent no trips.

Time is cut into stretches as long as the shortest silence to report.  The
stream keeps the first and last pickup of each vendor in each stretch, so its
state grows with the time covered and not with the trips, a busy vendor is
spread over many tasks, and a late row just widens its stretch.  No silence
fits into a stretch, so all of them lie between neighbouring ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from farelake.functions.columns import wall_clock_seconds
from farelake.schema import PICKUP_TS

ACTIVITY_KEYS = ["VendorID", "stretch"]
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("stretch", T.TimestampNTZType()),
        T.StructField("first_pickup", T.TimestampNTZType()),
        T.StructField("last_pickup", T.TimestampNTZType()),
    ]
)


def vendor_activity(trips: DataFrame, minutes: int = 60) -> DataFrame:
    """First and last pickup per vendor and stretch of ``minutes``, for a
    streaming query in update mode.  Rows without a vendor or pickup time are
    left out; none is dropped for being late."""
    known = trips.where(F.col("VendorID").isNotNull() & F.col(PICKUP_TS).isNotNull())
    spans = known.groupBy("VendorID", F.window(PICKUP_TS, f"{minutes} minutes")).agg(
        F.min(PICKUP_TS).alias("first_pickup"), F.max(PICKUP_TS).alias("last_pickup"))
    return spans.select("VendorID", F.col("window.start").alias("stretch"), "first_pickup", "last_pickup")


def vendor_silences(activity: DataFrame, minutes: int = 60) -> DataFrame:
    """``VendorID, silent_from, silent_until, minutes``: every period of more
    than ``minutes`` between two pickups of a vendor without another between
    them.  Nothing is reported before a vendor's first or after its last."""
    following = F.lead("first_pickup").over(Window.partitionBy("VendorID").orderBy("stretch"))
    gaps = activity.select("VendorID", F.col("last_pickup").alias("silent_from"), following.alias("silent_until"))
    seconds = wall_clock_seconds(F.col("silent_from"), F.col("silent_until"))
    return gaps.where(seconds > 60 * minutes).select("VendorID", "silent_from", "silent_until", (seconds / 60).alias("minutes"))


# Reference SQL.
VENDOR_SILENCES_SQL = """
SELECT VendorID, silent_from, silent_until, epoch(silent_until - silent_from) / 60 AS minutes FROM (
    SELECT VendorID, tpep_pickup_datetime AS silent_from, lead(tpep_pickup_datetime) OVER (PARTITION BY VendorID ORDER BY tpep_pickup_datetime) AS silent_until
    FROM trip_records WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
) WHERE silent_until - silent_from > INTERVAL 60 MINUTE
"""
