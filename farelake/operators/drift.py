"""How far the values of each column differ between two sets of trips.

Both sets are reduced to a count per column and value in one pass each.  For
measures the counts are added up in order of value: whole numbers first, then
the values between one and the next, so no task sorts all values of a column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MEASURES = ("passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
            "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee")
CODES = ("VendorID", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type")


def _counts(trips: DataFrame, side: str) -> DataFrame:
    measures = trips.select(*(F.col(c).cast("double") for c in MEASURES)).unpivot([], list(MEASURES), "column_name", "measure")
    codes = trips.select(*(F.col(c).cast("string") for c in CODES)).unpivot([], list(CODES), "column_name", "code")
    both = measures.withColumn("code", F.lit(None).cast("string")).unionByName(codes.withColumn("measure", F.lit(None).cast("double")))
    value = F.when(~F.isnan("measure"), F.col("measure")).alias("measure")
    return both.groupBy("column_name", value, "code").agg(F.count(F.lit(1)).alias(side))


def column_drift(winter: DataFrame, summer: DataFrame) -> DataFrame:
    """``column_name, missing_winter, missing_summer, drift`` for each column
    of measures and codes.

    ``missing_`` is the share of rows with NULL or NaN.  ``drift`` compares the
    other values: for measures the greatest difference between the two shares
    of values up to any number, for codes half the sum of the differences
    between the shares of each value.  Both lie in 0 to 1.  What has no values
    to compute it from is NULL."""
    sides = ("winter", "summer")
    both = _counts(winter, "winter").withColumn("summer", F.lit(0).cast("long")).unionByName(_counts(summer, "summer").withColumn("winter", F.lit(0).cast("long")))
    counts = both.groupBy("column_name", "measure", "code").agg(*(F.sum(s).alias(s) for s in sides))
    known = F.col("measure").isNotNull() | F.col("code").isNotNull()
    totals = counts.groupBy("column_name").agg(
        *(F.sum(s).alias(f"rows_{s}") for s in sides), *(F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0)).alias(f"known_{s}") for s in sides))

    def apart(winter_count: Column, summer_count: Column) -> Column:
        return F.abs(F.try_divide(winter_count, F.col("known_winter")) - F.try_divide(summer_count, F.col("known_summer")))

    values = counts.where(known).join(F.broadcast(totals), "column_name")
    codes = values.where("code IS NOT NULL").groupBy("column_name").agg((F.sum(apart(F.col("winter"), F.col("summer"))) / 2).alias("drift"))

    measured = values.where("measure IS NOT NULL").withColumn("whole", F.floor("measure"))
    below = Window.partitionBy("column_name").orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    wholes = measured.groupBy("column_name", "whole").agg(*(F.sum(s).alias(s) for s in sides)).select(
        "column_name", "whole", *(F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"below_{s}") for s in sides))
    within = Window.partitionBy("column_name", "whole").orderBy("measure")
    up_to = [F.sum(s).over(within) + F.col(f"below_{s}") for s in sides]
    steps = measured.join(wholes, ["column_name", "whole"]).select("column_name", apart(*up_to).alias("apart"))
    measures = steps.groupBy("column_name").agg(F.max("apart").alias("drift"))

    names = winter.sparkSession.range(1).select(F.explode(F.array(*(F.lit(c) for c in (*MEASURES, *CODES)))).alias("column_name"))
    missing = [F.try_divide(F.col(f"rows_{s}") - F.col(f"known_{s}"), F.col(f"rows_{s}")).alias(f"missing_{s}") for s in sides]
    return reduce(lambda left, right: left.join(right, "column_name", "left"), [totals, codes.unionByName(measures)], names).select(
        "column_name", *missing, "drift")


# Reference SQL.
def _column_sql(name: str) -> str:
    value = f"CASE WHEN isnan({name}::DOUBLE) THEN NULL ELSE {name}::DOUBLE END" if name in MEASURES else f"{name}::VARCHAR"
    values = " UNION ALL ".join(f"SELECT {value} AS v, {k} AS side FROM {table}" for k, table in enumerate(("trip_records", "summer_trips")))
    difference = "abs(sum(w) OVER (ORDER BY v) - sum(s) OVER (ORDER BY v))" if name in MEASURES else "abs(w - s)"
    total = "max(d)" if name in MEASURES else "sum(d) / 2"
    return f"""
SELECT '{name}' AS column_name, (SELECT avg((v IS NULL)::INT) FROM ({values}) WHERE side = 0) AS missing_winter,
       (SELECT avg((v IS NULL)::INT) FROM ({values}) WHERE side = 1) AS missing_summer, (SELECT {total} FROM (SELECT {difference} AS d FROM (
    SELECT v, count(*) FILTER (side = 0) / nullif(sum(count(*) FILTER (side = 0)) OVER (), 0) AS w,
           count(*) FILTER (side = 1) / nullif(sum(count(*) FILTER (side = 1)) OVER (), 0) AS s
    FROM ({values}) WHERE v IS NOT NULL GROUP BY v))) AS drift"""


COLUMN_DRIFT_SQL = " UNION ALL ".join(map(_column_sql, (*MEASURES, *CODES)))
