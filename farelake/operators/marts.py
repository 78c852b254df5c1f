"""The five monthly gold marts over silver trips.

Each mart is a grouping of silver rows by ``pickup_month`` and one label:

==================  ===============  =========================================
mart                label            measures
==================  ===============  =========================================
payment_type        payment_name     count, total_amount
rate_code_type      rate_code_name   count, total_amount
location_frequency  zone_name, type  count (each trip once as pickup, once as
                                     dropoff, both in its pickup month)
fare_by_distance    distance_bucket  trip_count, avg_fare, avg_total
tip_by_payment      payment_name     trip_count, avg_tip, total_tip
==================  ===============  =========================================

Counts count rows; sums and means skip NULLs and are exact to the cent.
Every aggregation is partial-then-final, so a hot month or label is reduced
map-side.  ``mart_measures`` computes all five from one scan of silver with
grouping sets (split by ``marts_from_measures``); the single-mart functions
are for direct use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import (
    cents,
    decode_payment_type,
    decode_rate_code,
    distance_bucket,
    exact_mean,
    exact_sum,
    pickup_month,
)

MART_COLUMNS = {
    "payment_type": ("pickup_month", "payment_name", "count", "total_amount"),
    "rate_code_type": ("pickup_month", "rate_code_name", "count", "total_amount"),
    "location_frequency": ("pickup_month", "zone_name", "type", "count"),
    "fare_by_distance": ("pickup_month", "distance_bucket", "trip_count", "avg_fare", "avg_total"),
    "tip_by_payment": ("pickup_month", "payment_name", "trip_count", "avg_tip", "total_tip"),
}

MART_KEYS = {
    "payment_type": ("pickup_month", "payment_name"),
    "rate_code_type": ("pickup_month", "rate_code_name"),
    "location_frequency": ("pickup_month", "zone_name", "type"),
    "fare_by_distance": ("pickup_month", "distance_bucket"),
    "tip_by_payment": ("pickup_month", "payment_name"),
}


def with_month(silver: DataFrame) -> DataFrame:
    return silver.withColumn("pickup_month", pickup_month())


def payment_type_mart(silver: DataFrame) -> DataFrame:
    """Trips and exact total charged per pickup month and payment type."""
    return (
        silver.groupBy(pickup_month(), decode_payment_type().alias("payment_name"))
        .agg(F.count(F.lit(1)).alias("count"), exact_sum("total_amount").alias("total_amount"))
    )


def rate_code_type_mart(silver: DataFrame) -> DataFrame:
    """Trips and exact total charged per pickup month and rate code."""
    return (
        silver.groupBy(pickup_month(), decode_rate_code().alias("rate_code_name"))
        .agg(F.count(F.lit(1)).alias("count"), exact_sum("total_amount").alias("total_amount"))
    )


def trip_ends(silver: DataFrame) -> DataFrame:
    """Each trip twice, as ``(pickup_month, zone_name, type)``: once for its
    pickup zone and once for its dropoff zone, both in the pickup month.
    ``unpivot`` does this in one scan instead of a union of two."""
    return (
        silver.select(pickup_month(), F.col("PU_zone").alias("pickup"), F.col("DO_zone").alias("dropoff"))
        .unpivot(["pickup_month"], ["pickup", "dropoff"], "type", "zone_name")
    )


def location_frequency_mart(silver: DataFrame) -> DataFrame:
    """Pickups and dropoffs per zone name and pickup month."""
    return trip_ends(silver).groupBy("pickup_month", "zone_name", "type").agg(F.count(F.lit(1)).alias("count"))


def fare_by_distance_mart(silver: DataFrame) -> DataFrame:
    """Trips, mean fare and mean total per pickup month and distance bucket."""
    return silver.groupBy(pickup_month(), distance_bucket().alias("distance_bucket")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean("fare_amount").alias("avg_fare"),
        exact_mean("total_amount").alias("avg_total"),
    )


def tip_by_payment_mart(silver: DataFrame) -> DataFrame:
    """Trips, mean tip and total tip per pickup month and payment type."""
    return silver.groupBy(pickup_month(), decode_payment_type().alias("payment_name")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        exact_mean("tip_amount").alias("avg_tip"),
        exact_sum("tip_amount").alias("total_tip"),
    )


MART_BUILDERS = {
    "payment_type": payment_type_mart,
    "rate_code_type": rate_code_type_mart,
    "location_frequency": location_frequency_mart,
    "fare_by_distance": fare_by_distance_mart,
    "tip_by_payment": tip_by_payment_mart,
}


def mart_order(name: str) -> list[F.Column]:
    """Published order of a mart: month ascending (NULL first), then count
    descending, or avg_tip descending (NULL last), or the bucket label as
    text; ties broken on the remaining keys."""
    month = F.col("pickup_month").asc_nulls_first()
    if name in ("payment_type", "rate_code_type"):
        label = MART_KEYS[name][1]
        return [month, F.col("count").desc(), F.col(label).asc_nulls_first()]
    if name == "location_frequency":
        return [month, F.col("count").desc(), F.col("zone_name").asc_nulls_first(), F.col("type").asc()]
    if name == "fare_by_distance":
        return [month, F.col("distance_bucket").asc()]
    if name == "tip_by_payment":
        return [month, F.col("avg_tip").desc_nulls_last(), F.col("payment_name").asc_nulls_first()]
    raise KeyError(name)


def sort_mart(name: str, mart: DataFrame) -> DataFrame:
    """The mart in its published order (see ``mart_order``)."""
    return mart.orderBy(*mart_order(name))


MEASURE_LABELS = ("payment_name", "rate_code_name", "distance_bucket", "PU_zone", "DO_zone")
MEASURE_TYPES = ("_gid long, pickup_month string, payment_name string, rate_code_name string, distance_bucket string, PU_zone string, DO_zone string, "
                 "rows long, total_sum decimal(28,2), total_n long, fare_sum decimal(28,2), fare_n long, tip_sum decimal(28,2), tip_n long")


def mart_measures(silver: DataFrame) -> DataFrame:
    """One scan of silver aggregated under five grouping sets at once:
    (month, payment_name), (month, rate_code_name), (month, distance_bucket),
    (month, PU_zone) and (month, DO_zone).  ``set_id`` tells the sets apart,
    since a NULL label is a real group.  The result is small: months times
    labels."""
    labelled = silver.select(
        pickup_month(),
        decode_payment_type().alias("payment_name"),
        decode_rate_code().alias("rate_code_name"),
        distance_bucket().alias("distance_bucket"),
        F.col("PU_zone"),
        F.col("DO_zone"),
        cents("total_amount").alias("total"),
        cents("fare_amount").alias("fare"),
        cents("tip_amount").alias("tip"),
    )
    sets = [("pickup_month", k) for k in MEASURE_LABELS]
    return labelled.groupingSets(sets, "pickup_month", *MEASURE_LABELS).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("total").alias("total_sum"),
        F.count("total").alias("total_n"),
        F.sum("fare").alias("fare_sum"),
        F.count("fare").alias("fare_n"),
        F.sum("tip").alias("tip_sum"),
        F.count("tip").alias("tip_n"),
    )


def add_measures(measures: DataFrame) -> DataFrame:
    """One set of measures from those of separate batches of silver rows.  Sums
    are decimals, so they are the same as from one scan of all batches."""
    sums = ["rows", "total_sum", "total_n", "fare_sum", "fare_n", "tip_sum", "tip_n"]
    return measures.groupBy("_gid", "pickup_month", *MEASURE_LABELS).agg(*[F.sum(c).alias(c) for c in sums])


def month_totals(measures: DataFrame) -> DataFrame:
    """Silver rows per pickup month and their total charged, from measures."""
    return measures.where(F.col("_gid") == _gid(0)).groupBy("pickup_month").agg(
        F.sum("rows").alias("month_rows"), F.sum("total_sum").cast("double").alias("month_total"))


def _gid(key_index: int, n_keys: int = 5) -> int:
    # grouping_id() sets a bit for every grouping column left out of a set,
    # the first column (pickup_month, in every set) being the most
    # significant; the label keys take the low n_keys bits.
    return sum(1 << (n_keys - 1 - i) for i in range(n_keys) if i != key_index)


def marts_from_measures(measures: DataFrame) -> dict[str, DataFrame]:
    """Split ``mart_measures`` into the five marts."""
    def part(i: int) -> DataFrame:
        return measures.where(F.col("_gid") == _gid(i))

    def mean(s: str, n: str) -> F.Column:
        return F.try_divide(F.col(s).cast("double"), F.col(n).cast("double"))

    pay = part(0)
    loc = part(3).select(
        "pickup_month", F.col("PU_zone").alias("zone_name"), F.lit("pickup").alias("type"), F.col("rows").alias("count")
    ).unionByName(
        part(4).select(
            "pickup_month", F.col("DO_zone").alias("zone_name"), F.lit("dropoff").alias("type"),
            F.col("rows").alias("count"),
        )
    )
    return {
        "payment_type": pay.select(
            "pickup_month", "payment_name", F.col("rows").alias("count"),
            F.col("total_sum").cast("double").alias("total_amount"),
        ),
        "rate_code_type": part(1).select(
            "pickup_month", "rate_code_name", F.col("rows").alias("count"),
            F.col("total_sum").cast("double").alias("total_amount"),
        ),
        "location_frequency": loc,
        "fare_by_distance": part(2).select(
            "pickup_month", "distance_bucket", F.col("rows").alias("trip_count"),
            mean("fare_sum", "fare_n").alias("avg_fare"), mean("total_sum", "total_n").alias("avg_total"),
        ),
        "tip_by_payment": pay.select(
            "pickup_month", "payment_name", F.col("rows").alias("trip_count"),
            mean("tip_sum", "tip_n").alias("avg_tip"), F.col("tip_sum").cast("double").alias("total_tip"),
        ),
    }


def compute_marts_single_pass(silver: DataFrame) -> dict[str, DataFrame]:
    """All five marts from one grouping-sets scan (no checkpoint)."""
    return marts_from_measures(mart_measures(silver))
