"""Reporting operators over silver trips.

Each report aggregates first (partial aggregation on the map side, so a zone
or month holding a large share of the trips is reduced before the shuffle)
and only then applies any window, over the small aggregated rows: ranks
within a month, month-to-date totals, trailing seven-day sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import (
    cents,
    decode_rate_code,
    distance_bucket,
    exact_mean,
    exact_sum,
    pickup_date,
    pickup_hour,
    pickup_month,
    pickup_weekday,
    trip_seconds,
)
from farelake.schema import AIRPORT_SERVICE_ZONE, PICKUP_TS, SURCHARGE_COMPONENTS

def _rows() -> F.Column:
    return F.count(F.lit(1))


def _finite_distance() -> F.Column:
    d = F.col("trip_distance")
    return F.when(~F.isnan(d), d)


def _with_pickup(silver: DataFrame) -> DataFrame:
    return silver.where(F.col(PICKUP_TS).isNotNull())


def monthly_revenue_summary(silver: DataFrame) -> DataFrame:
    """Trips, passengers, miles and each money component per pickup month."""
    surcharge = None
    for c in SURCHARGE_COMPONENTS:
        # A surcharge that is no number counts as none, and leaves the others.
        term = F.coalesce(cents(c), cents(F.lit(0.0)))
        surcharge = term if surcharge is None else surcharge + term
    return silver.groupBy(pickup_month()).agg(
        _rows().alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum(_finite_distance()).alias("miles"),
        exact_sum("fare_amount").alias("fare"),
        exact_sum("tip_amount").alias("tips"),
        exact_sum("tolls_amount").alias("tolls"),
        F.sum(surcharge).cast("double").alias("surcharges"),
        exact_sum("total_amount").alias("total"),
    )


def daily_trip_totals(silver: DataFrame) -> DataFrame:
    """Trips and money charged per pickup calendar day (NULL times: one row)."""
    return silver.groupBy(pickup_date()).agg(
        _rows().alias("trips"),
        exact_sum("total_amount").alias("total_amount"),
        exact_mean("total_amount").alias("avg_total"),
    )


def hourly_pickups_by_zone(silver: DataFrame) -> DataFrame:
    """Pickups per zone, ISO weekday and hour of the wall-clock pickup time."""
    return _with_pickup(silver).groupBy("PULocationID", pickup_weekday(), pickup_hour()).agg(_rows().alias("pickups"))


def zone_pair_flows(silver: DataFrame) -> DataFrame:
    """Trips, money and mean distance between each pickup and dropoff zone."""
    return silver.groupBy("PULocationID", "DOLocationID").agg(
        _rows().alias("trips"),
        exact_sum("total_amount").alias("total_amount"),
        F.avg(_finite_distance()).alias("avg_distance"),
    )


def top_zone_pairs_by_month(silver: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest zone pairs of each month, ties at the cut kept."""
    pairs = _with_pickup(silver).groupBy(pickup_month(), "PULocationID", "DOLocationID").agg(_rows().alias("trips"))
    ranked = pairs.withColumn(
        "rank", F.rank().over(Window.partitionBy("pickup_month").orderBy(F.col("trips").desc())).cast("int")
    )
    return ranked.where(F.col("rank") <= top)


def borough_flow_matrix(silver: DataFrame) -> DataFrame:
    """Trips and money between pickup and dropoff boroughs per month."""
    return silver.groupBy(pickup_month(), "PU_borough", "DO_borough").agg(
        _rows().alias("trips"), exact_sum("total_amount").alias("total_amount")
    )


def _is_airport(col: str) -> F.Column:
    return F.coalesce(F.col(col) == F.lit(AIRPORT_SERVICE_ZONE), F.lit(False))


def airport_trips_by_rate_code(silver: DataFrame) -> DataFrame:
    """Airport trips per month, rate code and which end touches an airport."""
    pu, do = _is_airport("PU_service_zone"), _is_airport("DO_service_zone")
    end = F.when(pu & do, "both").when(pu, "pickup").when(do, "dropoff")
    return (
        silver.where(pu | do)
        .groupBy(pickup_month(), decode_rate_code().alias("rate_code_name"), end.alias("airport_end"))
        .agg(_rows().alias("trips"), exact_mean("total_amount").alias("avg_total"))
    )


def _positive_seconds(silver: DataFrame) -> DataFrame:
    secs = trip_seconds()
    return silver.withColumn("_secs", secs).where(F.col("_secs") > 0)


def trip_duration_by_distance(silver: DataFrame) -> DataFrame:
    """Duration statistics per pickup month and distance bucket, over trips
    with both times and the dropoff after the pickup."""
    timed = _positive_seconds(silver)
    return timed.groupBy(pickup_month(), distance_bucket().alias("distance_bucket")).agg(
        _rows().alias("trips"),
        (F.sum("_secs").cast("double") / _rows() / F.lit(60.0)).alias("avg_minutes"),
        (F.max("_secs").cast("double") / F.lit(60.0)).alias("max_minutes"),
    )


def tip_rate_by_pickup_zone(silver: DataFrame) -> DataFrame:
    """Tip as a share of fare for card trips with a fare and a tip, per
    pickup zone."""
    card = silver.where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    )
    agg = card.groupBy("PULocationID").agg(
        _rows().alias("trips"), exact_sum("tip_amount").alias("tips"), exact_sum("fare_amount").alias("fares")
    )
    return agg.withColumn("tip_rate", F.try_divide(F.col("tips"), F.col("fares")))


def _share_of_month(counts: DataFrame, count_col: str) -> DataFrame:
    month = Window.partitionBy("pickup_month")
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(month))


def vendor_monthly_share(silver: DataFrame) -> DataFrame:
    """Each vendor's share of the month's trips."""
    return _share_of_month(silver.groupBy(pickup_month(), "VendorID").agg(_rows().alias("trips")), "trips")


def passenger_count_distribution(silver: DataFrame) -> DataFrame:
    """Trips per passenger count and month, with the share of the month."""
    return _share_of_month(silver.groupBy(pickup_month(), "passenger_count").agg(_rows().alias("trips")), "trips")


def zone_pickup_rank_by_month(silver: DataFrame) -> DataFrame:
    """Pickup zones ranked by pickups within each month (ties share a rank)."""
    counts = silver.groupBy(pickup_month(), "PULocationID").agg(_rows().alias("pickups"))
    month = Window.partitionBy("pickup_month")
    return counts.select(
        "pickup_month",
        "PULocationID",
        "pickups",
        F.rank().over(month.orderBy(F.col("pickups").desc())).cast("int").alias("rank"),
        (F.col("pickups") / F.sum("pickups").over(month)).alias("share"),
    )


def running_daily_revenue(silver: DataFrame) -> DataFrame:
    """Daily revenue with a month-to-date running total, both exact."""
    daily = _with_pickup(silver).groupBy(pickup_date()).agg(
        F.coalesce(F.sum(cents("total_amount")), F.lit(0).cast("decimal(28,2)")).alias("_rev")
    )
    mtd = Window.partitionBy(F.trunc("pickup_date", "month")).orderBy("pickup_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "pickup_date",
        F.col("_rev").cast("double").alias("revenue"),
        F.sum("_rev").over(mtd).cast("double").alias("month_to_date"),
    )


def rolling_7day_trips_by_borough(silver: DataFrame) -> DataFrame:
    """Trips per pickup borough and day, with the trailing seven-day total."""
    daily = _with_pickup(silver).groupBy("PU_borough", pickup_date()).agg(_rows().alias("trips"))
    week = Window.partitionBy("PU_borough").orderBy(F.unix_date("pickup_date")).rangeBetween(-6, 0)
    return daily.withColumn("trips_7d", F.sum("trips").over(week))


def _month_index(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def zone_month_over_month(silver: DataFrame) -> DataFrame:
    """Change in each zone's pickups from the previous calendar month."""
    counts = _with_pickup(silver).groupBy("PULocationID", pickup_month()).agg(_rows().alias("pickups"))
    by_zone = Window.partitionBy("PULocationID").orderBy(_month_index(F.col("pickup_month"))).rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("pickups").over(by_zone), F.lit(0)).cast("bigint")
    return counts.select("PULocationID", "pickup_month", "pickups", prev.alias("prev_pickups")).withColumn(
        "change", F.col("pickups") - F.col("prev_pickups")
    )


def rate_code_location_mismatch(silver: DataFrame) -> DataFrame:
    """Trips at an airport rate code (2 or 3) with no airport at either end."""
    odd = silver.where(
        F.col("RatecodeID").isin(2, 3) & ~_is_airport("PU_service_zone") & ~_is_airport("DO_service_zone")
    )
    return odd.groupBy(pickup_month(), "RatecodeID", "PULocationID").agg(
        _rows().alias("trips"), exact_sum("total_amount").alias("total_amount")
    )


def weekday_hour_fare_matrix(silver: DataFrame) -> DataFrame:
    """Trips and mean fare and total by ISO weekday and hour."""
    return _with_pickup(silver).groupBy(pickup_weekday(), pickup_hour()).agg(
        _rows().alias("trips"), exact_mean("fare_amount").alias("avg_fare"), exact_mean("total_amount").alias("avg_total")
    )


def congestion_surcharge_by_borough(silver: DataFrame) -> DataFrame:
    """Congestion surcharge collected per month and pickup borough."""
    return silver.groupBy(pickup_month(), "PU_borough").agg(
        _rows().alias("trips"),
        F.count_if(F.col("congestion_surcharge") > 0).alias("charged_trips"),
        exact_sum("congestion_surcharge").alias("surcharge"),
    )
