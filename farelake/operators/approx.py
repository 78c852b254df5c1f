"""Approximate summaries with bounded memory per group.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile sketch;
with accuracy A the rank error is at most n / A).  Distinct counts use
``approx_count_distinct`` (HyperLogLog++; ``rsd`` is the relative standard
deviation).  Both are partial aggregates, so every task keeps one small
sketch per group and the shuffle carries sketches, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import pickup_date, pickup_month, trip_seconds
from farelake.schema import PICKUP_TS

# Rank error of at most n / 10000, far inside a 1% rank tolerance.
QUANTILE_ACCURACY = 10_000


def fare_quantiles_by_month(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fare_amount per month,
    over values that are not NULL or NaN; ``n`` is their exact count."""
    fare = F.col("fare_amount")
    valid = F.when(fare.isNotNull() & ~F.isnan(fare), fare)
    agg = silver.groupBy(pickup_month()).agg(
        F.count(valid).alias("n"), F.percentile_approx(valid, [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return agg.select(
        "pickup_month", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def pair_code() -> F.Column:
    """One long per (PULocationID, DOLocationID), distinct for distinct pairs."""
    return F.col("PULocationID").cast("long") * F.lit(1 << 32) + F.col("DOLocationID").cast("long")


def distinct_pairs_by_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and estimated distinct zone pairs per pickup day."""
    return silver.where(F.col(PICKUP_TS).isNotNull()).groupBy(pickup_date()).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair_code(), rsd).cast("double").alias("distinct_pairs"),
    )


def trip_minutes_median_by_zone(silver: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median minutes per pickup zone, over trips whose dropoff
    follows the pickup."""
    secs = trip_seconds()
    timed = silver.select("PULocationID", secs.alias("_s")).where(F.col("_s") > 0)
    minutes = F.col("_s") / F.lit(60.0)
    return timed.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(minutes, 0.5, accuracy).alias("median_minutes")
    )


def zone_pair_counts(silver: DataFrame) -> DataFrame:
    """Trips per (PULocationID, DOLocationID).  The number of groups is
    bounded by the square of the zone count, whatever the trip volume."""
    return silver.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))


def heavy_hitter_pairs(silver: DataFrame, share: float = 0.01) -> DataFrame:
    """Zone pairs carrying at least ``share`` of all trips, from one pass
    over silver.  The pair counts (bounded by zones squared) are
    checkpointed; the total comes from them, not from a second scan."""
    pairs = zone_pair_counts(silver).checkpoint(eager=True)
    total = pairs.agg(F.sum("est_trips")).first()[0] or 0
    return pairs.where(F.col("est_trips") >= F.lit(share * total))


def bernoulli_sample(scanned: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row of a file scan kept independently with probability
    ``fraction``, so every pickup month is sampled at the same rate.  A hash
    of the seed and the row's place in its file decides, so the same seed and
    files give the same rows however the scan is split."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return scanned.where(F.pmod(place, F.lit(1_000_000_000)) < F.lit(int(fraction * 1_000_000_000)))
