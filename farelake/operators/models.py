"""Models over silver trips with Spark ML.

Features are built with column expressions (no Python per row) and never
NULL or NaN, so every scored row gets a prediction: missing or non-finite
values become a sentinel that tree models can split away.  Models are
Spark ML estimators (robust linear regression for fares, gradient-boosted
trees elsewhere), trained distributed over all training rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from statistics import median

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import (
    distance_bucket,
    is_finite,
    pickup_date,
    pickup_hour,
    pickup_month,
    pickup_weekday,
    trip_seconds,
    wall_clock,
)
from farelake.schema import AIRPORT_SERVICE_ZONE, DROPOFF_TS, PICKUP_TS

SENTINEL = -1.0

log = logging.getLogger(__name__)


#: Learners keep several copies of a task's rows in memory and read them in
#: every iteration, so a task gets about this many at most.
TRAINING_ROWS = 500_000


def dealt_for_training(rows: DataFrame, n: int) -> DataFrame:
    """``n`` training rows in parts of bounded size, however large the parts
    are in which they were read."""
    return rows.repartition(-(-n // TRAINING_ROWS)) if n > TRAINING_ROWS else rows


def _fit_or_constant(pipeline: Pipeline, train: DataFrame, what: str):
    """Fit ``pipeline``; with no training rows there is nothing to learn, so
    a warning is logged and ``None`` is returned (callers then predict a
    constant 0)."""
    n = train.count()
    if n == 0:
        log.warning("no training rows for the %s; predicting 0", what)
        return None
    # Iterative learners read their input many times.
    inputs = next(stage.getInputCols() for stage in pipeline.getStages() if isinstance(stage, VectorAssembler))
    columns = train.select(*inputs, *{stage.getLabelCol() for stage in pipeline.getStages() if stage.hasParam("labelCol")} - set(inputs))
    kept = dealt_for_training(columns, n).persist()
    model = pipeline.fit(kept)
    kept.unpersist()
    return model


def _predict(model, rows: DataFrame) -> DataFrame:
    if model is None:
        return rows.withColumn("prediction", F.lit(0.0)).withColumn(
            "probability", F.lit(None)
        )
    return model.transform(rows)


def _num(c: F.Column) -> F.Column:
    return F.when(is_finite(c), c.cast("double")).otherwise(F.lit(SENTINEL))


def _airport(col: str) -> F.Column:
    return F.coalesce(F.col(col) == F.lit(AIRPORT_SERVICE_ZONE), F.lit(False)).cast("double")


def trip_features(silver: DataFrame) -> DataFrame:
    """Silver rows with numeric feature columns ``f_*`` (no fare, tip or
    total among them)."""
    return silver.select(
        "*",
        _num(F.col("trip_distance")).alias("f_distance"),
        _num(trip_seconds() / F.lit(60.0)).alias("f_minutes"),
        _num(pickup_hour().cast("double")).alias("f_hour"),
        _num(pickup_weekday().cast("double")).alias("f_weekday"),
        _num(F.col("PULocationID")).alias("f_pu"),
        _num(F.col("DOLocationID")).alias("f_do"),
        _num(F.col("passenger_count")).alias("f_passengers"),
        _num(F.col("VendorID")).alias("f_vendor"),
        _airport("PU_service_zone").alias("f_pu_airport"),
        _airport("DO_service_zone").alias("f_do_airport"),
        _num(F.col("tolls_amount")).alias("f_tolls"),
        _num(F.col("congestion_surcharge")).alias("f_congestion"),
        _num(F.col("airport_fee")).alias("f_airport_fee"),
    )


# The meter charges by distance and by time, plus fixed fees: a linear model
# in clipped distance, clipped minutes and their product, with a robust
# (Huber) loss so absurd meter readings in training do not pull the fit.
FARE_FEATURES = ("c_distance", "c_minutes", "c_distance_minutes", "f_pu_airport", "f_do_airport", "f_tolls",
                 "f_congestion", "f_airport_fee")
MAX_FARE_MILES = 100.0
MAX_FARE_MINUTES = 300.0


def fare_features(rows: DataFrame) -> DataFrame:
    clip_d = F.least(F.greatest(F.col("f_distance"), F.lit(0.0)), F.lit(MAX_FARE_MILES))
    clip_m = F.least(F.greatest(F.col("f_minutes"), F.lit(0.0)), F.lit(MAX_FARE_MINUTES))
    return rows.withColumn("c_distance", clip_d).withColumn("c_minutes", clip_m).withColumn(
        "c_distance_minutes", F.col("c_distance") * F.col("c_minutes")
    )


def _months(*months: str) -> F.Column:
    return pickup_month().isin(*months)


def eligible_fares(silver: DataFrame) -> DataFrame:
    """Standard-rate trips with a positive fare and both times."""
    return silver.where(
        (F.col("RatecodeID") == 1) & (F.col("fare_amount") > 0)
        & F.col(PICKUP_TS).isNotNull() & F.col(DROPOFF_TS).isNotNull()
    )


def train_gbt_regressor(train: DataFrame, features: tuple[str, ...], label: str, loss: str = "absolute",
                        max_iter: int = 10, max_depth: int = 5) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", lossType=loss,
                       maxIter=max_iter, maxDepth=max_depth, maxBins=64, stepSize=0.3, seed=7)
    return _fit_or_constant(Pipeline(stages=[assembler, gbt]), train, f"{label} model")


@dataclass(frozen=True)
class FareModelResult:
    scored: DataFrame
    model: PipelineModel | None


def fare_model(silver: DataFrame, train_months=("2024-01", "2024-02"), score_months=("2024-03",)) -> FareModelResult:
    """Train on eligible trips of ``train_months`` to predict fare_amount;
    score every eligible trip of ``score_months``."""
    rows = fare_features(trip_features(eligible_fares(silver)))
    assembler = VectorAssembler(inputCols=list(FARE_FEATURES), outputCol="features")
    huber = LinearRegression(featuresCol="features", labelCol="fare_amount", loss="huber", maxIter=100, regParam=0.0)
    model = _fit_or_constant(Pipeline(stages=[assembler, huber]), rows.where(_months(*train_months)), "fare model")
    scored = _predict(model, rows.where(_months(*score_months))).select(
        PICKUP_TS, "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
        F.col("prediction").alias("predicted_fare"),
    )
    return FareModelResult(scored, model)


DURATION_FEATURES = ("f_distance", "f_hour", "f_weekday", "f_pu", "f_do", "f_pu_airport", "f_do_airport")


def training_end(silver: DataFrame, share: float = 2 / 3) -> F.Column:
    """The pickup time before which ``share`` of the trips lie: models learn
    from trips before it and are applied to all from then on."""
    days = silver.where(F.col(PICKUP_TS).isNotNull()).groupBy(pickup_date()).agg(F.count(F.lit(1)).alias("n"))
    number = F.datediff("pickup_date", F.lit("1970-01-01").cast("date"))
    end = days.agg(F.percentile(number, share, F.col("n"))).first()[0]
    return wall_clock(dt.datetime(1970, 1, 1) + dt.timedelta(days=int(end or 0)))


def duration_model(silver: DataFrame) -> DataFrame:
    """Predict trip minutes from pickup zone, dropoff zone, hour, weekday and
    distance.  Learns from the first two thirds of the trips, by pickup time,
    that took any time; the absolute loss keeps odd durations from mattering
    much.  Every later trip is scored, whatever its own duration."""
    rows, end = trip_features(silver), training_end(silver)
    model = train_gbt_regressor(rows.where((F.col("f_minutes") > 0) & (F.col(PICKUP_TS) < end)), DURATION_FEATURES, "f_minutes")
    return _predict(model, rows.where(F.col(PICKUP_TS) >= end)).select(
        PICKUP_TS, "PULocationID", "DOLocationID", "trip_distance", F.col("f_minutes").alias("minutes"),
        F.col("prediction").alias("predicted_minutes"),
    )


TIP_FEATURES = ("f_distance", "f_minutes", "f_hour", "f_weekday", "f_pu", "f_do", "f_fare", "f_pu_airport",
                "f_do_airport", "f_passengers", "f_vendor")


def tip_classifier(silver: DataFrame) -> DataFrame:
    """Predict whether a card-paid trip is tipped (tip_amount > 0) from zones,
    time, distance and fare.  Learns from the first two thirds of the trips by
    pickup time and scores every later one."""
    end = training_end(silver)
    card = silver.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    rows = trip_features(card).withColumn("f_fare", _num(F.col("fare_amount"))).withColumn(
        "tipped", (F.col("tip_amount") > 0).cast("double")
    )
    assembler = VectorAssembler(inputCols=list(TIP_FEATURES), outputCol="features")
    gbt = GBTClassifier(featuresCol="features", labelCol="tipped", maxIter=10, maxDepth=5, maxBins=64, seed=7)
    model = _fit_or_constant(Pipeline(stages=[assembler, gbt]), rows.where(F.col(PICKUP_TS) < end), "tip model")
    scored = _predict(model, rows.where(F.col(PICKUP_TS) >= end))
    probability = (F.element_at(_vector_to_array("probability"), 2) if model is not None else F.lit(0.0))
    return scored.select(
        PICKUP_TS, "PULocationID", "DOLocationID", "trip_distance", "fare_amount",
        F.col("tipped").cast("boolean").alias("tipped"),
        F.col("prediction").cast("boolean").alias("predicted_tipped"),
        probability.cast("double").alias("tip_probability"),
    )


def _vector_to_array(col: str) -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


def history_span(trips: dict[dt.date, int]) -> tuple[dt.date | None, dt.date | None]:
    """The first and last day of a history, from the trips of each date.

    Days with at least half the median day's trips are surely part of it.
    Beyond the outermost of them, a day still belongs if it has at least half
    the trips of the same weekday one week further in.  So a quiet weekday at
    the end and the early weeks of a growing service count, and stray dates
    do not."""
    if not trips:
        return None, None
    least = median(trips.values()) / 2
    busy = [day for day, n in trips.items() if n >= least]
    first, last = min(busy), max(busy)
    week = dt.timedelta(days=7)
    inside = {day for day in trips if first <= day <= last}
    for day in sorted(d for d in trips if d > last):
        if day - week in inside and trips[day] * 2 >= trips[day - week]:
            inside.add(day)
    for day in sorted((d for d in trips if d < first), reverse=True):
        if day + week in inside and trips[day] * 2 >= trips[day + week]:
            inside.add(day)
    return min(inside), max(inside)


def demand_forecast(silver: DataFrame) -> DataFrame:
    """Pickups per zone and hour for the seven days after the history: the
    mean over all past days of the same weekday.

    Late rows and wrong clocks leave a few trips on dates before or after the
    others; ``history_span`` tells where the history begins and ends.  Every
    day with trips between counts, however quiet.  Every zone with a pickup
    gets all 168 hours.  Counts are aggregated first (zones x hours x days)."""
    timed = silver.where(F.col(PICKUP_TS).isNotNull())
    hourly = timed.groupBy("PULocationID", pickup_date(), pickup_hour()).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    daily = hourly.groupBy("pickup_date").agg(F.sum("n").alias("trips"))
    weekday = (F.dayofweek("pickup_date") + 5) % 7 + 1
    first, last = history_span({r["pickup_date"]: r["trips"] for r in daily.collect()})
    days = daily.where(F.col("pickup_date").between(F.lit(first), F.lit(last))).select("pickup_date", weekday.alias("weekday")).checkpoint(eager=True)
    seasonal = hourly.join(F.broadcast(days), "pickup_date").groupBy("PULocationID", "weekday", "hour").agg(F.sum("n").alias("n"))
    last = days.agg(F.max("pickup_date").alias("last"), F.lit(1).alias("one")).where("last is not null")
    ahead = last.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", 7))).alias("pickup_date")).select(
        F.col("pickup_date").alias("forecast_date"), weekday.alias("weekday"))
    ahead = ahead.join(days.groupBy("weekday").agg(F.count(F.lit(1)).alias("days")), "weekday", "left")
    zones = hourly.select("PULocationID").distinct().select("PULocationID", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.lit(1).alias("one"))
    grid = zones.join(F.broadcast(ahead.withColumn("one", F.lit(1))), "one")
    return grid.join(seasonal, ["PULocationID", "weekday", "hour"], "left").select(
        "PULocationID",
        F.make_timestamp_ntz(F.year("forecast_date"), F.month("forecast_date"), F.dayofmonth("forecast_date"),
                             F.col("hour"), F.lit(0), F.lit(0)).alias("forecast_hour"),
        F.coalesce(F.col("n") / F.col("days"), F.lit(0.0)).alias("expected_pickups"),
    )


def anomaly_scores(silver: DataFrame) -> DataFrame:
    """Every trip with robust z-scores of its fare, distance, fare per mile,
    speed and duration against trips of the same distance bucket, and of its
    zone pair's rarity against all trips; ``score`` is the largest.  Medians
    and deviations come from quantile sketches per bucket, so no group is
    collected; pair counts (bounded by zones squared) go to the trips."""
    base = trip_features(silver).select(
        "*",
        distance_bucket().alias("_bucket"),
        F.col("fare_amount").alias("_fare"),
        F.when(is_finite("f_distance"), F.col("f_distance")).alias("_distance"),
        F.when(F.col("f_distance") > 0, F.col("fare_amount") / F.col("f_distance")).alias("_fare_per_mile"),
        F.when(F.col("f_minutes") > 0, F.col("f_distance") / (F.col("f_minutes") / 60.0)).alias("_mph"),
        F.when(F.col("f_minutes") > 0, F.col("f_minutes")).alias("_mins"),
    )
    # Each measure and the least deviation that counts, in its own unit.
    measures = {"_fare": 1.0, "_distance": 0.1, "_fare_per_mile": 0.1, "_mph": 0.5, "_mins": 0.5}
    med = base.groupBy("_bucket").agg(*[F.percentile_approx(m, 0.5, 1000).alias(f"{m}_med") for m in measures])
    dev = base.join(F.broadcast(med), "_bucket").groupBy("_bucket").agg(
        *[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_med")), 0.5, 1000).alias(f"{m}_mad") for m in measures]
    )
    pairs = silver.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("_trips")).checkpoint(eager=True)
    pairs = pairs.withColumn("pair_rarity", -F.log10(F.col("_trips") / F.lit(pairs.agg(F.sum("_trips")).first()[0])))
    middle = F.lit(pairs.agg(F.percentile("pair_rarity", 0.5, F.col("_trips"))).first()[0])
    away = F.lit(pairs.agg(F.percentile(F.abs(F.col("pair_rarity") - middle), 0.5, F.col("_trips"))).first()[0])
    rare = F.greatest((F.col("pair_rarity") - middle) / F.greatest(away * 1.4826, F.lit(0.1)), F.lit(0.0))
    pairs = pairs.select("PULocationID", "DOLocationID", "pair_rarity", rare.alias("pair_z"))
    scored = base.join(F.broadcast(med.join(dev, "_bucket")), "_bucket").join(F.broadcast(pairs), ["PULocationID", "DOLocationID"])
    z = {m: F.coalesce(F.abs(F.col(m) - F.col(f"{m}_med")) / F.greatest(F.col(f"{m}_mad") * 1.4826, F.lit(least)), F.lit(0.0))
         for m, least in measures.items()}
    return scored.select(
        PICKUP_TS, DROPOFF_TS, "PULocationID", "DOLocationID", "trip_distance", "fare_amount", "total_amount",
        "source_file",
        z["_fare"].alias("fare_z"),
        z["_distance"].alias("distance_z"),
        z["_fare_per_mile"].alias("fare_per_mile_z"),
        z["_mph"].alias("speed_z"),
        z["_mins"].alias("duration_z"),
        "pair_rarity", "pair_z",
        F.greatest(*z.values(), F.col("pair_z")).alias("score"),
    )
