"""Models checked on held-out months against simple baselines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.operators import models as ML
from farelake.plans.context import TripTables


@pytest.fixture(scope="module")
def silver(spark, small_dir):
    cached = TripTables(spark, small_dir).silver.cache()
    yield cached
    cached.unpersist()


def test_fare_model_halves_the_median_baseline_error(silver):
    scored = ML.fare_model(silver).scored.cache()
    eligible = ML.eligible_fares(silver)
    month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
    assert scored.count() == eligible.where(month == "2024-03").count()
    assert scored.where(F.col("predicted_fare").isNull()).count() == 0
    median = eligible.where(month.isin("2024-01", "2024-02")).agg(F.percentile("fare_amount", 0.5)).first()[0]
    err = scored.agg(F.avg(F.abs(F.col("predicted_fare") - F.col("fare_amount")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.lit(median) - F.col("fare_amount")))).first()[0]
    assert err <= 0.5 * base


def test_duration_model_beats_the_mean(silver):
    scored = ML.duration_model(silver).cache()
    mean = scored.agg(F.avg("minutes")).first()[0]
    err = scored.agg(F.avg(F.abs(F.col("predicted_minutes") - F.col("minutes")))).first()[0]
    base = scored.agg(F.avg(F.abs(F.lit(mean) - F.col("minutes")))).first()[0]
    assert err < base


def test_tip_classifier_scores_every_card_trip(silver):
    scored = ML.tip_classifier(silver)
    card = silver.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull()
                        & (F.col("tpep_pickup_datetime") >= ML.training_end(silver)))
    assert scored.count() == card.count()
    assert scored.where(F.col("tip_probability").isNull() | (F.col("tip_probability") < 0)
                        | (F.col("tip_probability") > 1)).count() == 0


def test_demand_forecast_covers_the_next_week(silver):
    fc = ML.demand_forecast(silver).cache()
    zones = silver.where("tpep_pickup_datetime is not null").select("PULocationID").distinct().count()
    assert fc.count() == zones * 168 and fc.select("forecast_hour").distinct().count() == 168
    # The first of April holds a few stray trips only, so it is forecast.
    assert str(fc.agg(F.min("forecast_hour")).first()[0]) == "2024-04-01 00:00:00"
    assert fc.where("expected_pickups < 0 or expected_pickups is null").count() == 0


def test_demand_forecast_beats_the_mean_on_a_held_out_week(spark):
    """Made-up demand: zone 1 is busy on weekday mornings, zone 2 on Sunday
    nights; one trip is dated years ahead."""
    hours = spark.sql("SELECT explode(sequence(timestamp_ntz'2024-01-01', timestamp_ntz'2024-02-11 23:00:00', interval 1 hour)) AS t")
    busy = hours.selectExpr("t AS tpep_pickup_datetime", """explode(array_repeat(1, 1 + if(weekday(t) < 5 and hour(t) = 8, 9, 0))) AS PULocationID""").unionByName(
        hours.selectExpr("t AS tpep_pickup_datetime", "explode(array_repeat(2, 1 + if(weekday(t) = 6 and hour(t) = 23, 19, 0))) AS PULocationID"))
    stray = spark.sql("SELECT timestamp_ntz'2031-05-05 10:00:00' AS tpep_pickup_datetime, 1 AS PULocationID")
    history = busy.where("tpep_pickup_datetime < timestamp_ntz'2024-02-05'").unionByName(stray)
    actual = busy.where("tpep_pickup_datetime >= timestamp_ntz'2024-02-05'").groupBy("PULocationID", F.col("tpep_pickup_datetime").alias("forecast_hour")).count()
    met = ML.demand_forecast(history).join(actual, ["PULocationID", "forecast_hour"])
    assert met.count() == 2 * 168 and met.where(F.abs(F.col("expected_pickups") - F.col("count")) > 1e-9).count() == 0


def test_demand_forecast_keeps_a_quiet_weekday(spark):
    """Made-up demand: Sundays have a third of the other days' trips, the last
    day is a Sunday, and a few trips are dated on the Monday after it."""
    days = spark.sql("SELECT explode(sequence(date'2024-01-01', date'2024-01-28')) AS d")
    trips = days.selectExpr("explode(array_repeat(make_timestamp_ntz(year(d), month(d), day(d), 9, 0, 0), if(weekday(d) = 6, 10, 30))) AS tpep_pickup_datetime", "1 AS PULocationID")
    late = spark.sql("SELECT explode(array_repeat(timestamp_ntz'2024-01-29 00:10:00', 3)) AS tpep_pickup_datetime, 1 AS PULocationID")
    found = {str(r["forecast_hour"]): r["expected_pickups"] for r in ML.demand_forecast(trips.unionByName(late)).where("hour(forecast_hour) = 9").collect()}
    assert found == {f"2024-{day} 09:00:00": 30.0 for day in ("01-29", "01-30", "01-31", "02-01", "02-02", "02-03")} | {"2024-02-04 09:00:00": 10.0}


def test_history_span_of_a_growing_service():
    """Made-up counts: demand grows by 9 % each day, and two dates are stray."""
    first = dt.date(2024, 1, 1)
    trips = {first + dt.timedelta(days=k): round(100 * 1.09 ** k) for k in range(40)}
    assert ML.history_span(trips | {dt.date(2008, 12, 31): 9, dt.date(2024, 2, 10): 12}) == (first, dt.date(2024, 2, 9))
    assert ML.history_span({}) == (None, None)


def test_anomaly_scores_every_trip_and_flags_absurd_speed(spark, silver):
    scores = ML.anomaly_scores(silver)
    assert scores.count() == silver.count()
    top = scores.orderBy(F.desc("score")).first()
    assert top["score"] > 3


def test_anomaly_scores_rank_planted_cases_first(spark, silver):
    """Cases made up for the test: a high fare over no distance, an absurd
    distance, and a zone pair that no other trip has."""
    typical = silver.where("trip_distance between 1 and 3 and fare_amount between 5 and 20 and tpep_dropoff_datetime > tpep_pickup_datetime")
    one = typical.limit(1)
    cases = {
        "fare": one.withColumn("trip_distance", F.lit(0.0)).withColumn("fare_amount", F.lit(900.0)),
        "distance": one.withColumn("trip_distance", F.lit(90_000.0)),
        "pair": one.withColumn("DOLocationID", F.lit(-5)),
    }
    rows = silver
    for name, case in cases.items():
        rows = rows.unionByName(case.withColumn("source_file", F.lit(name)))
    top = ML.anomaly_scores(rows).cache()
    usual = top.where(~F.col("source_file").isin(*cases)).agg(F.percentile("score", 0.5)).first()[0]
    assert top.where(F.col("source_file").isin("fare", "distance") & (F.col("score") > 10 * usual)).count() == 2
    assert top.where("source_file = 'pair'").first()["pair_z"] == top.agg(F.max("pair_z")).first()[0]


def test_training_rows_read_in_one_large_part_are_dealt_to_several_tasks(spark):
    n = 2 * ML.TRAINING_ROWS + 1
    dealt = ML.dealt_for_training(spark.range(n).coalesce(1), n)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n and max(sizes) <= ML.TRAINING_ROWS
