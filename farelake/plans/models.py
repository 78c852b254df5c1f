"""Model queries over the silver trips of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import models as ML
from farelake.plans.context import TripTables


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return TripTables(spark, data_dir).silver


def fare_amount_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare predicted for March standard-rate trips by a model trained on
    January and February."""
    return ML.fare_model(_silver(spark, data_dir)).scored


def trip_duration_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip minutes predicted from zones, hour and distance."""
    return ML.duration_model(_silver(spark, data_dir))


def tip_given_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a card-paid March trip is tipped, predicted from earlier months."""
    return ML.tip_classifier(_silver(spark, data_dir))


def zone_hour_demand_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and hour for the week after the data ends."""
    return ML.demand_forecast(_silver(spark, data_dir))


def trip_anomaly_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust unusualness scores for every silver trip."""
    return ML.anomaly_scores(_silver(spark, data_dir))
