"""Silver laid out so that looking up a day or a zone reads few files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators.layout import file_index, write_clustered
from farelake.plans.context import TripTables
from farelake.schema import SILVER_COLUMNS
from farelake.session import new_run_dir


def silver_clustered_layout_query(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    """Write silver clustered by pickup time and zone; return what each file
    holds."""
    path = f"{new_run_dir(spark, 'clustered-silver')}/silver"
    write_clustered(TripTables(spark, data_dir).silver.select(*SILVER_COLUMNS), path, files)
    return file_index(spark, path)
