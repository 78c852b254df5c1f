"""Watch full gold refreshes: what each one wrote, and which months it removed.

A refresh replaces every mart folder whole, so months that silver no longer
holds disappear.  That is right after a correction and a disaster after a
silver job that read too little, so every refresh reports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.plans.batch import mart_file_schema, run_gold_job
from farelake.schema import GOLD_MARTS
from farelake.session import shared_root
from farelake.sinks.files import create_if_absent, partition_counts


def refresh_gold_with_report(silver: DataFrame, gold_path: str) -> DataFrame:
    """Replace the five mart folders under ``gold_path`` by those of ``silver``.

    Returns a row per mart, also if nothing was written: ``mart``;
    ``rows_written``; and ``months_removed``, months that had a partition
    before and have none now, sorted, with ``NULL`` for trips without a pickup
    time.  Months and labels are few, so the report is kept as it is while
    later refreshes replace the folders."""
    spark = silver.sparkSession
    shared_root(spark)
    folders = [(name, f"{gold_path}/{name}", mart_file_schema(name)) for name in GOLD_MARTS]
    for _, path, schema in folders:
        create_if_absent(spark, path, schema, "pickup_month")
    before = partition_counts(spark, folders).checkpoint()
    after = run_gold_job(silver, gold_path).checkpoint()
    month = F.coalesce("pickup_month", F.lit("NULL"))
    marts = spark.createDataFrame([(name,) for name in GOLD_MARTS], "mart string")
    had = before.groupBy("mart").agg(F.collect_set(month).alias("had"))
    has = after.groupBy("mart").agg(F.collect_set(month).alias("has"), F.sum("rows").alias("rows"))
    nothing = F.array().cast("array<string>")
    return marts.join(had, "mart", "left").join(has, "mart", "left").select(
        "mart", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_written"),
        F.array_sort(F.array_except(F.coalesce("had", nothing), F.coalesce("has", nothing))).alias("months_removed")).checkpoint()
