"""Data-quality operators over bronze trips and the download log.

Row-level checks are narrow filters over one scan.  Checks that need the
zone table join it as a broadcast lookup of its keys.  Exact-repeat checks
count row hashes first, and group by every column only the rows that share
one: Spark's grouping treats NULL as equal to NULL and NaN as equal to NaN,
and partial aggregation collapses a heavily repeated row on the map side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import cents, file_month, is_finite, month_bucket, trip_seconds
from farelake.operators.enrich import SizedDimension, sized_dimension
from farelake.schema import BRONZE_COLUMNS, FARE_COMPONENTS, PICKUP_TS, DROPOFF_TS, SOURCE_FILE, ZONE_KEY
from farelake.session import RunTables

#: Up to this many hashes (about 200 MB in memory) are broadcast to pick rows.
BROADCAST_HASHES = 5_000_000


def _keys(zones: DataFrame | SizedDimension, *columns: Column) -> DataFrame:
    """Columns made from the zone keys, broadcast if the table is small enough."""
    dim = zones if isinstance(zones, SizedDimension) else sized_dimension(zones)
    keys = dim.table.select(*columns)
    return F.broadcast(keys) if dim.broadcast else keys


def _known_keys(zones: DataFrame | SizedDimension, name: str) -> DataFrame:
    return _keys(zones, F.col(ZONE_KEY).alias(f"_{name}_key"), F.lit(True).alias(f"_{name}_known"))


def with_zone_flags(bronze: DataFrame, zones: DataFrame | SizedDimension) -> DataFrame:
    """Bronze rows with ``_pu_known`` / ``_do_known``: whether each location
    id is a stored zone (false for NULL ids)."""
    out = bronze.join(_known_keys(zones, "pu"), F.col("PULocationID") == F.col("_pu_key"), "left")
    out = out.join(_known_keys(zones, "do"), F.col("DOLocationID") == F.col("_do_key"), "left")
    return out.withColumn("_pu_known", F.coalesce("_pu_known", F.lit(False))).withColumn(
        "_do_known", F.coalesce("_do_known", F.lit(False))
    )


def quarantine_reasons(bronze: DataFrame, zones: DataFrame | SizedDimension) -> DataFrame:
    """Bronze rows that cannot reach silver, each with every reason in
    alphabetical order: null_passenger_count, unknown_dropoff_zone,
    unknown_pickup_zone."""
    flagged = with_zone_flags(bronze, zones)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("passenger_count").isNull(), F.lit("null_passenger_count")),
            F.when(~F.col("_do_known"), F.lit("unknown_dropoff_zone")),
            F.when(~F.col("_pu_known"), F.lit("unknown_pickup_zone")),
        )
    )
    return flagged.select(*BRONZE_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)


def late_trip_rows(bronze: DataFrame) -> DataFrame:
    """Rows per (file, pickup month) whose pickup month is not the file's, or
    is not known."""
    counts = bronze.groupBy(SOURCE_FILE, month_bucket(PICKUP_TS).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        SOURCE_FILE, file_month().alias("file_month"), "pickup_month", "rows"
    ).where(F.col("pickup_month").isNull() | ~F.col("pickup_month").eqNullSafe(F.col("file_month"))).withColumn(
        "earlier", F.col("pickup_month") < F.col("file_month")
    )


def split_by_hash(rows: DataFrame, columns: Sequence[str], hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose hash of ``columns`` is among ``hashes`` (a column ``_hash``
    of a stored table), and the others.  No row is shuffled: the hashes are
    broadcast, and if they are too many, all rows count as among them."""
    if hashes.count() > BROADCAST_HASHES:
        return rows, rows.where(F.lit(False))
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    return tuple(hashed.join(F.broadcast(hashes), "_hash", how).select(*rows.columns) for how in ("left_semi", "left_anti"))


def exact_row_counts(df: DataFrame) -> DataFrame:
    """Each distinct row (NULL equal to NULL, NaN to NaN) with its number of
    occurrences as ``copies``.

    Whole rows are costly to shuffle and to hold, and few of them repeat.  A
    row whose hash no other row has occurs once; only the rest are grouped."""
    hashes = df.select(F.xxhash64(*df.columns).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n"))
    shared = RunTables(df.sparkSession, "shared-hashes").save(hashes.where("n > 1").select("_hash"))
    alike, single = split_by_hash(df, df.columns, shared)
    return alike.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).unionByName(
        single.withColumn("copies", F.lit(1).cast("bigint")))


def duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their copy counts."""
    return exact_row_counts(bronze).where(F.col("copies") >= 2)


def trip_quality_report(bronze: DataFrame, zones: DataFrame | SizedDimension) -> DataFrame:
    """Per landed file, rows breaking each rule.  A row may break several.

    Every rule is a predicate on a distinct row weighted by its copies, and
    the distinct rows per file give the repeats."""
    counted = with_zone_flags(exact_row_counts(bronze), zones)
    pickup, dropoff, dist = F.col(PICKUP_TS), F.col(DROPOFF_TS), F.col("trip_distance")
    copies = F.col("copies")

    def rows_where(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("bigint")

    return counted.groupBy(SOURCE_FILE).agg(
        F.sum(copies).cast("bigint").alias("rows"),
        rows_where(F.col("passenger_count").isNull()).alias("null_passenger_count"),
        rows_where(pickup.isNull()).alias("null_pickup_time"),
        rows_where(pickup.isNotNull() & ~month_bucket(pickup).eqNullSafe(file_month())).alias("outside_file_month"),
        rows_where(dropoff <= pickup).alias("dropoff_not_after_pickup"),
        rows_where(dist.isNull() | F.isnan(dist) | (dist <= 0)).alias("bad_distance"),
        rows_where(F.col("total_amount") < 0).alias("negative_total"),
        rows_where(~F.col("_pu_known") | ~F.col("_do_known")).alias("unknown_zone"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def orphan_location_ids(bronze: DataFrame, zones: DataFrame | SizedDimension) -> DataFrame:
    """Location ids (NULL as one value) used by trips but not stored, with
    how many rows use each as pickup and as dropoff."""
    ends = bronze.select("PULocationID", "DOLocationID").unpivot(
        [], ["PULocationID", "DOLocationID"], "role", "location_id"
    )
    keys = _keys(zones, F.col(ZONE_KEY).alias("location_id"))
    orphans = ends.join(keys, "location_id", "left_anti")
    return orphans.groupBy("location_id").agg(
        F.count_if(F.col("role") == "PULocationID").alias("pickup_rows"),
        F.count_if(F.col("role") == "DOLocationID").alias("dropoff_rows"),
    )


def expected_total() -> F.Column:
    """Sum of the fare components, a NULL component counting as 0."""
    total = None
    for c in FARE_COMPONENTS:
        term = F.coalesce(F.col(c), F.lit(0.0))
        total = term if total is None else total + term
    return total


def total_amount_mismatch(bronze: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose total_amount is NULL or differs from the sum of its
    components by more than ``tolerance``."""
    out = bronze.select(*BRONZE_COLUMNS, expected_total().alias("expected_total"))
    out = out.withColumn("difference", F.col("total_amount") - F.col("expected_total"))
    return out.where(F.col("total_amount").isNull() | (F.abs(F.col("difference")) > F.lit(tolerance)))


def implausible_speed_trips(bronze: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Rows whose distance over duration exceeds ``max_mph``."""
    out = bronze.select(*BRONZE_COLUMNS, trip_seconds().alias("duration_s"))
    out = out.withColumn("mph", F.try_divide(F.col("trip_distance"), F.col("duration_s") / F.lit(3600.0)))
    d = F.col("trip_distance")
    return out.where((F.col("duration_s") > 0) & is_finite(d) & (d > 0) & (F.col("mph") > F.lit(max_mph)))


REVERSAL_KEYS = ("VendorID", PICKUP_TS, DROPOFF_TS, "PULocationID", "DOLocationID")


def refund_reversal_pairs(bronze: DataFrame) -> DataFrame:
    """Each refund row (total_amount < 0) with the number of positive rows it
    reverses: same vendor, times and zones, and the opposite total to the
    cent.  Positive rows are counted per key first, so a key shared by many
    rows never multiplies the join."""
    keyed = bronze.where(F.col("total_amount") > 0)
    for k in REVERSAL_KEYS:
        keyed = keyed.where(F.col(k).isNotNull())
    positives = keyed.groupBy(*REVERSAL_KEYS, cents("total_amount").alias("_cents")).agg(
        F.count(F.lit(1)).alias("matches")
    )
    refunds = bronze.where(F.col("total_amount") < 0).withColumn("_cents", cents(-F.col("total_amount")))
    joined = refunds.join(positives, list(REVERSAL_KEYS) + ["_cents"], "left")
    return joined.select(*BRONZE_COLUMNS, F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"))


def file_arrival_audit(arrivals: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per requested file: attempts, error pages, successes, the first
    successful arrival and the file's trip rows."""
    ok = F.col("http_status") == 200
    first = F.min_by(
        F.struct("arrival_id", "arrived_at"), F.when(ok, F.struct("arrived_at", "arrival_id"))
    )
    audit = arrivals.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).alias("error_pages"),
        F.count_if(ok).alias("successes"),
        first.alias("_first"),
    )
    rows = bronze.groupBy(F.col(SOURCE_FILE).alias("file_name")).agg(F.count(F.lit(1)).alias("trip_rows"))
    return audit.join(rows, "file_name", "left").select(
        "file_name",
        "attempts",
        "error_pages",
        "successes",
        F.when(F.col("successes") > 0, F.col("_first.arrival_id")).alias("first_success_id"),
        F.when(F.col("successes") > 0, F.col("_first.arrived_at")).alias("first_success_at"),
        F.coalesce(F.col("trip_rows"), F.lit(0)).cast("bigint").alias("trip_rows"),
    )
