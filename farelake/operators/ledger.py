"""Settle trips for accounting: repeats count once, and each refund cancels
at most one trip.

Refunds are few, so they are counted per key first, and only trips under such
a key are looked at one by one.  Within a key, refunds and trips are numbered,
and equal numbers cancel each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.functions import cents, exact_sum, pickup_month
from farelake.operators.quality import REVERSAL_KEYS, exact_row_counts, split_by_hash
from farelake.schema import BRONZE_COLUMNS
from farelake.session import RunTables

SETTLED, CANCELLED, OPEN_REFUND = "settled", "cancelled", "open_refund"

#: Up to this many keys with refunds (about 30 MB) are broadcast.
BROADCAST_KEYS = 300_000
_KEYS = [*REVERSAL_KEYS, "_cents"]


def _numbered(rows: DataFrame, counterparts: DataFrame) -> DataFrame:
    """Rows under the keys of ``counterparts`` that get a counterpart are
    cancelled; the others keep their entry."""
    order = Window.partitionBy(*_KEYS).orderBy(*[F.col(c).asc_nulls_first() for c in BRONZE_COLUMNS])
    placed = rows.join(counterparts, _KEYS).withColumn("_number", F.row_number().over(order))
    return placed.withColumn("entry", F.when(F.col("_number") <= F.col("n"), CANCELLED).otherwise(F.col("entry")))


def settle_trips(rows: DataFrame) -> DataFrame:
    """Distinct trip rows with ``copies`` and their ``entry``: ``settled``,
    ``cancelled`` (a refund and the trip that it reverses) or ``open_refund``.

    ``rows`` are distinct trip rows with ``copies``; they are read several
    times, so they should be stored.  A refund has a negative total.  It can
    reverse a trip with the opposite total to the cent and the same vendor,
    times and zones, none of them NULL."""
    total = F.col("total_amount")
    refund = F.coalesce(total < 0, F.lit(False))
    keyed = rows.withColumn("_cents", F.abs(cents(total))).withColumn("entry", F.when(refund, OPEN_REFUND).otherwise(SETTLED))
    complete = F.lit(True)
    for key in _KEYS:
        complete = complete & F.col(key).isNotNull()

    refunds = keyed.where(refund & complete)
    counts = refunds.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("n"))
    counts = F.broadcast(counts) if counts.limit(BROADCAST_KEYS + 1).count() <= BROADCAST_KEYS else counts
    # Most trips have no refund, which the hashes of the refunds' keys tell
    # without a shuffle; only the others meet the refunds.
    hashes = RunTables(rows.sparkSession, "refund-hashes").save(refunds.select(F.xxhash64(*_KEYS).alias("_hash")).distinct())
    trips, untouched = split_by_hash(keyed.where(complete & (total > 0)), _KEYS, hashes)
    claimed = _numbered(trips, counts)
    reversible = trips.join(counts, _KEYS, "left_semi").groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("n"))
    matched = _numbered(refunds, reversible)

    columns = [*BRONZE_COLUMNS, "copies", "entry"]
    parts = [
        untouched, claimed, trips.join(counts, _KEYS, "left_anti"), matched, refunds.join(reversible, _KEYS, "left_anti"),
        keyed.where(~F.coalesce(complete & (total != 0), F.lit(False))),
    ]
    out = parts[0].select(*columns)
    for part in parts[1:]:
        out = out.unionByName(part.select(*columns))
    return out


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each distinct trip row once, with its ``copies``."""
    return exact_row_counts(trips.select(*BRONZE_COLUMNS))


def monthly_ledger(settled: DataFrame) -> DataFrame:
    """Per pickup month (NULL its own): rows as landed and repeated, cancelled
    trips, open refunds, settled trips and the revenue that remains."""
    entry = F.col("entry")
    return settled.groupBy(pickup_month()).agg(
        F.sum("copies").cast("bigint").alias("landed_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_if((entry == CANCELLED) & (F.col("total_amount") > 0)).alias("cancelled_trips"),
        F.count_if(entry == OPEN_REFUND).alias("open_refunds"),
        F.count_if(entry == SETTLED).alias("settled_trips"),
        exact_sum(F.when(entry != CANCELLED, F.col("total_amount"))).alias("net_revenue"),
    )
