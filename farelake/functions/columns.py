"""Built-in column expressions used by the operators.

Everything here compiles to Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.schema import (
    DISTANCE_BUCKETS,
    DROPOFF_TS,
    MISSING_VALUE_TOKENS,
    OPEN_DISTANCE_BUCKET,
    PAYMENT_TYPE_NAMES,
    PICKUP_TS,
    RATE_CODE_NAMES,
    SOURCE_FILE,
    TRIP_FILE_PREFIX,
)

# Money is aggregated in cents: a DECIMAL(18,2) sum is exact and does not
# depend on the order in which partitions are combined.
MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_bucket(ts: str | Column) -> Column:
    """Wall-clock 'yyyy-MM' of a TIMESTAMP_NTZ; NULL for a NULL time."""
    return F.date_format(_col(ts), "yyyy-MM")


def wall_clock(time: dt.datetime) -> Column:
    """A wall-clock literal; a plain datetime literal would be shifted by the
    session time zone when compared with a TIMESTAMP_NTZ."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def pickup_month() -> Column:
    return month_bucket(PICKUP_TS).alias("pickup_month")


def pickup_date() -> Column:
    """Calendar date of the wall-clock pickup time."""
    return F.to_date(F.col(PICKUP_TS)).alias("pickup_date")


def pickup_weekday() -> Column:
    """ISO day of week of the pickup: 1 Monday to 7 Sunday."""
    return ((F.dayofweek(F.col(PICKUP_TS)) + 5) % 7 + 1).cast("int").alias("weekday")


def pickup_hour() -> Column:
    return F.hour(F.col(PICKUP_TS)).cast("int").alias("hour")


def wall_clock_seconds(start: Column, end: Column) -> Column:
    """Seconds between two TIMESTAMP_NTZ, whatever the session time zone and
    its clock changes."""
    return (end - start).cast("interval second").cast("long")


def trip_seconds() -> Column:
    """Seconds from pickup to dropoff; NULL if either time is NULL."""
    return wall_clock_seconds(F.col(PICKUP_TS), F.col(DROPOFF_TS))


def decode_codes(code: str | Column, names: Mapping[int, str]) -> Column:
    """Label of a code from a dictionary; NULL for unmapped or NULL codes."""
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(names.items())))
    return F.try_element_at(lookup, _col(code).cast("bigint"))


def decode_payment_type(code: str | Column = "payment_type") -> Column:
    return decode_codes(code, PAYMENT_TYPE_NAMES)


def decode_rate_code(code: str | Column = "RatecodeID") -> Column:
    return decode_codes(code, RATE_CODE_NAMES)


def distance_bucket(
    distance: str | Column = "trip_distance",
    buckets: Iterable[tuple[float, str]] = DISTANCE_BUCKETS,
    open_bucket: str = OPEN_DISTANCE_BUCKET,
) -> Column:
    """Bucket label from ascending upper edges.  A comparison with NULL or NaN
    is never true, so both land in the open bucket; negatives land in the first."""
    d = _col(distance)
    expr = None
    for edge, label in buckets:
        cond = d < F.lit(float(edge))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(open_bucket) if expr is not None else F.lit(open_bucket)


def cents(money: str | Column) -> Column:
    """A money value as DECIMAL(18,2); NaN and infinity become NULL."""
    return _col(money).try_cast(MONEY_TYPE)


def exact_sum(money: str | Column) -> Column:
    """Sum to the cent over non-NULL values, as double; NULL if none."""
    return F.sum(cents(money)).cast("double")


def exact_mean(money: str | Column) -> Column:
    """Exact cent sum over the non-NULL count, as double; NULL if none."""
    c = cents(money)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def is_finite(x: str | Column) -> Column:
    c = _col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def file_month(source_file: str | Column = SOURCE_FILE) -> Column:
    """The 'yyyy-MM' after 'yellow_tripdata_' in a trip file name."""
    pattern = TRIP_FILE_PREFIX + r"([0-9]{4}-[0-9]{2})"
    m = F.regexp_extract(_col(source_file), pattern, 1)
    return F.when(m != "", m)


def strip_blanks(text: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_location_id(text: str | Column) -> Column:
    """Zone key from raw text: blanks stripped, a decimal integer ('0269' is
    269); NULL when empty, not an integer or out of INT range."""
    t = strip_blanks(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def null_if_token(text: str | Column, tokens: Iterable[str] = MISSING_VALUE_TOKENS) -> Column:
    """NULL when the text exactly equals a missing-value token, else unchanged."""
    c = _col(text)
    return F.when(~c.isin(*tokens), c)


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(ts: str | Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the instant it names in UTC, as a
    TIMESTAMP.  Independent of the session time zone; used where Spark needs
    a TIMESTAMP, such as a streaming watermark."""
    return F.timestamp_seconds(wall_clock_seconds(F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), _col(ts)))


def instant_wall_clock(ts: str | Column) -> Column:
    """Inverse of ``wall_clock_instant``: the UTC wall clock of an instant."""
    return F.timestamp_add("SECOND", F.unix_seconds(_col(ts)), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
