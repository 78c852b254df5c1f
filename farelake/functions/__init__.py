"""Column expressions: month and date keys, code decoding, distance buckets,
exact money aggregates and zone-file text parsing."""

from farelake.functions.columns import (
    cents,
    decode_codes,
    decode_payment_type,
    decode_rate_code,
    distance_bucket,
    exact_mean,
    exact_sum,
    file_month,
    is_finite,
    month_bucket,
    null_if_token,
    parse_location_id,
    pickup_date,
    pickup_hour,
    pickup_month,
    pickup_weekday,
    strip_blanks,
    trip_seconds,
    wall_clock,
    wall_clock_instant,
    instant_wall_clock,
)

__all__ = [
    "cents",
    "decode_codes",
    "decode_payment_type",
    "decode_rate_code",
    "distance_bucket",
    "exact_mean",
    "exact_sum",
    "file_month",
    "is_finite",
    "month_bucket",
    "null_if_token",
    "parse_location_id",
    "pickup_date",
    "pickup_hour",
    "pickup_month",
    "pickup_weekday",
    "strip_blanks",
    "trip_seconds",
    "wall_clock",
    "wall_clock_instant",
    "instant_wall_clock",
]
