"""Zone dimension operators.

Raw zone rows carry ``delivery`` and ``line_no`` (the position of the row in
its delivery's file) and the four header fields as text.  Parsing turns the
key into an integer and missing-value tokens into NULL; a delivery with any
key that is empty or not an integer is rejected whole.

The zone table is insert-if-absent: a key keeps the first row it was ever
loaded with.  Because stored rows never change, the table after loading
deliveries in order equals, per key, the row with the lowest
``(delivery, line_no)`` among accepted deliveries.  ``stored_zones`` computes
that directly; the batch job in ``farelake.plans.zone_load`` applies the
deliveries one by one to a stored table and must give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import null_if_token, parse_location_id
from farelake.schema import ZONE_ATTRIBUTES, ZONE_KEY

RAW_KEY = "LocationID"
RAW_ATTRIBUTES = {"borough": "Borough", "zone": "Zone", "service_zone": "service_zone"}
ZONE_COLUMNS = (ZONE_KEY,) + ZONE_ATTRIBUTES


def normalize_zone_rows(raw: DataFrame) -> DataFrame:
    """Typed, lower-case zone rows: ``locationid`` parsed (NULL when invalid)
    and attributes with missing-value tokens as NULL."""
    return raw.select(
        F.col("delivery").cast("int").alias("delivery"),
        F.col("line_no").cast("int").alias("line_no"),
        parse_location_id(RAW_KEY).alias(ZONE_KEY),
        *[null_if_token(src).alias(dst) for dst, src in RAW_ATTRIBUTES.items()],
    )


def delivery_key_checks(rows: DataFrame) -> DataFrame:
    """One row per delivery: ``accepted`` is false when any key is invalid,
    with the number of rows and of invalid keys."""
    return rows.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(ZONE_KEY).isNull().cast("int")).cast("bigint").alias("invalid_keys"),
    ).withColumn("accepted", F.col("invalid_keys") == 0)


def accepted_rows(rows: DataFrame) -> DataFrame:
    """Normalised rows of deliveries whose keys are all valid."""
    rejected = rows.where(F.col(ZONE_KEY).isNull()).select("delivery").distinct()
    return rows.join(F.broadcast(rejected), "delivery", "left_anti")


def first_row_per_key(rows: DataFrame, scope: tuple[str, ...] = ("delivery",)) -> DataFrame:
    """Per ``scope`` and key, the row with the lowest ``line_no``.

    A grouped ``min_by`` keeps one small struct per group, so a key repeated
    many times is combined map-side rather than collected."""
    keys = list(scope) + [ZONE_KEY]
    payload = F.struct(F.col("line_no"), *[F.col(a) for a in ZONE_ATTRIBUTES])
    return (
        rows.where(F.col(ZONE_KEY).isNotNull())
        .groupBy(*keys)
        .agg(F.min_by(payload, F.col("line_no")).alias("_first"))
        .select(*keys, "_first.line_no", *[F.col(f"_first.{a}").alias(a) for a in ZONE_ATTRIBUTES])
    )


def stored_zones(rows: DataFrame, with_origin: bool = False) -> DataFrame:
    """Zone table after insert-if-absent loading of every accepted delivery
    in ascending order.  With ``with_origin`` the delivery and line that
    stored each key are kept."""
    ordered = F.struct(F.col("delivery"), F.col("line_no"))
    payload = F.struct(F.col("delivery"), F.col("line_no"), *[F.col(a) for a in ZONE_ATTRIBUTES])
    out = (
        accepted_rows(rows)
        .groupBy(ZONE_KEY)
        .agg(F.min_by(payload, ordered).alias("_first"))
        .select(ZONE_KEY, *[F.col(f"_first.{c}").alias(c) for c in ("delivery", "line_no") + ZONE_ATTRIBUTES])
    )
    if with_origin:
        return out
    return out.select(*ZONE_COLUMNS)


def rows_to_insert(delivery_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows a delivery adds under insert-if-absent: the first line per key
    that the stored table does not hold; nothing from a rejected delivery.

    ``delivery_rows`` are normalised rows of one or more deliveries, each
    checked on its own against ``stored``."""
    accepted = delivery_key_checks(delivery_rows).where("accepted").select("delivery")
    firsts = first_row_per_key(delivery_rows)
    fresh = firsts.join(stored.select(ZONE_KEY), ZONE_KEY, "left_anti")
    return fresh.join(F.broadcast(accepted), "delivery").select(ZONE_KEY, "line_no", *ZONE_ATTRIBUTES)


def upserted_zones(rows: DataFrame) -> DataFrame:
    """Zone table when every accepted delivery overwrites the attributes of
    its keys: per key, the first line of the last accepted delivery holding it."""
    firsts = first_row_per_key(accepted_rows(rows))
    payload = F.struct(*[F.col(a) for a in ZONE_ATTRIBUTES])
    return (
        firsts.groupBy(ZONE_KEY)
        .agg(F.max_by(payload, F.col("delivery")).alias("_last"))
        .select(ZONE_KEY, *[F.col(f"_last.{a}").alias(a) for a in ZONE_ATTRIBUTES])
    )


def _same_attributes(left_prefix: str, right_prefix: str) -> F.Column:
    cond = None
    for a in ZONE_ATTRIBUTES:
        c = F.col(f"{left_prefix}{a}").eqNullSafe(F.col(f"{right_prefix}{a}"))
        cond = c if cond is None else (cond & c)
    return cond


def zone_history(rows: DataFrame) -> DataFrame:
    """Type-2 history of the upserted zone table: one row per version with
    the delivery that introduced it (``valid_from``), the delivery that
    replaced it (``valid_to``, NULL while current) and ``is_current``.

    Windows run per key over one row per accepted delivery, so their size is
    bounded by the number of deliveries."""
    firsts = first_row_per_key(accepted_rows(rows))
    by_key = Window.partitionBy(ZONE_KEY).orderBy("delivery")
    prev = firsts.select(
        "*", *[F.lag(a).over(by_key).alias(f"_prev_{a}") for a in ZONE_ATTRIBUTES],
        F.lag("delivery").over(by_key).alias("_prev_delivery"),
    )
    starts = prev.where(F.col("_prev_delivery").isNull() | ~_same_attributes("", "_prev_"))
    return starts.select(
        ZONE_KEY,
        *ZONE_ATTRIBUTES,
        F.col("delivery").alias("valid_from"),
        F.lead("delivery").over(by_key).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def ignored_zone_changes(rows: DataFrame) -> DataFrame:
    """Rows of accepted deliveries whose key was stored by an earlier
    delivery and whose attributes differ from the stored ones: the changes
    an insert-if-absent load ignores."""
    stored = stored_zones(rows, with_origin=True).select(
        ZONE_KEY,
        F.col("delivery").alias("_stored_delivery"),
        *[F.col(a).alias(f"_stored_{a}") for a in ZONE_ATTRIBUTES],
    )
    delivered = accepted_rows(rows)
    joined = delivered.join(F.broadcast(stored), ZONE_KEY)
    return joined.where(
        (F.col("delivery") > F.col("_stored_delivery")) & ~_same_attributes("", "_stored_")
    ).select(
        "delivery",
        "line_no",
        ZONE_KEY,
        *[F.col(f"_stored_{a}").alias(a) for a in ZONE_ATTRIBUTES],
        *[F.col(a).alias(f"new_{a}") for a in ZONE_ATTRIBUTES],
    )


def zone_name_collisions(zones: DataFrame) -> DataFrame:
    """Zone names held by two or more ids once case and surrounding blanks
    are ignored, with the ids and the distinct stored spellings."""
    keyed = zones.where(F.col("zone").isNotNull()).select(
        F.lower(F.regexp_replace("zone", r"^\s+|\s+$", "")).alias("name_key"), ZONE_KEY, "zone"
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.sort_array(F.collect_set(ZONE_KEY)).alias("ids"),
            F.sort_array(F.collect_set("zone")).alias("spellings"),
        )
        .where(F.size("ids") >= 2)
    )


# Reference SQL (DuckDB dialect) over the raw ``zone_lookup`` table.
def _token_null(col: str) -> str:
    from farelake.schema import MISSING_VALUE_TOKENS
    from farelake.sql_text import sql_list

    return f"CASE WHEN {col} IN ({sql_list(MISSING_VALUE_TOKENS)}) THEN NULL ELSE {col} END"


NORMALIZED_ZONE_ROWS_SQL = f"""
SELECT delivery, line_no,
       CASE WHEN regexp_matches(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(LocationID, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS locationid,
       {_token_null('Borough')} AS borough,
       {_token_null('Zone')} AS zone,
       {_token_null('service_zone')} AS service_zone
FROM zone_lookup
"""

ACCEPTED_ZONE_ROWS_SQL = """
SELECT * FROM normalized_zone_rows
WHERE delivery NOT IN (SELECT delivery FROM normalized_zone_rows WHERE locationid IS NULL)
"""

STORED_ZONES_SQL = """
SELECT locationid, borough, zone, service_zone
FROM (SELECT *, row_number() OVER (PARTITION BY locationid ORDER BY delivery, line_no) AS rn
      FROM accepted_zone_rows)
WHERE rn = 1
"""

ZONE_VIEWS = (
    ("normalized_zone_rows", NORMALIZED_ZONE_ROWS_SQL),
    ("accepted_zone_rows", ACCEPTED_ZONE_ROWS_SQL),
    ("zones", STORED_ZONES_SQL),
)
