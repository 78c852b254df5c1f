"""Zone lookup loading jobs and the zone queries.

``load_zone_deliveries`` is the insert-if-absent load: deliveries are applied
in ascending order; a delivery with an empty or non-integer key is rejected
whole before anything of it is written; of the rest, the first line of every
key the table does not hold yet is appended.  Stored rows are never changed,
so loading a delivery again adds nothing.

``upsert_zone_deliveries`` is the variant in which each accepted delivery
overwrites the attributes of keys already stored.

Only per-delivery key checks (one small row per delivery) reach the Spark
driver; the rows themselves stay in Spark jobs.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.zones import (
    ZONE_COLUMNS,
    delivery_key_checks,
    first_row_per_key,
    ignored_zone_changes,
    normalize_zone_rows,
    rows_to_insert,
    stored_zones,
    upserted_zones,
    zone_history,
    zone_name_collisions,
)
from farelake.plans.context import TripTables
from farelake.schema import ZONE_KEY
from farelake.session import new_run_dir, shared_root
from farelake.sinks.zone_store import CatalogZoneStore, ZoneStore
from farelake.operators.zones import ZONE_VIEWS
from farelake.sql_text import with_views

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryReport:
    delivery: int
    rows: int
    invalid_keys: int
    accepted: bool
    written: int


def _key_checks(rows: DataFrame) -> list:
    return delivery_key_checks(rows).orderBy("delivery").collect()


def load_zone_deliveries(store: ZoneStore, raw: DataFrame) -> list[DeliveryReport]:
    """Insert-if-absent load of every delivery in ``raw`` into ``store``.

    Returns one report per delivery; rejected deliveries are also logged."""
    spark = raw.sparkSession
    shared_root(spark)
    rows = normalize_zone_rows(raw)
    store.create_if_absent()
    reports = []
    for v in _key_checks(rows):
        if not v["accepted"]:
            log.warning("zone delivery %s rejected: %s of %s keys are empty or not integers",
                        v["delivery"], v["invalid_keys"], v["rows"])
            reports.append(DeliveryReport(v["delivery"], v["rows"], v["invalid_keys"], False, 0))
            continue
        delivery_rows = rows.where(F.col("delivery") == v["delivery"])
        # The new rows are materialised before appending, because computing
        # them reads the table being appended to.
        new_rows = rows_to_insert(delivery_rows, store.read()).select(*ZONE_COLUMNS).checkpoint(eager=True)
        written = new_rows.count()
        if written:
            store.append(new_rows)
        reports.append(DeliveryReport(v["delivery"], v["rows"], 0, True, written))
    return reports


def upsert_zone_deliveries(store: ZoneStore, raw: DataFrame) -> list[DeliveryReport]:
    """Load deliveries in order; each accepted delivery's first line per key
    inserts new keys and overwrites all three attributes of stored ones, in
    one replacement of the table per delivery."""
    spark = raw.sparkSession
    shared_root(spark)
    rows = normalize_zone_rows(raw)
    store.create_if_absent()
    reports = []
    for v in _key_checks(rows):
        if not v["accepted"]:
            log.warning("zone delivery %s rejected: %s of %s keys are empty or not integers",
                        v["delivery"], v["invalid_keys"], v["rows"])
            reports.append(DeliveryReport(v["delivery"], v["rows"], v["invalid_keys"], False, 0))
            continue
        incoming = first_row_per_key(rows.where(F.col("delivery") == v["delivery"]), scope=()).select(*ZONE_COLUMNS)
        kept = store.read().join(incoming.select(ZONE_KEY), ZONE_KEY, "left_anti")
        merged = kept.unionByName(incoming).checkpoint(eager=True)
        store.replace(merged)
        reports.append(DeliveryReport(v["delivery"], v["rows"], 0, True, incoming.count()))
    return reports


def new_catalog_store(spark: SparkSession, name: str) -> CatalogZoneStore:
    """A zone store in a namespace of its own under the shared folder."""
    run = new_run_dir(spark, name)
    namespace = f"{name}_{uuid.uuid4().hex[:10]}"
    return CatalogZoneStore(spark, namespace, location=f"{run}/{namespace}.db")


def zone_dimension_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every zone delivery insert-if-absent into a new zone table and
    return the stored rows."""
    store = new_catalog_store(spark, "zone_load")
    load_zone_deliveries(store, TripTables(spark, data_dir).zone_lookup)
    return store.read()


def zone_table_upsert_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load zone deliveries so later accepted deliveries update stored zones;
    return the final table."""
    store = new_catalog_store(spark, "zone_upsert")
    upsert_zone_deliveries(store, TripTables(spark, data_dir).zone_lookup)
    return store.read()


def read_zone_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zone table with the insert-if-absent load, then read it back
    from the store for joining."""
    store = new_catalog_store(spark, "zone_read")
    load_zone_deliveries(store, TripTables(spark, data_dir).zone_lookup)
    return store.read()


class ZoneTableChangedError(RuntimeError):
    """Creating an existing zone table altered its rows."""


def create_zone_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the zone namespace and table in a new store (empty), load the
    folder's zone deliveries, then create-if-absent again: the existing
    table must come back with exactly the rows it held.  Returns them."""
    store = new_catalog_store(spark, "zone_create")
    store.create_if_absent()
    if store.read().limit(1).count():
        raise ZoneTableChangedError("a newly created zone table is not empty")
    load_zone_deliveries(store, TripTables(spark, data_dir).zone_lookup)
    before = store.read().checkpoint(eager=True)
    store.create_if_absent()
    after = store.read()
    if before.exceptAll(after).limit(1).count() or after.exceptAll(before).limit(1).count():
        raise ZoneTableChangedError("create-if-absent changed the existing zone table")
    return after


def normalize_missing_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone file text as typed, lower-case columns, missing-value tokens NULL."""
    return normalize_zone_rows(TripTables(spark, data_dir).zone_lookup)


def dedupe_zone_first_wins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery, the first line of every valid zone id."""
    firsts = first_row_per_key(normalize_zone_rows(TripTables(spark, data_dir).zone_lookup))
    return firsts.select("delivery", ZONE_KEY, "line_no", "borough", "zone", "service_zone")


def zone_rows_to_insert(raw: DataFrame, delivery: int) -> DataFrame:
    """Rows that delivery ``delivery`` inserts into the table stored from the
    deliveries before it."""
    rows = normalize_zone_rows(raw)
    before = stored_zones(rows.where(F.col("delivery") < delivery))
    return rows_to_insert(rows.where(F.col("delivery") == delivery), before)


def zone_rows_to_insert_query(spark: SparkSession, data_dir: str, delivery: int = 3) -> DataFrame:
    """Rows zone delivery 3 (by default) must insert."""
    return zone_rows_to_insert(TripTables(spark, data_dir).zone_lookup, delivery)


def zone_dimension_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each zone's attributes, with its delivery range."""
    return zone_history(normalize_zone_rows(TripTables(spark, data_dir).zone_lookup))


def zone_delivery_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of later deliveries that disagree with the stored zone."""
    return ignored_zone_changes(normalize_zone_rows(TripTables(spark, data_dir).zone_lookup))


def zone_name_collisions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone names standing for several ids once case and blanks are ignored."""
    return zone_name_collisions(TripTables(spark, data_dir).zones)


def upserted_zone_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted zone table computed in one declarative pass."""
    return upserted_zones(normalize_zone_rows(TripTables(spark, data_dir).zone_lookup))


# Reference SQL (DuckDB) for the zone queries, over the raw zone_lookup table.

_FIRST_PER_DELIVERY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery, locationid ORDER BY line_no) AS rn
  FROM accepted_zone_rows) WHERE rn = 1
"""

STORED_ZONE_TABLE_SQL = with_views(ZONE_VIEWS, "SELECT * FROM zones")

NORMALIZED_ZONE_ROWS_QUERY_SQL = with_views(ZONE_VIEWS[:1], "SELECT * FROM normalized_zone_rows")

FIRST_LINE_PER_DELIVERY_KEY_SQL = with_views(ZONE_VIEWS[:1], """
SELECT delivery, locationid, line_no, borough, zone, service_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery, locationid ORDER BY line_no) AS rn
  FROM normalized_zone_rows WHERE locationid IS NOT NULL) WHERE rn = 1
""")

DELIVERY_3_INSERTS_SQL = with_views(ZONE_VIEWS, """
SELECT locationid, line_no, borough, zone, service_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY locationid ORDER BY line_no) AS rn
  FROM accepted_zone_rows WHERE delivery = 3) d
WHERE rn = 1 AND locationid NOT IN (
  SELECT locationid FROM accepted_zone_rows WHERE delivery < 3)
""")

UPSERTED_ZONE_TABLE_SQL = with_views(ZONE_VIEWS[:2] + (("firsts", _FIRST_PER_DELIVERY_SQL),), """
SELECT locationid, borough, zone, service_zone FROM (
  SELECT *, row_number() OVER (PARTITION BY locationid ORDER BY delivery DESC) AS r2 FROM firsts)
WHERE r2 = 1
""")

_MARKED_VERSIONS_SQL = """
SELECT *, lag(delivery) OVER w AS prev_delivery, lag(borough) OVER w AS prev_borough,
       lag(zone) OVER w AS prev_zone, lag(service_zone) OVER w AS prev_service_zone
FROM firsts WINDOW w AS (PARTITION BY locationid ORDER BY delivery)
"""

_VERSION_STARTS_SQL = """
SELECT * FROM marked
WHERE prev_delivery IS NULL OR NOT (borough IS NOT DISTINCT FROM prev_borough
      AND zone IS NOT DISTINCT FROM prev_zone AND service_zone IS NOT DISTINCT FROM prev_service_zone)
"""

ZONE_HISTORY_SQL = with_views(
    ZONE_VIEWS[:2] + (("firsts", _FIRST_PER_DELIVERY_SQL), ("marked", _MARKED_VERSIONS_SQL),
                      ("starts", _VERSION_STARTS_SQL)), """
SELECT locationid, borough, zone, service_zone, delivery AS valid_from,
       lead(delivery) OVER (PARTITION BY locationid ORDER BY delivery) AS valid_to,
       lead(delivery) OVER (PARTITION BY locationid ORDER BY delivery) IS NULL AS is_current
FROM starts
""")

_STORED_WITH_ORIGIN_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY locationid ORDER BY delivery, line_no) AS rn
               FROM accepted_zone_rows) WHERE rn = 1
"""

IGNORED_ZONE_CHANGES_SQL = with_views(ZONE_VIEWS[:2] + (("stored", _STORED_WITH_ORIGIN_SQL),), """
SELECT a.delivery, a.line_no, a.locationid, s.borough, s.zone, s.service_zone,
       a.borough AS new_borough, a.zone AS new_zone, a.service_zone AS new_service_zone
FROM accepted_zone_rows a JOIN stored s ON a.locationid = s.locationid
WHERE a.delivery > s.delivery
  AND NOT (a.borough IS NOT DISTINCT FROM s.borough AND a.zone IS NOT DISTINCT FROM s.zone
           AND a.service_zone IS NOT DISTINCT FROM s.service_zone)
""")

ZONE_NAME_COLLISIONS_SQL = with_views(ZONE_VIEWS, """
SELECT name_key, list_sort(list(DISTINCT locationid)) AS ids, list_sort(list(DISTINCT zone)) AS spellings
FROM (SELECT lower(regexp_replace(zone, '^\\s+|\\s+$', '', 'g')) AS name_key, locationid, zone
      FROM zones WHERE zone IS NOT NULL)
GROUP BY name_key HAVING count(DISTINCT locationid) >= 2
""")
