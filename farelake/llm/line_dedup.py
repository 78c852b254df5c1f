"""Remove boilerplate: lines that many different sites carry.

The spread of a line is the number of distinct sites on which it stands.
Each task sketches it per line with a HyperLogLog, and sketches of a line
merge by aggregation, so a line on every page of a huge site is one small
sketch by the time it is shuffled.  Only lines whose estimate is too close to
the threshold to be sure get an exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import RunTables
from farelake.sources.tables import read_table

MIN_SITES = 10
SKETCH_BITS = 12
#: Estimates within this many standard errors of the threshold are recounted.
UNSURE_ERRORS = 5


def _line_occurrences(documents: DataFrame) -> DataFrame:
    """A row per line that isn't blank: its document, place, hash and site."""
    lines = documents.select("doc_id", F.xxhash64("text").alias("version"), "site", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    line = F.trim(F.translate("line", "\t\r", "  "))
    return lines.where(line != "").select("doc_id", "version", "site", "place", F.xxhash64(line, F.length(line)).alias("line"))


def boilerplate_lines(occurrences: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` sites: ``line, kept_at``, the latter
    being the line's first place in the smallest ``doc_id``."""
    tables = RunTables(occurrences.sparkSession, "line-spread")
    unsure = max(1.0, UNSURE_ERRORS * 1.04 / 2 ** (SKETCH_BITS / 2) * min_sites)
    spread = (
        occurrences.groupBy("line").agg(
            F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"), F.min(F.struct("doc_id", "place")).alias("kept_at"))
        .select("line", "kept_at", F.hll_sketch_estimate("sketch").alias("sites")).where(F.col("sites") >= min_sites - unsure)
    )
    spread = tables.save(spread)
    near = spread.where(F.col("sites") <= min_sites + unsure)
    exact = (
        occurrences.join(near.select("line"), "line").where("site is not null")
        .groupBy("line", "site").agg(F.lit(1).alias("one")).groupBy("line").agg(F.count("one").alias("exact_sites"))
        .where(F.col("exact_sites") >= min_sites)
    )
    return tables.save(
        spread.where(F.col("sites") > min_sites + unsure).select("line", "kept_at")
        .unionByName(near.join(exact, "line").select("line", "kept_at"))
    )


def remove_boilerplate(documents: DataFrame, min_sites: int = MIN_SITES, site_column: str = "source", spare_whole: bool = False) -> DataFrame:
    """Documents without the lines that ``min_sites`` or more sites carry.

    One place of every such line stays, the first in the smallest ``doc_id``,
    so that a text copied to many sites keeps one whole copy.  Lines are equal
    if they are after trimming; blank lines are never counted or removed.
    Needs ``doc_id``, ``text`` and the site column.  Every row and column
    comes back, with ``text`` shortened and two columns more: ``n_lines`` (lines
    that aren't blank) and ``n_removed``.  A NULL text stays NULL; a NULL site
    adds nothing to a line's spread, but its lines are removed like others.
    Rows that repeat a document lose the same lines.  A document that would
    lose every line is left without text or, with ``spare_whole``, unchanged."""
    tables = RunTables(documents.sparkSession, "line-dedup")
    known = documents.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.col(site_column).cast("string").alias("site"))
    occurrences = _line_occurrences(known)
    repeated = boilerplate_lines(occurrences, min_sites)
    removed = tables.save(
        occurrences.join(repeated, "line")
        .where(~F.col("kept_at").eqNullSafe(F.struct("doc_id", "place")))
        .groupBy(F.col("doc_id").alias("removed_from"), F.col("version").alias("removed_version")).agg(F.collect_set("place").alias("places"))
    )
    found = known.join(
        removed, F.col("doc_id").eqNullSafe(F.col("removed_from")) & (F.xxhash64("text") == F.col("removed_version")), "left")
    lines = F.split("text", "\n")
    filled = F.size(F.filter(lines, lambda line: F.trim(F.translate(line, "\t\r", "  ")) != ""))
    if spare_whole:
        found = found.withColumn("places", F.when(F.size("places") < filled, F.col("places")))
    kept = F.when(F.col("places").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(lines, lambda _, place: ~F.array_contains("places", place)), "\n"))
    return found.select(
        F.col("row").withField("text", kept).withField("n_lines", F.greatest(filled, F.lit(0)).cast("long"))
        .withField("n_removed", F.greatest(F.size("places"), F.lit(0)).cast("long")).alias("row")
    ).select("row.*")


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without cross-site boilerplate: ``doc_id, n_lines,
    n_removed, text``."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
