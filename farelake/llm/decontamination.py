"""Find benchmark passages in documents by a prefix-filtered join.

A document contains a window of an item only if it contains every word of the
window, the rarest included.  So each window is looked up by one word alone,
the rarest over all documents; windows with a word that no document has are
never looked up.  Where the word stands fixes where the window would start
and end; only there are the words compared.  All of this is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import RunTables
from farelake.sources.tables import read_table

WINDOW_WORDS = 13
#: Up to this many windows are sent to every task; more meet the words in a shuffle.
BROADCAST_WINDOWS = 500_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: str) -> Column:
    """Words of a text column: runs of digits, letters and any characters
    beyond ASCII.  Only A-Z become lower case."""
    column = F.coalesce(F.col(text).cast("string"), F.lit(""))
    ascii_only = F.octet_length(column) == F.length(column)
    lowered = F.when(ascii_only, F.lower(column)).otherwise(F.translate(column, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(lowered, r"[\x00-/:-`{-\x7F]+"), "")


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Every run of ``window_words`` words of every item, or an item's whole
    words if it has fewer: ``item_id, window``."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    return items.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), F.lit(window_words)).alias("window")).distinct()


def _sent(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= BROADCAST_WINDOWS else table


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """Measure how much of each document stands in a benchmark.

    Needs ``doc_id`` and ``text`` of the documents and ``item_id`` and
    ``text`` of the benchmark; other columns are not read.  A word is hit if
    it is inside any occurrence of an item's window.  Returns a row per
    document row: ``doc_id, n_words, n_hit, n_items`` (items with an occurring
    window), ``items_sha256`` (of their ids, sorted as text and joined by
    commas) and ``contaminated``: ``n_hit`` is above 0 and at least
    ``percent`` hundredths of ``n_words``.  A NULL text has no words; an item
    without words has no window; one without an id hits words but is not
    counted."""
    tables = RunTables(documents.sparkSession, "contamination")
    windows = tables.save(item_windows(benchmark, window_words).withColumn("passage", F.array_join("window", " ")))
    documents = documents.select(F.col("doc_id"), F.xxhash64("text").alias("version"), F.col("text"))
    words = documents.select("doc_id", "version", words_of("text").alias("words"))

    vocabulary = tables.save(windows.select(F.explode("window").alias("word")).distinct())
    counts = (
        words.select(F.explode("words").alias("word")).join(_sent(vocabulary, vocabulary.count()), "word")
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )
    placed = windows.select("passage", "window", F.posexplode("window").alias("place", "word")).join(counts, "word")
    rarest = tables.save(
        placed.groupBy("passage", "window").agg(
            F.min(F.struct("n", "word", "place")).alias("rarest"), F.count_distinct("place").alias("known"))
        .where(F.col("known") == F.size("window"))
        .select("passage", "rarest.word", F.col("rarest.place").alias("before"), F.size("window").alias("length"),
                F.col("window")[0].alias("first"), F.element_at("window", -1).alias("last"))
    )

    here = words.select("doc_id", "version", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("before")
    inside = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    n_windows = rarest.count()
    if n_windows <= BROADCAST_WINDOWS:
        met = here.withColumn("n_words", F.size("words")).join(F.broadcast(rarest), "word").where(inside)
    else:
        met = (
            here.select("doc_id", "version", F.size("words").alias("n_words"), "at", "word").join(rarest, "word").where(inside)
            .join(words.withColumnsRenamed({"doc_id": "own_id", "version": "own_version"}).distinct(),
                  F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("version") == F.col("own_version")))
        )
    same = (
        (F.get("words", start) == F.col("first")) & (F.get("words", start + F.col("length") - 1) == F.col("last"))
        & (F.array_join(F.slice("words", start + 1, F.col("length")), " ") == F.col("passage"))
    )
    hits = tables.save(met.where(same).select("doc_id", "version", start.alias("start"), "length", "passage").distinct())

    # Covered words: each span adds what lies beyond the end of those before it.
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "length"))), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["start"] + span["length"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(done["end"], span["start"]))).alias("n")),
        lambda done: done["n"])
    spans = hits.groupBy("doc_id", "version").agg(covered.alias("n_hit"))
    items = (
        hits.select("doc_id", "version", "passage").distinct().join(windows.select("passage", "item_id"), "passage")
        .groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    found = spans.join(items, spans["doc_id"].eqNullSafe(items["doc_id"]) & (spans["version"] == items["version"])).select(
        spans["doc_id"].alias("hit_id"), spans["version"].alias("hit_version"), "n_hit", "items")
    sized = words.select("doc_id", "version", F.size("words").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sized.join(found, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("version") == F.col("hit_version")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias("contaminated"))


def contamination_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of all documents by the benchmark's items."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
