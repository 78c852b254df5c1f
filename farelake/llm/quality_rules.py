"""Filter documents by simple measures, with limits that fit their origin.

How long words are, how many symbols a text has and how much of it repeats
differ between languages and sources, so no fixed limit suits all.  Instead,
quantile sketches of each measure are kept for every language and source.
Sketches can be merged: those of a language's sources make up the language's,
which serves sources with few documents.  Limits lie far outside what is usual
in the group.  All of this is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import RunTables
from farelake.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more, from the hashes
    of all windows of a text in turn."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.transform(F.array(placed), lambda s: F.array_sort(F.transform(
        F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])), lambda x: x["i"])))
    # Each window adds its words up to the next one's first.
    return F.transform(repeated, lambda s: F.aggregate(
        F.transform(s, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - i, F.lit(WINDOW)))), F.lit(0), lambda a, b: a + b))[0]


def text_measures(documents: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of each document and the measures of its text:

    ``n_words``, words being what stands between ASCII white space;
    ``word_chars``, their letters; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_lines`` with a word and ``n_dup_lines``, those of them equal to an
    earlier line; and ``n_repeat_words``, words in runs of eight that the text
    has twice or more.  A NULL text has none of anything."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = documents.select(*keep, text.alias("_text")).withColumn("_bare", F.btrim("_text", F.lit(BLANKS)))
    split = split.select(
        *keep, "_text", F.when(F.col("_bare") != "", F.split("_bare", r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("_lines"))
    n_words = F.size("_words")
    split = split.withColumn("_windows", F.when(n_words > WINDOW, F.transform(
        F.sequence(F.lit(1), n_words - WINDOW + 1), lambda k: F.xxhash64(F.slice("_words", k, WINDOW)))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    measures = {
        "n_words": n_words,
        "word_chars": F.length(F.translate("_text", BLANKS, "")),
        "n_symbols": F.length("_text") - F.length(F.translate("_text", "#*$%&|<>", "")),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(repeats, _repeated_words(F.col("_windows"))).otherwise(0),
    }
    return split.select(*keep, *(m.cast("long").alias(name) for name, m in measures.items()))


#: Rates with limits: what is divided by what, and the smallest spread that
#: counts, so that a group in which nearly all documents are alike
#: does not reject the first that differs a little.
RATES = {
    "word_length": ("word_chars", "n_words", 0.2),
    "symbols": ("n_symbols", "n_words", 0.01),
    "same_lines": ("n_dup_lines", "n_lines", 0.05),
    "repeats": ("n_repeat_words", "n_words", 0.03),
}
#: Limits lie this many spreads from the median; a spread is the distance from
#: there to the quartile on the same side.
REACH = 10
#: A source with fewer documents than this gets its language's limits, and a
#: language with fewer those of all documents.
GROUP_DOCUMENTS = 500
#: Up to this many groups' limits (about 30 MB) are broadcast.
BROADCAST_GROUPS = 200_000


def _limits(sketches: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the limits as one column, for groups with enough documents."""
    limits = []
    for name, (_, _, least) in RATES.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5, 0.75))
        limits += [(middle - REACH * F.greatest(middle - low, F.lit(least))).alias(f"{name}_from"),
                   (middle + REACH * F.greatest(high - middle, F.lit(least))).alias(f"{name}_to")]
    return sketches.select(*(F.col(k).alias(f"of_{k}") for k in keys), F.struct(*limits).alias(f"{keys[-1]}_limits" if keys else "limits"))


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Which documents to keep, by fixed rules and by limits of their group.

    Needs ``doc_id, text, lang`` and ``source``; other columns are not read.
    ``base_failed`` marks texts of fewer than 20 words, and those of which more
    than 30 % lies in repeated runs of eight words.  The others are kept if the
    rates of ``RATES`` lie within the limits of their language and source,
    which they set themselves; a NULL language or source is a group as well.

    Returns a row per document row: ``doc_id``, the measures of
    ``text_measures``, ``base_failed`` and ``kept``.  Quantiles come from
    random sketches, so a text right at a limit may fall on either side of it
    in another run."""
    tables = RunTables(documents.sparkSession, "quality-rules")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = tables.save(text_measures(documents, "doc_id", "lang", "source").withColumn("base_failed", failed))
    rates = {name: F.try_divide(part, whole) for name, (part, whole, _) in RATES.items()}

    by_source = tables.save(measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates.items())))
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(name).alias(name) for name in rates)]
    by_language = by_source.groupBy("lang").agg(*merged)
    enough = F.col("n") >= GROUP_DOCUMENTS
    everywhere = _limits(by_source.agg(*merged).where("n > 0")).first()
    if everywhere is None:
        return measured.withColumn("kept", F.lit(False)).drop("lang", "source", "n_lines")

    def with_limits(rows: DataFrame, limits: DataFrame, *keys: str) -> DataFrame:
        limits = tables.save(limits)
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
        return rows.join(F.broadcast(limits) if limits.count() <= BROADCAST_GROUPS else limits, same, "left")

    found = with_limits(measured, _limits(by_source.where(enough), "lang", "source"), "lang", "source")
    found = with_limits(found.drop("of_lang", "of_source"), _limits(by_language.where(enough), "lang"), "lang")
    common = F.struct(*(F.lit(value).alias(name) for name, value in everywhere["limits"].asDict().items()))
    limits = F.coalesce("source_limits", "lang_limits", common)
    within = F.lit(True)
    for name, rate in rates.items():
        within = within & rate.between(limits[f"{name}_from"], limits[f"{name}_to"])
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & within).alias("kept"))


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of all documents, and which to keep."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))
