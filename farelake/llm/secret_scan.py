"""Find credentials in texts: known forms, and strings that look random.

Known forms are passwords or tokens assigned to a name, access keys with a
fixed beginning, and long hexadecimal strings.  Beyond these, every long
unbroken string gets a battery of randomness tests for the encoding that its
characters suggest:

* chi-squared: how evenly it uses the encoding's alphabet;
* runs: how often neighbours switch between digits, capitals and small letters;
* serial correlation: whether a symbol says something about the next.

A string is a finding if the last two allow that it is random, and the first
two together say that ordinary writing is neither so even nor so mixed.  The
chance of that (their combined p-value)
depends on the length, and the share of false findings is controlled with the
Benjamini-Hochberg rule among strings of similar length, so that a corpus of a
billion short words does not drown the long keys.  All of this is built-in
DataFrame functions, in one pass for the thresholds and one for the findings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sources.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which findings of one start are listed: pattern and fewest characters.
KINDS = {"assign": (ASSIGNED, 6), "access": ("AKIA[A-Z0-9]+", 20), "hex": ("[0-9a-f]+", 24)}
UNBROKEN = "[A-Za-z0-9+/_=-]{20,}"

#: Encodings from the narrowest: its pattern; its alphabet, a text for each
#: class of characters; the chance that two characters of ordinary writing in
#: these characters are equal (a tenth for decimal numbers, 0.066 for prose);
#: and the chance that neighbours there are of different classes.  Words and
#: numbers are several characters long, and names like ``thisOrThat`` switch
#: between capitals and small letters more often.
ENCODINGS = {
    "hex": ("^[0-9a-fA-F]+$", ("0123456789", "abcdef"), 0.1, 0.2),
    "base32": ("^[A-Z2-7]+=*$", ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "234567"), 0.066, 0.1),
    "base64": ("^", ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "+/"), 0.066, 0.4),
}
FALSE_SHARE = 0.01
#: A string is not random if a test of order exceeds this many standard deviations.
ORDER_LIMIT = 3.3
#: p-values are counted in steps of a tenth of a power of ten, down to this many.
LEVELS = 300


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def running_totals(values: Column) -> Column:
    """Sums of an integer array up to and with each place.  Sums of blocks of
    about the root of its size keep the work far below its square."""
    def of_blocks(width: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), width), lambda b: _total(F.slice(values, b * width + 1, width)))

        def within(before: Column) -> Column:
            return F.transform(values, lambda _, i: F.get(before, F.floor(i / width).cast("int")) + _total(
                F.slice(values, F.floor(i / width).cast("int") * width + 1, i % width + 1)))

        return _bound(_bound(blocks, lambda sums: F.transform(sums, lambda _, b: _total(F.slice(sums, F.lit(1), b)))), within)

    return _bound(F.greatest(F.ceil(F.sqrt(F.size(values))).cast("int"), F.lit(1)), of_blocks)


def matches(text: str, pattern: str) -> Column:
    """Leftmost matches that don't overlap, with their places in code points:
    an array of ``start, end, found``.  Each step takes what lies before a
    match along with it, so lengths add up to places; a text without any
    match is only searched once."""
    column = F.col(text)
    stepwise = rf"\G([\s\S]*?)((?:{pattern}))"
    steps = F.arrays_zip(
        F.regexp_extract_all(column, F.lit(stepwise), F.lit(0)).alias("step"), F.regexp_extract_all(column, F.lit(stepwise), F.lit(2)).alias("found"))
    placed = _bound(steps, lambda s: F.zip_with(
        s, running_totals(F.transform(s, lambda x: F.length(x["step"]))),
        lambda x, end: F.struct((end - F.length(x["found"])).alias("start"), end.alias("end"), x["found"].alias("found"))))
    return F.when(column.rlike(pattern), placed).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))


def _known(text: str, order: int, kind: str) -> Column:
    pattern, least = KINDS[kind]
    found = matches(text, f"{pattern[:-1]}{{{least},}}" if kind == "hex" else pattern)
    if kind == "assign":
        long_enough = F.filter(found, lambda m: F.length(F.regexp_extract(m["found"], pattern, 1)) >= least)
    else:
        long_enough = F.filter(found, lambda m: F.length(m["found"]) >= least)
    return F.transform(long_enough, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def _tail(z: Column) -> Column:
    """The normal distribution function, within 0.0002."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _level(found: Column) -> Column:
    """How unlikely ordinary writing is to look this random: the p-value's
    tenths of powers of ten, rounded down; -1 if a test of order fails."""
    def tested(symbols: Column, classes: tuple[str, ...], equal: float, mixed: float) -> Column:
        k, n = sum(map(len, classes)), F.size(symbols)
        counts = F.transform(F.array_distinct(symbols), lambda s: F.size(F.filter(symbols, lambda x: x == s)))
        chi = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c) * k / n - n
        excess = n * (k * equal - 1)
        even = (k - 1 + excess - chi) / F.sqrt(2 * (k - 1 + 2 * excess))

        # Neighbours of different classes, as in ordinary writing and as in random strings.
        ends = [sum(map(len, classes[:c])) for c in range(1, len(classes))]
        kinds = F.transform(symbols, lambda s: sum(((s > end).cast("int") for end in ends), F.lit(0)))
        neighbours = _bound(kinds, lambda c: F.zip_with(F.slice(c, 1, n - 1), F.slice(c, 2, n - 1), lambda a, b: (a != b).cast("int")))
        random_mix = 1 - sum((len(c) / k) ** 2 for c in classes)

        def beyond(switches: Column, share: float) -> Column:
            return (switches - (n - 1) * share) / F.sqrt((n - 1) * share * (1 - share))

        # Symbols around the middle of the alphabet.
        centred = F.transform(symbols, lambda s: s - (k + 1) / 2)
        pairs = F.zip_with(F.slice(centred, 1, n - 1), F.slice(centred, 2, n - 1), lambda a, b: a * b)
        serial = F.abs(F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p)) / (F.sqrt(n - 1) * (k * k - 1) / 12)

        def level(switches: Column) -> Column:
            random = (beyond(switches, random_mix) >= -ORDER_LIMIT) & (serial <= ORDER_LIMIT)
            chance = _bound(-(even + beyond(switches, mixed)) / 2 ** 0.5, _tail)
            return F.when(random, F.least(F.floor(-10 * F.log10(F.greatest(chance, F.lit(1e-30)))), F.lit(LEVELS)).cast("int")).otherwise(-1)

        return _bound(_total(neighbours), level)

    level = F.lit(-1)
    for pattern, classes, equal, mixed in reversed(ENCODINGS.values()):
        alphabet = "".join(classes)
        text = F.lower(found) if alphabet.islower() else F.translate(found, "-_=", "+/")
        symbols = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c))
        level = F.when(found.rlike(pattern), _bound(symbols, lambda s: tested(s, classes, equal, mixed))).otherwise(level)
    return level


def _stratum(found: Column) -> Column:
    return F.floor(F.log2(F.length(found))).cast("int")


def random_levels(texts: DataFrame, text: str) -> dict[int, int]:
    """The level from which a string counts as a finding, by the logarithm of
    its length: the lowest at which ordinary writing would make up at most
    ``FALSE_SHARE`` of the findings."""
    strings = texts.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(UNBROKEN), F.lit(0))).alias("found"))
    counts = strings.select(_stratum(F.col("found")).alias("stratum"), _level(F.col("found")).alias("level")).groupBy("stratum", "level").count().collect()
    limits = {}
    for stratum in {r["stratum"] for r in counts}:
        levels = {r["level"]: r["count"] for r in counts if r["stratum"] == stratum}
        total, findings = sum(levels.values()), 0
        for level in sorted((x for x in levels if x >= 0), reverse=True):
            findings += levels[level]
            if 10 ** (-level / 10) <= FALSE_SHARE * findings / total:
                limits[stratum] = level
    return limits


def find_secrets(documents: DataFrame) -> DataFrame:
    """Places of credentials in every text.

    Needs ``doc_id`` and ``text``; other columns are not read.  Returns a row
    per document row: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, how
    many findings of each known form there are; ``base_spans``, those findings;
    and ``spans``, with random strings outside them added as kind ``random``.
    A span is ``kind:start:end`` in code points, its end exclusive; spans are
    sorted by start, joined by commas.  NULL and empty texts have none."""
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    limits = random_levels(texts, "text")
    found = texts.select("doc_id", *(_known("text", k, kind).alias(kind) for k, kind in enumerate(KINDS)), matches("text", UNBROKEN).alias("unbroken"))
    found = found.withColumn("base", F.array_sort(F.concat(*KINDS)))

    def is_random(m: Column) -> Column:
        known = F.create_map(*(F.lit(x) for limit in limits.items() for x in limit)) if limits else F.lit(None).cast("map<int,int>")
        chosen = _level(m["found"]) >= F.try_element_at(known, _stratum(m["found"]))
        return F.coalesce(chosen, F.lit(False)) & ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"]))

    added = F.transform(F.filter("unbroken", is_random), lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(KINDS)).alias("order"), m["end"].alias("end"), F.lit("random").alias("kind")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS), listed(F.col("base")).alias("base_spans"),
        listed(F.array_sort(F.concat("base", added))).alias("spans"))


def secrets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents; known forms as a digest too."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
