"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. A document's set holds its distinct runs of five words.  Documents with
   equal sets are one *class*; all later work is on classes, so copies cost
   nothing more.
2. A class gets a signature of ``SYMBOLS`` MinHash values of eight bits.  Two
   sets of similarity s differ in about (1 - s) of their symbols, so all but
   a vanishing share of the wanted pairs are within the Hamming ``radius``
   (4.2 standard deviations above that mean).
3. The first ``INDEXED`` symbols are cut into chunks, so few that one chunk of
   any pair within their radius differs in at most one symbol (pigeonhole).
   Leaving out each symbol of a chunk in turn enumerates those errors: two
   classes within the radius share one such key at least.
4. Classes that share a key are compared: the whole signatures first, which
   tell similar from half-similar sets more sharply than the indexed part,
   then the full sets.  Within a key each class is compared with the key's first class, not
   with all others.  Links merge classes into components, and only classes of
   one key that are still in different components are compared further, until
   none is left.  So a group of n near copies costs about n comparisons, and
   no link between components is missed.
5. Classes at the edge of such a group would still meet all of its members.  Runs
   of words that one class alone has cannot be in an intersection; their
   number bounds a pair's similarity before the pair is made.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.components import connected_components
from farelake.llm.text_hashing import mixed, shingle_sets
from farelake.session import RunTables
from farelake.sources.tables import read_table

SHINGLE_WORDS = 5
SYMBOLS = 128
INDEXED = 64
#: The last round compares the signatures of all classes of a key that are still
#: apart.  It comes when those pairs are at most this many times the classes, or
#: when a round that compares each class with one other per key no longer halves them.
ROUND_GROWTH = 64
#: In the last round a key's classes are dealt out in slices of about this many,
#: each compared with the whole key, so that no task has a large key to itself.
SLICE_CLASSES = 256
#: Pairs that a cell of the last round's grid holds on average.
CELL_PAIRS = 1000
#: Up to this many document ids (16 MB) are broadcast to select their texts.
BROADCAST_IDS = 1_000_000

_FACTORS = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SHIFTS = mixed(np.arange(1001, SYMBOLS + 1001, dtype=np.uint64)).astype(np.uint32)


def radius(similarity: float, symbols: int) -> int:
    """How many of so many symbols may differ between sets this similar."""
    spread = math.sqrt(symbols * similarity * (1 - similarity))
    return min(symbols - 1, math.ceil(symbols * (1 - similarity) + 4.2 * spread))


def chunk_bounds(distance: int) -> list[int]:
    """Cut the indexed symbols into chunks such that ``distance`` errors leave some
    chunk with one error at most: two errors in each need twice as many."""
    chunks = distance // 2 + 1
    return [round(k * INDEXED / chunks) for k in range(chunks + 1)]


def signature(shingles: np.ndarray) -> np.ndarray:
    """``SYMBOLS`` eight-bit MinHash values of a set of hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SYMBOLS, 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, len(low), 4096):
        part = low[k:k + 4096]
        np.minimum(least, (part[None, :] * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=least)
    return (mixed(least.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)


def bit_planes(symbols: np.ndarray) -> np.ndarray:
    """Eight-bit symbols as longs: first those of all highest bits, then those
    of the next lower ones, and so on."""
    return np.packbits(np.unpackbits(symbols[:, None], axis=1).T, axis=1).ravel().view(np.int64)


def symbols_of(planes: np.ndarray) -> np.ndarray:
    """The symbols of many signatures' bit planes, a row per signature."""
    bits = np.unpackbits(planes.view(np.uint8).reshape(-1, 8, SYMBOLS // 8), axis=2)
    return np.packbits(bits.transpose(0, 2, 1), axis=2)[:, :, 0]


def _set_name(shingles: np.ndarray) -> tuple[int, int]:
    """Two sums over a set, 126 bits in all, that tell it from other sets."""
    return int(mixed(shingles).sum()) >> 1, int(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()) >> 1


def _signed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, classes, signatures = [], [], []
        for shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(shingles))
            classes.append("".join(f"{part:016x}" for part in _set_name(shingles)) if len(shingles) else None)
            signatures.append(bit_planes(signature(shingles)) if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.string()), pa.array(signatures, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "class", "signature"])


def _plane_bit(symbol: int) -> int:
    """Where the bits of an indexed symbol stand in the first long of a plane."""
    return symbol // 8 * 8 + 7 - symbol % 8


def _chunk_keys(distance: int):
    bounds = chunk_bounds(distance)
    # Every key leaves one symbol of its chunk out; the rest are weighted.  The
    # lowest six bits of a key tell which one.
    weights = []
    for chunk, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
        for left_out in range(first, last):
            row = mixed(np.arange(first, last, dtype=np.uint64) + np.uint64(1000 * left_out + 1_000_000 * chunk)) | np.uint64(1)
            row[left_out - first] = 0
            weights.append((first, last, np.uint64(left_out), row))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            if not len(ids):
                continue
            symbols = symbols_of(batch.column("signature").flatten().to_numpy())[:, :INDEXED].astype(np.uint64) + np.uint64(1)
            out = np.empty((len(weights), len(ids)), dtype=np.uint64)
            for k, (first, last, left_out, row) in enumerate(weights):
                out[k] = mixed(symbols[:, first:last] @ row + left_out) & ~np.uint64(63) | np.uint64(_plane_bit(int(left_out)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(out.view(np.int64).ravel()), pa.array(np.tile(ids, len(weights)))], names=["key", "id"])

    return keys


def _owned_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shingles in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            owner = np.full(len(shingles), _set_name(shingles)[0], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(owner)], names=["shingle", "owner"])


def _shared_sizes(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """``id, signature, n_shingles, n_shared`` of some classes: how many of each
    class's shingles any other of them has too.  Shingles are only counted, never
    joined, so a frequent one costs no more than a rare one."""
    alone = (
        texts.mapInArrow(_owned_shingles, "shingle long, owner long")
        .groupBy("shingle").agg(F.min("owner").alias("owner"), F.max("owner").alias("last")).where("owner = last")
        .groupBy("owner").agg(F.count(F.lit(1)).alias("n_alone"))
    )
    owner = F.conv(F.substring("class", 1, 16), 16, 10).cast("long")
    return classes.withColumn("owner", owner).join(alone, "owner", "left").select(
        "id", "signature", "n_shingles", (F.col("n_shingles") - F.coalesce("n_alone", F.lit(0))).alias("n_shared"))


def _may_be_similar(percent: int) -> Column:
    """Whether two sets could reach the similarity if the smaller number of
    shared shingles were their intersection."""
    common = F.least("n_shared", "n_shared_b")
    return common * 100 >= (F.col("n_shingles") + F.col("n_shingles_b") - common) * percent


def _distance(one: str, other: str) -> Column:
    """Symbols in which two signatures, as bit planes, differ: those that do
    in any plane."""
    words = SYMBOLS // 64
    total = F.lit(0)
    for word in range(words):
        planes = [F.col(one)[k].bitwiseXOR(F.col(other)[k]) for k in range(word, 8 * words, words)]
        total = total + F.bit_count(reduce(Column.bitwiseOR, planes))
    return total


def _first_shared_key(one: str, other: str, distance: int) -> Column:
    """Whether ``key`` is the first that two signatures share, so that a pair is
    made under one of its keys only: in the first chunk with one error at most,
    the key that leaves the error out, or without one the chunk's first."""
    words = SYMBOLS // 64
    errors = reduce(Column.bitwiseOR, [F.col(one)[k].bitwiseXOR(F.col(other)[k]) for k in range(0, 8 * words, words)])
    bounds = chunk_bounds(distance)

    def left_out(errors: Column) -> Column:
        places = []
        for first, last in zip(bounds[:-1], bounds[1:]):
            mask = np.bitwise_or.reduce([np.uint64(1 << _plane_bit(symbol)) for symbol in range(first, last)])
            here = errors.bitwiseAND(F.lit(int(mask.view(np.int64))))
            chunk_start = F.lit(int(np.uint64(1 << _plane_bit(first)).view(np.int64)))
            places.append(F.when(F.bit_count(here) <= 1, F.when(here == 0, chunk_start).otherwise(here)))
        return F.coalesce(*places)

    return F.transform(F.array(errors), left_out)[0] == F.expr("shiftleft(1L, cast(key & 63 as int))")


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * common >= percent * (len(one) + len(other) - common)


def _similar_sets(percent: int):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(shingle_sets(batch.column("text_a"), SHINGLE_WORDS), shingle_sets(batch.column("text_b"), SHINGLE_WORDS))
            yield batch.select(["a", "b"]).filter(pa.array([_similar(one, other, percent) for one, other in sides], pa.bool_()))

    return similar


def _similar_in_cell(percent: int):
    def similar(pairs: pa.Table, texts: pa.Table) -> pa.Table:
        sets = defaultdict(list)
        for id, shingles in zip(texts["id"].to_pylist(), shingle_sets(texts["text"], SHINGLE_WORDS)):
            sets[id].append(shingles)
        same = [
            any(_similar(one, other, percent) for one in sets[a] for other in sets[b])
            for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist())
        ]
        return pairs.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return similar


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int, tables: RunTables, dense: bool = False) -> DataFrame:
    """The pairs ``a``, ``b`` of classes whose sets reach the similarity.

    Texts go to each of their pairs, or, where the same classes are in many
    pairs (``dense``), once to each cell of a grid that the pairs lie in."""
    sides = {c: classes.select(F.col("id").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("signature").alias(f"signature_{c}")) for c in "ab"}
    close = (
        pairs.join(sides["a"], "a").join(sides["b"], "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
        .where(_distance("signature_a", "signature_b") <= radius(percent / 100, SYMBOLS)).select("a", "b")
    )
    close = tables.save(close)
    wanted = tables.save(close.select(F.col("a").alias("id")).unionByName(close.select(F.col("b").alias("id"))).distinct())
    # Few ids go to the texts; many would have to meet them in a shuffle.
    some = tables.save(texts.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted, "id", "left_semi"))
    if dense:
        lines = math.isqrt(close.count() // CELL_PAIRS) + 1
        row, column = (F.pmod(F.xxhash64(c), F.lit(lines)) for c in "ab")
        cells = close.select((row * lines + column).alias("cell"), "a", "b")
        needed = cells.select(F.col("cell").alias("place"), F.explode(F.array("a", "b")).alias("id")).distinct().join(some, "id")
        found = cells.groupBy("cell").cogroup(needed.groupBy("place")).applyInArrow(_similar_in_cell(percent), "a long, b long")
    else:
        found = (
            close.join(some.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(some.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(_similar_sets(percent), "a long, b long")
        )
    links = tables.save(found)
    tables.drop(close, wanted, some)
    return links


def near_duplicates(documents: DataFrame, similarity_percent: int = 80) -> DataFrame:
    """Group documents whose sets of five-word runs are similar.

    Needs ``doc_id`` (an integer) and ``text``; other columns are not read.
    Returns a row per document: ``doc_id``, ``n_shingles`` (the size of its
    set), ``component_id`` (the smallest ``doc_id`` that a chain of links
    reaches, its own included) and ``kept`` (whether it is that one).

    Two documents are linked if their sets' intersection is at least
    ``similarity_percent`` hundredths of their union.  A NULL text, or one
    without words, has an empty set, is linked with nothing and is kept.
    Rows that repeat a ``doc_id`` with the same text give equal rows; a NULL
    ``doc_id`` joins its group but never names it and is not kept."""
    spark = documents.sparkSession
    tables = RunTables(spark, "near-duplicates")
    percent = similarity_percent
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = tables.save(documents.mapInArrow(_signed_sets, "doc_id long, n_shingles long, class string, signature array<long>"))

    # A class is known by its smallest document from here on.
    classes = tables.save(
        signed.where("class is not null and doc_id is not null").groupBy("class")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    )
    keys = classes.select("id", "signature").mapInArrow(_chunk_keys(radius(percent / 100, INDEXED)), "key long, id long")
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("key", "first")
    members = tables.save(keys.join(shared, "key"))

    texts = documents.withColumnRenamed("doc_id", "id")
    links = _confirmed(
        members.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct(), classes, texts, percent, tables)
    asked = members.select("key", "id")
    pairs_before = math.inf
    for turn in itertools.count():
        found = tables.save(connected_components(links, tables))
        labelled = asked.join(found, asked["id"] == found["node"], "left").select("key", "id", F.coalesce("component", "id").alias("component"))
        open_keys = tables.save(
            labelled.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("key").agg(F.sum("n").alias("size"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count(F.lit(1)).alias("components"))
            .where("components > 1")
        )
        rows, pairs_left = open_keys.agg(F.sum("size"), F.sum(F.col("size") * F.col("size") - F.col("within")) / 2).first()
        if not rows:
            break
        left = tables.save(labelled.join(open_keys.select("key", "size"), "key"))
        # Groups of near copies melt down in a few rounds; pairs that stay
        # apart have to be compared one by one.
        last_round = pairs_left <= ROUND_GROWTH * rows or pairs_left > pairs_before / 2
        if last_round:
            slices = F.ceil(F.col("size") / SLICE_CLASSES)
            ids = tables.save(left.select("id").distinct())
            ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
            sized = _shared_sizes(classes.join(ids, "id", "left_semi"), texts.join(ids, "id", "left_semi"))
            signed_left = tables.save(left.join(sized, "id"))
            one = signed_left.withColumn("slice", F.pmod(F.xxhash64("id"), slices)).withColumnRenamed("id", "a")
            other = signed_left.select(
                "key", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"),
                F.col("id").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("component", "signature", "n_shingles", "n_shared")])
            pairs = one.join(other, ["key", "slice"]).where(
                F.expr("a < b and component != component_b") & _may_be_similar(percent)
                & (_distance("signature", "signature_b") <= radius(percent / 100, SYMBOLS))
                & _first_shared_key("signature", "signature_b", radius(percent / 100, INDEXED))).select("a", "b")
        else:
            centres = left.groupBy("key").agg(F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("centre"))
            pairs = left.join(centres, "key").where("component != centre.component").select(
                F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()
        more = _confirmed(pairs, classes, texts, percent, tables, dense=last_round)
        links = found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)
        if last_round:
            found = tables.save(connected_components(links, tables))
            break
        asked = left.select("key", "id")
        pairs_before = pairs_left

    groups = classes.join(found, classes["id"] == found["node"], "left").select("class", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(groups, "class", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"), similarity_percent=85)
