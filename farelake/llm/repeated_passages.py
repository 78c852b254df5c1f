"""Remove passages that an earlier document has already, byte for byte.

A window is a run of ``window`` bytes; each of its bytes goes if the window
also starts in a document with a smaller id.  Sorting all suffixes of a corpus
would find such windows, but needs many times its size.  Here equal windows
are grouped into blocks around anchors first, and only what blocks leave open
is sorted:

1. Each task hashes its texts' blocks into runs sorted by anchor.  Copies
   within a run are settled on the spot, so a passage of a million documents
   leaves a task once.  The runs are dealt out by anchor and merged: blocks
   that are equal throughout cover all documents but the first.
2. An anchor with several different blocks may still have windows in common,
   mostly at the ends of a copied passage.  These blocks are cut from their
   texts and sorted as suffixes that start at the anchor.  Tasks exchange them
   as front-coded sorted runs, and a loser tree merges the runs without
   comparing known prefixes again.  Neighbours that share the anchor's bytes
   form a group, whose windows are compared as they are.

An anchor in very many different blocks, such as a common phrase, would bring
them all to one task.  A sample of the texts tells such anchors.  Their blocks
are dealt out by content, and Spark finds the smallest document of each of
their windows by aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.anchored_blocks import anchored_blocks
from farelake.llm.suffix_merge import front_coded, merged_runs
from farelake.llm.text_hashing import byte_slices, mixed
from farelake.session import RunTables
from farelake.sources.tables import read_table

WINDOW = 50
GRAM = 20
#: Blocks that a task sorts at once, and text bytes per part of the merge.  A
#: task merges its parts one after the other.
RUN_BLOCKS = 400_000
PART_BYTES = 6 << 20
#: One document in so many is looked through for anchors in many blocks; those
#: found this often are dealt out by content, the most frequent first.
SAMPLED_SHARE = 4096
FREQUENT = 20
FREQUENT_ANCHORS = 100_000
#: Up to this many spans are sent to the texts; more meet them in a shuffle.
BROADCAST_SPANS = 500_000

_RUN_SCHEMA = "part int, doc_id long, begin long, finish long, anchors binary, contents binary, documents binary, starts binary, sizes binary"
_FOUND_SCHEMA = "doc_id long, begin long, finish long, anchor long, distance int"


def _planes(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compress well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _joined(documents: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Unite spans of a document that overlap or touch."""
    if not len(documents):
        return documents, begins, ends
    order = np.lexsort((begins, documents))
    documents, begins, ends = documents[order], begins[order], ends[order]
    new = np.ones(len(documents), dtype=bool)
    new[1:] = documents[1:] != documents[:-1]
    # The furthest end so far in the document, by a running maximum over both.
    base = (np.cumsum(new) - 1) * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + base) - base
    new[1:] |= begins[1:] > reach[:-1]
    first = np.flatnonzero(new)
    return documents[first], begins[first], reach[np.append(first[1:], len(documents)) - 1]


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """An even share of blocks for each part."""
    return (mixed(hashes.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _sorted_classes(anchors, contents, documents, starts):
    """Order by anchor, content and document; where a content begins, and
    each row's first document."""
    order = np.lexsort((starts, documents, contents, anchors.view(np.uint64)))
    anchors, contents, documents = anchors[order], contents[order], documents[order]
    new_anchor = np.ones(len(order), dtype=bool)
    new_anchor[1:] = anchors[1:] != anchors[:-1]
    new = new_anchor.copy()
    new[1:] |= contents[1:] != contents[:-1]
    return order, new_anchor, new, documents[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else documents


def _blocks(data: np.ndarray, offsets: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchored blocks, their anchors in 48 bits to save space.  Different
    anchors that become equal only cause a comparison more."""
    anchors, *rest = anchored_blocks(data, offsets, window, gram)
    return (mixed(anchors.view(np.uint64)) >> np.uint64(16)).view(np.int64), *rest


def _anchor_counts(window: int, gram: int):
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column("text")):
                found = np.unique(np.stack(_blocks(data, offsets, window, gram)[:2]), axis=1)
                anchors, n = np.unique(found[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(n)], names=["anchor", "n"])

    return counts


def _frequent_anchors(known: DataFrame, window: int, gram: int) -> np.ndarray:
    """Anchors in very many different blocks, by a sample.  Which ones they
    are decides who compares their blocks, not what is found."""
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("anchors")), F.lit(SAMPLED_SHARE)) == 0)
    counts = sample.select("text").mapInArrow(_anchor_counts(window, gram), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= FREQUENT).orderBy(F.desc("n"), "anchor").limit(FREQUENT_ANCHORS)
    return np.array([r["anchor"] for r in frequent.collect()], dtype=np.int64)


def _block_runs(window: int, gram: int, parts: int, frequent: np.ndarray):
    names = ["part", "doc_id", "begin", "finish", "anchors", "contents", "documents", "starts", "sizes"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * 5

    def run(blocks: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        anchors, contents, documents, starts, sizes = (np.concatenate(x) for x in zip(*blocks))
        order, _, _, first = _sorted_classes(anchors, contents, documents, starts)
        anchors, contents, documents, starts, sizes = (x[order] for x in (anchors, contents, documents, starts, sizes))
        copied = documents > first
        covered = _joined(documents[copied], starts[copied], starts[copied] + (sizes[copied] >> 8) + window - 1)
        n = len(covered[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array((covered[0] % parts).astype(np.int32)), *map(pa.array, covered), *[pa.nulls(n, pa.binary())] * 5], names=names)
        anchors, contents, documents, starts, sizes = (x[~copied] for x in (anchors, contents, documents, starts, sizes))
        part = _part_of(np.where(np.isin(anchors, frequent), contents, anchors), parts)
        order = np.argsort(part, kind="stable")
        part, anchors, contents, documents, starts, sizes = (x[order] for x in (part, anchors, contents, documents, starts, sizes))
        bounds = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        rows = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            steps = np.diff(anchors[a:b], prepend=0)
            rows.append([int(part[a]), None, None, None, *map(_planes, (steps, contents[a:b], documents[a:b], starts[a:b], sizes[a:b]))])
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types], names=names)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, data, offsets in byte_slices(batch.column("text")):
                anchors, contents, rows, starts, sizes, distances = _blocks(data, offsets, window, gram)
                if len(anchors):
                    waiting.append((anchors, contents, ids[first + rows], starts - offsets[rows], sizes << 8 | distances))
                    n += len(anchors)
                if n >= RUN_BLOCKS:
                    yield from run(waiting)
                    waiting, n = [], 0
        if waiting:
            yield from run(waiting)

    return runs


def _found(documents, begins, ends, anchors=None, distances=None) -> pa.RecordBatch:
    n = len(documents)
    return pa.RecordBatch.from_arrays(
        [pa.array(documents, pa.int64()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64()),
         pa.nulls(n, pa.int64()) if anchors is None else pa.array(anchors, pa.int64()),
         pa.nulls(n, pa.int32()) if distances is None else pa.array(distances, pa.int32())],
        names=["doc_id", "begin", "finish", "anchor", "distance"])


def _all_found(found: Iterator[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches([_found([], [], []), *found])


_RUN_COLUMNS = ("anchors", "contents", "documents", "starts", "sizes")


def _merged_blocks(window: int, frequent: np.ndarray):
    def merged(part: pa.Table) -> pa.Table:
        covered = part.filter(part.column("doc_id").is_valid())
        columns = [part.column(c).drop_null() for c in _RUN_COLUMNS]
        runs = [[_from_planes(value.as_buffer()) for value in row] for row in zip(*columns)]
        found = [_found(*(covered.column(c).to_numpy() for c in ("doc_id", "begin", "finish")))]
        return _all_found([*found, *merged_part(runs)] if runs else found)

    def merged_part(runs: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for run in runs:
            run[0] = np.cumsum(run[0])
        anchors, contents, documents, starts, sizes = (np.concatenate(x) for x in zip(*runs))
        runs.clear()
        order, new_anchor, new, first = _sorted_classes(anchors, contents, documents, starts)
        anchors, documents, starts, sizes = (x[order] for x in (anchors, documents, starts, sizes))
        copied = documents > first
        ends = starts + (sizes >> 8) + window - 1
        yield _found(*_joined(documents[copied], starts[copied], ends[copied]))
        group = np.cumsum(new_anchor) - 1
        several = ((np.bincount(group[new]) > 1)[group] | np.isin(anchors, frequent)) & ~copied
        yield _found(documents[several], starts[several], ends[several], anchors[several], sizes[several] & 0xFF)

    return merged


def _suffix_runs(parts: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_part: dict[int, list[tuple[bytes, bytes, int, int]]] = {}
            for doc_id, text, blocks in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("blocks")):
                data = text.as_py().encode()
                begins, ends, anchors, distances = (blocks.values.field(c).to_numpy() for c in ("begin", "finish", "anchor", "distance"))
                middles = begins + distances
                for part, begin, middle, end in zip(_part_of(anchors, parts).tolist(), begins.tolist(), middles.tolist(), ends.tolist()):
                    by_part.setdefault(part, []).append((data[middle:end], data[begin:middle], doc_id, begin))
            rows = []
            for part, entries in by_part.items():
                entries.sort()
                suffixes, lefts, documents, begins = zip(*entries)
                shared, rests = front_coded(suffixes)
                rows.append({"part": part, "shared": bytes(shared), "lengths": bytes(map(len, rests)), "rests": b"".join(rests),
                             "left_lengths": bytes(map(len, lefts)), "lefts": b"".join(lefts),
                             "documents": _planes(np.array(documents)), "begins": _planes(np.array(begins))})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in _SUFFIX_COLUMNS)]))

    return runs


_SUFFIX_COLUMNS = ("shared", "lengths", "rests", "left_lengths", "lefts", "documents", "begins")


def _entries(row: dict) -> Iterator[tuple[int, bytes, tuple[bytes, int, int]]]:
    at = left_at = 0
    rests, lefts = row["rests"], row["lefts"]
    documents, begins = _from_planes(row["documents"]).tolist(), _from_planes(row["begins"]).tolist()
    for shared, length, left_length, document, begin in zip(row["shared"], row["lengths"], row["left_lengths"], documents, begins):
        yield shared, rests[at:at + length], (lefts[left_at:left_at + left_length], document, begin)
        at += length
        left_at += left_length


def _group_spans(group: list[tuple[bytes, int, int]], window: int) -> Iterator[tuple[int, int, int]]:
    """Windows of a group's blocks that a smaller document has."""
    first: dict[bytes, int] = {}
    for block, document, _ in group:
        for k in range(len(block) - window + 1):
            key = block[k:k + window]
            if first.setdefault(key, document) > document:
                first[key] = document
    for block, document, begin in group:
        for k in range(len(block) - window + 1):
            if first[block[k:k + window]] < document:
                yield document, begin + k, begin + k + window


def _merged_suffixes(window: int, gram: int):
    def merged(part: pa.Table) -> pa.Table:
        return _all_found(merged_part([_entries(row) for row in part.select(_SUFFIX_COLUMNS).to_pylist()]))

    def merged_part(runs: list[Iterator]) -> Iterator[pa.RecordBatch]:
        spans: list[tuple[int, int, int]] = []
        group: list[tuple[bytes, int, int]] = []
        for shared, suffix, (left, document, begin) in merged_runs(runs):
            if shared < gram and group:
                if len(group) > 1:
                    spans += _group_spans(group, window)
                group = []
            group.append((left + suffix, document, begin))
            if len(spans) > 100_000:
                yield _found(*_joined(*np.array(spans).T))
                spans = []
        spans += _group_spans(group, window)
        if spans:
            yield _found(*_joined(*np.array(spans).T))

    return merged


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, blocks in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("blocks")):
                data = text.as_py().encode()
                begins, ends = (blocks.values.field(c).to_numpy().tolist() for c in ("begin", "finish"))
                places = [k for begin, end in zip(begins, ends) for k in range(begin, end - window + 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([data[k:k + window] for k in places], pa.binary()), pa.array([doc_id] * len(places), pa.int64()), pa.array(places, pa.int64())],
                    names=["window", "doc_id", "begin"])

    return windows


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans, of which one passage has many, as few."""
    for batch in batches:
        spans = batch.column("spans")
        rows, begins, ends = _joined(spans.value_parent_indices().to_numpy(), *(spans.flatten().field(c).to_numpy() for c in ("begin", "finish")))
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        united = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(begins), pa.array(ends)], names=["begin", "finish"]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), united], names=["doc_id", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [[], [], [], [], []]
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode()
            kept, removed, n, at = [], 0, 0, 0
            if spans.is_valid:
                begins, ends = (spans.values.field(c).to_numpy() for c in ("begin", "finish"))
                for begin, end in zip(begins.tolist(), ends.tolist()):
                    kept.append(data[at:begin])
                    removed, n, at = removed + end - begin, n + 1, end
            kept.append(data[at:])
            rest = b"".join(kept)
            for column, value in zip(columns, (len(data), removed, n, hashlib.sha256(rest).hexdigest(), rest)):
                column.append(value)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Texts without the bytes of windows that start in a smaller ``doc_id`` too.

    Needs ``doc_id`` and ``text``; other columns are not read.  Texts count as
    UTF-8 bytes and are judged as they came, not by what is left of others.
    Returns a row per document row: ``doc_id, n_bytes, n_removed, n_spans``
    (removed runs), ``kept_sha256`` and ``kept``, the remaining bytes, which
    may begin or end within a character.  A NULL text is empty; a text shorter
    than a window loses nothing, nor does one without a ``doc_id``.  Rows that
    repeat a ``doc_id`` must repeat its text.  ``window`` may be up to 100."""
    spark = documents.sparkSession
    tables = RunTables(spark, "repeated-passages")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = documents.where("doc_id is not null and text is not null")
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // PART_BYTES))
    frequent = _frequent_anchors(known, window, gram)
    runs = known.mapInArrow(_block_runs(window, gram, parts, frequent), _RUN_SCHEMA)
    found = tables.save(runs.groupBy("part").applyInArrow(_merged_blocks(window, frequent), _FOUND_SCHEMA))

    def texts_with(blocks: DataFrame) -> DataFrame:
        blocks = blocks.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "finish", "anchor", "distance")).alias("blocks"))
        return known.join(blocks, "doc_id").select("doc_id", "text", "blocks")

    left_open, spans = found.where("anchor is not null"), [found.where("anchor is null").select("doc_id", "begin", "finish")]
    if len(frequent):
        chosen = F.broadcast(spark.createDataFrame([(int(a),) for a in frequent], "anchor long"))
        windows = tables.save(texts_with(left_open.join(chosen, "anchor", "left_semi")).mapInArrow(_windows(window), "window binary, doc_id long, begin long"))
        first = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        spans.append(windows.join(first, "window").where("doc_id > first").select("doc_id", "begin", (F.col("begin") + window).alias("finish")))
        left_open = left_open.join(chosen, "anchor", "left_anti")
    suffixes = texts_with(left_open).mapInArrow(_suffix_runs(parts), "part int, " + ", ".join(f"{c} binary" for c in _SUFFIX_COLUMNS))
    spans.append(tables.save(suffixes.groupBy("part").applyInArrow(_merged_suffixes(window, gram), _FOUND_SCHEMA)).select("doc_id", "begin", "finish"))
    spans = tables.save(reduce(DataFrame.unionByName, spans).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "finish")).alias("spans"))
                       .mapInArrow(_united, "doc_id long, spans array<struct<begin: long, finish: long>>"))
    n_spans = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    spans = F.broadcast(spans) if n_spans <= BROADCAST_SPANS else spans
    return documents.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages of 50 bytes or more."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).drop("kept")
