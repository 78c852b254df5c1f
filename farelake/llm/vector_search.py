"""Exact top-k inner-product search by tiled matrix products.

Queries and candidates are packed into blocks of rows.  Every block of
queries meets every block of candidates once, as one matrix product; each
product keeps only its ``k`` best candidates per query.  The short lists are
merged per query: within each task first, then after one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farelake.sources.tables import read_table

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
SCALE = 256

_BLOCK_SCHEMA = "dimensions int, ids binary, width int, components binary"


def _packed_block(ids: np.ndarray, components: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    ids, components = ids[order], components[order]
    largest = int(np.abs(components).max(initial=0))
    width = next(w for w in (1, 2, 4, 8) if largest < 1 << (8 * w - 1) or w == 8)
    return pa.RecordBatch.from_arrays(
        [pa.array([components.shape[1]], pa.int32()), pa.array([ids.astype("<i8").tobytes()], pa.binary()),
         pa.array([width], pa.int32()), pa.array([components.astype(f"<i{width}").tobytes()], pa.binary())],
        names=["dimensions", "ids", "width", "components"])


def _blocks(rows_per_block: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            lengths = batch.column("dimensions").to_numpy()
            ids = batch.column("id").to_numpy()
            vectors = batch.column("vector")
            for dimensions in np.unique(lengths):
                chosen = np.flatnonzero(lengths == dimensions)
                values = vectors.take(pa.array(chosen)).flatten().to_numpy(zero_copy_only=False).reshape(len(chosen), dimensions)
                parts = waiting.setdefault(int(dimensions), [])
                parts.append((ids[chosen], np.floor(SCALE * values.astype(float)).astype(np.int64)))
                if sum(len(p[0]) for p in parts) >= rows_per_block:
                    all_ids, rows = (np.concatenate(x) for x in zip(*parts))
                    whole = len(all_ids) // rows_per_block * rows_per_block
                    for k in range(0, whole, rows_per_block):
                        yield _packed_block(all_ids[k:k + rows_per_block], rows[k:k + rows_per_block])
                    waiting[int(dimensions)] = [(all_ids[whole:], rows[whole:])]
        for parts in waiting.values():
            all_ids, rows = (np.concatenate(x) for x in zip(*parts))
            if len(all_ids):
                yield _packed_block(all_ids, rows)

    return blocks


def _unpacked(ids: bytes, width: int, dimensions: int, components: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype="<i8")
    return ids, np.frombuffer(components, dtype=f"<i{width}").reshape(len(ids), dimensions)


def _products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact integer products, in floating point while sums stay exact."""
    largest = one.shape[1] * int(np.abs(one.astype(np.int64)).max(initial=0)) * int(np.abs(other.astype(np.int64)).max(initial=0))
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return one.astype(kind) @ other.astype(kind).T


def _best_per_id(ids: np.ndarray, scores: np.ndarray, axis: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising ``ids`` without repeats, and the largest of each one's scores."""
    distinct, starts = np.unique(ids, return_index=True)
    return (ids, scores) if len(distinct) == len(ids) else (distinct, np.maximum.reduceat(scores, starts, axis=axis))


def _side(rows: int, block: int) -> int:
    """Into how many parts a side of the grid is dealt: the root of its number
    of blocks.  So the copies sent grow more slowly than the products made."""
    return math.isqrt(max(rows - 1, 0) // block) + 1


def _best_of_tiles(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, queries = _unpacked(row["query_ids"], row["query_width"], row["dimensions"], row["query_components"])
                ids, candidates = _unpacked(row["ids"], row["width"], row["dimensions"], row["components"])
                query_ids, scores = _best_per_id(query_ids, _products(queries, candidates), axis=0)
                ids, scores = _best_per_id(ids, scores, axis=1)
                # One more than k, as the query's own id may be among them.
                reach = min(k + 1, len(ids))
                least = np.partition(scores, len(ids) - reach, axis=1)[:, len(ids) - reach]
                found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for query_id, line, limit in zip(query_ids, scores, least):
                    at = np.flatnonzero(line >= limit)
                    at = at[ids[at] != query_id]
                    # ids rise within a block, so a stable sort leaves ties to the smaller.
                    at = at[np.argsort(-line[at], kind="stable")[:k]]
                    found.append((np.full(len(at), query_id), ids[at], line[at].astype(np.int64)))
                columns = [np.concatenate(x) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["query_id", "vec_id", "score"])

    return best


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` ids with the largest inner product for each query id.

    ``is_query`` selects the queries among the rows; it may use any column.
    A component x counts as ``floor(256 * x)``, and scores are exact 64-bit
    integers.  A row never matches itself, nor another row with its id.  If
    several rows share an id, it is one query and one match, and the largest
    score between any of the rows counts.
    Vectors that are NULL or hold a NULL or a non-finite number take no part,
    and vectors of different lengths are not compared.  Returns ``query_id,
    rank`` (from 1)``, vec_id, score``; ties go to the smaller id, and a query
    with fewer candidates has fewer rows."""
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    size = rows.agg(F.count(F.lit(1)).alias("candidates"), F.count_if("is_query").alias("queries")).first()
    columns, lanes = _side(size["candidates"], CANDIDATE_BLOCK), _side(size["queries"], QUERY_BLOCK)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)).where(sound)
    rows = rows.withColumn("dimensions", F.size("vector"))
    queries = rows.where("is_query").select("id", "dimensions", "vector").mapInArrow(_blocks(QUERY_BLOCK), _BLOCK_SCHEMA)
    candidates = rows.select("id", "dimensions", "vector").mapInArrow(_blocks(CANDIDATE_BLOCK), _BLOCK_SCHEMA)

    # Candidate blocks are dealt over the columns of a grid and query blocks over
    # its lanes; each block goes to every cell of its own column or lane.
    queries = queries.select(
        "dimensions", F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("components").alias("query_components"),
        F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int").alias("lane"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("column"))
    candidates = candidates.select(
        "*", F.pmod(F.xxhash64("ids"), F.lit(columns)).cast("int").alias("column"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    tiles = candidates.join(queries, ["dimensions", "column", "lane"])
    lists = tiles.mapInArrow(_best_of_tiles(k), "query_id long, vec_id long, score long")
    # Rows that share an id can lie in different blocks.
    lists = lists.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth id."""
    return top_k_search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
