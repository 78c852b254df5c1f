"""Cluster vectors around centroids, exactly and repeatably.

Components are whole numbers, and in any dimension few different ones occur.
So every round first looks up what can happen: a table with the squared
difference of each occurring value and each centroid, dimension by dimension.
A vector's distances are then sums of table rows.  Sums of whole numbers do
not depend on their order, so every run finds the same clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import RunTables
from farelake.sources.tables import read_table

SCALE = 1024
#: Components count as at most this much, so that distances fit in 64 bits.
LARGEST = 1 << 27

_BLOCK_SCHEMA = "ids array<bigint>, codes binary, code_bytes int, occurring binary, sizes binary"
_RESULT = "cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors: which values occur in each dimension, and for each
    component its value's place among those of all dimensions."""
    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        numbers = np.clip(np.floor(SCALE * numbers), -LARGEST, LARGEST).astype(np.int64)
        occurring, places = zip(*(np.unique(column, return_inverse=True) for column in numbers.T))
        sizes = np.array([len(values) for values in occurring])
        codes = np.stack(places) + (np.cumsum(sizes) - sizes)[:, None]
        width = 2 if codes.max() < 1 << 16 else 4
        ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([codes.astype(f"<u{width}").tobytes()], pa.binary()), pa.array([width], pa.int32()),
             pa.array([np.concatenate(occurring).astype("<i8").tobytes()], pa.binary()), pa.array([sizes.astype("<i4").tobytes()], pa.binary())],
            names=["ids", "codes", "code_bytes", "occurring", "sizes"])


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block its ids, each vector's cluster and distance, and the
    codes and values that its components are made of."""
    for k in range(batch.num_rows):
        codes, width, occurring, sizes = (batch.column(c)[k].as_py() for c in ("codes", "code_bytes", "occurring", "sizes"))
        occurring, sizes = np.frombuffer(occurring, dtype="<i8"), np.frombuffer(sizes, dtype="<i4")
        codes = np.frombuffer(codes, dtype=f"<u{width}").reshape(len(sizes), -1)
        table = (occurring[:, None] - np.repeat(centroids.T, sizes, axis=0)) ** 2
        distances = np.zeros((codes.shape[1], len(centroids)), dtype=np.int64)
        for places in codes:
            distances += table[places]
        clusters = distances.argmin(axis=1)
        yield batch.column("ids")[k].values, clusters, distances[np.arange(len(clusters)), clusters], codes, occurring


def _sums(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for _, clusters, _, codes, occurring in _assigned(batch, centroids):
                for cluster in np.unique(clusters):
                    chosen = clusters == cluster
                    members[cluster] += chosen.sum()
                    totals[cluster] += occurring[codes[:, chosen]].sum(axis=1)
        cluster, dimension = np.indices(totals.shape)
        columns = (cluster.ravel(), dimension.ravel(), totals.ravel(), np.repeat(members, totals.shape[1]))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["cluster", "dimension", "total", "members"])

    return sums


def _distances(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, clusters, nearest, _, _ in _assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(clusters, pa.int32()), pa.array(nearest)], names=["id", "cluster", "distance"])

    return distances


def centroid_clusters(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3,
                      id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of moving centroids.

    A component x counts as ``floor(1024 * x)``, and beyond 2**27 as that.
    The vectors whose id and ``seed`` have the smallest SHA-256 are the first
    centroids, numbered in that order; rows that repeat an id may be several.
    A round assigns vectors to the nearest centroid, ties to the smaller
    number, and moves each centroid that has any to the floor of their mean.

    Vectors that are NULL, hold a NULL or a non-finite number or have another
    length than ``dimensions`` are left out; repeated rows count each.  Returns
    per vector its id, ``cluster``, ``distance`` (squared, as all of these),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and
    over all) and ``centroid_sha256``, of the centroid's components as text.
    Without any vector there are no rows."""
    spark = vectors.sparkSession
    tables = RunTables(spark, "clusters")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.size("vector") == dimensions).where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    blocks = tables.save(rows.mapInArrow(_coded, _BLOCK_SCHEMA))

    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    if not first:
        return spark.createDataFrame([], f"{id_column} long, {_RESULT}")
    centroids = np.clip(np.floor(SCALE * np.array([r["vector"] for r in first])), -LARGEST, LARGEST).astype(np.int64)
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster long, dimension long, total long, members long")
        moved = centroids.copy()
        # One row per centroid and dimension.
        for cluster, dimension, total, members in sums.groupBy("cluster", "dimension").agg(
                F.sum(F.col("total").cast("decimal(38,0)")), F.sum("members")).collect():
            if members:
                moved[cluster, dimension] = int(total) // members
        if (moved == centroids).all():
            break
        centroids = moved

    found = tables.save(blocks.mapInArrow(_distances(centroids), "id long, cluster int, distance long"))
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = spark.createDataFrame(
        [(k, inertia[k], sum(inertia.values()), ",".join(map(str, centroids[k].tolist()))) for k in inertia],
        "cluster int, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))


def embedding_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in eight clusters."""
    return centroid_clusters(read_table(spark, data_dir, "embeddings"))
