"""Graph analytics over the zone flow graph.

Vertices are the zone ids that occur in silver; an edge ``u -> v`` carries
the number of trips from u to v.  The edge table is an aggregate whose size
is bounded by the square of the zone count, whatever the trip volume, and
each algorithm iterates DataFrame joins and aggregations over it.  Lineage
is cut with ``checkpoint()`` every few rounds, so plans stay small (planning
time grows quickly with plan depth) and a lost executor recomputes at most
one block of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flow_edges(silver: DataFrame) -> DataFrame:
    """``src, dst, weight``: trips per (PULocationID, DOLocationID)."""
    return silver.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )


def flow_vertices(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 2000,
             block: int = 4) -> DataFrame:
    """Weighted PageRank: ``id, rank``.

    rank(v) = (1 - d) / N + d * (sum over u -> v of rank(u) * w(u, v) / out(u)
    + sum over dangling u of rank(u) / N).  Power iteration until the L1
    change over a block of rounds is below ``tol``; the error left is then
    at most d / (1 - d) times that change.  Ranks sum to 1.

    The mass of dangling zones is spread evenly by renormalising each round:
    with ranks summing to 1 it equals (1 - sum of base + damped inflow) / N,
    so each round references the previous ranks once and plans grow linearly
    between checkpoints.  The sum runs over the vertex rows, one per zone."""
    edges = edges.checkpoint(eager=True)
    vertices = flow_vertices(edges).checkpoint(eager=True)
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("rank", F.lit(None).cast("double"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")).checkpoint(eager=True)
    ranks = vertices.withColumn("rank", F.lit(1.0 / n)).checkpoint(eager=True)
    base = (1.0 - damping) / n
    everyone = Window.partitionBy()
    rounds = 0
    while rounds < max_rounds:
        prev = ranks
        for _ in range(block):
            # The rank vector has one row per zone: it is broadcast to the
            # links, and the inflow back to the vertices.
            inflow = F.broadcast(ranks).join(links, ranks["id"] == links["src"]).groupBy(
                F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            partial = vertices.join(F.broadcast(inflow), "id", "left").select(
                "id", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("r")
            )
            ranks = partial.select(
                "id", (F.col("r") + (F.lit(1.0) - F.sum("r").over(everyone)) / F.lit(float(n))).alias("rank")
            )
        ranks = ranks.checkpoint(eager=True)
        rounds += block
        change = ranks.join(prev.withColumnRenamed("rank", "old"), "id").agg(
            F.sum(F.abs(F.col("rank") - F.col("old")))
        ).first()[0]
        if change is None or change < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {max_rounds} rounds")


def undirected_links(edges: DataFrame, min_trips: int = 1) -> DataFrame:
    """Pairs ``a < b`` whose trips in both directions total at least
    ``min_trips``; self-loops link nothing."""
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"), "weight"
    )
    return pairs.groupBy("a", "b").agg(F.sum("weight").alias("weight")).where(F.col("weight") >= F.lit(float(min_trips)))


def _both_ways_with_self(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Directed ``a -> b`` links in both directions, plus a self-link per
    vertex weighted by its strongest link (0 for an isolated vertex), so a
    vertex's own label reaches it through the same join as its neighbours'."""
    both = links.select("a", "b", "weight").union(
        links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")
    )
    strongest = both.groupBy("a").agg(F.max("weight").alias("weight"))
    selfs = vertices.join(strongest, vertices["id"] == strongest["a"], "left").select(
        F.col("id").alias("a"), F.col("id").alias("b"), F.coalesce(F.col("weight"), F.lit(0.0)).alias("weight")
    )
    return both.unionByName(selfs).checkpoint(eager=True)


def connected_components(vertices: DataFrame, links: DataFrame, block: int = 5, max_rounds: int = 10_000) -> DataFrame:
    """``id, component``: the smallest id reachable from each vertex, by
    min-label propagation over undirected links until no label changes."""
    both = _both_ways_with_self(vertices, links)
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    rounds = 0
    while rounds < max_rounds:
        prev = labels
        for _ in range(block):
            labels = labels.join(both, labels["id"] == both["a"]).groupBy(F.col("b").alias("id")).agg(
                F.min("label").alias("label")
            )
        labels = labels.checkpoint(eager=True)
        rounds += block
        changed = labels.join(prev.withColumnRenamed("label", "old"), "id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        if not changed:
            return labels.select("id", F.col("label").alias("component"))
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def modularity_links(links: DataFrame) -> DataFrame:
    """Undirected links re-weighted by how far their trips exceed what the
    two zones' total trips predict, ``w - k_a * k_b / 2m`` (the modularity
    gain of putting them together); only links above expectation are kept.
    The degree table has one row per zone."""
    both = links.select("a", "weight").union(links.select(F.col("b").alias("a"), "weight"))
    degree = both.groupBy("a").agg(F.sum("weight").alias("k"))
    total = links.agg(F.sum("weight")).scalar()
    ka = degree.select(F.col("a"), F.col("k").alias("ka"))
    kb = degree.select(F.col("a").alias("b"), F.col("k").alias("kb"))
    gained = links.join(F.broadcast(ka), "a").join(F.broadcast(kb), "b").select(
        "a", "b", (F.col("weight") - F.col("ka") * F.col("kb") / (F.lit(2.0) * total)).alias("weight")
    )
    return gained.where(F.col("weight") > 0)


def label_propagation(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``id, community``: weighted label propagation.  Each round every zone
    takes the label carrying the most trip weight among its neighbours and
    itself (its own label weighs as much as its strongest link; ties go to
    the smaller label); zones without links keep their own id.  It ends when
    the labels are as after an earlier round: settled, or going in a circle."""
    both = _both_ways_with_self(vertices, links)
    labels = vertices.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    pick = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("label").asc())
    seen = set()
    while True:
        state = labels.agg(F.sum(F.xxhash64("id", "label").cast("decimal(38,0)"))).first()[0]
        if state in seen:
            break
        seen.add(state)
        scored = labels.join(both, labels["id"] == both["a"]).groupBy(F.col("b").alias("id"), "label").agg(
            F.sum("weight").alias("score")
        )
        labels = scored.withColumn("_r", F.row_number().over(pick)).where("_r = 1").select("id", "label").checkpoint(eager=True)
    return labels.select("id", F.col("label").alias("community"))
