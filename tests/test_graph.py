"""Graph algorithms against brute force: PageRank against a direct linear
solve, components against union-find, on graphs built here and on the small
tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import types as T

from farelake.operators import graph as G
from farelake.plans.context import TripTables

EDGE_SCHEMA = T.StructType([T.StructField("src", T.IntegerType()), T.StructField("dst", T.IntegerType()),
                            T.StructField("weight", T.DoubleType())])


def exact_pagerank(edges, d=0.85):
    ids = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for s, t, x in edges:
        w[ix[s], ix[t]] += x
    out = w.sum(1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {v: r[ix[v]] for v in ids}


def _check_pagerank(spark, edges_df):
    got = {r["id"]: r["rank"] for r in G.pagerank(edges_df).collect()}
    want = exact_pagerank([tuple(r) for r in edges_df.collect()])
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-6


def test_pagerank_with_dangling_zone_and_self_loop(spark):
    # 4 has no outgoing trips; 3 has a self-loop.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (3, 4, 1.0), (1, 4, 1.0)]
    _check_pagerank(spark, spark.createDataFrame(edges, EDGE_SCHEMA))


def test_pagerank_on_small_tables(spark, small_dir):
    _check_pagerank(spark, G.flow_edges(TripTables(spark, small_dir).silver))


def union_find(vertices, links):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


@pytest.mark.parametrize("min_trips", [1, 2, 3])
def test_components_match_union_find(spark, min_trips):
    edges = [(1, 2, 1.0), (2, 1, 1.0), (3, 4, 1.0), (5, 5, 9.0), (6, 7, 2.0), (7, 8, 3.0), (9, 6, 1.0)]
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    got = {r["id"]: r["component"] for r in
           G.connected_components(G.flow_vertices(df), G.undirected_links(df, min_trips)).collect()}
    totals = {}
    for s, t, w in edges:
        if s != t:
            key = (min(s, t), max(s, t))
            totals[key] = totals.get(key, 0) + w
    links = [k for k, w in totals.items() if w >= min_trips]
    vertices = {e[0] for e in edges} | {e[1] for e in edges}
    assert got == union_find(vertices, links)


def test_communities_cover_every_zone_once(spark, small_dir):
    edges = G.flow_edges(TripTables(spark, small_dir).silver)
    vertices = G.flow_vertices(edges)
    comm = G.label_propagation(vertices, G.modularity_links(G.undirected_links(edges)))
    rows = comm.collect()
    assert len(rows) == vertices.count() == len({r["id"] for r in rows})


def test_two_dense_groups_are_two_communities(spark):
    # Made-up flows: zones 1-3 and 4-6 trade heavily inside their group and
    # once across it.
    edges = [(a, b, 10.0) for a in (1, 2, 3) for b in (1, 2, 3) if a != b]
    edges += [(a, b, 10.0) for a in (4, 5, 6) for b in (4, 5, 6) if a != b] + [(3, 4, 1.0)]
    df = spark.createDataFrame(edges, EDGE_SCHEMA)
    comm = {r["id"]: r["community"] for r in
            G.label_propagation(G.flow_vertices(df), G.modularity_links(G.undirected_links(df))).collect()}
    assert comm[1] == comm[2] == comm[3]
    assert comm[4] == comm[5] == comm[6]
    assert comm[1] != comm[4]
