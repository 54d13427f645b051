"""Graph jobs against brute-force computations on the same edges."""

import os

import numpy as np
import pytest

from tarmac.operators.graph import connected_components, pagerank
from tarmac.plans import inputs
from tarmac.plans.network import flown_links, route_network_components


def numpy_pagerank(edges, damping=0.85, iters=3000):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[ix[s], ix[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        flow = np.zeros(n)
        has = out > 0
        flow += (r[has, None] * w[has] / out[has, None]).sum(axis=0)
        r = (1 - damping) / n + damping * (flow + r[~has].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_small_graph_with_a_sink(spark):
    edges = [("A", "B", 2.0), ("B", "C", 1.0), ("C", "A", 1.0), ("A", "C", 1.0), ("C", "D", 3.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    want = numpy_pagerank(edges)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-12)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6)


def test_hub_rank_on_flights(spark, data_dir):
    silver = inputs.silver(spark, os.path.join(data_dir, "sf0.001"))
    links = [(r.src, r.dst, r.weight) for r in flown_links(silver).collect()]
    got = {r.node: r.rank for r in pagerank(flown_links(silver)).collect()}
    want = numpy_pagerank(links)
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-6


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark, data_dir):
    silver = inputs.silver(spark, os.path.join(data_dir, "odd"))
    got = {r.airport_code: (r.component_id, r.component_size) for r in route_network_components(silver).collect()}
    pairs = [
        (r.origin_code, r.dest_code)
        for r in silver.select("origin_code", "dest_code").dropna().distinct().collect()
    ]
    roots = union_find(pairs)
    sizes = {}
    for x, root in roots.items():
        sizes[root] = sizes.get(root, 0) + 1
    assert got == {x: (root, sizes[root]) for x, root in roots.items()}


def test_components_small(spark):
    df = spark.createDataFrame([("B", "A"), ("C", "B"), ("X", "Y"), ("Z", "Z")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "X": "X", "Y": "X", "Z": "Z"}


def test_components_of_a_long_chain_and_a_hub(spark):
    """A chain of 200 nodes in shuffled order, a hub with 300 spokes, and a node linked to itself."""
    order = [(i * 77) % 200 for i in range(200)]
    pairs = list(zip(order, order[1:])) + [(1000, 1000 + i) for i in range(1, 301)] + [(5000, 5000)]
    df = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(200)}, **{1000 + i: 1000 for i in range(301)}, 5000: 5000}
