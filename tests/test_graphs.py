"""Graph operators against pinned sample values and brute-force versions."""

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from lakeworks.operators import graph
from lakeworks.plans import graphs
from tests.compare import duck


def sample_edges(spark):
    return spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 4)], "src long, dst long")


def test_sample_graph_pinned_values(spark):
    edges = sample_edges(spark)
    ranks = {r["vertex_id"]: r["pagerank"] for r in graph.pagerank(edges).collect()}
    expected = {1: 1.231742543509, 2: 0.855277013933, 3: 1.057703428625, 4: 0.855277013933}
    for v, pr in expected.items():
        assert ranks[v] == pytest.approx(pr, abs=1e-9)
    comps = {r["vertex_id"]: r["component_id"] for r in graph.connected_components(edges).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 1}
    tris = {r["vertex_id"]: r["triangle_count"] for r in graph.triangle_count(edges).collect()}
    assert tris == {1: 1, 2: 1, 3: 1, 4: 0}


def test_parse_odd_lines(spark):
    # Made-up edge lines covering every parsing rule.
    lines = spark.createDataFrame(
        [(" 1 , 2 ",), ("# comment",), ("",), ("   ",), (" # x",), ("3,4,2.5",), ("5",), ("a,6",),
         ("7,8,x",), ("9,10,1,2",), ("11,11",), ("1,2",)], "line string")
    parsed = graph.parse_edge_lines(lines).collect()
    ok = sorted((r["src"], r["dst"], r["weight"]) for r in parsed if r["ok"])
    assert ok == [(1, 2, 1.0), (1, 2, 1.0), (3, 4, 2.5), (11, 11, 1.0)]
    assert sum(1 for r in parsed if not r["ok"]) == 6


def python_edges(tables_dir):
    out = []
    skipped = 0
    for (line,) in duck(tables_dir).execute("SELECT line FROM edge_lines").fetchall():
        t = line.strip()
        if not line or line.startswith("#"):
            continue
        parts = [p.strip() for p in line.split(",")]
        try:
            if len(parts) not in (2, 3):
                raise ValueError
            s, d = int(parts[0]), int(parts[1])
            if len(parts) == 3:
                float(parts[2])
            out.append((s, d))
        except ValueError:
            skipped += 1
    return out, skipped


def components_by_hand(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in list(parent)}


def test_components_and_summary_by_hand(spark, small_dir):
    edges, skipped = python_edges(small_dir)
    comp = components_by_hand(edges)
    got = {r["vertex_id"]: r["component_id"] for r in
           graph.connected_components(graphs.edges_of(spark, small_dir)).collect()}
    assert got == comp
    summary = graphs.graph_summary(spark, small_dir).first()
    assert (summary["vertices"], summary["edges"], summary["components"], summary["skipped_lines"]) == (
        len(comp), len(edges), len(set(comp.values())), skipped)
    sizes = {r["component_id"]: (r["vertices"], r["edges"])
             for r in graphs.component_sizes(spark, small_dir).collect()}
    expected = defaultdict(lambda: [0, 0])
    for v, c in comp.items():
        expected[c][0] += 1
    for s, _ in edges:
        expected[comp[s]][1] += 1
    assert sizes == {c: tuple(v) for c, v in expected.items()}


def test_triangles_by_hand(spark, small_dir):
    edges, _ = python_edges(small_dir)
    adj = defaultdict(set)
    verts = set()
    for s, d in edges:
        verts.update((s, d))
        if s != d:
            adj[s].add(d)
            adj[d].add(s)
    expected = {v: 0 for v in verts}
    for v in verts:
        nb = sorted(adj[v])
        expected[v] = sum(1 for i, a in enumerate(nb) for b in nb[i + 1:] if b in adj[a])
    got = {r["vertex_id"]: r["triangle_count"] for r in graphs.triangle_count(spark, small_dir).collect()}
    assert got == expected


def test_shortest_paths_by_hand(spark, small_dir):
    edges, _ = python_edges(small_dir)
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    dist = {1: 0}
    queue = deque([1])
    while queue:
        v = queue.popleft()
        for w in out[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    got = {r["vertex_id"]: r["distance"] for r in graphs.shortest_paths(spark, small_dir).collect()}
    assert got == dist


def test_many_sources_share_one_traversal(spark):
    edges = [(v, (v * 7 + k) % 150) for v in range(150) for k in (1, 5)] + [(200, 201), (149, 300)]
    out = defaultdict(set)
    for s, d in edges:
        out[s].add(d)
    expected = set()
    sources = [*range(0, 140, 2), 300, 999]
    for source in sources[:-1]:
        queue, dist = deque([source]), {source: 0}
        while queue:
            v = queue.popleft()
            for w in out[v] - dist.keys():
                dist[w] = dist[v] + 1
                queue.append(w)
        expected |= {(source, v, d) for v, d in dist.items()}
    df = spark.createDataFrame(edges, "src long, dst long")
    assert set(map(tuple, graph.shortest_paths(df, [*sources, 0]).collect())) == expected
    assert graph.shortest_paths(df, []).collect() == []
    chain = spark.createDataFrame([(k, k + 1) for k in range(14)], "src long, dst long")
    assert {r["distance"] for r in graph.shortest_paths(chain, [0]).collect()} == set(range(15))


def test_links_of_a_hub_lie_in_several_partitions(spark):
    edges = [(0, v) for v in range(1, 400)] + [(v, 0) for v in range(1, 400, 3)] + [(v, v + 1) for v in range(1, 60)]
    df = spark.createDataFrame(edges, "src long, dst long")
    links, cuts = graph.cut_links(df.withColumn("k", F.lit(1)), 6)
    held = links.where("src = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(held) > 1 and max(r["count"] for r in held) < 399 and [r["src"] for r in cuts.collect()] == [0]
    ranks = {r["vertex_id"]: r["pagerank"] for r in graph.pagerank(df, partitions=6).collect()}
    assert ranks == pytest.approx(pagerank_by_hand(edges), abs=1e-9)


def pagerank_by_hand(edges, tol=0.001, reset=0.15):
    verts = {v for e in edges for v in e}
    outs = defaultdict(list)
    for s, d in edges:
        outs[s].append(d)
    rank = {v: reset for v in verts}
    delta = dict(rank)
    while True:
        got = defaultdict(float)
        sent = False
        for v in verts:
            if delta[v] > tol and outs[v]:
                sent = True
                for d in outs[v]:
                    got[d] += delta[v] / len(outs[v])
        if not sent:
            break
        delta = {v: (1 - reset) * got.get(v, 0.0) for v in verts}
        for v in verts:
            rank[v] += delta[v]
    total = sum(rank.values())
    return {v: r * len(verts) / total for v, r in rank.items()}


def test_graph_job_by_hand(spark, small_dir):
    edges, _ = python_edges(small_dir)
    expected = pagerank_by_hand(edges)
    comp = components_by_hand(edges)
    rows = graphs.graph_analytics_job(spark, small_dir).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert r["pagerank"] == pytest.approx(expected[r["vertex_id"]], rel=1e-9)
        assert r["component_id"] == comp[r["vertex_id"]]
