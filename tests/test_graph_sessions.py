"""Graph jobs, gap sessions and per-group samples against brute-force versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict, deque

from pyspark.sql import functions as F

from shopflat.operators.sampling import sample_per_group
from shopflat.operators.sessions import gap_sessions
from shopflat.plans.extract import classified_records
from shopflat.plans.graph import accepted_flight_edges, airport_reachability, route_graph_components
from shopflat.sources.tables import read_shop_records


def _bfs_pairs(edges):
    graph = defaultdict(set)
    for a, b in edges:
        graph[a].add(b)
    out = {}
    for src in list(graph):
        seen, queue = {src: 0}, deque([src])
        while queue:
            node = queue.popleft()
            for nxt in graph.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        for dst, hops in seen.items():
            if dst != src:
                out[(src, dst)] = hops
    return out


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_graph_jobs_match_brute_force(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    edges_df = accepted_flight_edges(classified_records(read_shop_records(spark, tables)))
    edges = [(r.from_airport, r.to_airport) for r in edges_df.collect()]
    reach = {(r.from_airport, r.to_airport): r.min_hops
             for r in airport_reachability(edges_df).collect()}
    assert reach == _bfs_pairs(edges)
    comps = {r.airport: r.component for r in route_graph_components(edges_df).collect()}
    assert comps == _components(edges)


def test_graph_on_small_hand_built_edges(spark):
    # made-up airport codes; includes a self-loop, a cycle and case variants
    edges = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("D", "D"), ("x", "X"), ("E", "F")]
    df = spark.createDataFrame(edges, "from_airport string, to_airport string")
    reach = {(r.from_airport, r.to_airport): r.min_hops for r in airport_reachability(df).collect()}
    assert reach == _bfs_pairs(edges)
    comps = {r.airport: r.component for r in route_graph_components(df).collect()}
    assert comps == _components(edges)


def _sessions(rows, gap):
    per_key = defaultdict(list)
    for key, t in rows:
        if t is not None:
            per_key[key].append(t)
    out = Counter()
    for key, times in per_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out[(key, start, prev, n)] += 1
                start, n = t, 0
            prev = t
            n += 1
        out[(key, start, prev, n)] += 1
    return out


def test_gap_sessions_match_sorted_walk(spark):
    gap = 30 * 60 * 1000
    # made-up agencies and instants: exact-gap neighbours, repeats, nulls and one busy key
    rows = [("HOT", i * 7 * 60 * 1000) for i in range(200)]
    rows += [("A", 0), ("A", gap), ("A", 2 * gap + 1), ("A", 2 * gap + 1), ("A", None)]
    rows += [("B", 5 * gap - 1), ("B", 5 * gap), ("B", 10 * gap)]
    rows += [("HOT", 10_000 * gap + k) for k in (0, gap, 2 * gap + 1)]
    df = spark.createDataFrame(rows, "pospcc string, ms long")
    got = Counter((r.pospcc, r.session_start_ms, r.session_end_ms, r.searches)
                  for r in gap_sessions(df, "pospcc", F.col("ms"), gap).collect())
    assert got == _sessions(rows, gap)


def test_sample_per_group_sizes_and_membership(spark):
    rows = [(f"id{i}", "BIG") for i in range(500)] + [(f"s{i}", "SMALL") for i in range(7)]
    rows += [("dup", "DUP")] * 60
    df = spark.createDataFrame(rows, "shopid string, reject_reason string")
    sample = sample_per_group(df, ["reject_reason"], 50, seed=3).collect()
    counts = Counter(r.reject_reason for r in sample)
    assert counts == {"BIG": 50, "SMALL": 7, "DUP": 50}
    assert all((r.shopid, r.reject_reason) in set(rows) for r in sample)
    again = sample_per_group(df, ["reject_reason"], 50, seed=3).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, sample))
