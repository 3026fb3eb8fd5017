"""Graph jobs against brute-force versions, learned models against held-out data."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from linepulse.operators.graph import component_sizes, connected_components, pagerank
from linepulse.plans import graphs, learning, traffic, recharges
from linepulse.sources.store import Store
from tests.conftest import duck, plan_text, rows_of


def union_find_groups(pairs):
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
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(members), len(members)) for members in groups.values() for x in members}


def brute_pagerank(edges, d=0.85, iters=2000):
    nodes = sorted({x for e in edges for x in e})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[ix[a], ix[b]] += 1.0
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        r = (1 - d) / n + d * (w.T @ share + dangling / n)
    return dict(zip(nodes, r))


def test_components_small_graph(spark):
    # made-up chain, star, self-loop and isolated pair
    pairs = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("h", "s1"), ("h", "s2"), ("h", "s3"), ("z", "z"),
             ("d", "a"), ("m", "n")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    got = {r[0]: (r[1], r[2]) for r in component_sizes(connected_components(edges)).collect()}
    assert got == union_find_groups(pairs + [("z", "z")])


def test_call_graph_components_match_union_find(spark, sf001):
    got = {r[0]: (r[1], r[2]) for r in graphs.call_graph_components(spark, sf001).collect()}
    pairs = [tuple(r) for r in graphs.call_edges(spark, sf001, "20240401", "20240630").distinct().collect()]
    assert got == union_find_groups(pairs)


def test_pagerank_matches_power_iteration(spark, sf0001):
    edges = graphs.call_edges(spark, sf0001, "20240401", "20240630")
    got = {r[0]: r[1] for r in pagerank(edges, tol=1e-12).collect()}
    want = brute_pagerank([tuple(r) for r in edges.collect()])
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-10


def test_pagerank_dangling_and_self_loops(spark):
    # made-up graph: a dangling sink, a self-loop and a weighted pair
    pairs = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "c"), ("c", "a"), ("d", "a")]
    got = {r[0]: r[1] for r in pagerank(spark.createDataFrame(pairs, "src string, dst string"), tol=1e-13).collect()}
    want = brute_pagerank(pairs + [])
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-11


def test_shared_identity_groups_match_union_find(spark, odd):
    got = {r[0]: (r[1], r[2]) for r in graphs.shared_identity_groups(spark, odd).collect()}
    subs = spark.read.parquet(f"{odd}/subscribers.parquet").select("msisdn", "numero_piece", "equipment_identity")
    rows = [r for r in subs.collect() if r[0] is not None]
    pairs = [(r[0], r[0]) for r in rows]
    for col in (1, 2):
        first = {}
        for r in rows:
            if r[col] is not None:
                pairs.append((first.setdefault(r[col], r[0]), r[0]))
    assert got == union_find_groups(pairs)


def test_multisim_classifier_beats_chance(spark, sf001, scratch_dir):
    store = Store(spark, scratch_dir)
    scored = learning.multisim_classifier(spark, sf001, store=store)
    assert scored.count() == spark.read.parquet(f"{sf001}/subscribers.parquet").select("msisdn").distinct().count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = store.read("multisim_classifier_metrics").first()["value"]
    assert auc >= 0.65


def test_subscriber_segments_cover_every_line(spark, sf001, scratch_dir):
    seg = learning.subscriber_segments(spark, sf001, store=Store(spark, scratch_dir))
    n = spark.read.parquet(f"{sf001}/subscribers.parquet").where("msisdn IS NOT NULL").select("msisdn").distinct().count()
    assert seg.count() == n and seg.select("msisdn").distinct().count() == n
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= set(range(6))


def test_approx_distinct_within_bounds(spark, sf001):
    got = dict(rows_of(traffic.approx_distinct_callers_daily(spark, sf001)))
    _, exact = duck(sf001, traffic.EXACT_DISTINCT_CALLERS_DAILY_SQL)
    assert set(got) == {r[0] for r in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n
    per_caller = dict(rows_of(traffic.approx_distinct_destinations_per_caller(spark, sf001)))
    _, exact = duck(sf001, traffic.APPROX_DISTINCT_DESTINATIONS_PER_CALLER_SQL)
    assert set(per_caller) == {r[0] for r in exact}
    for caller, n in exact:
        assert per_caller[caller] == n if n <= 100 else abs(per_caller[caller] - n) <= 0.1 * n


def test_approx_top_destinations_and_quantiles(spark, sf001):
    top = rows_of(traffic.approx_top_destinations(spark, sf001))
    _, exact = duck(sf001, traffic.EXACT_TOP_DESTINATIONS_SQL)
    assert sorted(top, key=str) == sorted([tuple(r) for r in exact], key=str)
    q = {r[0]: r[1:] for r in rows_of(recharges.approx_recharge_quantiles(spark, sf001))}
    amounts = {}
    for m, v in spark.read.parquet(f"{sf001}/recharges.parquet").where("montant IS NOT NULL").select(
            "marche", "montant").collect():
        amounts.setdefault(m, []).append(v)
    for market, values in amounts.items():
        values.sort()
        n = len(values)
        for est, frac in zip(q[market], (0.5, 0.9, 0.99)):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * n <= frac * n <= hi + 0.01 * n


def test_pagerank_moves_no_edges_between_iterations(spark, monkeypatch):
    plans, frame = [], type(spark.range(1))
    keep = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df: plans.append(plan_text(df, "simple")) or keep(df))
    edges = spark.createDataFrame([(str(i), str(i * i % 17)) for i in range(40)], "src string, dst string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pagerank(edges, tol=1e-2).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    steps = [plan for plan in plans if "max(CASE WHEN own#" in plan]
    assert steps and all(len(re.findall(r"hashpartitioning\(s#.*ENSURE_REQUIREMENTS", plan)) == 1 for plan in steps)
