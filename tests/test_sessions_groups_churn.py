"""Calling sessions, close groups and churn scores against SQL, plain Python and held-out lines."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from linepulse.plans import graphs, learning
from linepulse.operators.graph import core_numbers
from linepulse.sources.store import Store
from linepulse.streaming import sessions
from tests.conftest import assert_same_rows, check_against_sql, duck, rows_of
from tests.test_streaming import split_files


def test_sessions_match_reference_sql_after_a_restart(spark, sf0001, scratch_dir):
    files = split_files(os.path.join(sf0001, "voice_traffic.parquet"), os.path.join(scratch_dir, "all"), 5)
    source = os.path.join(scratch_dir, "voice")
    os.makedirs(source)
    store = Store(spark, os.path.join(scratch_dir, "store"))
    for part in (files[:2], files[2:], []):
        for file in part:
            os.link(file, os.path.join(source, os.path.basename(file)))
        found = sessions.stream_calling_sessions(spark, sf0001, store=store, source_path=source, max_files_per_trigger=1)
    assert_same_rows(rows_of(found), duck(sf0001, sessions.STREAM_CALLING_SESSIONS_SQL)[1])


def test_sessions_of_odd_rows(spark, odd, scratch_dir):
    check_against_sql(sessions.stream_calling_sessions(spark, odd, store=Store(spark, scratch_dir)), odd, sessions.STREAM_CALLING_SESSIONS_SQL)


def peeled(neighbours: dict) -> dict:
    """Core numbers by taking away the node with the fewest neighbours again and again."""
    left, cores, core = {node: set(others) for node, others in neighbours.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        core = cores[node] = max(core, len(left[node]))
        for other in left.pop(node):
            left[other].discard(node)
    return cores


def test_core_numbers_match_peeling(spark):
    draw = random.Random(8)
    neighbours = defaultdict(set)
    pairs = [(draw.randrange(60), draw.randrange(60)) for _ in range(300)] + [(0, i) for i in range(60, 200)] + [(i, i + 1) for i in range(200, 230)]
    for a, b in pairs:
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    edges = spark.createDataFrame([(a, b) for a, others in neighbours.items() for b in others], "u long, v long")
    assert dict(map(tuple, core_numbers(edges).collect())) == peeled(neighbours)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("k", [2, 5])
def test_close_groups_match_plain_python(spark, request, folder, k):
    source = request.getfixturevalue(folder)
    _, pairs = duck(source, """SELECT DISTINCT trim(caller_msisdn, ' ') AS a, trim(destination, ' ') AS b FROM voice_traffic
        WHERE day BETWEEN '20240401' AND '20240630' AND traffic_direction = 'SORTANT' AND traffic_type = 'VOIX' AND a != b""")
    neighbours = defaultdict(set)
    for a, b in pairs:
        neighbours[a].add(b)
        neighbours[b].add(a)
    cores, groups = peeled(neighbours), {}
    for start in sorted(node for node, core in cores.items() if core >= k):
        if start not in groups:
            group, rest = {start}, [start]
            while rest:
                new = {other for other in neighbours[rest.pop()] if cores[other] >= k} - group
                group |= new
                rest += new
            groups |= {node: (start, len(group)) for node in group}
    assert_same_rows(rows_of(graphs.close_calling_groups(spark, source, k=k)), [(node, core, *groups.get(node, (None, None))) for node, core in cores.items()])


def test_churn_scores_rank_held_out_lines(spark, sf001, scratch_dir):
    store = Store(spark, scratch_dir)
    rows = learning.churn_risk(spark, sf001, store=store).collect()
    _, active = duck(sf001, """WITH a AS (SELECT trim(caller_msisdn, ' ') AS n, day FROM voice_traffic UNION ALL SELECT trim(msisdn, ' '), day FROM data_traffic
                                         UNION ALL SELECT msisdn, day FROM recharges)
        SELECT n, (NOT bool_or(day BETWEEN '20240501' AND '20240630'))::INT FROM a WHERE n IN (SELECT msisdn FROM subscribers) GROUP BY n
        HAVING bool_or(day BETWEEN '20240201' AND '20240430')""")
    assert {row.msisdn: row.silent for row in rows} == dict(active) and len(rows) == len(active)
    held_out = [row for row in rows if row.msisdn[-1] in "01"]
    silent, others = ([row.score for row in held_out if row.silent == label] for label in (1, 0))
    area = sum((a > b) + (a == b) / 2 for a in silent for b in others) / (len(silent) * len(others))
    assert area >= 0.7
    assert abs(store.read("churn_risk_metrics").first()[0] - area) < 0.01


def test_churn_features_never_read_later_days(spark):
    rows = [("a", "20240301", "call", 2, 60.0), ("a", "20240420", "data", 1, 5.0), ("b", "20240501", "call", 9, 1.0), ("a", "20240502", "call", 9, 1.0)]
    found = learning.churn_features(spark.createDataFrame(rows, "msisdn string, day string, kind string, events long, volume double"), "20240201", "20240430").collect()
    assert [(r.msisdn, r.days, r.silence, r.call_events_90, r.call_days_30, r.data_volume_14) for r in found] == [("a", 2, 10, 2, 0, 5)]
