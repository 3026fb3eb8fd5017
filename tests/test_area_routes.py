"""Usual routes between areas against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from linepulse.operators.sequences import frequent_sequences
from linepulse.plans.locations import usual_area_routes
from tests.conftest import duck


def plain_sequences(visits, least: int) -> dict:
    """Grow each frequent sequence by every item and look for it in all visits of every key."""
    by_key = defaultdict(set)
    for key, item, moment in visits:
        by_key[key].add((moment, item))
    items = {item for _, item, _ in visits}

    def follows(seen, sequence):
        last = None
        for item in sequence:
            last = min((moment for moment, at in seen if at == item and (last is None or moment > last)), default=None)
            if last is None:
                return False
        return True

    found, rest = {}, [((item,), list(by_key)) for item in items]
    while rest:
        sequence, keys = rest.pop()
        keys = [key for key in keys if follows(by_key[key], sequence)]
        if len(keys) >= least:
            if len(sequence) > 1:
                found[sequence] = len(keys)
            rest += [((*sequence, item), keys) for item in items if item != sequence[-1]]
    return found


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_routes_match_plain_python(spark, request, folder):
    source = request.getfixturevalue(folder)
    _, visits = duck(source, """SELECT trim(msisdn, ' ') AS m, trim(ca_cr_commune, ' ') AS a, day || slot FROM locations
        WHERE day BETWEEN '20240101' AND '20240630' AND slot IN ('day', 'night') AND m IS NOT NULL AND a IS NOT NULL""")
    least = max(5, -(-len({line for line, _, _ in visits}) // 100))
    rows = usual_area_routes(spark, source).collect()
    found = {tuple(row.route): row.lines for row in rows}
    assert len(found) == len(rows) and found == plain_sequences(visits, least)


def test_sequences_return_and_need_later_moments(spark):
    # made-up visits: a, b, a for three keys; the fourth has both at once
    visits = [(key, item, moment) for key in range(3) for moment, item in enumerate("aba")] + [(3, "a", 0), (3, "b", 0), (3, "b", 0)]
    frame = spark.createDataFrame(visits, "key long, item string, moment long")
    found = {"".join(row.sequence): row["keys"] for row in frequent_sequences(frame, 2).collect()}
    assert found == {"ab": 3, "ba": 3, "aba": 3}
    assert frequent_sequences(frame.limit(0), 1).count() == 0
