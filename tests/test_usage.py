"""Plans valid on the day of a call, and estimates of reach against exact counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linepulse.plans import usage
from linepulse.sources.store import Store
from tests.conftest import assert_same_rows, check_against_sql, duck, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_calls_have_the_plan_of_their_day(spark, request, folder):
    source = request.getfixturevalue(folder)
    check_against_sql(usage.calls_with_valid_plan(spark, source), source, usage.CALLS_WITH_VALID_PLAN_SQL)


def test_intervals_match_a_nested_loop(spark):
    draw = random.Random(3)
    day = lambda: f"20{draw.randrange(22, 25)}{draw.randrange(1, 13):02}{draw.randrange(1, 29):02}"
    intervals = sorted({(draw.choice("abc"), day()) for _ in range(120)})
    events = [(i, draw.choice(["a", "b", "c", "d", None]), draw.choice([day(), "20211231", "20991231", None])) for i in range(500)]
    found = usage.with_valid_interval(spark.createDataFrame(events, "i int, key string, day string"), "key", "day",
                                      spark.createDataFrame([(k, d, f"{k}{d}") for k, d in intervals], "key string, valid_from string, plan string"), ["plan"])
    expected = []
    for i, key, at in events:
        last = max((d for k, d in intervals if k == key and at and d <= at), default=None)
        expected.append((i, key, at, last, last and f"{key}{last}"))
    assert_same_rows(rows_of(found), expected)


def test_known_starts_spare_a_run_over_the_intervals(spark):
    columns = "key string, valid_from string, plan string"
    events = spark.createDataFrame([("a", "20240210"), ("a", "20240401"), (None, "20240401")], "key string, day string")
    starts = spark.createDataFrame([("20240131",), ("20240229",), (None,)], "day string")
    unread = spark.createDataFrame([("a", "20240131", "x")], columns).withColumn("valid_from", F.raise_error(F.lit("read")).cast("string"))
    usage.with_valid_interval(events, "key", "day", unread, ["plan"], starts)
    # Of intervals that begin on the same day the greatest counts, and those without a start never do.
    intervals = spark.createDataFrame([("a", "20240131", "x"), ("a", "20240229", "z"), ("a", "20240229", "y"), ("a", None, "w")], columns)
    for given in (starts, None):
        found = usage.with_valid_interval(events, "key", "day", intervals, ["plan"], given)
        assert_same_rows(rows_of(found), [("a", "20240210", "20240131", "x"), ("a", "20240401", "20240229", "z"), (None, "20240401", None, None)])


def test_no_starts_leave_all_events(spark):
    none = spark.createDataFrame([], "key string, valid_from string, plan string")
    found = usage.with_valid_interval(spark.createDataFrame([("a", "20240210")], "key string, day string"), "key", "day", none, ["plan"])
    assert rows_of(found) == [("a", "20240210", None, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reach_is_close_to_exact_counts(spark, request, scratch_dir, folder):
    source = request.getfixturevalue(folder)
    _, seen = duck(source, """SELECT DISTINCT day, trim(caller_msisdn, ' ') FROM voice_traffic
                              WHERE traffic_direction = 'SORTANT' AND traffic_type = 'VOIX' AND caller_msisdn IS NOT NULL""")
    sets = usage.month_and_weekend_sets() | {"never": ["19990101"]}
    callers = {name: {caller for day, caller in seen if day in days} for name, days in sets.items()}
    store = Store(spark, scratch_dir)
    rows = usage.caller_reach_by_day_set(spark, source, sets, store).collect()
    assert len(rows) == 36
    for row in rows:
        either, both = callers[row.set_a] | callers[row.set_b], callers[row.set_a] & callers[row.set_b]
        assert abs(row.seen_in_either - len(either)) <= 0.05 * len(either)
        assert abs(row.seen_in_both - len(both)) <= 0.05 * len(either)
