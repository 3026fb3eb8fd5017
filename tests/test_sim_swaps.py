"""SIM-swap alerts against SQL: after restarts, with late records and odd rows."""

from __future__ import annotations

import os
import random
import re
from datetime import datetime, timedelta

import pytest

from linepulse.sources.schemas import VOICE_TRAFFIC
from linepulse.sources.store import Store
from linepulse.streaming.sim_swaps import STREAM_SIM_SWAP_ALERTS_SQL, handset_uses, stream_sim_swap_alerts, swaps
from tests.conftest import assert_same_rows, check_against_sql, duck, plan_text, rows_of


def days_of(spark, source: str, target: str, cuts: list[str]) -> list[str]:
    """Write the call records of ``source`` to one file for each span of days, in their order."""
    voice = spark.read.schema(VOICE_TRAFFIC).parquet(source)
    files = []
    for start, end in zip(["", *cuts], [*cuts, "~"]):
        voice.where((voice.day >= start) & (voice.day < end)).coalesce(1).write.parquet(f"{target}/{start or 'first'}")
        folder = f"{target}/{start or 'first'}"
        files += [os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")]
    for age, file in enumerate(reversed(files)):
        os.utime(file, (1_700_000_000 - age * 60,) * 2)
    return files


def test_alerts_match_reference_sql_after_restarts(spark, sf001, scratch_dir):
    files = days_of(spark, os.path.join(sf001, "voice_traffic.parquet"), os.path.join(scratch_dir, "days"),
                    ["20240110", "20240111", "20240215", "20240401", "20240402", "20240620"])
    source = os.path.join(scratch_dir, "voice")
    os.makedirs(source)
    store = Store(spark, os.path.join(scratch_dir, "store"))
    want = duck(sf001, STREAM_SIM_SWAP_ALERTS_SQL)[1]
    so_far = set()
    for part in (files[:3], files[3:5], [], files[5:]):
        for file in part:
            os.link(file, os.path.join(source, os.path.basename(file)))
        found = rows_of(stream_sim_swap_alerts(spark, sf001, store=store, source_path=source, max_files_per_trigger=1, ended=False))
        assert so_far <= set(map(tuple, found)) <= set(map(tuple, want))
        so_far = set(map(tuple, found))
    found = stream_sim_swap_alerts(spark, sf001, store=store, source_path=source)
    assert_same_rows(rows_of(found), want)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_alerts_of_one_batch(spark, request, folder, scratch_dir):
    source = request.getfixturevalue(folder)
    check_against_sql(stream_sim_swap_alerts(spark, source, store=Store(spark, scratch_dir)), source, STREAM_SIM_SWAP_ALERTS_SQL)


def test_limits_of_the_window(spark):
    # made-up calls of one line
    start = datetime(2024, 3, 1, 12)
    calls = [("A", start), ("B", start), ("C", start + timedelta(days=30)), ("A", start + timedelta(days=30)),
             ("B", start + timedelta(days=60, microseconds=1)), ("D", start + timedelta(days=95))]
    rows = [(" 1 ", handset, "", "1", "1", "", "SORTANT", "VOIX", at, at.strftime("%Y%m%d")) for handset, at in calls]
    found = swaps(handset_uses(spark.createDataFrame(rows, VOICE_TRAFFIC), 3), 30).collect()
    assert [(r.equipment_identity, r.previous_handset, r.previous_seen) for r in found] == [("C", "A", start)]


def test_alerts_wait_for_late_records(spark, scratch_dir):
    # made-up calls of one line; the record of the 9th comes late and takes the alert of the 10th back before it is given
    def stream(*records, ended=False):
        rows = [("1", handset, "", "1", "1", "", "SORTANT", "VOIX", datetime(2024, 3, day), f"202403{loaded:02}") for handset, day, loaded in records]
        if rows:
            spark.createDataFrame(rows, VOICE_TRAFFIC).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/voice")
        found = stream_sim_swap_alerts(spark, scratch_dir, store=Store(spark, f"{scratch_dir}/store"), source_path=f"{scratch_dir}/voice", ended=ended)
        return sorted((r.equipment_identity, r.event_time.day, r.previous_handset) for r in found.collect())

    assert stream(("A", 1, 1), ("B", 10, 10)) == []
    assert stream(ended=True) == [("B", 10, "A")]
    assert stream(("B", 9, 12), ended=True) == [("B", 9, "A")]
    assert stream(("C", 14, 14)) == [("B", 9, "A")]
    assert stream(ended=True) == [("B", 9, "A"), ("C", 14, "B")]


def test_alerts_match_a_nested_loop(spark):
    # made-up calls of a few lines, many at the same time or twice
    draw = random.Random(5)
    times = [datetime(2024, 3, 1) + timedelta(minutes=20 * draw.randrange(400)) for _ in range(60)]
    uses = [(draw.choice("12"), draw.choice("ABCDEF"), draw.choice(times)) for _ in range(150)]
    expected = []
    for line, handset, at in set(uses):
        span = [(seen, other) for who, other, seen in uses if who == line and at - timedelta(days=1) <= seen < at]
        if span and handset not in {other for _, other in span}:
            last = max(seen for seen, _ in span)
            expected.append((line, handset, at, min(other for seen, other in span if seen == last), last))
    assert len(expected) > 10
    found = swaps(spark.createDataFrame(uses, "msisdn string, equipment_identity string, event_time timestamp_ntz"), 1)
    assert_same_rows(rows_of(found), expected)


def test_uses_are_read_once_and_a_busy_line_is_split(spark, sf0001):
    voice = spark.read.schema(VOICE_TRAFFIC).parquet(os.path.join(sf0001, "voice_traffic.parquet"))
    plan = plan_text(swaps(handset_uses(voice, 3), 30), "simple")
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert "hashpartitioning(msisdn" in plan and not re.search(r"hashpartitioning\(msisdn#\d+, \d+\)", plan)
