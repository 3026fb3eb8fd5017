"""Streaming jobs equal their batch counterparts whatever the arrival order and restarts."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq

from linepulse.plans import care, locations, traffic
from linepulse.sources.store import Store
from linepulse.streaming import jobs
from tests.conftest import assert_same_rows, duck, rows_of


def split_files(table_path: str, out_dir: str, parts: int, seed: int = 7, by_day: bool = False) -> list[str]:
    """Write the table as several Parquet files; random row order, or one file per day in order."""
    table = pq.read_table(table_path)
    os.makedirs(out_dir, exist_ok=True)
    if by_day:
        days = sorted(set(table.column("day").to_pylist()), key=lambda d: (d is None, d))
        chunks = [table.filter(_eq(table, d)) for d in days]
    else:
        order = list(range(table.num_rows))
        random.Random(seed).shuffle(order)
        shuffled = table.take(order)
        size = -(-table.num_rows // parts)
        chunks = [shuffled.slice(i * size, size) for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(out_dir, f"part-{i:05d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _eq(table, day):
    import pyarrow.compute as pc
    col = table.column("day")
    return pc.is_null(col) if day is None else pc.fill_null(pc.equal(col, day), False)


def test_stream_calls_by_network_matches_batch_with_restart(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "voice")
    files = split_files(os.path.join(sf001, "voice_traffic.parquet"), os.path.join(scratch_dir, "all"), 6)
    os.makedirs(src)
    for f in files[:3]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    store = Store(spark, os.path.join(scratch_dir, "store"))
    jobs.stream_calls_by_network(spark, sf001, store=store, source_path=src, max_files_per_trigger=1)
    for f in files[3:]:  # the restart picks up only the files that arrived since
        os.link(f, os.path.join(src, os.path.basename(f)))
    got = jobs.stream_calls_by_network(spark, sf001, store=store, source_path=src, max_files_per_trigger=2)
    assert_same_rows(rows_of(got), rows_of(traffic.calls_by_network(spark, sf001)))
    # each run compacted the latest values; a run with nothing new reads the last snapshot
    snapshots = store.partition_values("stream_calls_by_network_current", "upto")
    batches = store.partition_values("stream_calls_by_network", "batch_id")
    assert len(snapshots) == 2 and max(map(int, snapshots)) == max(map(int, batches))
    idle = jobs.stream_calls_by_network(spark, sf001, store=store, source_path=src, max_files_per_trigger=2)
    assert_same_rows(rows_of(idle), rows_of(got))
    assert store.partition_values("stream_calls_by_network_current", "upto") == snapshots


def test_stream_dominant_location_matches_batch(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "loc")
    split_files(os.path.join(sf001, "locations.parquet"), src, 5)
    got = jobs.stream_dominant_location(spark, sf001, store=Store(spark, os.path.join(scratch_dir, "s")),
                                        source_path=src, max_files_per_trigger=1)
    want = locations.dominant_location_day(spark, sf001, "20240101", "20240630")
    assert_same_rows(rows_of(got), rows_of(want))


def test_stream_daily_recharges_matches_sql(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "rech")
    split_files(os.path.join(odd, "recharges.parquet"), src, 4)
    got = jobs.stream_daily_recharges(spark, odd, store=Store(spark, os.path.join(scratch_dir, "s")),
                                      source_path=src, max_files_per_trigger=1)
    _, want = duck(odd, jobs.STREAM_DAILY_RECHARGES_SQL)
    assert_same_rows(rows_of(got), want)


def test_stream_voice_with_watermark_drops_late_rows(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "byday")
    split_files(os.path.join(sf001, "voice_traffic.parquet"), src, 0, by_day=True)
    store = Store(spark, os.path.join(scratch_dir, "s"))
    got = jobs.stream_voice_with_watermark(spark, sf001, store=store, source_path=src, max_files_per_trigger=20)
    _, want = duck(sf001, jobs.STREAM_VOICE_WITH_WATERMARK_SQL)
    assert_same_rows(rows_of(got), want)
    late = store.read("stream_voice_with_watermark_late")
    assert late.count() > 0


def test_stream_dedup_voice_keeps_each_distinct_row_once(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "v")
    split_files(os.path.join(odd, "voice_traffic.parquet"), src, 4)
    got = jobs.stream_dedup_voice(spark, odd, store=Store(spark, os.path.join(scratch_dir, "s")),
                                  source_path=src, max_files_per_trigger=1)
    want = spark.read.parquet(os.path.join(odd, "voice_traffic.parquet")).distinct()
    assert_same_rows(rows_of(got), rows_of(want))


def test_stream_care_interactions_any_arrival_order(spark, sf001, scratch_dir):
    calls = os.path.join(scratch_dir, "calls")
    links = os.path.join(scratch_dir, "links")
    split_files(os.path.join(sf001, "care_calls.parquet"), calls, 3, seed=1)
    split_files(os.path.join(sf001, "case_links.parquet"), links, 3, seed=2)
    got = jobs.stream_care_interactions(spark, sf001, store=Store(spark, os.path.join(scratch_dir, "s")),
                                        calls_path=calls, links_path=links, max_files_per_trigger=1)
    want = care.build_care_interactions(*care.care_inputs(spark, sf001)).select(*jobs.STREAM_INTERACTION_COLUMNS)
    assert_same_rows(rows_of(got), rows_of(want))
