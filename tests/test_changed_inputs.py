"""Stored outputs follow their inputs, and edges of numbers, times and groups count as defined."""

from __future__ import annotations

import datetime
import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from linepulse.functions.cleaning import as_number
from linepulse.operators.graph import component_sizes, connected_components
from linepulse.plans import care, cohorts
from linepulse.sources.store import Store
from linepulse.streaming import jobs
from tests.conftest import assert_same_rows, duck, rows_of


def test_only_decimal_numbers_are_read(spark):
    texts = ["NaN", "Infinity", "2d", "3.5f", "0x1p3", "", "x", None, " 2 ", "3.5", "-1", "1e2"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in rows.orderBy("i").select(as_number("t")).collect()]
    assert got == [None] * 8 + [2.0, 3.5, -1.0, 100.0]


@pytest.mark.parametrize("pairs", [[(2, 5), (5, 4), (4, 3), (3, 1)], None])
def test_long_chains_are_one_component(spark, pairs):
    if pairs is None:
        labels = list(range(1, 201))
        random.Random(4).shuffle(labels)
        pairs = list(zip(labels, labels[1:]))
    got = sorted(tuple(r) for r in component_sizes(connected_components(spark.createDataFrame(pairs, "src long, dst long"))).collect())
    nodes = sorted({n for pair in pairs for n in pair})
    assert got == [(n, 1, len(nodes)) for n in nodes]


def test_repeat_calls_end_after_exactly_a_week(spark, scratch_dir):
    start = datetime.datetime(2024, 4, 1, 8, 0, 0, 500_000)
    week, step = datetime.timedelta(days=7), datetime.timedelta(microseconds=1)
    rows = [("a", "770000001", start), ("b", "770000001", start + week), ("c", "770000002", start), ("d", "770000002", start + week + step)]
    spark.createDataFrame(rows, "activityid string, phonenumber string, actualstart timestamp").write.parquet(f"{scratch_dir}/care_calls.parquet")
    assert [r[0] for r in care.repeat_care_callers(spark, scratch_dir).collect()] == ["770000001"]


def test_cohort_tables_are_overwritten(spark, sf0001, scratch_dir):
    store = Store(spark, scratch_dir)
    for job in (cohorts.cohort_active_4g, cohorts.cohort_wallet_grade):
        first = sorted(rows_of(job(spark, sf0001, store=store)), key=str)
        assert first and sorted(rows_of(job(spark, sf0001, store=store)), key=str) == first
        assert store.read(job.__name__).count() == len(first)


def test_on_time_calls_of_one_load_day_in_several_batches(spark, sf001, scratch_dir):
    table = pq.read_table(os.path.join(sf001, "voice_traffic.parquet"))
    table = table.filter(pc.is_in(table["day"], pa.array(["20240409", "20240410"])))
    ahead = table.slice(0, 1).set_column(table.schema.get_field_index("event_time"), table.schema.field("event_time"),
                                         pa.array([datetime.datetime(2024, 6, 1)], table.schema.field("event_time").type))
    table = pa.concat_tables([ahead, table])
    folder = f"{scratch_dir}/loads"
    os.makedirs(folder)
    size = -(-table.num_rows // 6)
    for i in range(6):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i,) * 2)
    os.makedirs(f"{scratch_dir}/all")
    pq.write_table(table, f"{scratch_dir}/all/voice_traffic.parquet")
    store = Store(spark, f"{scratch_dir}/store")
    got = jobs.stream_voice_with_watermark(spark, sf001, store=store, source_path=folder, max_files_per_trigger=1)
    _, want = duck(f"{scratch_dir}/all", jobs.STREAM_VOICE_WITH_WATERMARK_SQL)
    assert_same_rows(rows_of(got), want)
