"""Stored-table round trips and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linepulse.plans import  recharges, traffic
from linepulse.sources.store import Store
from linepulse.sources.tables import MissingColumnsError, read_table
from tests.conftest import plan_text, rows_of


def _data_files(path):
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def test_overwrite_round_trip_codec_and_file_count(spark, sf0001, scratch_dir):
    store = Store(spark, scratch_dir)
    df = spark.read.parquet(os.path.join(sf0001, "recharges.parquet"))
    assert store.overwrite(df, "t", codec="gzip") == df.count()
    assert store.overwrite(df, "t", codec="gzip", num_files=1) == df.count()
    files = _data_files(store.path("t"))
    assert len(files) == 1 and ".gz." in files[0]
    assert sorted(rows_of(store.read("t")), key=str) == sorted(rows_of(df), key=str)
    store.overwrite(df, "z")
    assert all(".zstd." in f for f in _data_files(store.path("z")))


def test_partition_overwrite_touches_only_given_days(spark, sf0001, scratch_dir):
    store = Store(spark, scratch_dir)
    df = spark.read.parquet(os.path.join(sf0001, "recharges.parquet"))
    store.overwrite(df, "p", partition_by=["day"])
    one_day = df.where(F.col("day") == "20240402")
    store.overwrite_partitions(one_day, "p", ["day"])
    store.overwrite_partitions(one_day, "p", ["day"])
    assert store.read("p", df.schema).count() == df.count()


def test_missing_columns_fail_before_running(spark, sf0001):
    with pytest.raises(MissingColumnsError):
        read_table(spark, sf0001, "recharges", ["msisdn", "no_such_column"])


def test_period_filters_reach_the_scan(spark, sf0001):
    plan = plan_text(traffic.calls_by_destination(spark, sf0001))
    assert "PushedFilters: [IsNotNull(day), IsNotNull(traffic_direction), IsNotNull(traffic_type), " \
           "GreaterThanOrEqual(day,20240401), LessThanOrEqual(day,20240630)" in plan
    assert "ReadSchema: struct<caller_msisdn:string,nombre:string,destination:string," in plan


def test_top_k_limits_rows_before_the_shuffle(spark, sf0001):
    plan = plan_text(traffic.top_destinations(spark, sf0001), "simple")
    lines = [ln for ln in plan.splitlines() if "WindowGroupLimit" in ln or "Exchange hashpartitioning(msisdn" in ln]
    kinds = ["limit" if "WindowGroupLimit" in ln else "exchange" for ln in lines]
    # printed top-down: final limit, then the exchange, then the partial limit below it
    assert kinds[:3] == ["limit", "exchange", "limit"], lines
