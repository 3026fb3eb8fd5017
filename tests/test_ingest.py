"""Ingestion: declared schemas, quarantine accounting and idempotent day loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linepulse.sources import ingest
from linepulse.sources.store import Store
from linepulse.sources.tables import MissingColumnsError
from tests.conftest import assert_same_rows, duck, rows_of


def test_ingest_voice_traffic_accounts_for_every_row(spark, odd, scratch_dir):
    store = Store(spark, scratch_dir)
    clean = ingest.ingest_voice_traffic(spark, odd, store=store)
    assert [f.dataType.simpleString() for f in clean.schema.fields][3:5] == ["double", "double"]
    quarantine = store.read(ingest.VOICE_QUARANTINE)
    assert quarantine.columns == ingest.VOICE_TRAFFIC.names + ["reason"]
    total = spark.read.parquet(os.path.join(odd, "voice_traffic.parquet")).count()
    assert clean.count() + quarantine.count() == total
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    _, want = duck(odd, ingest.INGEST_VOICE_TRAFFIC_SQL)
    assert_same_rows(rows_of(clean), want)


def test_rejected_rows_are_kept_as_read(spark, sf0001, scratch_dir):
    row = spark.read.parquet(os.path.join(sf0001, "voice_traffic.parquet")).limit(1).withColumns(
        {"caller_msisdn": F.lit(" 770000001"), "nombre": F.lit("1"), "dureeappel": F.lit("60")})
    days = ["", "2024-04-01", "20240431", "20240401"]  # made up for this test; only the last one is a day
    raw = row.withColumn("day", F.explode(F.array(*map(F.lit, days)))).unionByName(
        row.withColumns({"day": F.lit("20240401"), "caller_msisdn": F.lit(" ")}))
    raw.write.parquet(f"{scratch_dir}/voice_traffic.parquet")
    store = Store(spark, f"{scratch_dir}/store")
    clean = ingest.ingest_voice_traffic(spark, scratch_dir, store=store)
    assert [(r.day, r.caller_msisdn, r.nombre) for r in clean.collect()] == [("20240401", "770000001", 1.0)]
    kept = store.read(ingest.VOICE_QUARANTINE).select(*raw.columns)
    assert_same_rows(rows_of(kept), rows_of(raw.where("day != '20240401' or caller_msisdn = ' '")))


def test_a_day_holds_one_file_when_small(spark, sf001, scratch_dir):
    store = Store(spark, scratch_dir)
    clean = ingest.ingest_voice_traffic(spark, sf001, store=store)
    assert len(store.read(ingest.VOICE_CLEAN).inputFiles()) == clean.select("day").distinct().count()


def test_a_day_emptied_in_the_source_is_emptied_in_the_table(spark, sf0001, scratch_dir):
    store = Store(spark, scratch_dir)
    voice = ingest.read_declared(spark, os.path.join(sf0001, "voice_traffic.parquet"), ingest.VOICE_TRAFFIC, "v")
    for day in ("20240401", "20240402"):
        assert ingest.load_day(spark, voice, store, "daily", day) > 0
    assert ingest.load_day(spark, voice.where("day != '20240401'"), store, "daily", "20240401") == 0
    got = store.read("daily", ingest.VOICE_TRAFFIC).select(*ingest.VOICE_TRAFFIC.names)
    assert_same_rows(rows_of(got), rows_of(voice.where("day = '20240402'")))


def test_ingest_fails_on_missing_column(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "voice_traffic.parquet")
    spark.read.parquet(os.path.join(sf0001, "voice_traffic.parquet")).drop("nombre").write.parquet(path)
    with pytest.raises(MissingColumnsError):
        ingest.ingest_voice_traffic(spark, scratch_dir, store=Store(spark, os.path.join(scratch_dir, "s")))


def test_ingest_care_exports_report(spark, odd, scratch_dir):
    out = ingest.ingest_care_exports(spark, odd, store=Store(spark, scratch_dir))
    _, want = duck(odd, ingest.INGEST_CARE_EXPORTS_SQL)
    assert_same_rows(rows_of(out), want)
    report = {r[0]: r[1:] for r in out.collect()}
    assert set(report) == {"care_cases", "case_links", "care_calls"}
    for read, accepted, rejected in report.values():
        assert accepted + rejected == read


class Stop(Exception):
    pass


def test_daily_append_is_idempotent_and_resumable(spark, sf001, scratch_dir):
    store = Store(spark, scratch_dir)
    voice = ingest.read_declared(spark, os.path.join(sf001, "voice_traffic.parquet"), ingest.VOICE_TRAFFIC, "v")
    for day in ingest.standard_load_days()[:7]:
        ingest.load_day(spark, voice, store, "daily", day)
    # a stop in the middle of 20240407: only part of its rows were written, then rerun
    partial = voice.where(F.col("day") == "20240407").limit(3)
    store.overwrite_partitions(partial, "daily", ["day"])
    for day in ["20240407", "20240408", "20240409", "20240410"]:
        ingest.load_day(spark, voice, store, "daily", day)
    got = store.read("daily", ingest.VOICE_TRAFFIC).select(*ingest.VOICE_TRAFFIC.names)
    want = voice.where(F.col("day").between("20240401", "20240410"))
    assert_same_rows(rows_of(got), rows_of(want))
    job = ingest.daily_traffic_append(spark, sf001, store=Store(spark, os.path.join(scratch_dir, "job")))
    assert_same_rows(rows_of(job), rows_of(want))
