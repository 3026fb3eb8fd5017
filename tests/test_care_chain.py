"""Care chain: masks, surrogate map reuse, nightly run restart, incremental map."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from linepulse.plans import care
from linepulse.sources.store import Store
from tests.conftest import check_against_sql, rows_of

# Made-up inputs for the test (no real numbers, tickets or names); expected values worked
# out by hand from the masking rules.
MIDDLE = [("CAS-123-X9", "CAS-********-X9"), ("A-B-C-D", "A-********-C-D"), ("CAS-123", "CAS-********-123"),
          ("CAS123", "-********-CAS123"), ("", "-********-"), (None, None)]
PREFIX = [("771234567", "*****4567"), ("1441", "*****"), ("", "*****"), (None, None)]
FIRST_WORD = [("First Mid Last", "First ********"), ("Single", " ********"), (" lead", " ********"),
              ("", " ********"), (None, None)]
JAVA_HASH = [("", "0"), ("abc", "96354"), ("Aa", "2112"), ("BB", "2112"), ("770000001", "1810049873"),
             ("polygenelubricants", "-2147483648"), ("é\U0001F600", "1996812"), (None, None)]
LAST_N = [("1234567", 3, "****567"), ("123", 3, "123"), ("12", 3, "12"), ("123", 0, "***"), ("123", -1, "****"),
          (None, 3, None)]


def _apply(spark, pairs, fn):
    df = spark.createDataFrame([(a,) for a, _ in pairs], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_key_map_masked_and_enriched_share_ids(spark, sf001, scratch_dir):
    store = Store(spark, scratch_dir)
    km = care.care_key_map(spark, sf001, store=store)
    rows = rows_of(km)
    assert sorted(r[1] for r in rows) == list(range(1, len(rows) + 1))
    interactions = care.build_care_interactions(*care.care_inputs(spark, sf001))
    assert {r[0] for r in rows} == {r[0] for r in interactions.select("phonenumber").distinct().collect()}
    masked = care.care_masked(spark, sf001, store=store)
    assert "description" not in masked.columns and len(masked.columns) == 42
    assert masked.count() == interactions.count()
    clear = {r[0] for r in interactions.select("phonenumber").collect() if r[0] is not None}
    assert not clear & {r[0] for r in masked.select("phonenumber").collect()}
    by_id = dict((str(r[1]), r[0]) for r in rows)
    pairs = interactions.select("activityid", "phonenumber").collect()
    got = dict(masked.select("activityid", "phonenumber").collect())
    for act, raw in pairs:
        assert (got[act] is None) == (raw is None)
        if raw is not None:
            assert by_id[got[act]] == raw
    again = rows_of(care.care_key_map(spark, sf001, store=store))
    assert sorted(again, key=str) == sorted(rows, key=str)


def test_care_enriched_and_profile_against_sql(spark, sf001, scratch_dir):
    store = Store(spark, scratch_dir)
    km = care.care_key_map(spark, sf001, store=store).withColumnRenamed("phonenumber", "raw")
    enriched = care.care_enriched(spark, sf001, store=store)
    # replace the surrogate by the raw number it stands for, then compare with SQL on raw numbers
    raw_enriched = enriched.join(km, enriched["phonenumber"] == km["phonenumber_h"], "left").select(
        "raw", *enriched.columns[1:])
    check_against_sql(raw_enriched, sf001, care.CARE_ENRICHED_BY_RAW_NUMBER_SQL)
    profile = care.care_caller_profile(spark, sf001, store=store)
    raw_profile = profile.join(km, profile["phonenumber"] == km["phonenumber_h"]).select("raw", *profile.columns[1:])
    check_against_sql(raw_profile, sf001, care.CARE_CALLER_PROFILE_BY_RAW_NUMBER_SQL)

class Stop(Exception):
    pass


def test_nightly_run_resumes_after_a_stop(spark, sf001, scratch_dir):
    straight = care.care_nightly_run(spark, sf001, store=Store(spark, os.path.join(scratch_dir, "a")))
    expected = sorted(rows_of(straight))
    check_against_sql(straight, sf001, care.CARE_NIGHTLY_RUN_SQL)
    assert [r[0] for r in expected] == sorted(care.NIGHTLY_STEPS)

    def stop_after_masked(step):
        if step == "care_masked":
            raise Stop()

    store = Store(spark, os.path.join(scratch_dir, "b"))
    with pytest.raises(Stop):
        care.care_nightly_run(spark, sf001, store=store, after_step=stop_after_masked)
    ids_before = sorted(rows_of(store.read("care_key_map")), key=str)
    seen = []
    resumed = care.care_nightly_run(spark, sf001, store=store, after_step=seen.append)
    assert seen == ["care_enriched", "care_caller_profile"]
    assert sorted(rows_of(resumed)) == expected
    assert sorted(rows_of(store.read("care_key_map")), key=str) == ids_before


def test_key_map_incremental_keeps_old_ids(spark, sf001, scratch_dir):
    store = Store(spark, scratch_dir)
    merged = rows_of(care.key_map_incremental(spark, sf001, store=store))
    cases, links, calls = care.care_inputs(spark, sf001)
    early = care.build_care_interactions(cases.where(F.col("day") < "20240401"), links, calls)
    old_keys = {r[0] for r in early.select("phonenumber").distinct().collect()}
    all_keys = {r[0] for r in care.build_care_interactions(cases, links, calls).select("phonenumber").distinct().collect()}
    assert {r[0] for r in merged} == all_keys | old_keys
    assert len(merged) == len({r[0] for r in merged})
    ids = [r[1] for r in merged]
    assert len(set(ids)) == len(ids) and min(ids) >= 1
    old_ids = sorted(r[1] for r in merged if r[0] in old_keys)
    assert old_ids == list(range(1, len(old_keys) + 1))
