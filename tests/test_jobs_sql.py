"""Client, care, cohort and audit jobs compared with reference SQL run by DuckDB."""

from __future__ import annotations

import re

import pytest

from linepulse.plans import care, quality
from tests.conftest import check_against_sql, plan_text, rows_of


def test_repeat_callers_count_wall_clock_hours_in_any_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        check_against_sql(care.repeat_care_callers(spark, sf001), sf001, care.REPEAT_CARE_CALLERS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_distinct_rows_are_counted_exactly_without_shuffling_texts(spark):
    # made-up rows whose texts look alike once they are joined, each of them twice
    texts = [("ab", "c"), ("a", "bc"), ("", "abc"), (None, "abc"), ("abc", None), ("abc", ""), (None, None), ("", ""), ("-1", ""), ("a\0", "b"), ("a", "\0b"),
             ("1,2:", "x"), ("1", ",2:x"), ("a ", "b"), ("A", "b")]
    rows = [(a, number, b) for a, b in texts for number in (0.0, 1.5, None)]
    df = spark.createDataFrame(rows * 2 + [("ab", -0.0, "c")], "a string, number double, b string")
    counts = quality.row_and_distinct_counts(df, "t")
    assert rows_of(counts) == [("t", 2 * len(rows) + 1, len(rows))]
    assert rows_of(quality.row_and_distinct_counts(df.limit(0), "t")) == [("t", 0, 0)]
    assert rows_of(quality.row_and_distinct_counts(df.select("number"), "t")) == [("t", 2 * len(rows) + 1, 3)]
    shuffles = re.findall(r"hashpartitioning\((.*)\)", plan_text(counts, "simple"))
    assert shuffles and not any(re.search(r"\b[ab]#", keys) for keys in shuffles)
