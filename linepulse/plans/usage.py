"""Call records with the plan valid on their day, and the reach of any set of days."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.functions.cleaning import is_outgoing_voice, trim_spaces
from linepulse.plans.clients import HISTORY_VALUES, build_snapshot_history
from linepulse.sources.schemas import VOICE_TRAFFIC
from linepulse.sources.store import Store
from linepulse.sources.tables import Tables

DAILY_CALLERS = "daily_callers"
# Sketches keep about 2 to this power of hashes; estimates of one set are then off by about half a percent.
SKETCH_SIZE = 15


def with_valid_interval(events: DataFrame, key: str, day: str, intervals: DataFrame, values, starts: DataFrame | None = None) -> DataFrame:
    """Add to each event the ``valid_from`` and ``values`` of the last interval that began by its day, or nulls.

    Events and intervals meet by key and month, so a busy key's events, and the intervals of a key
    with very many, are spread over tasks.  An interval is listed in each month from its start to that of the next one.
    ``starts`` has one column with the days on which intervals can begin; without it they are read from the intervals.
    """
    starts = intervals.select("valid_from") if starts is None else starts
    months = sorted(row[0] for row in starts.select(F.substring(starts.columns[0], 1, 6)).distinct().dropna().collect())

    def month(of) -> Column:
        return F.size(F.filter(F.lit(months).cast("array<string>"), lambda m: m <= F.substring(of, 1, 6)))

    next_from = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from", *values))
    listed = intervals.withColumn("_until", next_from).select(
        F.col(key).alias("_key"), "_until", F.struct("valid_from", *values).alias("_valid"),
        F.explode(F.sequence(month("valid_from"), F.when(F.col("_until").isNull(), len(months)).otherwise(month("_until")))).alias("_month"))
    valid = (F.col("_valid.valid_from") <= F.col(day)) & (F.col("_until").isNull() | (F.col(day) < F.col("_until")))
    joined = events.withColumn("_in", month(day)).join(
        listed, (F.col(key) == F.col("_key")) & (F.col("_in") == F.col("_month")) & valid, "left")
    return joined.select(*events.columns, *(F.col(f"_valid.{c}").alias(c) for c in ("valid_from", *values)))


def calls_with_valid_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every call record with the plan and segments that were valid for its caller on the day of the call."""
    tables = Tables(spark, source_dir)
    snapshots = tables.get("client_snapshots", "msisdn", "day", *HISTORY_VALUES)
    history = build_snapshot_history(snapshots)
    calls = tables.get("voice_traffic", *VOICE_TRAFFIC.names)
    keyed = calls.select("*", trim_spaces("caller_msisdn").alias("msisdn"), F.date_format("event_time", "yyyyMMdd").alias("_day"))
    return with_valid_interval(keyed, "msisdn", "_day", history, HISTORY_VALUES, snapshots.select("day")).drop("msisdn", "_day")


CALLS_WITH_VALID_PLAN_SQL = """
WITH r AS (SELECT trim(msisdn, ' ') AS msisdn, day, segment_marche, segment_recharge, formule_dmgp,
                  row_number() OVER (PARTITION BY trim(msisdn, ' '), day ORDER BY segment_marche NULLS FIRST,
                                     segment_recharge NULLS FIRST, formule_dmgp NULLS FIRST) AS pos FROM client_snapshots),
f AS (SELECT *, row_number() OVER w > 1 AND lag(segment_marche) OVER w IS NOT DISTINCT FROM segment_marche
                AND lag(segment_recharge) OVER w IS NOT DISTINCT FROM segment_recharge
                AND lag(formule_dmgp) OVER w IS NOT DISTINCT FROM formule_dmgp AS goes_on
      FROM r WHERE pos = 1 WINDOW w AS (PARTITION BY msisdn ORDER BY day)),
h AS (SELECT *, lead(day) OVER (PARTITION BY msisdn ORDER BY day) AS next_from FROM f WHERE NOT goes_on)
SELECT v.*, h.day AS valid_from, h.segment_marche, h.segment_recharge, h.formule_dmgp
FROM voice_traffic v LEFT JOIN h ON trim(v.caller_msisdn, ' ') = h.msisdn AND strftime(v.event_time, '%Y%m%d') >= h.day
  AND (h.next_from IS NULL OR strftime(v.event_time, '%Y%m%d') < h.next_from)
"""


def store_daily_callers(spark: SparkSession, source_dir: str, store: Store) -> None:
    """Store one sketch of the distinct callers of each day in the source; other stored days stay."""
    voice = Tables(spark, source_dir).get("voice_traffic", "caller_msisdn", "traffic_direction", "traffic_type", "day")
    callers = voice.where(is_outgoing_voice() & F.col("day").isNotNull()).select("day", trim_spaces("caller_msisdn").alias("caller")).dropna()
    store.overwrite_partitions(callers.groupBy("day").agg(F.theta_sketch_agg("caller", SKETCH_SIZE).alias("callers")), DAILY_CALLERS, ["day"], report=False)


def month_and_weekend_sets() -> dict[str, list[str]]:
    """Each month of the first half of 2024, and all its Saturdays and Sundays."""
    days = [day.strftime("%Y%m%d %w").split() for day in pd.date_range("2024-01-01", "2024-06-30")]
    months = {month: [day for day, _ in days if day.startswith(month)] for month in sorted({day[:6] for day, _ in days})}
    return months | {"weekend": [day for day, weekday in days if weekday in "06"]}


def reach_of_day_sets(spark: SparkSession, store: Store, sets: dict[str, list[str]]) -> DataFrame:
    """Distinct callers seen in either and in both of any two sets of days, estimated from the stored sketches."""
    chosen = spark.createDataFrame([(name, day) for name, days in sets.items() for day in days], "name string, day string")
    pairs = spark.createDataFrame([(a, b) for a in sets for b in sets if a <= b], "set_a string, set_b string")
    daily = store.read(DAILY_CALLERS, "callers binary, day string")
    reach = F.theta_union_agg("callers", SKETCH_SIZE)
    by_set = chosen.distinct().join(daily, "day", "left").groupBy("name").agg(reach.alias("callers"))
    a, b = (by_set.select(F.col("name").alias(f"set_{side}"), F.col("callers").alias(side)) for side in "ab")
    return pairs.join(a, "set_a").join(b, "set_b").select(
        "set_a", "set_b", F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_SIZE)).alias("seen_in_either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("seen_in_both"))


def caller_reach_by_day_set(spark: SparkSession, source_dir: str, sets: dict[str, list[str]] | None = None, store: Store | None = None) -> DataFrame:
    """Store the callers of each day as a sketch, and answer pairs of day sets from the sketches alone."""
    store = store or Store.for_source(spark, source_dir)
    store_daily_callers(spark, source_dir, store)
    return reach_of_day_sets(spark, store, sets or month_and_weekend_sets())
