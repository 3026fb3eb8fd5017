"""Calling sessions: each line's outgoing calls joined into spells without a long pause.

Every batch is reduced to its own sessions, and sessions of several batches merge where they overlap or
no pause lies between them.  So late records close gaps, and neither the order nor the split of the
stream matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.functions.cleaning import as_number, is_outgoing_voice, trim_spaces
from linepulse.sources.schemas import VOICE_TRAFFIC
from linepulse.sources.store import Store
from linepulse.sources.tables import table_path
from linepulse.streaming.jobs import current_state, batch_writer, read_stream, run_until_caught_up

SESSION_VALUES = ("session_end", "records", "talk_seconds")


def _merged(spells: DataFrame, keys: list, pause_minutes: int) -> DataFrame:
    """Merge the spells of each key that overlap or lie at most a pause apart."""
    line = Window.partitionBy(*keys).orderBy("session_start")
    before = F.max("session_end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.timestamp_diff("MICROSECOND", before, F.col("session_start")) > pause_minutes * 60_000_000, F.lit(True))
    numbered = spells.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("records").alias("records"),
        F.sum("talk_seconds").alias("talk_seconds")).drop("_session")


def merge_sessions(spells: DataFrame, pause_minutes: int) -> DataFrame:
    """Sessions of any spells; those of one day merge first, so a very busy line is spread over tasks."""
    by_day = _merged(spells.withColumn("_day", F.to_date("session_start")), ["msisdn", "_day"], pause_minutes)
    return _merged(by_day, ["msisdn"], pause_minutes).select("msisdn", "session_start", *SESSION_VALUES)


def calls_as_spells(voice: DataFrame) -> DataFrame:
    """Every outgoing voice record of a known line as a spell of its own."""
    return voice.where(is_outgoing_voice()).select(
        trim_spaces("caller_msisdn").alias("msisdn"), F.col("event_time").alias("session_start"), F.col("event_time").alias("session_end"),
        F.lit(1).cast("bigint").alias("records"), as_number("dureeappel").alias("talk_seconds")).where(F.col("msisdn").isNotNull())


def stream_calling_sessions(spark: SparkSession, source_dir: str, pause_minutes: int = 30, store: Store | None = None,
                            source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each line's calling sessions, kept up to date as call records arrive in any order."""
    store = store or Store.for_source(spark, source_dir)
    name = "stream_calling_sessions"
    write = batch_writer(store, name)
    calls = calls_as_spells(read_stream(spark, source_path or table_path(source_dir, "voice_traffic"), VOICE_TRAFFIC, max_files_per_trigger))
    run_until_caught_up(calls, store, name, "append", lambda batch, batch_id: write(merge_sessions(batch, pause_minutes), batch_id))
    empty = merge_sessions(calls_as_spells(spark.createDataFrame([], VOICE_TRAFFIC)), pause_minutes)
    return current_state(store, name, ["msisdn", "session_start"], SESSION_VALUES, empty, lambda spells: merge_sessions(spells, pause_minutes))


STREAM_CALLING_SESSIONS_SQL = """
WITH c AS (SELECT trim(caller_msisdn, ' ') AS msisdn, event_time, TRY_CAST(trim(dureeappel, ' ') AS DOUBLE) AS talk
           FROM voice_traffic WHERE traffic_direction = 'SORTANT' AND traffic_type = 'VOIX' AND caller_msisdn IS NOT NULL),
f AS (SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 30 * 60000000, true) AS is_new
      FROM c WINDOW w AS (PARTITION BY msisdn ORDER BY event_time)),
s AS (SELECT *, SUM(is_new::INT) OVER (PARTITION BY msisdn ORDER BY event_time, is_new DESC ROWS UNBOUNDED PRECEDING) AS session FROM f)
SELECT msisdn, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS records, SUM(talk) AS talk_seconds
FROM s GROUP BY msisdn, session
"""
