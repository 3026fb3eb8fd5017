"""Call-record features: outgoing voice, calls per network and destination, daily totals.

Every job filters on the raw columns first (``day`` range, direction, type, network) so
the predicates reach the Parquet scan, and aggregates before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.config import DEFAULT_DEBUT, DEFAULT_FIN, NETWORK_COLUMNS, OUTGOING, VOICE
from linepulse.functions.cleaning import as_number, day_to_date, in_period, is_outgoing_voice, trim_spaces
from linepulse.operators.ranking import bracketed_list, top_k_per_key
from linepulse.sources.tables import Tables

VOICE_COLUMNS = ("caller_msisdn", "equipment_identity", "op_called_msisdn", "nombre", "dureeappel",
                 "destination", "traffic_direction", "traffic_type", "event_time", "day")


def outgoing_voice_rows(voice: DataFrame, debut: str, fin: str) -> DataFrame:
    """Outgoing voice records of the period, any network, untrimmed."""
    return voice.where(in_period("day", debut, fin) & is_outgoing_voice(outgoing=OUTGOING, voice=VOICE))


def build_outgoing_voice(voice: DataFrame, debut: str, fin: str,
                         networks=tuple(code for code, _ in NETWORK_COLUMNS)) -> DataFrame:
    rows = outgoing_voice_rows(voice, debut, fin).where(F.col("op_called_msisdn").isin(*networks))
    return rows.select(
        trim_spaces("caller_msisdn").alias("msisdn"),
        trim_spaces("equipment_identity").alias("imei"),
        trim_spaces("op_called_msisdn").alias("op_called_msisdn"),
        trim_spaces("nombre").alias("nombre"),
        trim_spaces("dureeappel").alias("dureeappel"),
    )


def outgoing_voice(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                   fin: str = DEFAULT_FIN) -> DataFrame:
    """Outgoing voice calls to the three domestic networks, with trimmed texts."""
    voice = Tables(spark, source_dir).get("voice_traffic", *VOICE_COLUMNS)
    return build_outgoing_voice(voice, debut, fin)


def build_calls_by_network(outgoing: DataFrame) -> DataFrame:
    """Per msisdn: calls and minutes to each network as six columns.

    A row adds its value when its network matches and 0 otherwise; unreadable counts are
    NULL and skipped.  Seconds are summed first and divided by 60 once.
    """
    calls, minutes = [], []
    for code, label in NETWORK_COLUMNS:
        hit = F.col("op_called_msisdn") == F.lit(code)
        calls.append(F.sum(F.when(hit, as_number("nombre")).otherwise(F.lit(0.0)))
                     .alias(f"appel_{label}_3_last_m"))
        minutes.append((F.sum(F.when(hit, as_number("dureeappel")).otherwise(F.lit(0.0))) / F.lit(60.0))
                       .alias(f"min_appel_{label}_3_last_m"))
    return outgoing.groupBy("msisdn").agg(*calls, *minutes)


def calls_by_network(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                     fin: str = DEFAULT_FIN) -> DataFrame:
    """Per subscriber, calls and minutes to the own network and the two competitors."""
    return build_calls_by_network(outgoing_voice(spark, source_dir, debut, fin))


def build_calls_by_destination(voice: DataFrame, debut: str, fin: str) -> DataFrame:
    rows = outgoing_voice_rows(voice, debut, fin)
    return (rows.groupBy(trim_spaces("caller_msisdn").alias("msisdn"),
                         trim_spaces("destination").alias("destination"))
                .agg(F.sum(as_number("nombre")).alias("nombre")))


def calls_by_destination(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                         fin: str = DEFAULT_FIN) -> DataFrame:
    """Per caller and called number, total outgoing voice calls to any network."""
    voice = Tables(spark, source_dir).get("voice_traffic", *VOICE_COLUMNS)
    return build_calls_by_destination(voice, debut, fin)


def build_top_destinations(by_destination: DataFrame, k: int = 5) -> DataFrame:
    """Each caller's ``k`` most-called numbers as ``[a, b, ...]`` in rank order.

    Ranks are by total descending (NULL last), then destination ascending (NULL last); a
    NULL destination takes its place among the ``k`` and is then left out of the list.
    """
    top = top_k_per_key(by_destination, "msisdn", "nombre", k, tie_breakers=["destination"],
                        rank_col="position")
    return bracketed_list(top, "msisdn", "position", "destination", "top_appel")


def top_destinations(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                     fin: str = DEFAULT_FIN) -> DataFrame:
    """Each caller's five most-called numbers over the period."""
    return build_top_destinations(calls_by_destination(spark, source_dir, debut, fin))


def build_data_usage(data: DataFrame, debut: str, fin: str) -> DataFrame:
    return (data.where(in_period("day", debut, fin))
                .groupBy(trim_spaces("msisdn").alias("msisdn"))
                .agg(F.sum("data_volume").cast("bigint").alias("usage_data_90j")))


def data_usage(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
               fin: str = DEFAULT_FIN) -> DataFrame:
    """Total data volume per subscriber (padded numbers join their line) over the period."""
    data = Tables(spark, source_dir).get("data_traffic", "msisdn", "data_volume", "day")
    return build_data_usage(data, debut, fin)


def network_share_per_subscriber(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                                 fin: str = DEFAULT_FIN) -> DataFrame:
    """Share of a line's outgoing domestic calls that go to competitor networks."""
    per_net = calls_by_network(spark, source_dir, debut, fin).where(F.col("msisdn").isNotNull())
    own = F.coalesce(F.col("appel_orange_3_last_m"), F.lit(0.0))
    rivals = (F.coalesce(F.col("appel_free_3_last_m"), F.lit(0.0))
              + F.coalesce(F.col("appel_expresso_3_last_m"), F.lit(0.0)))
    total = own + rivals
    return per_net.select("msisdn", total.alias("total_calls"),
                          F.when(total != 0, rivals / total).alias("competitor_share"))


def daily_network_traffic(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                          fin: str = DEFAULT_FIN) -> DataFrame:
    """Daily outgoing voice totals per called network: calls, minutes, distinct callers.

    Two-level aggregation (day, network, caller) then (day, network) keeps the distinct
    count exact while every level is a partial-then-final hash aggregate.
    """
    voice = Tables(spark, source_dir).get("voice_traffic", *VOICE_COLUMNS)
    per_caller = (outgoing_voice_rows(voice, debut, fin)
                  .groupBy("day", trim_spaces("op_called_msisdn").alias("op_called_msisdn"),
                           trim_spaces("caller_msisdn").alias("caller"))
                  .agg(F.sum(as_number("nombre")).alias("calls"),
                       F.sum(as_number("dureeappel")).alias("seconds")))
    return (per_caller.groupBy("day", "op_called_msisdn")
                      .agg(F.sum("calls").alias("calls"),
                           (F.sum("seconds") / F.lit(60.0)).alias("minutes"),
                           F.count("caller").alias("callers")))


def late_rows_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per load day by delay in days between the call date and the load day."""
    voice = Tables(spark, source_dir).get("voice_traffic", "event_time", "day")
    delay = F.datediff(day_to_date("day"), F.to_date("event_time")).cast("int")
    return voice.groupBy("day", delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows"))


def imei_sharing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Handsets seen with two or more calling lines, with first and last sighting."""
    voice = Tables(spark, source_dir).get("voice_traffic", "caller_msisdn", "equipment_identity",
                                          "event_time")
    pairs = (voice.select(trim_spaces("equipment_identity").alias("equipment_identity"),
                          trim_spaces("caller_msisdn").alias("caller"), "event_time")
                  .where(F.col("equipment_identity").isNotNull() & F.col("caller").isNotNull())
                  .groupBy("equipment_identity", "caller")
                  .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))
    return (pairs.groupBy("equipment_identity")
                 .agg(F.count(F.lit(1)).alias("lines"), F.min("first_seen").alias("first_seen"),
                      F.max("last_seen").alias("last_seen"))
                 .where(F.col("lines") >= 2))


def approx_distinct_callers_daily(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                                  fin: str = DEFAULT_FIN, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct outgoing-voice callers per day (HLL sketch, mergeable per day)."""
    voice = Tables(spark, source_dir).get("voice_traffic", *VOICE_COLUMNS)
    caller = trim_spaces("caller_msisdn")
    return (outgoing_voice_rows(voice, debut, fin)
            .groupBy("day")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(caller, lg_config_k)).alias("callers")))


def approx_distinct_destinations_per_caller(spark: SparkSession, source_dir: str,
                                            debut: str = DEFAULT_DEBUT, fin: str = DEFAULT_FIN) -> DataFrame:
    """Number of distinct numbers each line called (contact breadth).

    Counted exactly, as a two-level aggregate: (line, number) pairs collapse map-side and
    shuffle by the pair, then each line counts its pairs.  A sketch could not promise exact
    answers for small breadths, and for the many lines with few contacts the pairs are no
    larger than the sketches would be.
    """
    voice = Tables(spark, source_dir).get("voice_traffic", *VOICE_COLUMNS)
    pairs = (outgoing_voice_rows(voice, debut, fin)
             .select(trim_spaces("caller_msisdn").alias("msisdn"), trim_spaces("destination").alias("destination"))
             .where(F.col("msisdn").isNotNull())
             .groupBy("msisdn", "destination").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("msisdn").agg(F.count("destination").alias("contacts"))


def approx_top_destinations(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                            fin: str = DEFAULT_FIN, k: int = 100) -> DataFrame:
    """The ``k`` most-called numbers with their call totals.

    Totals are exact: a partial-then-final hash aggregate per destination costs one
    shuffle of already combined rows, and ``orderBy().limit()`` runs as a per-partition
    top-k merged on one task, so no approximation is needed to stay within bounds.
    """
    voice = Tables(spark, source_dir).get("voice_traffic", *VOICE_COLUMNS)
    totals = (outgoing_voice_rows(voice, debut, fin)
              .select(trim_spaces("destination").alias("destination"), as_number("nombre").alias("n"))
              .where(F.col("destination").isNotNull())
              .groupBy("destination").agg(F.sum("n").alias("calls")))
    return totals.orderBy(F.col("calls").desc_nulls_last(), F.col("destination")).limit(k)


# Reference SQL (DuckDB, tables registered as views) for the standard period.
_OUTGOING_WHERE = ("day BETWEEN '20240401' AND '20240630' AND traffic_direction = 'SORTANT' "
                   "AND traffic_type = 'VOIX'")

OUTGOING_VOICE_SQL = f"""
SELECT trim(caller_msisdn, ' ') AS msisdn, trim(equipment_identity, ' ') AS imei,
       trim(op_called_msisdn, ' ') AS op_called_msisdn, trim(nombre, ' ') AS nombre,
       trim(dureeappel, ' ') AS dureeappel
FROM voice_traffic
WHERE {_OUTGOING_WHERE} AND op_called_msisdn IN ('ORA', 'TIG', 'EXM')
"""

CALLS_BY_NETWORK_SQL = f"""
WITH o AS ({OUTGOING_VOICE_SQL})
SELECT msisdn,
  SUM(CASE WHEN op_called_msisdn = 'ORA' THEN TRY_CAST(nombre AS DOUBLE) ELSE 0 END) AS appel_orange_3_last_m,
  SUM(CASE WHEN op_called_msisdn = 'TIG' THEN TRY_CAST(nombre AS DOUBLE) ELSE 0 END) AS appel_free_3_last_m,
  SUM(CASE WHEN op_called_msisdn = 'EXM' THEN TRY_CAST(nombre AS DOUBLE) ELSE 0 END) AS appel_expresso_3_last_m,
  SUM(CASE WHEN op_called_msisdn = 'ORA' THEN TRY_CAST(dureeappel AS DOUBLE) ELSE 0 END) / 60 AS min_appel_orange_3_last_m,
  SUM(CASE WHEN op_called_msisdn = 'TIG' THEN TRY_CAST(dureeappel AS DOUBLE) ELSE 0 END) / 60 AS min_appel_free_3_last_m,
  SUM(CASE WHEN op_called_msisdn = 'EXM' THEN TRY_CAST(dureeappel AS DOUBLE) ELSE 0 END) / 60 AS min_appel_expresso_3_last_m
FROM o GROUP BY msisdn
"""

CALLS_BY_DESTINATION_SQL = f"""
SELECT trim(caller_msisdn, ' ') AS msisdn, trim(destination, ' ') AS destination,
       SUM(TRY_CAST(trim(nombre, ' ') AS DOUBLE)) AS nombre
FROM voice_traffic WHERE {_OUTGOING_WHERE}
GROUP BY 1, 2
"""

TOP_DESTINATIONS_SQL = f"""
WITH d AS ({CALLS_BY_DESTINATION_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY msisdn
        ORDER BY nombre DESC NULLS LAST, destination ASC NULLS LAST) AS pos FROM d)
SELECT msisdn,
  '[' || coalesce(string_agg(destination, ', ' ORDER BY pos) FILTER (WHERE destination IS NOT NULL), '') || ']'
    AS top_appel
FROM r WHERE pos <= 5 GROUP BY msisdn
"""

DATA_USAGE_SQL = """
SELECT trim(msisdn, ' ') AS msisdn, CAST(SUM(data_volume) AS BIGINT) AS usage_data_90j
FROM data_traffic WHERE day BETWEEN '20240401' AND '20240630'
GROUP BY 1
"""

NETWORK_SHARE_PER_SUBSCRIBER_SQL = f"""
WITH n AS ({CALLS_BY_NETWORK_SQL}),
t AS (SELECT msisdn, coalesce(appel_orange_3_last_m, 0) + coalesce(appel_free_3_last_m, 0)
                     + coalesce(appel_expresso_3_last_m, 0) AS total_calls,
             coalesce(appel_free_3_last_m, 0) + coalesce(appel_expresso_3_last_m, 0) AS rivals
      FROM n WHERE msisdn IS NOT NULL)
SELECT msisdn, total_calls, CASE WHEN total_calls <> 0 THEN rivals / total_calls END AS competitor_share FROM t
"""

DAILY_NETWORK_TRAFFIC_SQL = f"""
SELECT day, trim(op_called_msisdn, ' ') AS op_called_msisdn,
       SUM(TRY_CAST(trim(nombre, ' ') AS DOUBLE)) AS calls,
       SUM(TRY_CAST(trim(dureeappel, ' ') AS DOUBLE)) / 60 AS minutes,
       COUNT(DISTINCT trim(caller_msisdn, ' ')) AS callers
FROM voice_traffic WHERE {_OUTGOING_WHERE}
GROUP BY 1, 2
"""

LATE_ROWS_BY_DAY_SQL = """
SELECT day,
  CAST(CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN
       date_diff('day', CAST(event_time AS DATE), TRY_CAST(try_strptime(day, '%Y%m%d') AS DATE)) END AS INTEGER)
    AS delay_days,
  COUNT(*) AS rows
FROM voice_traffic GROUP BY 1, 2
"""

IMEI_SHARING_SQL = """
WITH r AS (SELECT trim(equipment_identity, ' ') AS equipment_identity, trim(caller_msisdn, ' ') AS caller,
                  event_time FROM voice_traffic)
SELECT equipment_identity, COUNT(DISTINCT caller) AS lines, MIN(event_time) AS first_seen,
       MAX(event_time) AS last_seen
FROM r WHERE equipment_identity IS NOT NULL AND caller IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT caller) >= 2
"""


def handset_changes(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                    fin: str = DEFAULT_FIN) -> DataFrame:
    """Lines that called from two or more handsets in the period, a SIM-swap signal.

    Per trimmed caller: distinct trimmed handset ids and the first and last call time.
    Two-level aggregation keeps the distinct count exact without gathering a line's rows.
    """
    voice = Tables(spark, source_dir).get("voice_traffic", "caller_msisdn", "equipment_identity", "event_time", "day")
    pairs = (voice.where(in_period("day", debut, fin))
                  .select(trim_spaces("caller_msisdn").alias("msisdn"),
                          trim_spaces("equipment_identity").alias("imei"), "event_time")
                  .where(F.col("msisdn").isNotNull() & F.col("imei").isNotNull())
                  .groupBy("msisdn", "imei")
                  .agg(F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")))
    return (pairs.groupBy("msisdn")
                 .agg(F.count(F.lit(1)).alias("handsets"), F.min("first_seen").alias("first_seen"),
                      F.max("last_seen").alias("last_seen"))
                 .where(F.col("handsets") >= 2))


HANDSET_CHANGES_SQL = """
WITH r AS (SELECT trim(caller_msisdn, ' ') AS msisdn, trim(equipment_identity, ' ') AS imei, event_time
           FROM voice_traffic WHERE day BETWEEN '20240401' AND '20240630')
SELECT msisdn, COUNT(DISTINCT imei) AS handsets, MIN(event_time) AS first_seen, MAX(event_time) AS last_seen
FROM r WHERE msisdn IS NOT NULL AND imei IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT imei) >= 2
"""

# Exact answers the approximate jobs are measured against.
EXACT_DISTINCT_CALLERS_DAILY_SQL = f"""
SELECT day, COUNT(DISTINCT trim(caller_msisdn, ' ')) AS callers FROM voice_traffic WHERE {_OUTGOING_WHERE} GROUP BY 1
"""

APPROX_DISTINCT_DESTINATIONS_PER_CALLER_SQL = f"""
SELECT trim(caller_msisdn, ' ') AS msisdn, COUNT(DISTINCT trim(destination, ' ')) AS contacts
FROM voice_traffic WHERE {_OUTGOING_WHERE} AND trim(caller_msisdn, ' ') IS NOT NULL GROUP BY 1
"""

EXACT_TOP_DESTINATIONS_SQL = f"""
SELECT trim(destination, ' ') AS destination, SUM(TRY_CAST(trim(nombre, ' ') AS DOUBLE)) AS calls
FROM voice_traffic WHERE {_OUTGOING_WHERE} AND trim(destination, ' ') IS NOT NULL GROUP BY 1
ORDER BY calls DESC NULLS LAST, destination LIMIT 100
"""


def data_usage_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line and week (starting Monday): data volume and days with data sessions.

    Rows with a valid load day and a known line count; volumes include negative
    corrections and skip NULLs.  Two-level aggregation: per line and day, then per week.
    """
    data = Tables(spark, source_dir).get("data_traffic", "msisdn", "data_volume", "day")
    per_day = (data.select(trim_spaces("msisdn").alias("msisdn"), "data_volume", day_to_date("day").alias("d"))
                   .where(F.col("msisdn").isNotNull() & F.col("d").isNotNull())
                   .groupBy("msisdn", "d").agg(F.sum("data_volume").alias("v")))
    return (per_day.groupBy("msisdn", F.date_trunc("week", F.col("d")).cast("date").alias("week_start"))
                   .agg(F.sum("v").cast("bigint").alias("data_volume"), F.count(F.lit(1)).alias("active_days")))


DATA_USAGE_WEEKLY_SQL = """
WITH r AS (SELECT trim(msisdn, ' ') AS msisdn, data_volume,
                  CAST(try_strptime(CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN day END, '%Y%m%d') AS DATE) AS d
           FROM data_traffic)
SELECT msisdn, CAST(date_trunc('week', d) AS DATE) AS week_start, CAST(SUM(data_volume) AS BIGINT) AS data_volume,
       COUNT(DISTINCT d) AS active_days
FROM r WHERE msisdn IS NOT NULL AND d IS NOT NULL GROUP BY 1, 2
"""
