"""Streaming jobs: results kept current as records arrive, exactly once across restarts.

Every job reads Parquet files as a stream with a declared schema, keeps its state in
Spark's state store under a checkpoint folder on reliable storage, and writes through
``foreachBatch`` into a table partitioned by batch id.  A replayed batch overwrites its
own partition, so a restart from the last checkpoint never loses or repeats a row.

Aggregating jobs run in *update* mode: each batch writes the new value of every key it
touched, and the current result is the latest value per key.  After each run that result
is compacted into ``<name>_current/upto=<batch>``, so the next read only merges that
snapshot with the batches written since (partition pruning on ``batch_id``).
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.config import DEFAULT_DEBUT, DEFAULT_FIN
from linepulse.functions.cleaning import as_number, day_to_date, is_outgoing_voice, trim_spaces
from linepulse.operators.ranking import top_k_per_key
from linepulse.plans.traffic import build_calls_by_network, build_outgoing_voice
from linepulse.sources.schemas import CARE_CALLS, CARE_CASES, CASE_LINKS, LOCATIONS, RECHARGES, VOICE_TRAFFIC
from linepulse.sources.store import Store
from linepulse.sources.tables import table_path

BATCH = "batch_id"


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path``: a folder that receives files, or one file.

    A single file is streamed from its folder with a file-name filter, since a file
    stream watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    location = path.rstrip("/")
    files = spark.read.schema(schema).parquet(location).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(location) and "/" in location:
        folder, name = location.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def batch_writer(store: Store, name: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: each micro-batch replaces only its own ``batch_id`` partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        store.overwrite_partitions(batch.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")), name, [BATCH],
                                   report=False)
    return write


def run_until_caught_up(stream: DataFrame, store: Store, name: str, mode: str = "update",
                        sink: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Process everything available now, then stop; state and offsets live in the store."""
    query = (stream.writeStream.outputMode(mode)
             .foreachBatch(sink or batch_writer(store, name))
             .option("checkpointLocation", store.path(f"_checkpoints/{name}"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def read_batches(store: Store, name: str, schema_df: DataFrame) -> DataFrame:
    """All rows written by a stream so far (an empty frame before the first batch)."""
    if not store.exists(name):
        return schema_df.sparkSession.createDataFrame([], schema_df.schema).withColumn(BATCH, F.lit(0).cast("bigint"))
    return store.read(name)


def current_state(store: Store, name: str, keys, values, empty: DataFrame,
                  merge: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The latest value per key, compacted: snapshot ``upto=b`` plus batches after ``b``.

    Results that add up instead give a ``merge`` of the rows of the snapshot and the batches.
    """
    current = f"{name}_current"
    batches = [int(b) for b in store.partition_values(name, BATCH)]
    snapshots = [int(u) for u in store.partition_values(current, "upto")]
    upto = max(snapshots) if snapshots else -1
    newer = [b for b in batches if b > upto]
    columns = list(keys) + list(values)
    if not newer:
        if snapshots:
            return store.read(f"{current}/upto={upto}").select(*columns)
        return empty.select(*columns)
    parts = [store.read(name).where(F.col(BATCH) > F.lit(upto)).select(*columns, BATCH)]
    if snapshots:
        parts.append(store.read(f"{current}/upto={upto}").select(*columns).withColumn(BATCH, F.lit(upto).cast("bigint")))
    rows = reduce(DataFrame.unionByName, parts)
    merged = merge(rows) if merge else latest_per_key(rows, keys, values)
    target = f"{current}/upto={max(newer)}"
    store.overwrite(merged, target)
    return store.read(target).select(*columns)


def latest_per_key(updates: DataFrame, keys, values) -> DataFrame:
    """The value a key had in the last batch that touched it."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH))
    return updates.groupBy(*keys).agg(latest.alias("__v")).select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])


def _store(spark, source_dir, store):
    return store or Store.for_source(spark, source_dir)


def stream_calls_by_network(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                            fin: str = DEFAULT_FIN, store: Store | None = None, source_path: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-line calls and minutes per network, updated as call records arrive in any order."""
    store = _store(spark, source_dir, store)
    name = "stream_calls_by_network"
    stream = read_stream(spark, source_path or table_path(source_dir, "voice_traffic"), VOICE_TRAFFIC,
                         max_files_per_trigger)
    aggregated = build_calls_by_network(build_outgoing_voice(stream, debut, fin))
    run_until_caught_up(aggregated, store, name)
    empty = build_calls_by_network(build_outgoing_voice(spark.createDataFrame([], VOICE_TRAFFIC), debut, fin))
    values = [c for c in empty.columns if c != "msisdn"]
    return current_state(store, name, ["msisdn"], values, empty)


def stream_dominant_location(spark: SparkSession, source_dir: str, debut: str = "20240101", fin: str = DEFAULT_FIN,
                             store: Store | None = None, source_path: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Usual daytime area per line, kept current as sightings arrive.

    The state holds one running count per (line, area); the ranking runs on the stored
    counts, so ties resolve exactly as in the batch job.
    """
    store = _store(spark, source_dir, store)
    name = "stream_dominant_location"

    def counts(df: DataFrame) -> DataFrame:
        rows = (df.where((F.col("slot") == "day") & F.col("day").between(F.lit(debut), F.lit(fin)))
                  .select(trim_spaces("msisdn").alias("msisdn"), trim_spaces("ca_cr_commune").alias("area")))
        return rows.groupBy("msisdn", "area").agg(F.count(F.lit(1)).alias("count"))

    stream = read_stream(spark, source_path or table_path(source_dir, "locations"), LOCATIONS, max_files_per_trigger)
    run_until_caught_up(counts(stream), store, name)
    empty = counts(spark.createDataFrame([], LOCATIONS))
    current = current_state(store, name, ["msisdn", "area"], ["count"], empty)
    best = top_k_per_key(current, "msisdn", "count", 1, tie_breakers=["area"])
    return best.select("msisdn", F.col("area").alias("ca_cr_commune_day"), "count")


def stream_daily_recharges(spark: SparkSession, source_dir: str, store: Store | None = None,
                           source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily top-up amount, count and distinct lines per market, updated as top-ups arrive.

    Exact distinct lines come from state kept per (day, market, line); the final roll-up
    per (day, market) counts the lines present.
    """
    store = _store(spark, source_dir, store)
    name = "stream_daily_recharges"

    def per_line(df: DataFrame) -> DataFrame:
        return df.groupBy("day", "marche", "msisdn").agg(F.sum("montant").alias("amount"),
                                                       F.count(F.lit(1)).alias("topups"))

    stream = read_stream(spark, source_path or table_path(source_dir, "recharges"), RECHARGES, max_files_per_trigger)
    run_until_caught_up(per_line(stream), store, name)
    empty = per_line(spark.createDataFrame([], RECHARGES))
    current = current_state(store, name, ["day", "marche", "msisdn"], ["amount", "topups"], empty)
    return current.groupBy("day", "marche").agg(F.sum("amount").cast("bigint").alias("amount"),
                                                F.sum("topups").cast("bigint").alias("topups"),
                                                F.count("msisdn").alias("lines"))


def stream_voice_with_watermark(spark: SparkSession, source_dir: str, max_delay_days: int = 2,
                                store: Store | None = None, source_path: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Outgoing voice per event date and network, accepting records up to ``max_delay_days``
    after their call date; later arrivals are dropped and counted in a side table.

    The watermark lets Spark drop the state of finished dates.  It follows the earlier of
    call date and load day, so a call dated in the future doesn't push it ahead, and it is a
    day wider than the limit, as Spark also drops what lies right on it.  With records
    arriving in load-day order, an on-time record is never behind it.
    """
    store = _store(spark, source_dir, store)
    name = "stream_voice_with_watermark"
    path = source_path or table_path(source_dir, "voice_traffic")
    on_time = F.datediff(day_to_date("day"), F.to_date("event_time")) <= F.lit(max_delay_days)

    def per_date(df: DataFrame) -> DataFrame:
        kept = df.where(on_time & is_outgoing_voice())
        return (kept.groupBy("seen_day", F.to_date("event_time").alias("event_date"),
                             trim_spaces("op_called_msisdn").alias("op_called_msisdn"))
                    .agg(F.count(F.lit(1)).alias("records"), F.sum(as_number("nombre")).alias("calls")))

    def with_seen_day(df: DataFrame) -> DataFrame:
        return df.withColumn("seen_day", F.least(F.to_date("event_time"), day_to_date("day")).cast("timestamp"))

    stream = with_seen_day(read_stream(spark, path, VOICE_TRAFFIC, max_files_per_trigger))
    watermarked = stream.withWatermark("seen_day", f"{max_delay_days + 1} days")
    run_until_caught_up(per_date(watermarked), store, name)
    late = read_stream(spark, path, VOICE_TRAFFIC, max_files_per_trigger).where(~on_time | on_time.isNull())
    run_until_caught_up(late.groupBy("day").agg(F.count(F.lit(1)).alias("late_rows")), store,
                        f"{name}_late", mode="update")
    empty = per_date(with_seen_day(spark.createDataFrame([], VOICE_TRAFFIC)))
    current = current_state(store, name, ["seen_day", "event_date", "op_called_msisdn"], ["records", "calls"], empty)
    return current.groupBy("event_date", "op_called_msisdn").agg(F.sum("records").alias("records"), F.sum("calls").alias("calls"))


def stream_dedup_voice(spark: SparkSession, source_dir: str, store: Store | None = None,
                       source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct call record exactly once, appended as it first arrives.

    The state keeps every record seen; use a RocksDB state store for large histories.
    """
    store = _store(spark, source_dir, store)
    name = "stream_dedup_voice"
    stream = read_stream(spark, source_path or table_path(source_dir, "voice_traffic"), VOICE_TRAFFIC,
                         max_files_per_trigger)
    run_until_caught_up(stream.dropDuplicates(), store, name, mode="append")
    empty = spark.createDataFrame([], VOICE_TRAFFIC)
    return read_batches(store, name, empty).select(*VOICE_TRAFFIC.names)


STREAM_INTERACTION_COLUMNS = ("IncidentId", "Record2Id", "activityid", "phonenumber", "TicketNumber", "createdon",
                              "actualstart")


def stream_care_interactions(spark: SparkSession, source_dir: str, store: Store | None = None,
                             calls_path: str | None = None, links_path: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Care interactions appended as calls and links arrive, in either order.

    A stream-stream inner join keeps unmatched calls and links in state until their
    partner arrives, however late; cases are a static table joined to each new match.
    """
    store = _store(spark, source_dir, store)
    name = "stream_care_interactions"
    calls = read_stream(spark, calls_path or table_path(source_dir, "care_calls"), CARE_CALLS, max_files_per_trigger)
    links = read_stream(spark, links_path or table_path(source_dir, "case_links"), CASE_LINKS, max_files_per_trigger)
    cases = spark.read.schema(CARE_CASES).parquet(table_path(source_dir, "care_cases")).select("IncidentId",
                                                                                                "TicketNumber")

    def interactions(c: DataFrame, l: DataFrame) -> DataFrame:
        matched = (l.select("Record1Id", "Record2Id", "createdon")
                    .join(c.select("activityid", "phonenumber", "actualstart"), F.col("Record2Id") == F.col("activityid")))
        return (matched.join(cases, F.col("Record1Id") == F.col("IncidentId"))
                       .select(*STREAM_INTERACTION_COLUMNS))

    run_until_caught_up(interactions(calls, links), store, name, mode="append")
    empty = interactions(spark.createDataFrame([], CARE_CALLS), spark.createDataFrame([], CASE_LINKS))
    return read_batches(store, name, empty).select(*STREAM_INTERACTION_COLUMNS)


# Reference SQL (DuckDB) for the final state of each stream once every row has arrived.
STREAM_CALLS_BY_NETWORK_SQL = """
WITH o AS (SELECT trim(caller_msisdn, ' ') AS msisdn, trim(op_called_msisdn, ' ') AS op,
                  TRY_CAST(trim(nombre, ' ') AS DOUBLE) AS n, TRY_CAST(trim(dureeappel, ' ') AS DOUBLE) AS s
           FROM voice_traffic WHERE day BETWEEN '20240401' AND '20240630' AND traffic_direction = 'SORTANT'
             AND traffic_type = 'VOIX' AND op_called_msisdn IN ('ORA', 'TIG', 'EXM'))
SELECT msisdn, SUM(CASE WHEN op = 'ORA' THEN n ELSE 0 END) AS appel_orange_3_last_m,
       SUM(CASE WHEN op = 'TIG' THEN n ELSE 0 END) AS appel_free_3_last_m,
       SUM(CASE WHEN op = 'EXM' THEN n ELSE 0 END) AS appel_expresso_3_last_m,
       SUM(CASE WHEN op = 'ORA' THEN s ELSE 0 END) / 60 AS min_appel_orange_3_last_m,
       SUM(CASE WHEN op = 'TIG' THEN s ELSE 0 END) / 60 AS min_appel_free_3_last_m,
       SUM(CASE WHEN op = 'EXM' THEN s ELSE 0 END) / 60 AS min_appel_expresso_3_last_m
FROM o GROUP BY msisdn
"""

STREAM_DOMINANT_LOCATION_SQL = """
WITH c AS (SELECT trim(msisdn, ' ') AS msisdn, trim(ca_cr_commune, ' ') AS area, COUNT(*) AS cnt
           FROM locations WHERE slot = 'day' AND day BETWEEN '20240101' AND '20240630' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY cnt DESC, area ASC NULLS LAST) AS pos FROM c)
SELECT msisdn, area AS ca_cr_commune_day, cnt AS count FROM r WHERE pos = 1
"""

STREAM_DAILY_RECHARGES_SQL = """
SELECT day, marche, CAST(SUM(montant) AS BIGINT) AS amount, COUNT(*) AS topups, COUNT(DISTINCT msisdn) AS lines
FROM recharges GROUP BY 1, 2
"""

STREAM_VOICE_WITH_WATERMARK_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, trim(op_called_msisdn, ' ') AS op_called_msisdn,
       COUNT(*) AS records, SUM(TRY_CAST(trim(nombre, ' ') AS DOUBLE)) AS calls
FROM voice_traffic
WHERE traffic_direction = 'SORTANT' AND traffic_type = 'VOIX' AND regexp_full_match(day, '[0-9]{8}')
  AND date_diff('day', CAST(event_time AS DATE), TRY_CAST(try_strptime(day, '%Y%m%d') AS DATE)) <= 2
GROUP BY 1, 2
"""

STREAM_DEDUP_VOICE_SQL = """
SELECT DISTINCT caller_msisdn, equipment_identity, op_called_msisdn, nombre, dureeappel, destination,
       traffic_direction, traffic_type, event_time, day
FROM voice_traffic
"""

STREAM_CARE_INTERACTIONS_SQL = """
SELECT I.IncidentId, C.Record2Id, P.activityid, P.phonenumber, I.TicketNumber, C.createdon, P.actualstart
FROM case_links C JOIN care_calls P ON C.Record2Id = P.activityid JOIN care_cases I ON C.Record1Id = I.IncidentId
"""
