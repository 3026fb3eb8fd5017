"""Loading raw exports: declared schemas, row checks, quarantine and idempotent daily loads.

Rejected rows are never dropped silently: each goes unchanged, with its reason, to a
quarantine table, and the accepted and rejected counts must add up to the rows read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.cleaning import as_number, day_to_date, trim_spaces
from linepulse.sources.schemas import DECLARED, VOICE_TRAFFIC
from linepulse.sources.store import Store
from linepulse.sources.tables import require_columns, table_path


def read_declared(spark: SparkSession, path: str, schema, name: str) -> DataFrame:
    """Read with a declared schema, failing if the files lack a declared column."""
    require_columns(spark.read.parquet(path), schema.names, name)
    return spark.read.schema(schema).parquet(path)


def _first_reason(*checks) -> F.Column:
    """The first failing check's reason, NULL when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def voice_rejection_reason() -> F.Column:
    caller = trim_spaces("caller_msisdn")
    return _first_reason(
        (caller.isNull() | (caller == ""), "missing caller"),
        (as_number("nombre").isNull(), "count not a number"),
        (as_number("dureeappel").isNull(), "duration not a number"),
        (day_to_date("day").isNull(), "day not a valid yyyyMMdd date"),
    )


VOICE_CLEAN = "voice_traffic_clean"
VOICE_QUARANTINE = "voice_traffic_quarantine"


def ingest_voice_traffic(spark: SparkSession, source_dir: str, store: Store | None = None,
                         source_path: str | None = None) -> DataFrame:
    """Load call records with typed counts; store accepted rows by load day, quarantine the rest.

    Accepted rows, trimmed and typed, go to ``voice_traffic_clean``, partitioned by day; the number
    of files of a day follows its size.  Rejected rows go to ``voice_traffic_quarantine``, unchanged
    and with their reason.  Returns the accepted rows.  Raises if accepted plus rejected differs
    from the rows read.
    """
    store = store or Store.for_source(spark, source_dir)
    raw = read_declared(spark, source_path or table_path(source_dir, "voice_traffic"), VOICE_TRAFFIC,
                        "voice_traffic")
    checked = raw.withColumn("reason", voice_rejection_reason())
    rejected = store.overwrite(checked.where(F.col("reason").isNotNull()), VOICE_QUARANTINE)
    clean = checked.where(F.col("reason").isNull()).select(
        trim_spaces("caller_msisdn").alias("caller_msisdn"), "equipment_identity",
        trim_spaces("op_called_msisdn").alias("op_called_msisdn"), as_number("nombre").alias("nombre"),
        as_number("dureeappel").alias("dureeappel"), trim_spaces("destination").alias("destination"),
        "traffic_direction", "traffic_type", "event_time", "day")
    accepted = store.overwrite(clean.hint("rebalance", "day"), VOICE_CLEAN, partition_by=["day"])
    read = raw.count()
    if accepted + rejected != read:
        raise RuntimeError(f"voice_traffic: {accepted} accepted + {rejected} rejected != {read} read")
    return store.read(VOICE_CLEAN, clean.schema).select(*clean.columns)


def _id_checks(df: DataFrame, ids) -> DataFrame:
    """Reason per row: a NULL or empty id, or (for unique ids) an id seen on several rows."""
    checks = []
    for c in ids["required"]:
        checks.append((F.col(c).isNull() | (F.col(c) == ""), f"missing {c}"))
    tagged = df
    for c in ids["unique"]:
        repeated = (df.groupBy(c).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
                      .select(c, F.lit(True).alias(f"__dup_{c}")))
        tagged = tagged.join(repeated, c, "left")
        checks.append((F.col(f"__dup_{c}").isNotNull(), f"duplicate {c}"))
    return tagged.withColumn("reason", _first_reason(*checks)).select(*df.columns, "reason")


CARE_EXPORT_IDS = {
    "care_cases": {"required": ["IncidentId"], "unique": ["IncidentId"]},
    "care_calls": {"required": ["activityid"], "unique": ["activityid"]},
    "case_links": {"required": ["Record1Id", "Record2Id"], "unique": []},
}


def ingest_care_exports(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Load the three care exports with declared schemas, check ids, quarantine bad rows.

    Writes ``<export>_clean`` and ``<export>_quarantine`` per export and returns one row
    per export with rows read, accepted and rejected.
    """
    store = store or Store.for_source(spark, source_dir)
    report = []
    for name in ("care_cases", "case_links", "care_calls"):
        raw = read_declared(spark, table_path(source_dir, name), DECLARED[name], name)
        tagged = _id_checks(raw, CARE_EXPORT_IDS[name])
        rejected = store.overwrite(tagged.where(F.col("reason").isNotNull()), f"{name}_quarantine")
        accepted = store.overwrite(tagged.where(F.col("reason").isNull()).drop("reason"), f"{name}_clean")
        read = raw.count()
        if accepted + rejected != read:
            raise RuntimeError(f"{name}: {accepted} accepted + {rejected} rejected != {read} read")
        report.append((name, read, accepted, rejected))
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_accepted bigint, rows_rejected bigint")


def standard_load_days() -> list[str]:
    """The daily-load scenario: 1 to 10 April 2024, with the 5th loaded twice."""
    days = [f"202404{d:02d}" for d in range(1, 11)]
    return days[:5] + ["20240405"] + days[5:]


def load_day(spark: SparkSession, voice: DataFrame, store: Store, name: str, day: str) -> int:
    """Replace the stored rows of one load day with that day's source rows.

    Only the partition ``day=<day>`` is written, also when the source has no rows for it; rerunning
    the same day, or rerunning after a stop in the middle of it, leaves exactly one copy of its
    rows.  Returns their number.
    """
    return store.overwrite(voice.where(F.col("day") == F.lit(day)).drop("day"), f"{name}/day={day}")


def daily_traffic_append(spark: SparkSession, source_dir: str, days=None, store: Store | None = None,
                         target: str = "voice_traffic_daily") -> DataFrame:
    """Load the given days one by one into a day-partitioned table; returns the stored table."""
    store = store or Store.for_source(spark, source_dir)
    voice = read_declared(spark, table_path(source_dir, "voice_traffic"), VOICE_TRAFFIC, "voice_traffic")
    for day in (days if days is not None else standard_load_days()):
        load_day(spark, voice, store, target, day)
    return store.read(target, VOICE_TRAFFIC).select(*VOICE_TRAFFIC.names)



# Reference SQL (DuckDB): the accepted rows of the call-record load, typed and trimmed.
INGEST_VOICE_TRAFFIC_SQL = """
SELECT trim(caller_msisdn, ' ') AS caller_msisdn, equipment_identity, trim(op_called_msisdn, ' ') AS op_called_msisdn,
       TRY_CAST(trim(nombre, ' ') AS DOUBLE) AS nombre, TRY_CAST(trim(dureeappel, ' ') AS DOUBLE) AS dureeappel,
       trim(destination, ' ') AS destination, traffic_direction, traffic_type, event_time, day
FROM voice_traffic
WHERE coalesce(trim(caller_msisdn, ' '), '') <> '' AND TRY_CAST(trim(nombre, ' ') AS DOUBLE) IS NOT NULL
  AND TRY_CAST(trim(dureeappel, ' ') AS DOUBLE) IS NOT NULL AND regexp_full_match(day, '[0-9]{8}')
  AND try_strptime(day, '%Y%m%d') IS NOT NULL
"""

# Reference SQL (DuckDB): the stored table after the standard daily loads.
DAILY_TRAFFIC_APPEND_SQL = """
SELECT caller_msisdn, equipment_identity, op_called_msisdn, nombre, dureeappel, destination, traffic_direction,
       traffic_type, event_time, day
FROM voice_traffic WHERE day BETWEEN '20240401' AND '20240410'
"""

# Reference SQL (DuckDB): rows read, accepted and rejected per care export.
INGEST_CARE_EXPORTS_SQL = """
WITH c AS (SELECT IncidentId IS NULL OR IncidentId = '' OR COUNT(*) OVER (PARTITION BY IncidentId) > 1 AS bad
           FROM care_cases),
l AS (SELECT Record1Id IS NULL OR Record1Id = '' OR Record2Id IS NULL OR Record2Id = '' AS bad FROM case_links),
p AS (SELECT activityid IS NULL OR activityid = '' OR COUNT(*) OVER (PARTITION BY activityid) > 1 AS bad
      FROM care_calls)
SELECT 'care_cases' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE NOT bad) AS rows_accepted,
       COUNT(*) FILTER (WHERE bad) AS rows_rejected FROM c
UNION ALL SELECT 'case_links', COUNT(*), COUNT(*) FILTER (WHERE NOT bad), COUNT(*) FILTER (WHERE bad) FROM l
UNION ALL SELECT 'care_calls', COUNT(*), COUNT(*) FILTER (WHERE NOT bad), COUNT(*) FILTER (WHERE bad) FROM p
"""
