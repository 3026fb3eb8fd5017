"""Customer-care extracts: cases joined to their phone calls, surrogate keys, masks.

The chain is interactions -> key map -> masked, enriched and caller-profile extracts.
Every extract that shows a caller uses the surrogate from the *stored* key map, so ids
agree across extracts and across runs.  The map is only ever extended: a known number
keeps its id forever.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.config import key_secret, source_tag
from linepulse.functions.cleaning import normalize_msisdn, strip_all_decimal_suffixes, trim_spaces
from linepulse.functions.masking import (java_string_hash, mask_after_first_word, mask_middle_segment,
                                         mask_prefix, show_last_n)
from linepulse.operators.gaps import previous_time
from linepulse.operators.surrogate import build_key_map, extend_key_map, new_keys
from linepulse.sources.store import Store
from linepulse.sources.tables import Tables, require_columns

CASE_COLUMNS = ("TicketNumber", "kib_MotifName", "SubjectIdName", "kib_TypeOffreName", "kib_CategorieName",
                "kib_verbatimclientName", "kib_solutionapporteeName", "ProductIdName", "IncidentId", "Title",
                "kib_numromobile", "kib_Univers", "kib_numappelant", "kib_fragilite", "kib_categorieclient",
                "kib_motiffragilite", "kib_Commentairedelasolutionapporte", "kib_nombrederetiration",
                "kib_caseorigineName", "year", "month", "day")
LINK_COLUMNS = ("Record1Id", "Record2Id", "Name", "createdon")
CALL_COLUMNS = ("activityid", "phonenumber", "subject", "kib_groupedetraitementdelagentname",
                "kib_genesyscallduration", "kib_humeurname", "kib_dureedetraitement", "kib_ClientappelantName",
                "actualstart", "actualend", "modifiedon", "description", "actualdurationminutes",
                "kib_clientobjetdeappel", "kib_dureeattenteclient", "kib_humeur", "isbilled", "kib_languename")

# Columns of the interactions extract, in output order.
INTERACTION_COLUMNS = (
    "TicketNumber", "kib_MotifName", "SubjectIdName", "kib_TypeOffreName", "kib_CategorieName",
    "kib_verbatimclientName", "kib_solutionapporteeName", "ProductIdName", "IncidentId", "Title",
    "kib_numromobile", "kib_Univers", "kib_numappelant", "kib_fragilite", "kib_categorieclient",
    "kib_motiffragilite", "kib_Commentairedelasolutionapporte", "kib_nombrederetiration",
    "kib_caseorigineName", "kib_dureedetraitement", "kib_ClientappelantName", "Name", "Record2Id", "createdon",
    "record1id", "kib_groupedetraitementdelagentname", "subject", "actualend", "activityid", "phonenumber",
    "modifiedon", "description", "actualdurationminutes", "kib_clientobjetdeappel", "kib_dureeattenteclient",
    "kib_humeur", "isbilled", "kib_genesyscallduration", "kib_languename", "actualstart", "kib_humeurname",
    "year", "month", "day",
)
MASKED_DROPPED = ("kib_ClientappelantName", "description")
CLIENT_COLUMNS = (("commune_arrondissement_90j", "commune_arrondissement"), ("ca_cr_commune_90j", "ca_cr_commune"),
                  ("region_30j", "region"), ("age", "age"), ("segment_recharge", "segment_recharge"),
                  ("segment_marche", "segment_marche"))

KEY_MAP = "care_key_map"


def care_inputs(spark: SparkSession, source_dir: str):
    t = Tables(spark, source_dir)
    return (t.get("care_cases", *CASE_COLUMNS), t.get("case_links", *LINK_COLUMNS),
            t.get("care_calls", *CALL_COLUMNS))


def build_care_interactions(cases: DataFrame, links: DataFrame, calls: DataFrame) -> DataFrame:
    """One row per (case, link row, call) with exactly equal ids; NULL never matches."""
    require_columns(cases, CASE_COLUMNS, "care_cases")
    require_columns(links, LINK_COLUMNS, "case_links")
    require_columns(calls, CALL_COLUMNS, "care_calls")
    linked = cases.join(links, cases["IncidentId"] == links["Record1Id"])
    joined = linked.join(calls, links["Record2Id"] == calls["activityid"])
    return joined.select(*[F.col(c).alias(c) for c in INTERACTION_COLUMNS])


def build_care_masked(interactions: DataFrame, key_map: DataFrame) -> DataFrame:
    """Mask ticket, numbers, names and subjects; swap the phone number for its surrogate."""
    ids = key_map.select(F.col("phonenumber").alias("__raw"), F.col("phonenumber_h").alias("__id"))
    joined = interactions.join(ids, interactions["phonenumber"] == ids["__raw"], "left")
    replaced = {
        "TicketNumber": mask_middle_segment("TicketNumber"),
        "kib_numromobile": mask_prefix("kib_numromobile"),
        "kib_numappelant": mask_prefix("kib_numappelant"),
        "Name": mask_after_first_word("Name"),
        "subject": mask_after_first_word("subject"),
        "phonenumber": F.col("__id").cast("string"),
    }
    return joined.select(*[replaced.get(c, F.col(c)).alias(c) for c in INTERACTION_COLUMNS
                           if c not in MASKED_DROPPED])


def build_care_enriched(interactions: DataFrame, snapshots: DataFrame, contracts: DataFrame,
                        key_map: DataFrame, snapshot_day: str) -> DataFrame:
    """Calls with the caller's snapshot attributes and contract start, keyed by surrogate.

    The caller number with every ``.0`` removed must match a snapshot line of that day and
    that line a contract; the surrogate is looked up with the raw number.
    """
    calls = interactions.select("phonenumber", "kib_MotifName", "kib_groupedetraitementdelagentname",
                                "kib_genesyscallduration", "kib_humeurname",
                                strip_all_decimal_suffixes("phonenumber").alias("__line"))
    snap = snapshots.where(F.col("day") == F.lit(snapshot_day)).select(
        F.col("msisdn").alias("__line"), *[F.col(src).alias(out) for src, out in CLIENT_COLUMNS])
    starts = contracts.select(F.col("nd").alias("__line"), "date_debut_engagement")
    ids = key_map.select("phonenumber", "phonenumber_h")
    joined = calls.join(snap, "__line").join(starts, "__line").join(ids, "phonenumber", "left")
    return joined.select(F.col("phonenumber_h").alias("phonenumber"), "kib_MotifName",
                         "kib_groupedetraitementdelagentname", "kib_genesyscallduration", "kib_humeurname",
                         *[out for _, out in CLIENT_COLUMNS], "date_debut_engagement")


def build_care_caller_profile(snapshots: DataFrame, key_map: DataFrame, snapshot_day: str) -> DataFrame:
    """Snapshot attributes of every caller in the key map whose raw number is a snapshot line."""
    snap = snapshots.where(F.col("day") == F.lit(snapshot_day))
    joined = snap.join(key_map, snap["msisdn"] == key_map["phonenumber"])
    return joined.select(F.col("phonenumber_h").alias("phonenumber"),
                         *[F.col(src).alias(out) for src, out in CLIENT_COLUMNS], "sex", "formule_dmgp")


def _snapshots(spark, source_dir):
    cols = ["msisdn", "day", "sex", "formule_dmgp"] + [src for src, _ in CLIENT_COLUMNS]
    return Tables(spark, source_dir).get("client_snapshots", *dict.fromkeys(cols))


def _contracts(spark, source_dir):
    return Tables(spark, source_dir).get("contracts", "nd", "date_debut_engagement")


def update_key_map(store: Store, interactions: DataFrame, secret: str | None = None, report: bool = True) -> int:
    """Create the stored key map, or add only numbers it lacks; returns rows it holds
    (-1 with ``report=False``)."""
    secret = key_secret(store.spark, secret, interactions.select("phonenumber"))
    if store.exists(KEY_MAP):
        current = store.read(KEY_MAP)
        store.append(extend_key_map(current, interactions, "phonenumber", "phonenumber_h", secret), KEY_MAP,
                     report=report)
    else:
        store.overwrite(build_key_map(interactions, "phonenumber", "phonenumber_h", secret), KEY_MAP, report=report)
    return store.read(KEY_MAP).count() if report else -1


def stored_key_map(store: Store, interactions: DataFrame, secret: str | None = None) -> DataFrame:
    """The stored key map; built from ``interactions`` only when none is stored yet.

    Extracts never add ids to a stored map, so callers that it lacks are an error.
    """
    if not store.exists(KEY_MAP):
        update_key_map(store, interactions, secret, report=False)
    elif not new_keys(store.read(KEY_MAP), interactions, "phonenumber").isEmpty():
        raise RuntimeError("the stored care key map lacks some callers: run care_key_map first")
    return store.read(KEY_MAP)


def care_interactions(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """Clear-text case-to-call interactions, written as a stored table."""
    store = store or Store.for_source(spark, source_dir)
    return store.save(build_care_interactions(*care_inputs(spark, source_dir)), "care_interactions")


def care_key_map(spark: SparkSession, source_dir: str, store: Store | None = None,
                 secret: str | None = None) -> DataFrame:
    """Surrogate per distinct raw caller number, stored once and only ever extended."""
    store = store or Store.for_source(spark, source_dir)
    interactions = build_care_interactions(*care_inputs(spark, source_dir))
    update_key_map(store, interactions, secret, report=False)
    return store.read(KEY_MAP)


def care_masked(spark: SparkSession, source_dir: str, store: Store | None = None,
                secret: str | None = None) -> DataFrame:
    """Masked interactions keyed by the stored caller surrogate."""
    store = store or Store.for_source(spark, source_dir)
    interactions = care_interactions(spark, source_dir, store)  # stored, as it is read twice
    key_map = stored_key_map(store, interactions, secret)
    return store.save(build_care_masked(interactions, key_map), "care_masked")


def care_enriched(spark: SparkSession, source_dir: str, snapshot_day: str = "20240331",
                  store: Store | None = None, secret: str | None = None) -> DataFrame:
    """Care calls with the caller's area, segments and contract start on a snapshot day."""
    store = store or Store.for_source(spark, source_dir)
    interactions = care_interactions(spark, source_dir, store)  # stored, as it is read twice
    key_map = stored_key_map(store, interactions, secret)
    out = build_care_enriched(interactions, _snapshots(spark, source_dir), _contracts(spark, source_dir),
                              key_map, snapshot_day)
    return store.save(out, "care_enriched")


def care_caller_profile(spark: SparkSession, source_dir: str, snapshot_day: str = "20240531",
                        store: Store | None = None, secret: str | None = None) -> DataFrame:
    """Snapshot attributes of every stored care caller on a snapshot day."""
    store = store or Store.for_source(spark, source_dir)
    if store.exists(KEY_MAP):
        key_map = store.read(KEY_MAP)
    else:
        interactions = build_care_interactions(*care_inputs(spark, source_dir))
        key_map = stored_key_map(store, interactions, secret)
    return store.save(build_care_caller_profile(_snapshots(spark, source_dir), key_map, snapshot_day),
                      "care_caller_profile")


NIGHTLY_STEPS = ("care_interactions", "care_key_map", "care_masked", "care_enriched", "care_caller_profile")


def care_nightly_run(spark: SparkSession, source_dir: str, enriched_day: str = "20240331",
                     profile_day: str = "20240531", run_id: str | None = None, store: Store | None = None,
                     secret: str | None = None,
                     after_step: Callable[[str], None] | None = None) -> DataFrame:
    """Run the care chain in order, each step reading what the earlier steps stored.

    After each step a row (run id, table, rows) is appended to the run log; a restarted
    run skips logged steps, and an existing key map is extended, never rebuilt, so ids
    stay the same.  A run with all steps logged is finished; the next call starts a new
    one.  The default run id names the source folder and the snapshot days.  Returns ``table_name, row_count`` for the five
    tables.
    """
    store = store or Store.for_source(spark, source_dir)
    run_id = run_id or f"care-{source_tag(source_dir)}-{enriched_day}-{profile_day}"
    log_name = "care_nightly_run_log"
    done, base, number = {}, run_id, 1
    if store.exists(log_name):
        logged = store.read(log_name).where(F.substring_index("run_id", "#", 1) == base)
        number = logged.agg(F.max(F.substring_index("run_id", "#", -1).cast("int"))).first()[0] or 1
        done = {r["table_name"]: r["row_count"] for r in logged.where(F.col("run_id") == f"{base}#{number}").collect()}
        if len(done) == len(NIGHTLY_STEPS):
            done, number = {}, number + 1
    run_id = f"{base}#{number}"

    def step(name: str, produce: Callable[[], int]) -> None:
        if name in done:
            return
        rows = produce()
        entry = spark.createDataFrame([(run_id, name, int(rows))], "run_id string, table_name string, row_count bigint")
        store.append(entry, log_name, report=False)
        done[name] = rows
        if after_step:
            after_step(name)

    cases, links, calls = care_inputs(spark, source_dir)
    step("care_interactions", lambda: store.overwrite(build_care_interactions(cases, links, calls),
                                                      "care_interactions"))
    step("care_key_map", lambda: update_key_map(store, store.read("care_interactions"), secret))
    step("care_masked", lambda: store.overwrite(
        build_care_masked(store.read("care_interactions"), store.read(KEY_MAP)), "care_masked"))
    step("care_enriched", lambda: store.overwrite(
        build_care_enriched(store.read("care_interactions"), _snapshots(spark, source_dir),
                            _contracts(spark, source_dir), store.read(KEY_MAP), enriched_day), "care_enriched"))
    step("care_caller_profile", lambda: store.overwrite(
        build_care_caller_profile(_snapshots(spark, source_dir), store.read(KEY_MAP), profile_day),
        "care_caller_profile"))
    return (store.read(log_name).where(F.col("run_id") == run_id)
            .groupBy("table_name").agg(F.max("row_count").alias("row_count")))


def key_map_incremental(spark: SparkSession, source_dir: str, cutoff: str = "20240401",
                        store: Store | None = None, secret: str | None = None) -> DataFrame:
    """Start a key map from cases before ``cutoff`` and merge in every later caller number.

    Old rows keep their ids; new numbers get ids above the old maximum; a second merge
    adds nothing.
    """
    store = store or Store.for_source(spark, source_dir)
    name = "care_key_map_incremental"
    cases, links, calls = care_inputs(spark, source_dir)
    early = build_care_interactions(cases.where(F.col("day") < F.lit(cutoff)), links, calls)
    secret = key_secret(spark, secret, early.select("phonenumber"))
    store.overwrite(build_key_map(early, "phonenumber", "phonenumber_h", secret), name, report=False)
    everything = build_care_interactions(cases, links, calls)
    store.append(extend_key_map(store.read(name), everything, "phonenumber", "phonenumber_h", secret), name,
                 report=False)
    return store.read(name)


def mask_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """Java-compatible 32-bit hash of each distinct care caller number, as decimal text."""
    calls = Tables(spark, source_dir).get("care_calls", "phonenumber")
    numbers = calls.where(F.col("phonenumber").isNotNull()).distinct()
    return numbers.select("phonenumber", java_string_hash("phonenumber").alias("phonenumber_hash"))


def mask_show_last_n(spark: SparkSession, source_dir: str, n: int = 3) -> DataFrame:
    """Case mobile numbers with every character but the last ``n`` starred."""
    cases = Tables(spark, source_dir).get("care_cases", "IncidentId", "kib_numromobile")
    return cases.select("IncidentId", show_last_n("kib_numromobile", n).alias("kib_numromobile_masked"))


def care_calls_per_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per case: distinct linked existing calls and the first and last call start."""
    t = Tables(spark, source_dir)
    cases = t.get("care_cases", "IncidentId")
    links = t.get("case_links", "Record1Id", "Record2Id")
    calls = t.get("care_calls", "activityid", "actualstart")
    per_call = (links.join(calls, links["Record2Id"] == calls["activityid"])
                     .groupBy(F.col("Record1Id").alias("IncidentId"), "activityid")
                     .agg(F.min("actualstart").alias("first"), F.max("actualstart").alias("last")))
    per_case = per_call.groupBy("IncidentId").agg(F.count(F.lit(1)).alias("calls"),
                                                   F.min("first").alias("first_call"),
                                                   F.max("last").alias("last_call"))
    return (cases.join(per_case, "IncidentId", "left")
                 .select("IncidentId", F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls"),
                         "first_call", "last_call"))


def repeat_care_callers(spark: SparkSession, source_dir: str, window_hours: int = 168) -> DataFrame:
    """Callers who call again within ``window_hours`` of their previous call.

    The previous call is found per (number, hour bucket) with a carry from the number's
    previous bucket, so a number with a huge call history is spread over many tasks.
    """
    calls = Tables(spark, source_dir).get("care_calls", "activityid", "phonenumber", "actualstart")
    rows = (calls.select(normalize_msisdn("phonenumber").alias("phonenumber"), "actualstart", "activityid")
                 .where(F.col("phonenumber").isNotNull() & F.col("actualstart").isNotNull()))
    with_prev = previous_time(rows, "phonenumber", "actualstart", "activityid", out="prev")
    repeat = F.col("prev").isNotNull() & (F.timestamp_diff("MICROSECOND", F.col("prev"), F.col("actualstart")) <= F.lit(window_hours * 3_600_000_000))
    return (with_prev.groupBy("phonenumber")
                     .agg(F.count(F.lit(1)).alias("n_calls"), F.count(F.when(repeat, F.lit(1))).alias("n_repeat"))
                     .where(F.col("n_repeat") >= 1))


def care_contact_rate_by_area(spark: SparkSession, source_dir: str, snapshot_day: str = "20240630") -> DataFrame:
    """Share of a day's snapshot clients per area who called customer care."""
    t = Tables(spark, source_dir)
    clients = (t.get("client_snapshots", "msisdn", "ca_cr_commune_90j", "day")
               .where(F.col("day") == F.lit(snapshot_day))
               .groupBy(trim_spaces("msisdn").alias("msisdn"))
               .agg(F.min("ca_cr_commune_90j").alias("ca_cr_commune_90j")))
    callers = (t.get("care_calls", "phonenumber")
               .select(strip_all_decimal_suffixes("phonenumber").alias("msisdn"))
               .where(F.col("msisdn").isNotNull()).distinct().withColumn("called", F.lit(1)))
    joined = clients.join(callers, "msisdn", "left")
    return (joined.groupBy("ca_cr_commune_90j")
                  .agg(F.count(F.lit(1)).alias("clients"), F.count("called").alias("callers"))
                  .withColumn("rate", F.col("callers") / F.col("clients")))


def care_volume_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily care call volume per agent group and caller mood, with talk and wait time."""
    calls = Tables(spark, source_dir).get("care_calls", "phonenumber", "actualstart",
                                          "kib_groupedetraitementdelagentname", "kib_humeurname",
                                          "kib_genesyscallduration", "kib_dureeattenteclient")
    keys = [F.to_date("actualstart").alias("call_date"), "kib_groupedetraitementdelagentname", "kib_humeurname"]
    per_number = (calls.where(F.col("actualstart").isNotNull())
                  .groupBy(*keys, F.regexp_replace("phonenumber", r"\.0$", "").alias("number"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("kib_genesyscallduration").alias("talk"),
                       F.sum("kib_dureeattenteclient").alias("wait")))
    return (per_number.groupBy("call_date", "kib_groupedetraitementdelagentname", "kib_humeurname")
                      .agg(F.sum("n").cast("bigint").alias("calls"), F.sum("talk").cast("bigint").alias("talk_seconds"),
                           F.sum("wait").cast("bigint").alias("wait_seconds"), F.count("number").alias("callers")))


def phone_number_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How care caller numbers are written, by format class."""
    p = F.col("phonenumber")
    fmt = (F.when(p.isNull(), "null").when(p.rlike(r"^[0-9]{9}$"), "plain")
            .when(p.rlike(r"^[0-9]{9}\.0$"), "decimal").when(p.rlike(r"^221[0-9]{9}$"), "country")
            .otherwise("other"))
    calls = Tables(spark, source_dir).get("care_calls", "phonenumber")
    per_value = calls.groupBy(fmt.alias("format"), p.alias("phonenumber")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("format").agg(F.sum("n").cast("bigint").alias("row_count"),
                                           F.count("phonenumber").alias("numbers"))


def link_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links classified by whether their case and their call exist."""
    t = Tables(spark, source_dir)
    links = t.get("case_links", "Record1Id", "Record2Id")
    cases = t.get("care_cases", "IncidentId").distinct().withColumn("has_case", F.lit(True))
    calls = t.get("care_calls", "activityid").distinct().withColumn("has_call", F.lit(True))
    joined = (links.join(cases, links["Record1Id"] == cases["IncidentId"], "left")
                   .join(calls, links["Record2Id"] == calls["activityid"], "left"))
    case_ok, call_ok = F.col("has_case").isNotNull(), F.col("has_call").isNotNull()
    status = (F.when(case_ok & call_ok, "ok").when(call_ok, "no_case").when(case_ok, "no_call")
               .otherwise("neither"))
    return joined.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("row_count"))


CARE_INTERACTIONS_SQL = f"""
SELECT {', '.join(f'{c} AS {c}' for c in INTERACTION_COLUMNS)}
FROM care_cases JOIN case_links ON IncidentId = Record1Id JOIN care_calls ON Record2Id = activityid
"""

MASK_SHOW_LAST_N_SQL = """
SELECT IncidentId, CASE WHEN length(kib_numromobile) > 3
  THEN repeat('*', length(kib_numromobile) - 3) || right(kib_numromobile, 3) ELSE kib_numromobile END
  AS kib_numromobile_masked
FROM care_cases
"""

CARE_CALLS_PER_CASE_SQL = """
WITH l AS (SELECT DISTINCT link.Record1Id AS IncidentId, phone_call.activityid, phone_call.actualstart
           FROM case_links link JOIN care_calls phone_call ON link.Record2Id = phone_call.activityid),
a AS (SELECT IncidentId, COUNT(DISTINCT activityid) AS calls, MIN(actualstart) AS first_call,
             MAX(actualstart) AS last_call FROM l GROUP BY 1)
SELECT incident.IncidentId, coalesce(a.calls, 0) AS calls, a.first_call, a.last_call
FROM care_cases incident LEFT JOIN a ON incident.IncidentId = a.IncidentId
"""

REPEAT_CARE_CALLERS_SQL = """
WITH n AS (SELECT regexp_replace(trim(phonenumber, ' '), '\\.0$', '') AS b, actualstart, activityid
           FROM care_calls),
m AS (SELECT CASE WHEN regexp_full_match(b, '221[0-9]{9}') THEN substr(b, 4) ELSE b END AS phonenumber,
             actualstart, activityid FROM n WHERE b IS NOT NULL AND actualstart IS NOT NULL),
g AS (SELECT phonenumber, actualstart,
             lag(actualstart) OVER (PARTITION BY phonenumber ORDER BY actualstart, activityid) AS prev FROM m)
SELECT phonenumber, COUNT(*) AS n_calls,
       COUNT(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(actualstart) - epoch_us(prev) <= 168 * 3600000000) AS n_repeat
FROM g GROUP BY 1 HAVING n_repeat >= 1
"""

CARE_CONTACT_RATE_BY_AREA_SQL = """
WITH c AS (SELECT trim(msisdn, ' ') AS msisdn, MIN(ca_cr_commune_90j) AS area FROM client_snapshots
           WHERE day = '20240630' GROUP BY 1),
k AS (SELECT DISTINCT replace(phonenumber, '.0', '') AS msisdn FROM care_calls WHERE phonenumber IS NOT NULL)
SELECT area AS ca_cr_commune_90j, COUNT(*) AS clients, COUNT(k.msisdn) AS callers,
       COUNT(k.msisdn) / COUNT(*) AS rate
FROM c LEFT JOIN k ON c.msisdn = k.msisdn GROUP BY 1
"""

CARE_VOLUME_DAILY_SQL = """
SELECT CAST(actualstart AS DATE) AS call_date, kib_groupedetraitementdelagentname, kib_humeurname,
       COUNT(*) AS calls, CAST(SUM(kib_genesyscallduration) AS BIGINT) AS talk_seconds,
       CAST(SUM(kib_dureeattenteclient) AS BIGINT) AS wait_seconds,
       COUNT(DISTINCT regexp_replace(phonenumber, '\\.0$', '')) AS callers
FROM care_calls WHERE actualstart IS NOT NULL GROUP BY 1, 2, 3
"""

PHONE_NUMBER_AUDIT_SQL = """
WITH f AS (SELECT phonenumber, CASE WHEN phonenumber IS NULL THEN 'null'
             WHEN regexp_full_match(phonenumber, '[0-9]{9}') THEN 'plain'
             WHEN regexp_full_match(phonenumber, '[0-9]{9}\\.0') THEN 'decimal'
             WHEN regexp_full_match(phonenumber, '221[0-9]{9}') THEN 'country' ELSE 'other' END AS format
           FROM care_calls)
SELECT format, COUNT(*) AS row_count, COUNT(DISTINCT phonenumber) AS numbers FROM f GROUP BY 1
"""

LINK_INTEGRITY_AUDIT_SQL = """
SELECT CASE WHEN c IS NOT NULL AND p IS NOT NULL THEN 'ok' WHEN p IS NOT NULL THEN 'no_case'
            WHEN c IS NOT NULL THEN 'no_call' ELSE 'neither' END AS status, COUNT(*) AS row_count
FROM (SELECT (SELECT ANY_VALUE(IncidentId) FROM care_cases WHERE IncidentId = L.Record1Id) AS c,
             (SELECT ANY_VALUE(activityid) FROM care_calls WHERE activityid = L.Record2Id) AS p
      FROM case_links L) GROUP BY 1
"""

# Java string hash in DuckDB; valid for text whose characters are single UTF-16 units.
MASK_HASH_SQL = """
WITH n AS (SELECT DISTINCT phonenumber FROM care_calls WHERE phonenumber IS NOT NULL),
h AS (SELECT phonenumber, CASE WHEN phonenumber = '' THEN 0 ELSE
        list_reduce(list_transform(string_split(phonenumber, ''), lambda c: unicode(c)),
                    lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END AS h FROM n)
SELECT phonenumber, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS VARCHAR) AS phonenumber_hash
FROM h
"""

# The enriched extract and the caller profile with the surrogate replaced by the raw caller
# number it stands for (standard snapshot days 20240331 and 20240531).
CARE_ENRICHED_BY_RAW_NUMBER_SQL = """
SELECT phone_call.phonenumber AS raw, incident.kib_MotifName, phone_call.kib_groupedetraitementdelagentname, phone_call.kib_genesyscallduration,
       phone_call.kib_humeurname, s.commune_arrondissement_90j AS commune_arrondissement, s.ca_cr_commune_90j AS ca_cr_commune,
       s.region_30j AS region, s.age, s.segment_recharge, s.segment_marche, c.date_debut_engagement
FROM care_cases incident JOIN case_links link ON incident.IncidentId = link.Record1Id JOIN care_calls phone_call ON link.Record2Id = phone_call.activityid
JOIN client_snapshots s ON replace(phone_call.phonenumber, '.0', '') = s.msisdn AND s.day = '20240331'
JOIN contracts c ON s.msisdn = c.nd
"""

CARE_CALLER_PROFILE_BY_RAW_NUMBER_SQL = """
WITH k AS (SELECT DISTINCT phone_call.phonenumber FROM care_cases incident JOIN case_links link ON incident.IncidentId = link.Record1Id
           JOIN care_calls phone_call ON link.Record2Id = phone_call.activityid)
SELECT k.phonenumber AS raw, s.commune_arrondissement_90j AS commune_arrondissement,
       s.ca_cr_commune_90j AS ca_cr_commune, s.region_30j AS region, s.age, s.segment_recharge, s.segment_marche,
       s.sex, s.formule_dmgp
FROM client_snapshots s JOIN k ON s.msisdn = k.phonenumber WHERE s.day = '20240531'
"""

CARE_NIGHTLY_RUN_SQL = f"""
WITH i AS ({CARE_INTERACTIONS_SQL})
SELECT 'care_interactions' AS table_name, COUNT(*) AS row_count FROM i
UNION ALL SELECT 'care_key_map', COUNT(*) FROM (SELECT DISTINCT phonenumber FROM i)
UNION ALL SELECT 'care_masked', COUNT(*) FROM i
UNION ALL SELECT 'care_enriched', COUNT(*) FROM ({CARE_ENRICHED_BY_RAW_NUMBER_SQL})
UNION ALL SELECT 'care_caller_profile', COUNT(*) FROM ({CARE_CALLER_PROFILE_BY_RAW_NUMBER_SQL})
"""


def care_motives_by_segment(spark: SparkSession, source_dir: str, snapshot_day: str = "20240630") -> DataFrame:
    """Care case motives per market segment of the calling line on a snapshot day.

    Callers are matched as in the enriched extract (every ``.0`` removed, exact snapshot
    line).  Per segment and motive: distinct cases and distinct calling lines, counted
    through two-level aggregates.
    """
    interactions = build_care_interactions(*care_inputs(spark, source_dir)).select(
        "IncidentId", "kib_MotifName", strip_all_decimal_suffixes("phonenumber").alias("__line"))
    snap = (_snapshots(spark, source_dir).where(F.col("day") == F.lit(snapshot_day))
            .select(F.col("msisdn").alias("__line"), "segment_marche").distinct())
    pairs = (interactions.join(snap, "__line")
             .groupBy("segment_marche", "kib_MotifName", "IncidentId", "__line").agg(F.count(F.lit(1)).alias("n")))
    per_case = pairs.groupBy("segment_marche", "kib_MotifName", "IncidentId").agg(F.count(F.lit(1)).alias("m"))
    per_line = pairs.groupBy("segment_marche", "kib_MotifName", "__line").agg(F.count(F.lit(1)).alias("m"))
    cases = per_case.groupBy("segment_marche", "kib_MotifName").agg(F.count(F.lit(1)).alias("cases"))
    lines = per_line.groupBy("segment_marche", "kib_MotifName").agg(F.count(F.lit(1)).alias("callers"))
    # both sides hold the same (segment, motive) groups, NULL ones included
    same = (cases["segment_marche"].eqNullSafe(lines["segment_marche"])
            & cases["kib_MotifName"].eqNullSafe(lines["kib_MotifName"]))
    return cases.join(lines, same).select(cases["segment_marche"], cases["kib_MotifName"], "cases", "callers")


CARE_MOTIVES_BY_SEGMENT_SQL = """
WITH i AS (SELECT incident.IncidentId, incident.kib_MotifName, replace(phone_call.phonenumber, '.0', '') AS line
           FROM care_cases incident JOIN case_links link ON incident.IncidentId = link.Record1Id JOIN care_calls phone_call ON link.Record2Id = phone_call.activityid),
s AS (SELECT DISTINCT msisdn, segment_marche FROM client_snapshots WHERE day = '20240630')
SELECT s.segment_marche, i.kib_MotifName, COUNT(DISTINCT i.IncidentId) AS cases, COUNT(DISTINCT i.line) AS callers
FROM i JOIN s ON i.line = s.msisdn GROUP BY 1, 2
"""


def care_single_call_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of care cases with exactly one linked existing call, per motive and case month.

    A first-contact resolution measure: calls per case are distinct linked calls found in
    the call export, counted with two-level aggregates.
    """
    t = Tables(spark, source_dir)
    cases = t.get("care_cases", "IncidentId", "kib_MotifName", "year", "month")
    links = t.get("case_links", "Record1Id", "Record2Id")
    calls = t.get("care_calls", "activityid")
    per_pair = (links.join(calls, links["Record2Id"] == calls["activityid"])
                     .groupBy(F.col("Record1Id").alias("IncidentId"), "activityid").agg(F.count(F.lit(1)).alias("n")))
    per_case = per_pair.groupBy("IncidentId").agg(F.count(F.lit(1)).alias("calls"))
    joined = cases.join(per_case, "IncidentId", "left").withColumn(
        "case_month", F.concat(F.col("year"), F.col("month")))
    return (joined.groupBy("kib_MotifName", "case_month")
                  .agg(F.count(F.lit(1)).alias("cases"),
                       F.count(F.when(F.col("calls") == 1, F.lit(1))).alias("single_call_cases"))
                  .withColumn("single_call_share", F.col("single_call_cases") / F.col("cases")))


CARE_SINGLE_CALL_CASES_SQL = """
WITH pc AS (SELECT link.Record1Id AS IncidentId, COUNT(DISTINCT phone_call.activityid) AS calls
            FROM case_links link JOIN care_calls phone_call ON link.Record2Id = phone_call.activityid GROUP BY 1)
SELECT incident.kib_MotifName, incident.year || incident.month AS case_month, COUNT(*) AS cases,
       COUNT(*) FILTER (WHERE pc.calls = 1) AS single_call_cases,
       COUNT(*) FILTER (WHERE pc.calls = 1) / COUNT(*) AS single_call_share
FROM care_cases incident LEFT JOIN pc ON incident.IncidentId = pc.IncidentId GROUP BY 1, 2
"""


def care_case_context(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """What was known of the customer on the day of each care case.

    Everything is reduced to one row per customer and day first, so a number with very many
    cases has a short history; the cases are then joined to that stored table.
    """
    store = store or Store.for_source(spark, source_dir)
    t = Tables(spark, source_dir)
    customer = lambda column: trim_spaces(column).alias("customer")
    cases = t.get("care_cases", "IncidentId", "kib_numromobile", "day").select("IncidentId", customer("kib_numromobile"), "day")
    client = F.struct("segment_marche", "region_30j", "formule_dmgp")
    events = [
        cases.groupBy("customer", "day").agg(F.count(F.lit(1)).alias("cases")),
        t.get("client_snapshots", "msisdn", "day", "segment_marche", "region_30j", "formule_dmgp")
         .groupBy(customer("msisdn"), "day").agg(F.min(client).alias("client")),
        t.get("recharges", "msisdn", "day", "montant")
         .groupBy(customer("msisdn"), "day").agg(F.struct(F.sum("montant").alias("amount")).alias("topup")),
        t.get("contracts", "nd", "date_debut_engagement")
         .select(customer("nd"), F.col("date_debut_engagement").alias("day"), F.lit(True).alias("contract")).distinct(),
    ]
    days = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events).where("customer is not null and day is not null")
    so_far = Window.partitionBy("customer").orderBy("day")  # up to and including all rows of the day
    latest = lambda event, value: F.last(F.when(F.col(event).isNotNull(), value), ignorenulls=True).over(so_far)
    known = store.save(days.select(
        "customer", "day", "cases",
        latest("client", F.struct("day", "client.segment_marche", "client.region_30j", "client.formule_dmgp")).alias("snapshot"),
        latest("topup", F.struct("day", "topup.amount")).alias("topup"), latest("contract", F.col("day")).alias("contract_start"),
        (F.sum("cases").over(so_far) - F.col("cases")).alias("earlier_cases")).where("cases is not null"), "care_customer_days")
    return cases.join(known, ["customer", "day"], "left").select(
        "IncidentId", F.col("snapshot.day").alias("snapshot_day"), "snapshot.segment_marche", "snapshot.region_30j",
        "snapshot.formule_dmgp", F.col("topup.day").alias("last_topup_day"), F.col("topup.amount").alias("last_topup_amount"),
        "contract_start", F.coalesce("earlier_cases", F.lit(0).cast("bigint")).alias("earlier_cases"))


CARE_CASE_CONTEXT_SQL = """
WITH c AS (SELECT IncidentId, trim(kib_numromobile, ' ') AS n, day FROM care_cases),
s AS (SELECT c.IncidentId, x.day, x.segment_marche, x.region_30j, x.formule_dmgp,
             row_number() OVER (PARTITION BY c.IncidentId ORDER BY x.day DESC, x.segment_marche NULLS FIRST,
                                x.region_30j NULLS FIRST, x.formule_dmgp NULLS FIRST) AS pos
      FROM c JOIN client_snapshots x ON trim(x.msisdn, ' ') = c.n AND x.day <= c.day),
d AS (SELECT trim(msisdn, ' ') AS n, day, SUM(montant) AS amount FROM recharges GROUP BY 1, 2),
r AS (SELECT c.IncidentId, d.day, d.amount, row_number() OVER (PARTITION BY c.IncidentId ORDER BY d.day DESC) AS pos
      FROM c JOIN d ON d.n = c.n AND d.day <= c.day),
k AS (SELECT c.IncidentId, MAX(x.date_debut_engagement) AS start
      FROM c JOIN contracts x ON trim(x.nd, ' ') = c.n AND x.date_debut_engagement <= c.day GROUP BY 1),
e AS (SELECT c.IncidentId, COUNT(*) AS earlier FROM c JOIN c AS o ON o.n = c.n AND o.day < c.day GROUP BY 1)
SELECT c.IncidentId, s.day AS snapshot_day, s.segment_marche, s.region_30j, s.formule_dmgp, r.day AS last_topup_day,
       CAST(r.amount AS BIGINT) AS last_topup_amount, k.start AS contract_start, coalesce(e.earlier, 0) AS earlier_cases
FROM c LEFT JOIN s ON s.IncidentId = c.IncidentId AND s.pos = 1 LEFT JOIN r ON r.IncidentId = c.IncidentId AND r.pos = 1
LEFT JOIN k ON k.IncidentId = c.IncidentId LEFT JOIN e ON e.IncidentId = c.IncidentId
"""
