"""SIM-swap alerts: a line that suddenly calls from a handset it hasn't used lately.

Call records arrive by day, some of them a few days late.  So an alert is given once no record still due could
change it.  Until then its call is kept; afterwards only the last use of each line and handset is, and that
is forgotten when it is too old to matter.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.functions.cleaning import day_to_date, trim_spaces
from linepulse.config import OUTGOING
from linepulse.sources.schemas import VOICE_TRAFFIC
from linepulse.sources.store import Store
from linepulse.sources.tables import table_path
from linepulse.streaming.jobs import BATCH, batch_writer, read_batches, read_stream, run_until_caught_up

USE = ("msisdn", "equipment_identity", "event_time")
ALERT = (*USE, "previous_handset", "previous_seen")


def handset_uses(voice: DataFrame, late_days: int) -> DataFrame:
    """Each handset that a line called from, with the time; records over ``late_days`` late or without a valid day are left out."""
    on_time = F.datediff(day_to_date("day"), F.to_date("event_time")) <= late_days
    uses = voice.where((F.col("traffic_direction") == OUTGOING) & on_time).select(
        trim_spaces("caller_msisdn").alias("msisdn"), trim_spaces("equipment_identity").alias("equipment_identity"), "event_time")
    return uses.where("msisdn IS NOT NULL AND equipment_identity IS NOT NULL")


def _with_last_before(uses: DataFrame, keys: list, last: str, name: str) -> DataFrame:
    """Add the ``last`` that the latest earlier hour with the same keys has."""
    hours_before = Window.partitionBy(*keys).orderBy("_hour").rangeBetween(Window.unboundedPreceding, -1)
    return uses.withColumn(name, F.last(last).over(hours_before))


def swaps(uses: DataFrame, window_days: int) -> DataFrame:
    """The uses of a handset that the line hadn't used for ``window_days``, while it used another one.

    Repeated uses count once.  Other columns are kept.  Uses are compared within an hour first.  Then only the first use of each
    handset in an hour is left, and looks back at the hours before, so a very busy line is spread over tasks.
    """
    def recent(last: Column) -> Column:
        return F.coalesce(F.timestamp_diff("MICROSECOND", last, F.col("event_time")) <= window_days * 86_400_000_000, F.lit(False))

    # Of several handsets used at the same time, the smallest comes last and stands for that time.
    smallest_last = F.desc("equipment_identity")
    in_hour = Window.partitionBy("msisdn", "_hour").orderBy("event_time", smallest_last)
    at_once = Window.partitionBy("msisdn", "_hour", "event_time").orderBy(smallest_last)
    of_handset = Window.partitionBy("msisdn", "_hour", "equipment_identity")
    use = F.struct("event_time", "equipment_identity")
    # Uses are dealt by handset first and by line then, so each task sorts them in one order only.
    compared = (uses.withColumn("_hour", F.unix_date(F.to_date("event_time")) * 24 + F.hour("event_time"))
                .withColumns({"_nth": F.row_number().over(of_handset.orderBy("event_time")),
                              "_last_same": F.max("event_time").over(of_handset)})
                .withColumns({"_before": F.lag(use).over(in_hour),
                              "_last": F.last(use).over(in_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
                .withColumn("_before", F.first("_before").over(at_once)))
    firsts = compared.where("_nth = 1").drop("_nth")
    # Only uses at the start of an hour need the hours before; the others stay with their hour.
    start = F.when(F.col("_before").isNotNull(), F.col("_hour"))
    firsts = _with_last_before(firsts, ["msisdn", start], "_last", "_earlier").withColumn("_before", F.coalesce("_before", "_earlier"))
    firsts = _with_last_before(firsts.drop("_last", "_earlier"), ["msisdn", "equipment_identity"], "_last_same", "_same")
    return firsts.where(recent(F.col("_before.event_time")) & ~recent(F.col("_same"))).select(
        *uses.columns, F.col("_before.equipment_identity").alias("previous_handset"), F.col("_before.event_time").alias("previous_seen"))


def stream_sim_swap_alerts(spark: SparkSession, source_dir: str, window_days: int = 30, late_days: int = 3, ended: bool = True,
                           store: Store | None = None, source_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Calls from a handset that the line hasn't used for ``window_days``, with the handset used before.

    The stream must be ordered by day.  Alerts are stored once and never withdrawn.  Those that late records could still
    change are added to the result, though not stored, if the stream has ``ended``.
    """
    store = store or Store.for_source(spark, source_dir)
    name = "stream_sim_swap_alerts"
    write = batch_writer(store, name)

    def kept(session: SparkSession, batch_id: int) -> DataFrame:
        # Two tables take turns, so a batch that is repeated finds what the one before it kept.
        return session.read.parquet(store.path(f"{name}_kept_{batch_id % 2}"))

    def judge(batch: DataFrame, batch_id: int) -> None:
        # The alerts and what is kept both come from these uses; on disk they take no memory from the sorts.
        arrived = handset_uses(batch, late_days).persist(StorageLevel.DISK_ONLY)
        uses = arrived.withColumn("judged", F.lit(False))
        if batch_id:
            uses = uses.unionByName(kept(batch.sparkSession, batch_id - 1))
        complete = F.date_sub(F.lit(batch.agg(F.max(day_to_date("day"))).first()[0]).cast("date"), late_days)  # the days before it are
        settled = F.col("judged") | F.coalesce(F.to_date("event_time") < complete, F.lit(False))
        matters = F.coalesce(F.to_date("event_time") >= F.date_sub(complete, window_days), F.lit(True))
        # Each open use stays; of the settled ones only the last of each line and handset does.
        left = uses.groupBy("msisdn", "equipment_identity", settled.alias("judged"), F.when(~settled, F.col("event_time")).alias("_open")).agg(
            F.max("event_time").alias("event_time")).where(~F.col("judged") | matters).drop("_open")
        try:
            write(swaps(uses, window_days).where(settled & ~F.col("judged")).select(*ALERT), batch_id)
            store.overwrite(left, f"{name}_kept_{batch_id % 2}", report=False)
        finally:
            arrived.unpersist()
        store.overwrite(spark.range(1).select(F.lit(batch_id).alias(BATCH)), f"{name}_latest", report=False)

    run_until_caught_up(read_stream(spark, source_path or table_path(source_dir, "voice_traffic"), VOICE_TRAFFIC, max_files_per_trigger),
                        store, name, "append", judge)
    empty = swaps(handset_uses(spark.createDataFrame([], VOICE_TRAFFIC), late_days), window_days).select(*ALERT)
    alerts = read_batches(store, name, empty).select(*ALERT)
    if ended and store.exists(f"{name}_latest"):
        open_uses = kept(spark, store.read(f"{name}_latest").first()[0])
        alerts = alerts.unionByName(swaps(open_uses, window_days).where(~F.col("judged")).select(*ALERT))
    return alerts


STREAM_SIM_SWAP_ALERTS_SQL = """
WITH u AS (SELECT DISTINCT trim(caller_msisdn, ' ') AS msisdn, trim(equipment_identity, ' ') AS equipment_identity, event_time
           FROM voice_traffic WHERE traffic_direction = 'SORTANT' AND caller_msisdn IS NOT NULL AND equipment_identity IS NOT NULL
             AND regexp_full_match(day, '[0-9]{8}')
             AND date_diff('day', CAST(event_time AS DATE), TRY_CAST(try_strptime(day, '%Y%m%d') AS DATE)) <= 3)
SELECT n.msisdn, n.equipment_identity, n.event_time, arg_min(o.equipment_identity, (-epoch_us(o.event_time), o.equipment_identity))
       AS previous_handset, MAX(o.event_time) AS previous_seen
FROM u n JOIN u o ON o.msisdn = n.msisdn AND o.event_time < n.event_time AND o.event_time >= n.event_time - INTERVAL 720 HOURS
GROUP BY 1, 2, 3 HAVING NOT bool_or(o.equipment_identity = n.equipment_identity)
"""
