"""Where lines are seen: usual day and night areas, presence per area and day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.config import DEFAULT_DEBUT, DEFAULT_FIN, ensure_checkpoint_dir, store_root
from linepulse.functions.cleaning import in_period, trim_spaces
from linepulse.operators.ranking import dominant_value
from linepulse.operators.sequences import frequent_sequences
from linepulse.sources.tables import Tables

LOCATION_COLUMNS = ("msisdn", "ca_cr_commune", "slot", "day")


def build_dominant_areas(locations: DataFrame, debut: str, fin: str, slots=("day", "night")) -> DataFrame:
    """Per trimmed msisdn and slot, the area seen most often, with its sighting count.

    One scan and one aggregate serve every slot.  Ties go to the smallest area text, NULL
    (an area of its own) after all texts.
    """
    rows = (locations.where(in_period("day", debut, fin) & F.col("slot").isin(*slots))
                     .select(trim_spaces("msisdn").alias("msisdn"), "slot",
                             trim_spaces("ca_cr_commune").alias("area")))
    return dominant_value(rows, ["msisdn", "slot"], "area", "count")


def _dominant_for_slot(spark, source_dir, debut, fin, slot, out_col) -> DataFrame:
    locations = Tables(spark, source_dir).get("locations", *LOCATION_COLUMNS)
    best = build_dominant_areas(locations, debut, fin, slots=(slot,))
    return best.select("msisdn", F.col("area").alias(out_col), "count")


def dominant_location_day(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                          fin: str = DEFAULT_FIN) -> DataFrame:
    """Each line's most frequent daytime area over the period, with its sighting count."""
    return _dominant_for_slot(spark, source_dir, debut, fin, "day", "ca_cr_commune_day")


def dominant_location_night(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                            fin: str = DEFAULT_FIN) -> DataFrame:
    """Each line's most frequent night-time area over the period, with its sighting count."""
    return _dominant_for_slot(spark, source_dir, debut, fin, "night", "ca_cr_commune_night")


def build_day_night_areas(locations: DataFrame, debut: str, fin: str) -> DataFrame:
    """``msisdn, ca_cr_commune_day, ca_cr_commune_night``: one row per line seen in either slot."""
    best = build_dominant_areas(locations, debut, fin)
    return best.groupBy("msisdn").agg(
        F.max(F.when(F.col("slot") == "day", F.col("area"))).alias("ca_cr_commune_day"),
        F.max(F.when(F.col("slot") == "night", F.col("area"))).alias("ca_cr_commune_night"))


def day_night_area_mismatch(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                            fin: str = DEFAULT_FIN) -> DataFrame:
    """Usual day and night areas side by side, and whether they differ."""
    locations = Tables(spark, source_dir).get("locations", *LOCATION_COLUMNS)
    both = build_day_night_areas(locations, debut, fin).where(F.col("msisdn").isNotNull())
    day, night = F.col("ca_cr_commune_day"), F.col("ca_cr_commune_night")
    return both.withColumn("same_area", F.when(day.isNotNull() & night.isNotNull(), day == night))


def area_presence_daily(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                        fin: str = DEFAULT_FIN) -> DataFrame:
    """Distinct lines and sightings per day, slot and area."""
    locations = Tables(spark, source_dir).get("locations", *LOCATION_COLUMNS)
    per_line = (locations.where(in_period("day", debut, fin))
                .groupBy("day", "slot", trim_spaces("ca_cr_commune").alias("ca_cr_commune"),
                         trim_spaces("msisdn").alias("msisdn"))
                .agg(F.count(F.lit(1)).alias("n")))
    return per_line.groupBy("day", "slot", "ca_cr_commune").agg(
        F.count("msisdn").alias("lines"), F.sum("n").alias("sightings"))


def usual_area_routes(spark: SparkSession, source_dir: str, debut: str = "20240101", fin: str = DEFAULT_FIN,
                      least_lines: int = 5, least_percent: float = 1) -> DataFrame:
    """Sequences of areas that many lines visit in the same order, for network and transport planning.

    A route is followed by at least ``least_lines`` lines and ``least_percent`` of all lines seen in the period.  A line
    may have been elsewhere in between.  Day comes before night; sightings of one day and slot have no order.
    """
    ensure_checkpoint_dir(spark, store_root(spark, source_dir))
    seen = (Tables(spark, source_dir).get("locations", *LOCATION_COLUMNS)
            .where(in_period("day", debut, fin) & F.col("slot").isin("day", "night"))
            .select(trim_spaces("msisdn").alias("key"), trim_spaces("ca_cr_commune").alias("item"), F.struct("day", "slot").alias("moment"))
            .where("key IS NOT NULL AND item IS NOT NULL"))
    lines = seen.select("key").distinct().count()
    routes = frequent_sequences(seen, max(least_lines, math.ceil(least_percent * lines / 100)))
    return routes.select(F.col("sequence").alias("route"), F.col("keys").alias("lines"))


_DOMINANT_SQL = """
WITH c AS (SELECT trim(msisdn, ' ') AS msisdn, trim(ca_cr_commune, ' ') AS area, COUNT(*) AS cnt
           FROM locations WHERE slot = '{slot}' AND day BETWEEN '20240401' AND '20240630' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY cnt DESC, area ASC NULLS LAST) AS pos FROM c)
SELECT msisdn, area AS {out}, cnt AS count FROM r WHERE pos = 1
"""

DOMINANT_LOCATION_DAY_SQL = _DOMINANT_SQL.format(slot="day", out="ca_cr_commune_day")
DOMINANT_LOCATION_NIGHT_SQL = _DOMINANT_SQL.format(slot="night", out="ca_cr_commune_night")

DAY_NIGHT_AREA_MISMATCH_SQL = f"""
WITH d AS ({DOMINANT_LOCATION_DAY_SQL}), n AS ({DOMINANT_LOCATION_NIGHT_SQL})
SELECT coalesce(d.msisdn, n.msisdn) AS msisdn, d.ca_cr_commune_day, n.ca_cr_commune_night,
       CASE WHEN d.ca_cr_commune_day IS NOT NULL AND n.ca_cr_commune_night IS NOT NULL
            THEN d.ca_cr_commune_day = n.ca_cr_commune_night END AS same_area
FROM (SELECT * FROM d WHERE msisdn IS NOT NULL) d
FULL JOIN (SELECT * FROM n WHERE msisdn IS NOT NULL) n ON d.msisdn = n.msisdn
"""

AREA_PRESENCE_DAILY_SQL = """
SELECT day, slot, trim(ca_cr_commune, ' ') AS ca_cr_commune, COUNT(DISTINCT trim(msisdn, ' ')) AS lines,
       COUNT(*) AS sightings
FROM locations WHERE day BETWEEN '20240401' AND '20240630' GROUP BY 1, 2, 3
"""
