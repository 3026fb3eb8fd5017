"""Study-cohort extracts keyed by the cohort surrogate, and monthly line-status figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.config import key_secret
from linepulse.operators.surrogate import number_rows, sample_keys
from linepulse.sources.store import Store
from linepulse.sources.tables import Tables

ACTIVE_STATUSES = ("Y", "S")


def _line_months(spark, source_dir, *cols) -> DataFrame:
    return Tables(spark, source_dir).get("line_months", *cols)


def _cohort(spark, source_dir) -> DataFrame:
    return Tables(spark, source_dir).get("cohort_keys", "msisdn", "msisdn_h")


def build_cohort_month(line_months: DataFrame, cohort: DataFrame, year: str, month: str,
                       statuses=None) -> DataFrame:
    """Rows of one month for cohort lines; every (line row, map row) pair is kept."""
    rows = line_months.where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))
    if statuses:
        rows = rows.where(F.col("account_status").isin(*statuses))
    return rows.join(cohort, "msisdn").withColumn("msisdn", F.col("msisdn_h").cast("string"))


def cohort_active_4g(spark: SparkSession, source_dir: str, year: str = "2024", month: str = "04",
                     store: Store | None = None) -> DataFrame:
    """The cohort's 4G activity flag for one month, keyed by the cohort surrogate, as a stored table."""
    store = store or Store.for_source(spark, source_dir)
    rows = _line_months(spark, source_dir, "msisdn", "year", "month", "parc_actif_4g")
    return store.save(build_cohort_month(rows, _cohort(spark, source_dir), year, month).select(
        "msisdn", "parc_actif_4g", "year", "month"), "cohort_active_4g")


def cohort_wallet_grade(spark: SparkSession, source_dir: str, year: str = "2024", month: str = "03",
                        store: Store | None = None) -> DataFrame:
    """Wallet grade of the cohort's active or suspended accounts for one month, as a stored table."""
    store = store or Store.for_source(spark, source_dir)
    rows = _line_months(spark, source_dir, "msisdn", "year", "month", "user_grade_name", "account_status")
    return store.save(build_cohort_month(rows, _cohort(spark, source_dir), year, month, ACTIVE_STATUSES).select(
        "msisdn", "user_grade_name"), "cohort_wallet_grade")


def build_cohort_monthly_panel(line_months: DataFrame, cohort: DataFrame) -> DataFrame:
    active = F.col("account_status").isin(*ACTIVE_STATUSES)
    joined = line_months.join(cohort.distinct(), "msisdn")
    return (joined.groupBy("msisdn_h", "year", "month")
                  .agg(F.max("parc_actif_4g").alias("active_4g"),
                       F.min(F.when(active, F.col("user_grade_name"))).alias("wallet_grade"))
                  .select(F.col("msisdn_h").cast("string").alias("msisdn"), "year", "month", "active_4g",
                          "wallet_grade"))


def cohort_monthly_panel(spark: SparkSession, source_dir: str, store: Store | None = None) -> DataFrame:
    """4G flag and wallet grade per cohort surrogate and month, stored by year and month."""
    store = store or Store.for_source(spark, source_dir)
    rows = _line_months(spark, source_dir, "msisdn", "year", "month", "parc_actif_4g", "user_grade_name",
                        "account_status")
    panel = build_cohort_monthly_panel(rows, _cohort(spark, source_dir))
    return store.save(panel, "cohort_monthly_panel", partition_by=["year", "month"])


def cohort_sample(spark: SparkSession, source_dir: str, fraction: float = 0.3, seed: str | None = None,
                  store: Store | None = None) -> DataFrame:
    """A repeatable random cohort of lines with surrogates, stored as a cohort key map.

    Each line is kept independently with probability ``fraction`` from a salted digest of
    the seed and the number, so membership never depends on other lines or partitioning.
    """
    store = store or Store.for_source(spark, source_dir)
    seed = key_secret(spark, seed)
    lines = Tables(spark, source_dir).get("subscribers", "msisdn")
    sampled = sample_keys(lines, "msisdn", fraction, seed)
    keyed = number_rows(sampled, "msisdn_h", ["msisdn"], seed).select("msisdn", "msisdn_h")
    return store.save(keyed, "cohort_sample")


def active_4g_monthly_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, 4G-active lines and their share per month."""
    rows = _line_months(spark, source_dir, "msisdn", "year", "month", "parc_actif_4g")
    per_line = rows.groupBy("year", "month", "msisdn").agg(
        F.max(F.when(F.col("parc_actif_4g") == 1, F.lit(1)).otherwise(F.lit(0))).alias("on"))
    return (per_line.groupBy("year", "month")
                    .agg(F.count("msisdn").alias("lines"), F.sum("on").cast("bigint").alias("active"))
                    .withColumn("rate", F.col("active") / F.col("lines")))


def wallet_grade_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines moving from one wallet grade to another between consecutive calendar months."""
    rows = _line_months(spark, source_dir, "msisdn", "year", "month", "user_grade_name")
    first_day = F.try_to_timestamp(F.concat("year", "month", F.lit("01")), F.lit("yyyyMMdd")).cast("date")
    per_month = (rows.groupBy("msisdn", "year", "month")
                     .agg(F.min("user_grade_name").alias("grade"))
                     .withColumn("ym", F.date_format(first_day, "yyyyMM"))
                     .withColumn("next_ym", F.date_format(F.add_months(first_day, 1), "yyyyMM"))
                     .where(F.col("ym").isNotNull()))
    a = per_month.select("msisdn", F.col("ym").alias("month_from"), F.col("next_ym").alias("__to"),
                         F.col("grade").alias("grade_from"))
    b = per_month.select("msisdn", F.col("ym").alias("__to"), F.col("grade").alias("grade_to"))
    return (a.join(b, ["msisdn", "__to"])
             .groupBy("month_from", "grade_from", "grade_to").agg(F.count(F.lit(1)).alias("lines")))


COHORT_ACTIVE_4G_SQL = """
SELECT CAST(k.msisdn_h AS VARCHAR) AS msisdn, m.parc_actif_4g, m.year, m.month
FROM line_months m JOIN cohort_keys k ON m.msisdn = k.msisdn WHERE m.year = '2024' AND m.month = '04'
"""

COHORT_WALLET_GRADE_SQL = """
SELECT CAST(k.msisdn_h AS VARCHAR) AS msisdn, m.user_grade_name
FROM line_months m JOIN cohort_keys k ON m.msisdn = k.msisdn
WHERE m.year = '2024' AND m.month = '03' AND m.account_status IN ('Y', 'S')
"""

COHORT_MONTHLY_PANEL_SQL = """
SELECT CAST(k.msisdn_h AS VARCHAR) AS msisdn, m.year, m.month, MAX(m.parc_actif_4g) AS active_4g,
       MIN(CASE WHEN m.account_status IN ('Y', 'S') THEN m.user_grade_name END) AS wallet_grade
FROM line_months m JOIN (SELECT DISTINCT msisdn, msisdn_h FROM cohort_keys) k ON m.msisdn = k.msisdn
GROUP BY k.msisdn_h, m.year, m.month
"""

ACTIVE_4G_MONTHLY_RATE_SQL = """
SELECT year, month, COUNT(DISTINCT msisdn) AS lines,
       COUNT(DISTINCT CASE WHEN parc_actif_4g = 1 THEN msisdn END) AS active,
       COUNT(DISTINCT CASE WHEN parc_actif_4g = 1 THEN msisdn END) / COUNT(DISTINCT msisdn) AS rate
FROM line_months GROUP BY 1, 2
"""

WALLET_GRADE_TRANSITIONS_SQL = """
WITH g AS (SELECT msisdn, CAST(strptime(year || month || '01', '%Y%m%d') AS DATE) AS d,
                  MIN(user_grade_name) AS grade FROM line_months GROUP BY msisdn, year, month)
SELECT strftime(a.d, '%Y%m') AS month_from, a.grade AS grade_from, b.grade AS grade_to, COUNT(*) AS lines
FROM g a JOIN g b ON a.msisdn = b.msisdn AND b.d = a.d + INTERVAL 1 MONTH
GROUP BY 1, 2, 3
"""
