"""Top-up features: recency, frequency, amount, favourite market, intervals and quantiles.

Per-market counts and per-line totals come from one scan: rows are aggregated by
(msisdn, marche) once, then rolled up per line over that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.config import DEFAULT_DEBUT, DEFAULT_FIN
from linepulse.functions.cleaning import day_to_date, in_period
from linepulse.operators.ranking import dominant_value, rank_with_ties
from linepulse.sources.tables import Tables

RECHARGE_COLUMNS = ("msisdn", "marche", "montant", "day")


def _recharges(spark, source_dir) -> DataFrame:
    return Tables(spark, source_dir).get("recharges", *RECHARGE_COLUMNS)


def build_recharge_rfm(recharges: DataFrame, debut: str, fin: str) -> DataFrame:
    return (recharges.where(in_period("day", debut, fin))
                     .groupBy("msisdn")
                     .agg(F.sum("montant").cast("bigint").alias("montant_recharge"),
                          F.max("day").alias("last_recharge_day"),
                          F.count(F.lit(1)).alias("frequence_recharge")))


def recharge_rfm(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                 fin: str = DEFAULT_FIN) -> DataFrame:
    """Recency, frequency and amount of top-ups per line over the period."""
    return build_recharge_rfm(_recharges(spark, source_dir), debut, fin)


def build_dominant_market(recharges: DataFrame, debut: str, fin: str) -> DataFrame:
    rows = recharges.where(in_period("day", debut, fin))
    return dominant_value(rows, "msisdn", "marche", "frequency")


def dominant_market(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                    fin: str = DEFAULT_FIN) -> DataFrame:
    """The market in which each line topped up most often (ties: smallest, NULL last)."""
    return build_dominant_market(_recharges(spark, source_dir), debut, fin)


def ranked_markets(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                   fin: str = DEFAULT_FIN) -> DataFrame:
    """Every market of a line ranked by top-up count, tied markets sharing a rank."""
    counted = (_recharges(spark, source_dir).where(in_period("day", debut, fin))
               .groupBy("msisdn", "marche").agg(F.count(F.lit(1)).alias("frequency")))
    return rank_with_ties(counted, "msisdn", "frequency", "rank")


def build_topup_block(recharges: DataFrame, debut: str, fin: str) -> DataFrame:
    """Favourite market with its count plus the line's period totals, one row per line.

    ``msisdn, marche, frequency, montant_recharge, last_recharge_day, frequence_recharge``
    from a single (msisdn, marche) aggregate of the period's rows.
    """
    per_market = (recharges.where(in_period("day", debut, fin))
                  .groupBy("msisdn", "marche")
                  .agg(F.count(F.lit(1)).alias("frequency"), F.sum("montant").alias("amount"),
                       F.max("day").alias("last_day")))
    line = Window.partitionBy("msisdn")
    ordered = line.orderBy(F.col("frequency").desc(), F.col("marche").asc_nulls_last())
    return (per_market
            .select("msisdn", "marche", "frequency",
                    F.sum("amount").over(line).cast("bigint").alias("montant_recharge"),
                    F.max("last_day").over(line).alias("last_recharge_day"),
                    F.sum("frequency").over(line).cast("bigint").alias("frequence_recharge"),
                    F.row_number().over(ordered).alias("__pos"))
            .where(F.col("__pos") == 1).drop("__pos"))


def build_recharge_summary(recharges: DataFrame, debut: str, fin: str) -> DataFrame:
    """Per line with a top-up in the period: period amount, every tied top market, period
    last day and the all-time top-up count, from one scan of the table."""
    inside = in_period("day", debut, fin)
    per_market = (recharges.groupBy("msisdn", "marche")
                  .agg(F.count(F.when(inside, F.lit(1))).alias("period_rows"),
                       F.sum(F.when(inside, F.col("montant"))).alias("amount"),
                       F.max(F.when(inside, F.col("day"))).alias("last_day"),
                       F.count(F.lit(1)).alias("all_rows")))
    line = Window.partitionBy("msisdn")
    rolled = per_market.select(
        "msisdn", "marche", "period_rows",
        F.max("period_rows").over(line).alias("top_rows"),
        F.sum("amount").over(line).cast("bigint").alias("montant_recharge"),
        F.max("last_day").over(line).alias("last_recharge_day"),
        F.sum("all_rows").over(line).cast("bigint").alias("frequence_recharge"))
    tied = rolled.where((F.col("top_rows") > 0) & (F.col("period_rows") == F.col("top_rows")))
    # top-ups without a number are no line: they keep one row with the amount only
    known = F.col("msisdn").isNotNull()
    return (tied.withColumn("__pos", F.row_number().over(line.orderBy("marche")))
                .where(known | (F.col("__pos") == 1))
                .select("msisdn", "montant_recharge",
                        *(F.when(known, F.col(c)).alias(c) for c in ("marche", "last_recharge_day", "frequence_recharge"))))


def recharge_summary(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                     fin: str = DEFAULT_FIN) -> DataFrame:
    """Period amount, every tied top market, last top-up day and all-time count per line."""
    return build_recharge_summary(_recharges(spark, source_dir), debut, fin)


def topup_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines by month of their first top-up: how many still top up in each month since, and how much.

    Months without any top-up of a cohort are listed with zeros.  Top-ups without a number or a valid
    day are left out.
    """
    month = F.substring("day", 1, 6)
    per_line = (_recharges(spark, source_dir).where(F.col("msisdn").isNotNull() & day_to_date("day").isNotNull())
                .groupBy("msisdn", month.alias("month")).agg(F.sum("montant").alias("amount")))
    seen = (per_line.withColumn("first_month", F.min("month").over(Window.partitionBy("msisdn")))
            .groupBy("first_month", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("amount").alias("amount")))
    # one row per cohort from here on
    cohorts = (seen.groupBy("first_month").agg(F.max("month").alias("last_month"),
                                               F.max(F.when(F.col("month") == F.col("first_month"), F.col("active"))).alias("lines"))
               .withColumn("last_month", F.max("last_month").over(Window.partitionBy())))
    start, end = (F.to_date(F.concat(c, F.lit("01")), "yyyyMMdd") for c in ("first_month", "last_month"))
    months = cohorts.select("first_month", "lines", F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("month"))
    active = F.coalesce("active", F.lit(0).cast("bigint"))
    return (months.withColumn("month", F.date_format("month", "yyyyMM")).join(seen, ["first_month", "month"], "left")
            .select("first_month", "month", "lines", active.alias("active"), (active / F.col("lines")).alias("rate"),
                    F.coalesce("amount", F.lit(0).cast("bigint")).alias("amount")))


def recharge_daily_average(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                           fin: str = DEFAULT_FIN) -> DataFrame:
    """Mean top-up amount and number of top-ups per line, market and day."""
    return (_recharges(spark, source_dir).where(in_period("day", debut, fin))
            .groupBy("msisdn", "marche", "day")
            .agg(F.avg("montant").alias("moy_montant_recharge"),
                 F.count(F.lit(1)).alias("nombre_recharge")))


def recharge_intervals(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                       fin: str = DEFAULT_FIN) -> DataFrame:
    """Distinct top-up days per line and the mean and largest gap between consecutive ones.

    The window runs over distinct (line, day) pairs, at most one per calendar day of the
    period for each line, so a busy line never holds more than the period's length.
    """
    days = (_recharges(spark, source_dir)
            .where(in_period("day", debut, fin) & F.col("msisdn").isNotNull())
            .select("msisdn", day_to_date("day").alias("d")).where(F.col("d").isNotNull()).distinct())
    w = Window.partitionBy("msisdn").orderBy("d")
    gaps = days.withColumn("gap", F.datediff(F.col("d"), F.lag("d").over(w)))
    return gaps.groupBy("msisdn").agg(
        F.count(F.lit(1)).alias("topup_days"),
        F.avg("gap").alias("mean_gap_days"),
        F.max("gap").cast("bigint").alias("max_gap_days"))


def approx_recharge_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile top-up amount per market (all days)."""
    q = F.percentile_approx("montant", [0.5, 0.9, 0.99], accuracy)
    return (_recharges(spark, source_dir).where(F.col("montant").isNotNull())
            .groupBy("marche").agg(q.alias("q"))
            .select("marche", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


_PERIOD = "day BETWEEN '20240401' AND '20240630'"

RECHARGE_RFM_SQL = f"""
SELECT msisdn, CAST(SUM(montant) AS BIGINT) AS montant_recharge, MAX(day) AS last_recharge_day,
       COUNT(*) AS frequence_recharge
FROM recharges WHERE {_PERIOD} GROUP BY msisdn
"""

DOMINANT_MARKET_SQL = f"""
WITH c AS (SELECT msisdn, marche, COUNT(*) AS frequency FROM recharges WHERE {_PERIOD} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY msisdn ORDER BY frequency DESC, marche ASC NULLS LAST) AS pos FROM c)
SELECT msisdn, marche, frequency FROM r WHERE pos = 1
"""

RANKED_MARKETS_SQL = f"""
WITH c AS (SELECT msisdn, marche, COUNT(*) AS frequency FROM recharges WHERE {_PERIOD} GROUP BY 1, 2)
SELECT msisdn, marche, frequency,
       CAST(rank() OVER (PARTITION BY msisdn ORDER BY frequency DESC) AS INTEGER) AS rank FROM c
"""

RECHARGE_SUMMARY_SQL = f"""
WITH p AS (SELECT * FROM recharges WHERE {_PERIOD}),
amount AS (SELECT msisdn, CAST(SUM(montant) AS BIGINT) AS montant_recharge, MAX(day) AS last_day
           FROM p GROUP BY msisdn),
markets AS (SELECT msisdn, marche, COUNT(*) AS n FROM p GROUP BY 1, 2),
top AS (SELECT msisdn, marche FROM markets m
        WHERE n = (SELECT MAX(n) FROM markets m2 WHERE m2.msisdn = m.msisdn)),
alltime AS (SELECT msisdn, COUNT(*) AS frequence_recharge FROM recharges GROUP BY msisdn)
SELECT a.msisdn, a.montant_recharge, t.marche, a.last_day AS last_recharge_day, f.frequence_recharge
FROM amount a JOIN top t ON a.msisdn = t.msisdn JOIN alltime f ON a.msisdn = f.msisdn
UNION ALL
SELECT NULL, montant_recharge, NULL, NULL, NULL FROM amount WHERE msisdn IS NULL
"""

RECHARGE_DAILY_AVERAGE_SQL = f"""
SELECT msisdn, marche, day, AVG(montant) AS moy_montant_recharge, COUNT(*) AS nombre_recharge
FROM recharges WHERE {_PERIOD} GROUP BY 1, 2, 3
"""

RECHARGE_INTERVALS_SQL = f"""
WITH d AS (SELECT DISTINCT msisdn, CAST(strptime(day, '%Y%m%d') AS DATE) AS d
           FROM recharges WHERE {_PERIOD} AND msisdn IS NOT NULL),
g AS (SELECT msisdn, d, date_diff('day', lag(d) OVER (PARTITION BY msisdn ORDER BY d), d) AS gap FROM d)
SELECT msisdn, COUNT(*) AS topup_days, AVG(gap) AS mean_gap_days, CAST(MAX(gap) AS BIGINT) AS max_gap_days
FROM g GROUP BY msisdn
"""


def topup_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per line and calendar month: top-ups and amount, and the change from the month before.

    The previous month is the calendar month before (no top-ups then gives 0 for the
    change base and NULL previous figures).  Months come from valid ``yyyyMMdd`` days.
    """
    rows = (_recharges(spark, source_dir).where(F.col("msisdn").isNotNull())
            .select("msisdn", "montant", F.date_trunc("month", day_to_date("day")).cast("date").alias("m"))
            .where(F.col("m").isNotNull()))
    monthly = rows.groupBy("msisdn", "m").agg(F.count(F.lit(1)).alias("topups"),
                                              F.sum("montant").cast("bigint").alias("amount"))
    before = monthly.select("msisdn", F.add_months("m", 1).alias("m"), F.col("topups").alias("prev_topups"),
                            F.col("amount").alias("prev_amount"))
    joined = monthly.join(before, ["msisdn", "m"], "left")
    return joined.select("msisdn", F.date_format("m", "yyyyMM").alias("month"), "topups", "amount", "prev_topups",
                         "prev_amount",
                         (F.col("topups") - F.coalesce(F.col("prev_topups"), F.lit(0))).alias("topups_change"))


TOPUP_TREND_SQL = """
WITH m AS (SELECT msisdn, CAST(date_trunc('month', CAST(try_strptime(day, '%Y%m%d') AS DATE)) AS DATE) AS m,
                  COUNT(*) AS topups, CAST(SUM(montant) AS BIGINT) AS amount
           FROM recharges WHERE msisdn IS NOT NULL AND regexp_full_match(day, '[0-9]{8}')
             AND try_strptime(day, '%Y%m%d') IS NOT NULL GROUP BY 1, 2)
SELECT a.msisdn, strftime(a.m, '%Y%m') AS month, a.topups, a.amount, b.topups AS prev_topups,
       b.amount AS prev_amount, a.topups - coalesce(b.topups, 0) AS topups_change
FROM m a LEFT JOIN m b ON a.msisdn = b.msisdn AND b.m = a.m - INTERVAL 1 MONTH
"""

TOPUP_RETENTION_SQL = """
WITH r AS (SELECT msisdn, substr(day, 1, 6) AS month, montant FROM recharges
           WHERE msisdn IS NOT NULL AND regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL),
f AS (SELECT msisdn, MIN(month) AS first_month FROM r GROUP BY 1),
c AS (SELECT first_month, COUNT(*) AS lines FROM f GROUP BY 1),
m AS (SELECT strftime(unnest(generate_series(strptime((SELECT MIN(month) FROM r), '%Y%m'),
                                             strptime((SELECT MAX(month) FROM r), '%Y%m'), INTERVAL 1 MONTH)), '%Y%m') AS month),
x AS (SELECT first_month, month, COUNT(DISTINCT msisdn) AS active, SUM(montant) AS amount FROM r JOIN f USING (msisdn) GROUP BY 1, 2)
SELECT c.first_month, m.month, c.lines, coalesce(x.active, 0) AS active, coalesce(x.active, 0) / c.lines AS rate,
       CAST(coalesce(x.amount, 0) AS BIGINT) AS amount
FROM c JOIN m ON m.month >= c.first_month LEFT JOIN x ON x.first_month = c.first_month AND x.month = m.month
"""
