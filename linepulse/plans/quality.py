"""Data-quality reports over the raw inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linepulse.sources.tables import read_table

AUDITED_TABLES = ("subscribers", "voice_traffic", "data_traffic", "locations", "recharges", "contracts",
                  "client_snapshots", "cohort_keys", "line_months", "care_cases", "care_calls", "case_links")


def text_digest(texts: list[str]) -> Column:
    """128 bits of the SHA-256 digest of some texts, which stand for them when rows are compared.

    The length of each text comes first (-1 for NULL), so texts can't run into each other.  Among 10^12 different
    rows, the chance that any two share a digest is about 1 in 10^15.
    """
    lengths = F.concat_ws(",", *(F.coalesce(F.octet_length(c), F.lit(-1)).cast("string") for c in texts))
    whole = F.concat(lengths, F.lit(":"), *(F.coalesce(F.col(c), F.lit("")) for c in texts))
    return F.substring(F.unhex(F.sha2(whole, 256)), 1, 16)


def row_and_distinct_counts(df: DataFrame, name: str) -> DataFrame:
    """One row: all rows and distinct rows (NULL equals NULL), from one grouped pass.

    Rows are grouped by a digest of their texts, so that the texts themselves aren't shuffled.
    """
    texts = [field.name for field in df.schema if field.dataType == StringType()]
    keys = [c for c in df.columns if c not in texts] + ([text_digest(texts).alias("__texts")] if texts else [])
    per_row = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
                       F.count(F.lit(1)).alias("distinct_row_count")).select(
        F.lit(name).alias("table_name"), "row_count", "distinct_row_count")


def duplicate_row_audit(spark: SparkSession, source_dir: str, tables=AUDITED_TABLES) -> DataFrame:
    """Rows and distinct rows of every input table."""
    parts = [row_and_distinct_counts(read_table(spark, source_dir, t), t) for t in tables]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_row_count" for t in AUDITED_TABLES)
