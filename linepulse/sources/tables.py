"""Input tables.

Each input is one Parquet table in a source folder, named ``<folder>/<table>.parquet``.  With
the source ``catalog:`` or ``catalog:<database>``, inputs are the catalog's tables and views of that name.
Jobs ask for the columns they read; a missing column fails at once with the table and
column named, before any Spark job runs.  Selecting only those columns lets Spark prune
the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


CATALOG = "catalog:"


class MissingColumnsError(ValueError):
    """An input table lacks columns a job reads."""


def require_columns(df: DataFrame, columns, table: str = "input") -> DataFrame:
    """Fail if ``df`` lacks any of ``columns`` (compared case-insensitively, as Spark does)."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{table} lacks columns {missing}; it has {df.columns}")
    return df


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, columns=None) -> DataFrame:
    """Read one input table, keeping only ``columns`` when given (after checking them)."""
    if source_dir.startswith(CATALOG):
        df = spark.read.table(".".join(filter(None, (source_dir.removeprefix(CATALOG), name))))
    else:
        df = spark.read.parquet(table_path(source_dir, name))
    if columns:
        require_columns(df, columns, name)
        df = df.select(*columns)
    return df


class Tables:
    """The input tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def get(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name, list(columns) or None)

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)
