"""Stored tables: the outputs that jobs write and that later jobs read back.

A store is a folder of Parquet tables.  Writes replace a table in one job (no
``repartition(1)``: every task writes its own compressed file), report the rows the
table holds afterwards (a count over the written files that decodes no column data),
and are read back from storage so callers see exactly what was stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.errors import AnalysisException

from linepulse.config import store_root

log = logging.getLogger(__name__)

DEFAULT_CODEC = "zstd"


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.last_counts: dict[str, int] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str) -> "Store":
        return cls(spark, store_root(spark, source_dir))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema=None) -> DataFrame:
        """Read a stored table; pass ``schema`` to keep partition columns' declared types
        (partition values are otherwise re-inferred, turning ``'03'`` into ``3``)."""
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self.path(name))

    def partition_values(self, name: str, column: str) -> list[str]:
        """Values of a partition column present in a stored table, from its file paths."""
        if not self.exists(name):
            return []
        found = set()
        prefix = f"{column}="
        for path in self.read(name).inputFiles():
            for part in path.split("/"):
                if part.startswith(prefix):
                    found.add(part[len(prefix):])
        return sorted(found)

    def _write(self, df: DataFrame, name: str, mode: str, partition_by, codec: str,
               dynamic: bool, report: bool = True, num_files: int | None = None) -> int:
        if num_files:
            df = df.repartition(int(num_files))
        writer = df.write.mode(mode).option("compression", codec)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._put(writer, name, dynamic)
        if not report:
            return -1
        rows = self.read(name).count()
        self.last_counts[name] = rows
        log.info("%s now holds %d rows", self.path(name), rows)
        return rows

    def _put(self, writer: DataFrameWriter, name: str, dynamic: bool) -> None:
        writer.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by=None,
                  codec: str = DEFAULT_CODEC, num_files: int | None = None, report: bool = True) -> int:
        """Replace the whole table; returns the number of rows it now holds.

        ``num_files`` asks for that many output files (one shuffle); by default every
        task writes its own file.
        """
        return self._write(df, name, "overwrite", partition_by, codec, dynamic=False, num_files=num_files,
                           report=report)

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by,
                             codec: str = DEFAULT_CODEC, report: bool = True) -> int:
        """Replace only the partitions present in ``df``; others stay untouched.

        With ``report=False`` nothing is counted and -1 is returned.
        """
        return self._write(df, name, "overwrite", partition_by, codec, dynamic=True, report=report)

    def append(self, df: DataFrame, name: str, partition_by=None,
               codec: str = DEFAULT_CODEC, report: bool = True) -> int:
        """Add rows to a table; returns the rows it now holds (-1 with ``report=False``)."""
        return self._write(df, name, "append", partition_by, codec, dynamic=False, report=report)

    def save(self, df: DataFrame, name: str, partition_by=None,
             codec: str = DEFAULT_CODEC, report: bool = False) -> DataFrame:
        """Overwrite ``name`` with ``df`` and return the stored table (counted only on request)."""
        self._write(df, name, "overwrite", partition_by, codec, dynamic=False, report=report)
        return self.read(name, df.schema if partition_by else None).select(*df.columns)


class CatalogStore(Store):
    """A store whose tables belong to a database of the session's catalog and go by their names there."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        super().__init__(spark, root)
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(name))

    def read(self, name: str, schema=None) -> DataFrame:
        return self.spark.read.table(self.table_name(name))

    def _put(self, writer: DataFrameWriter, name: str, dynamic: bool) -> None:
        if dynamic:
            raise ValueError("catalog tables are replaced as a whole or appended to")
        writer.option("path", self.path(name)).format("parquet").saveAsTable(self.table_name(name))
