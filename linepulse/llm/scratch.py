"""Intermediate tables and joins on document ids, shared by the text operators.

Intermediate results are written as Parquet to the folder that the cluster names in
``spark.checkpoint.dir``, so a lost executor costs one stage and lineage stays short.  They are
removed when the application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.config import ensure_checkpoint_dir, store_root

# Tables of up to about this many bytes are sent to every executor; larger ones are joined by a shuffle.
BROADCAST_BYTES = 20_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return the written table."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark, store_root(spark))}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def sent_if_small(rows: DataFrame, size: Column | int = 20) -> DataFrame:
    """Mark a stored table for broadcast if it is small; ``size`` is about the bytes of a row."""
    total = rows.agg(F.sum(F.lit(size) if isinstance(size, int) else size)).first()[0] or 0
    return F.broadcast(rows) if total <= BROADCAST_BYTES else rows


def join_ids(docs: DataFrame, ids: DataFrame, how: str, key: str = "doc_id") -> DataFrame:
    """Join whole documents with a stored list of ids, without moving the texts when it is short."""
    return docs.join(sent_if_small(ids), key, how)
