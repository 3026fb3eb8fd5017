"""The previous event of the same key, without putting a hot key in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every event of a key to one task;
a key with a third of all rows would then stall the stage.  Here events are split by
``(key, time bucket)``: ``lag`` runs inside each bucket, and the first event of a bucket
takes the latest time of the key's previous non-empty bucket, found on the small table
of one row per key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seconds_between(start, end) -> F.Column:
    """Whole seconds from ``start`` to ``end``, on the values as written (no time-zone shift,
    so wall-clock times keep their spacing across daylight-saving changes)."""
    return F.timestamp_diff("SECOND", start, end)


def previous_time(df: DataFrame, key: str, ts: str, tiebreak: str, out: str = "previous_ts",
                  bucket_seconds: int = 3600) -> DataFrame:
    """Add ``out``: the ``ts`` of the key's previous event in (``ts``, ``tiebreak``) order."""
    epoch = F.lit("1970-01-01 00:00:00").cast(df.schema[ts].dataType)
    bucket = F.floor(seconds_between(epoch, F.col(ts)) / F.lit(bucket_seconds)).cast("long")
    staged = df.withColumn("__bucket", bucket)
    inner = Window.partitionBy(key, "__bucket").orderBy(F.col(ts), F.col(tiebreak))
    with_lag = staged.withColumn("__lag", F.lag(ts).over(inner))
    last = staged.groupBy(key, "__bucket").agg(F.max(ts).alias("__last"))
    outer = Window.partitionBy(key).orderBy("__bucket")
    carry = last.select(key, "__bucket", F.lag("__last").over(outer).alias("__carry"))
    return (with_lag.join(carry, [key, "__bucket"], "left")
                    .withColumn(out, F.coalesce(F.col("__lag"), F.col("__carry")))
                    .drop("__bucket", "__lag", "__carry"))
