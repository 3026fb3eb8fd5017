"""Rankings per key: top-k rows, the dominant value, ranks with shared ties.

All rankings run on already aggregated rows (one per key and value), never on raw facts.
A ``row_number() <= k`` filter lets Spark insert a partial ``WindowGroupLimit`` before the
shuffle, so even a key holding a third of all rows sends at most ``k`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, tie_breakers) -> list[Column]:
    order = [F.col(measure).desc_nulls_last()]
    for t in tie_breakers:
        order.append(F.col(t).asc_nulls_last())
    return order


def top_k_per_key(df: DataFrame, key, measure: str, k: int, tie_breakers=(),
                  rank_col: str | None = None) -> DataFrame:
    """Keep each key's ``k`` rows of highest ``measure`` (NULL last); ties by ``tie_breakers``
    ascending with NULL last.  ``rank_col`` keeps the 1-based position."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*_order(measure, tie_breakers))
    name = rank_col or "__rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def dominant_value(df: DataFrame, key, value: str, count_name: str = "count",
                   value_alias: str | None = None) -> DataFrame:
    """Most frequent ``value`` per key over the rows of ``df``, with its row count.

    NULL is a value of its own.  Ties go to the smallest value, NULL after all texts.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_name))
    best = top_k_per_key(counted, keys, count_name, 1, tie_breakers=[value])
    if value_alias and value_alias != value:
        best = best.withColumnRenamed(value, value_alias)
    return best


def rank_with_ties(df: DataFrame, key, measure: str, rank_col: str = "rank") -> DataFrame:
    """1 plus the number of rows of the same key with a strictly higher ``measure``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w))


def bracketed_list(df: DataFrame, key, position: str, item: str, out: str) -> DataFrame:
    """Join each key's items in ``position`` order as ``[a, b]``; NULL items are left out.

    Use on bounded groups only (for example after ``top_k_per_key``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    ordered = F.array_sort(F.collect_list(F.struct(F.col(position).alias("p"), F.col(item).alias("v"))))
    items = F.transform(F.filter(ordered, lambda x: x["v"].isNotNull()), lambda x: x["v"])
    return df.groupBy(*keys).agg(
        F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]")).alias(out))
