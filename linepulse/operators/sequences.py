"""Frequent sequences: what many keys pass through in the same order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators.graph import reliable_checkpoint


def frequent_sequences(visits: DataFrame, least: int) -> DataFrame:
    """Every sequence of two or more items that at least ``least`` keys pass through in order.

    ``visits`` has ``key``, ``item`` and ``moment``.  Each item must come strictly later than the one before; others may lie in
    between, and neighbours differ.  Returns ``sequence`` and ``keys``, the number of keys.

    Sequences grow by one item in each round.  A key is only known by the earliest moment at which it can have completed a
    sequence, so it has one row for each, however often it passes through.  A longer sequence is tried only if it is
    frequent without its first and without its last item.
    """
    moments = visits.groupBy("key", "item").agg(F.sort_array(F.collect_set("moment")).alias("moments"))
    common = moments.groupBy("item").count().where(F.col("count") >= least).select("item")
    moments = reliable_checkpoint(moments.join(common, "item", "left_semi"))
    begun = moments.select("key", F.array("item").alias("begun"), F.col("moments")[0].alias("since"))
    tried = begun.join(moments, "key").where(F.col("item") != F.col("begun")[0])
    found = []
    while True:
        next_moment = F.get(F.filter("moments", lambda moment: moment > F.col("since")), F.lit(0))
        passed = reliable_checkpoint(tried.select("key", F.concat("begun", F.array("item")).alias("sequence"), next_moment.alias("since"))
                                     .where("since IS NOT NULL"))
        frequent = reliable_checkpoint(passed.groupBy("sequence").agg(F.count("*").alias("keys")).where(F.col("keys") >= least))
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        size = F.size("sequence")
        heads = frequent.select(F.col("sequence").alias("begun"), F.slice("sequence", F.lit(2), size - 1).alias("shared"))
        tails = frequent.select(F.slice("sequence", F.lit(1), size - 1).alias("shared"), F.element_at("sequence", -1).alias("item"))
        longer = heads.join(tails, "shared").select("begun", "item")
        tried = passed.withColumnRenamed("sequence", "begun").join(longer, "begun").join(moments, ["key", "item"])
