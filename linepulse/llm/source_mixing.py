"""Choose how often each document is taken, so that sources reach target sizes.

Every document starts with the same share of copies as its source needs: a whole number
and a fraction.  Pivotal rounding settles the fractions.  Two documents meet, and words
move from one to the other at random until one of them has no fraction left, neither
gaining nor losing on average; the other meets the next document.  The sum of words never
changes.  This runs in blocks of documents; each block's leftover meets those of other
blocks on the next level of a tree, until each source has one.

Everything is a DataFrame expression.  Blocks are drawn by a hash, so their size is
bounded and a large source is spread over all tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.llm.scratch import saved

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code point order, repeated.
WEIGHTS = (1, 2, 3)
# No document is taken more often than this.
MOST_COPIES = 3
# Documents, or leftovers, that meet in one block, on average.
BLOCK = 256
# Parts of a word that move between documents; whole numbers keep sums exact.
UNIT = 1 << 20


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, documents, source_size, target)`` from rows of ``source`` and ``size``.

    Targets share out the size of all sources by weight.  None is above ``MOST_COPIES``
    times its source's size; what is cut off goes to the others, by weight again.
    """
    sources = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), place % len(WEIGHTS) + 1)
    most = F.col("source_size") * float(MOST_COPIES)
    # Sources fill up in the order of most / weight.  The level per unit of weight rises while
    # full sources hand on their excess, and would fall after that, so it is the maximum.
    filling = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weights_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sources.withColumn("weight", weight).withColumn("most", most)
                   .withColumn("fills_at", F.col("most") / F.col("weight"))
                   .withColumn("level", left / weights_left)
                   .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
                   .select("source", "documents", "source_size", "target"))


def _meet(state: Column, new: Column, seed: int) -> Column:
    """Move words between the leftover document and a new one until one of them is settled."""
    old = state["left"]
    gain = F.least(old["size"] * UNIT - old["part"], new["part"])
    loss = F.least(old["part"], new["size"] * UNIT - new["part"])
    chance = F.pmod(F.xxhash64(old["doc_id"], new["doc_id"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    moved = F.when(chance * (gain + loss) < loss, gain).otherwise(-loss)
    old_part, new_part = old["part"] + moved, new["part"] - moved
    settled = (old_part == 0) | (old_part == old["size"] * UNIT)
    changed = [old.withField("part", old_part), new.withField("part", new_part)]
    return F.struct(F.when(settled, changed[1]).otherwise(changed[0]).alias("left"),
                    F.concat(state["done"], F.array(F.when(settled, changed[0]).otherwise(changed[1]))).alias("done"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Decide how many words of each document a mix of all sources takes.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.  A
    document's size is its number of words, 0 for a null or blank text.  Returns ``doc_id``,
    ``size``, ``source_size``, ``target`` (of its source, in words) and ``taken``: 0 to
    ``MOST_COPIES`` times the size, in whole copies but for one document of each source, which
    fills it up to its target.  A null source is a source.  Results depend on the ids and
    ``seed`` only, not on how rows are spread.  Repeated rows count as documents of their own.
    """
    sizes = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                              .cast("long").alias("size")), "sizes")
    targets = saved(source_targets(sizes), "targets")
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    left = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
                 .withColumn("copies", copies)
                 .select("t.source", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("documents") / BLOCK)).alias("block"),
                         F.struct(F.xxhash64("doc_id", F.lit(seed + 1)).alias("turn"), "doc_id", "size", "source_size", "target",
                                  F.floor("copies").alias("whole"),
                                  F.round((F.col("copies") - F.floor("copies")) * F.col("size") * UNIT).cast("long").alias("part")
                                  ).alias("doc")))
    blocks = -(-(targets.agg(F.max("documents")).first()[0] or 0) // BLOCK)
    done = []
    while True:
        block = left.groupBy("source", "block").agg(F.array_sort(F.collect_list("doc")).alias("docs"))
        none = F.filter("docs", lambda _: F.lit(False))
        met = F.aggregate(F.slice("docs", F.lit(2), F.size("docs")), F.struct(F.get("docs", F.lit(0)).alias("left"),
                                                                           none.alias("done")),
                          lambda state, new: _meet(state, new, seed))
        level = saved(block.select("source", "block", met.alias("met")).select("source", "block", "met.*"), "level")
        done.append(level.select(F.explode("done").alias("doc")))
        left = level.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("left").alias("doc"))
        if blocks <= 1:
            break
        blocks = -(-blocks // BLOCK)
    taken = F.col("whole") * F.col("size") + F.round(F.col("part") / UNIT).cast("long")
    return reduce(DataFrame.unionByName, done, left.select("doc")).select("doc.*").select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"))
