"""Link documents whose sets of word n-grams are similar, by vertical partitioning.

The n-grams of all documents have one global order (that of their hashes).  It is cut into
fragments, so every document falls into segments, one for each fragment.

* **Candidates.** Two sets that are similar enough differ in at most *d* n-grams, and a
  differing n-gram spoils one segment.  Of any *d* + 1 segments, one is therefore the same
  in both documents.  Documents that share a segment are compared; no link is missed.  The
  width of fragments follows the size of the documents, so segments always hold several
  n-grams and a passage that many documents quote brings few of them together.
* **Counting.** For a pair of candidates, each fragment counts the n-grams that both
  segments hold; the partial counts are summed by pair.
* **Groups.** Documents with the same set form a class and are compared once.  Of the classes
  that share a segment, the one with the commonest segments, often the original of many copies,
  is compared with all others first.  Only classes that this leaves unconnected are compared
  with the rest, so close copies cost one comparison each, not one for each pair.  Sketches of
  the sets, in which each n-gram flips one bit, show at least how many n-grams differ; pairs
  with too many are dropped before their n-grams are counted.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.scratch import join_ids, saved
from linepulse.llm.words import mixed, ngram_set
from linepulse.operators.graph import connected_components

# Documents of a level have at most this factor between their sizes.
LEVEL_RATIO = 1.5
# Partial overlaps are counted in so many fragments.
FRAGMENTS = 8
# 64-bit numbers in the sketch of a set.
SKETCH = 8


def _level_tops() -> list[int]:
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, int(tops[-1] * LEVEL_RATIO)))
    return tops


_TOPS = _level_tops()


def shared_segments(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of segments, at least one of which any other set that is similar enough has too.

    A set joins the level of its own size and those of larger partners.  On each level it
    gives its first *d* + 1 segments of a least length.  A set with fewer such segments also
    gives those of another order of the n-grams, as will any partner with the same lack.
    """
    n, found = grams.size, []
    if not n:
        return grams
    largest = n * 100 // percent
    for level in range(bisect.bisect_left(_TOPS, n), bisect.bisect_left(_TOPS, largest) + 1):
        top = _TOPS[level]
        needed = (n + min(top, largest)) * (100 - percent) // (100 + percent) + 1
        if needed == 1:
            continue  # only the same set is similar enough
        segments = 2 * top * (100 - percent) // (100 + percent) + 1
        fragments, least = np.uint64(4 * segments // 3 + 1), max(1, top // (2 * segments))
        order, turn = grams, 0
        while True:
            fragment = ((order >> np.uint64(32)) * fragments) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(fragment, prepend=fragments))
            long_enough = np.diff(starts, append=n) >= least
            sums = np.add.reduceat(mixed(order), starts) + mixed(fragment[starts] + np.uint64((level << 48) + (turn << 40)))
            found.append(mixed(sums[long_enough][:needed]))
            if long_enough.sum() >= needed:
                break
            turn += 1
            order = np.sort(mixed(order))
    return np.concatenate(found) if found else grams[:0]


def _set_key(grams: np.ndarray) -> int | None:
    """A 63-bit fingerprint of a set."""
    return int(mixed(mixed(grams ^ np.uint64(grams.size)).sum(keepdims=True))[0] >> np.uint64(1)) if grams.size else None


def _sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, key, segments)``.

    The key is null without words.  Segments are those by which a set finds its partners;
    copies in the same task give them once.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, keys, segments = [], [], []
            for value in batch.column(1):
                grams = ngram_set(value.as_py(), words)
                key = _set_key(grams)
                new = key is not None and key not in seen
                seen.add(key)
                sizes.append(grams.size)
                keys.append(key)
                segments.append(shared_segments(grams, percent).view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(segments, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key", "segments"])
    return docs.mapInArrow(measure, "doc_id long, n_shingles long, key long, segments array<long>")


def _sketch(grams: np.ndarray) -> np.ndarray:
    """Bits, each of which says whether an odd number of n-grams falls on it."""
    places = np.bincount((mixed(grams) % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits(places & 1).view(np.int64)


def _may_link(percent: int) -> Column:
    """Whether two sets can be similar enough, by their sizes and sketches."""
    different = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH))
    return different * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)


def _fragments(docs: DataFrame, words: int) -> DataFrame:
    """``(key, size, sketch, fragments)``: the whole sets, cut by the global order."""
    bounds = np.arange(1, FRAGMENTS, dtype=np.uint64) << np.uint64(61)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                sets = [ngram_set(value.as_py(), words) for value in batch.column(1).slice(start, 256)]
                parts = [np.split(grams.view(np.int64), np.searchsorted(grams, bounds)) for grams in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(map(_set_key, sets), pa.int64()), pa.array([grams.size for grams in sets], pa.int64()),
                     pa.array(map(_sketch, sets), pa.list_(pa.int64())), pa.array(parts, pa.list_(pa.list_(pa.int64())))], ["key", "size", "sketch", "fragments"])
    return docs.mapInArrow(cut, "key long, size long, sketch array<long>, fragments array<array<long>>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough, by partial overlaps summed over the fragments."""
    left, right = (sets.select(F.col("key").alias(side), F.col("size").alias(f"size_{side}"),
                               F.col("fragments").alias(f"fragments_{side}")) for side in "ab")
    partial = F.zip_with("fragments_a", "fragments_b", lambda a, b: F.size(F.array_intersect(a, b)))
    common = F.aggregate(partial, F.lit(0), lambda total, part: total + part)
    return pairs.join(left, "a").join(right, "b").where(
        common * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent).select("a", "b")


def _connected(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(key, root)`` for every class that is linked with another."""
    sizes = saved(members.groupBy("segment").agg(F.count(F.lit(1)).alias("size")), "sizes")
    common = saved(members.join(sizes, "segment").groupBy("key").agg(F.avg("size").alias("common")), "common")
    first = F.max(F.struct("common", "key"))["key"]
    hubs = saved(members.join(common, "key").groupBy("segment").agg(first.alias("hub")), "hubs")
    pairs = members.join(hubs, "segment").where("key != hub").select(F.col("hub").alias("a"), F.col("key").alias("b"))
    links = saved(_links(saved(pairs.distinct(), "pairs"), sets, percent), "links")
    roots = saved(_roots(links), "roots")

    labelled = members.join(roots, "key", "left").join(sets.select("key", "size", "sketch"), "key").withColumn(
        "root", F.coalesce("root", "key"))
    of_hubs = hubs.join(roots.withColumnRenamed("key", "hub"), "hub", "left").select(
        "segment", "hub", F.coalesce("root", "hub").alias("hub_root"))
    rest = saved(labelled.join(of_hubs, "segment").where("key != hub").select(
        "segment", "key", "root", "size", "sketch", (F.col("root") != F.col("hub_root")).alias("apart")), "rest")
    apart, others = (rows.select("segment", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "root", "size", "sketch", "apart")))
                     for rows, side in ((rest.where("apart"), "a"), (rest, "b")))
    pairs = apart.join(others, "segment").where("root_a != root_b and (key_a < key_b or not apart_b)").where(_may_link(percent))
    pairs = pairs.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()
    more = saved(_links(saved(pairs, "pairs"), sets, percent), "links")
    return saved(_roots(links.unionByName(more)), "roots")


def _roots(links: DataFrame) -> DataFrame:
    return connected_components(links, "a", "b").select(F.col("node").alias("key"), F.col("component").alias("root"))


def ngram_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between similar sets of word n-grams.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two documents are linked
    when their sets of runs of ``words`` words have at least ``percent`` % of their union in
    common (80 to 99).  A text with fewer words has one run of all of them; a null or blank
    text has none and no link.  Returns for every row ``doc_id``, ``n_shingles`` (size of its
    set), ``class_id`` (smallest id with the same set) and ``component_id`` (smallest id that
    can be reached by links, its own included).  Repeated rows give repeated results; an
    empty table gives an empty one.
    """
    if not 80 <= percent <= 99:
        raise ValueError("percent must be from 80 to 99")
    docs = docs.select("doc_id", "text")
    sets = saved(_sets(docs, words, percent), "sets")
    classes = sets.where(F.col("key").isNotNull()).groupBy("key").agg(F.min("doc_id").alias("class_id"))
    classes = saved(classes, "classes")
    segments = sets.select(F.explode("segments").alias("segment"), "key")
    shared = saved(segments.groupBy("segment").agg(F.min("key").alias("lo"), F.max("key").alias("hi"))
                           .where("lo != hi").select("segment"), "shared")
    members = saved(segments.join(shared, "segment").distinct(), "members")
    wanted = saved(members.select("key").distinct().join(classes, "key")
                          .select(F.col("class_id").alias("doc_id")), "wanted")
    whole = saved(_fragments(join_ids(docs, wanted, "left_semi").dropDuplicates(["doc_id"]), words), "whole")
    labelled = classes.join(_connected(members, whole, percent), "key", "left")
    smallest = saved(labelled.where(F.col("root").isNotNull()).groupBy("root").agg(F.min("class_id").alias("component_id")), "smallest")
    labels = labelled.join(smallest, "root", "left").select(
        "key", "class_id", F.coalesce("component_id", "class_id").alias("component_id"))
    return sets.join(saved(labels, "labels"), "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("component_id", "doc_id").alias("component_id"))
