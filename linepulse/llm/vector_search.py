"""Exact search for the vectors with the largest inner products, in tiles.

Queries and candidates are cut into tiles of bounded size.  Each pair of tiles is one
matrix product in one group, which keeps the best few candidates of every query.  The
lists of a query are merged in the tasks that made them and then, after one shuffle, again.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes of a tile's components at most, on average, whatever the length of the vectors.  Tiles of queries and of
# candidates are equally large, which moves the fewest rows.
TILE_BYTES = 1 << 25
# Rows of a tile at least, where smaller tiles would only give all cores work.
LEAST_TILE = 1 << 11
# Sums below this are exact as doubles.
EXACT = 2.0 ** 53


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)`` with components ``floor(scale * x)``; vectors that are null or hold a null or a
    component that isn't finite are left out."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrices(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids in order and components, for the vectors of each length."""
    lengths, found = pc.list_value_length(table["vector"]), []
    for length in pc.unique(lengths).to_pylist():
        alike = table.filter(pc.equal(lengths, length))
        ids = alike["vec_id"].to_numpy()
        values = alike["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        order = np.argsort(ids, kind="stable")
        found.append((ids[order], values.reshape(len(ids), length)[order]))
    return found


def _best_of_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` best candidates of each query among those of each length; of equal ones, those with smaller ids."""
    found = {"query_id": [], "vec_id": [], "score": []}
    for (query_ids, q), (ids, c) in itertools.product(_matrices(queries), _matrices(candidates)):
        common = min(q.shape[1], c.shape[1])
        q, c = q[:, :common], c[:, :common]
        if q.shape[1] * np.abs(q.astype(float)).max(initial=0) * np.abs(c.astype(float)).max(initial=0) < EXACT:
            q, c = q.astype(float), c.astype(float)
        lowest = -np.inf if q.dtype == float else np.iinfo(np.int64).min
        step = max(1, TILE_BYTES // (8 * len(ids)))
        for start in range(0, len(q), step):
            of = query_ids[start:start + step]
            scores = q[start:start + step] @ c.T
            scores[of[:, None] == ids[None, :]] = lowest
            rows = np.arange(len(of))
            for _ in range(min(k, len(ids))):
                best = scores.argmax(axis=1)  # the first, so the smallest id
                score = scores[rows, best]
                real = score > lowest
                for name, values in (("query_id", of), ("vec_id", ids[best]), ("score", score)):
                    found[name].append(values[real].astype(np.int64))
                scores[rows, best] = lowest
    return pa.table({name: np.concatenate(parts) if parts else np.empty(0, np.int64) for name, parts in found.items()})


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest inner products for every query.

    Both have ``vec_id`` and ``vector`` (whole numbers, see ``whole_vectors``).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by ``vec_id``.  A
    row with the query's own id is no candidate for it.  Components that the shorter of two vectors
    lacks count as 0.  A query id that is repeated counts once, a repeated candidate as often as it
    occurs; fewer than ``k`` candidates give fewer rows.
    """
    queries = queries.dropDuplicates(["vec_id"])
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    asked_size, offered_size = (rows.agg(F.count("*").alias("rows"), F.coalesce(F.sum(8 * F.size("vector")), F.lit(0)).alias("bytes"))
                                .first() for rows in (queries, candidates))
    query_tiles = max(1, -(-asked_size.bytes // TILE_BYTES))
    tiles = max(1, -(-offered_size.bytes // TILE_BYTES), min(2 * cores // query_tiles, offered_size.rows // LEAST_TILE))

    def dealt(rows: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_tiles)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1))).alias(other))

    keys = ["query_tile", "tile"]
    asked = dealt(queries, "query_tile", query_tiles, "tile", tiles).groupBy(*keys)
    offered = dealt(candidates, "tile", tiles, "query_tile", query_tiles).groupBy(*keys)
    lists = asked.cogroup(offered).applyInArrow(lambda q, c: _best_of_tile(q, c, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
