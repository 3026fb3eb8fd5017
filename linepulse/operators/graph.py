"""Graph algorithms on edge DataFrames, iterated as Spark jobs with reliable checkpoints.

* ``connected_components`` alternates the *large-star* and *small-star* steps of
  Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  It needs
  O(log n) rounds, and each round is one aggregate and one join over the edges, so a
  node of huge degree is handled by partial aggregation, never by a per-node list.
* ``core_numbers`` repeats the h-index of each node's neighbours.
* ``pagerank`` is the power iteration with dangling mass spread evenly.

Every round's result is checkpointed to the session's reliable checkpoint folder so the
lineage stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to the reliable folder, computing ``df`` once (the checkpoint write
    would otherwise recompute the whole lineage a second time)."""
    df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    return saved


def _joined_to_own_minimum(edges: DataFrame, mins: DataFrame) -> DataFrame:
    """Join edges with a minimum for each node ``u``.

    The minima are stored first: Spark splits the edges of a busy node over several tasks
    when both sides are plain tables, but not when one side is an aggregate of the other.
    """
    return edges.join(reliable_checkpoint(mins), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    adjacent = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = adjacent.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (_joined_to_own_minimum(adjacent.where(F.col("v") > F.col("u")), mins)
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("u").agg(F.min("v").alias("m"))
    leaves = _joined_to_own_minimum(edges, mins).select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
    return leaves.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has one parent at most and no parent has one."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("children")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("parents"), F.lit(1).alias("children")))
    roles = ends.groupBy("node").agg(F.sum("parents").alias("parents"), F.max("children").alias("children"))
    return roles.where((F.col("parents") > 1) | ((F.col("parents") > 0) & (F.col("children") > 0))).isEmpty()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """Label every node on an edge with the smallest node of its connected group.

    Returns ``(node, component)``.  Edges are undirected; self-loops only add the
    node.  Needs a reliable checkpoint folder on the session.
    """
    raw = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    current = reliable_checkpoint(raw.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    alone = current.where(F.col("u") == F.col("v")).select(F.col("u").alias("node"))
    current = current.where(F.col("u") != F.col("v"))
    for rounds in range(max_rounds):
        if _is_star_forest(current):
            log.info("connected components: %d rounds", rounds)
            break
        current = reliable_checkpoint(_small_star(reliable_checkpoint(_large_star(current))))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node")).unionByName(alone)
    # a self-loop on a linked node gives it a second, larger label
    return (members.unionByName(roots.withColumn("component", F.col("node")))
                   .groupBy("node").agg(F.min("component").alias("component")))


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add to ``(node, component)`` the number of nodes in the component, as ``size``."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(reliable_checkpoint(sizes), "component").select("node", "component", "size")


def core_numbers(edges: DataFrame, max_rounds: int = 500) -> DataFrame:
    """The largest *n* for which a node is in the *n*-core, where every node has *n* neighbours or more.

    ``edges`` has distinct rows of ``u`` and ``v``, each edge in both directions.  A node's number starts as its degree and becomes the largest *n* such that *n*
    of its neighbours have *n* or more, until nothing changes (Lü et al., "The H-index of a network node and its
    relation to degree and coreness", 2016).  Neighbours are counted by their number before they are ranked, so a node of huge degree
    is no large group.  Returns ``(node, core)``.
    """
    edges = reliable_checkpoint(edges)
    cores = reliable_checkpoint(edges.groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).alias("core")))
    for rounds in range(max_rounds):
        known = cores.select(F.col("node").alias("v"), F.col("core").alias("other"))
        own = cores.select(F.col("node").alias("u"), "core")
        # a neighbour's number above the node's own counts like its own, as the number only falls
        counts = edges.join(known, "v").join(own, "u").groupBy("u", "core", F.least("other", "core").alias("level")).agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("u").orderBy(F.desc("level")))
        ranked = counts.select("u", "core", F.least("level", at_least).alias("reached"))
        new = reliable_checkpoint(ranked.groupBy(F.col("u").alias("node"), F.col("core").alias("before")).agg(F.max("reached").alias("core")))
        cores = new.select("node", "core")
        if new.where("core != before").isEmpty():
            log.info("core numbers: %d rounds", rounds + 1)
            return cores
    raise RuntimeError(f"core numbers did not settle in {max_rounds} rounds")


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = None,
             damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000,
             checkpoint_every: int = 1) -> DataFrame:
    """Stationary PageRank of a weighted directed graph, ranks summing to 1.

    r(v) = (1 - d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + D/N), with D the rank held
    by nodes without out-edges.  Iterates until the L1 change is below ``tol``.

    Every node also gets a zero-weight edge to itself, so one join of the edges with the
    ranks carries both the contributions and each node's previous rank; an iteration is
    then a single join and aggregate, and its plan references the previous ranks once.
    Each iteration is one job (new ranks, their change, the next dangling mass); ranks
    stay cached and are checkpointed every ``checkpoint_every`` iterations, so the plan
    never grows beyond that many steps.
    Returns ``(node, rank)``.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
              .groupBy(F.col(src).alias("s"), F.col(dst).alias("t")).agg(F.sum(w).alias("w")))
    out_w = e.groupBy("s").agg(F.sum("w").alias("out_weight"))
    nodes = (e.select(F.col("s").alias("node")).unionByName(e.select(F.col("t").alias("node"))).distinct()
              .join(out_w.select(F.col("s").alias("node"), F.lit(False).alias("dangling")), "node", "left")
              .select("node", F.coalesce(F.col("dangling"), F.lit(True)).alias("dangling")))
    nodes = reliable_checkpoint(nodes.withColumn("id", F.monotonically_increasing_id()))  # shorter than names
    sources, targets = (nodes.select(F.col("node").alias(end), F.col("id").alias(f"{end}_id")) for end in "st")
    moves = e.join(out_w, "s").join(sources, "s").join(targets, "t").select(
        F.col("s_id").alias("s"), F.col("t_id").alias("t"), (F.col("w") / F.col("out_weight")).alias("p"), F.lit(False).alias("own"))
    selves = nodes.select(F.col("id").alias("s"), F.col("id").alias("t"), F.lit(0.0).alias("p"), F.lit(True).alias("own"))
    # Kept by node and in a fixed number of parts, so that an iteration moves the ranks but not the edges.
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    trans = reliable_checkpoint(moves.unionByName(selves)).repartition(parts, "s").persist()
    trans.count()  # its parts are only made use of once it is stored
    n = nodes.count()
    if n == 0:
        trans.unpersist()
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = reliable_checkpoint(nodes.select(F.col("id").alias("node"), "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    previous = None
    for step in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (trans.join(ranks.select(F.col("node").alias("s"), "rank", "dangling"), "s")
                    .groupBy(F.col("t").alias("node"))
                    .agg(F.max(F.when(F.col("own"), F.col("dangling"))).alias("dangling"),
                         F.max(F.when(F.col("own"), F.col("rank"))).alias("old"),
                         (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank")))
        new = new.persist()
        # one job computes the new ranks into the cache and returns their change
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("diff"),
                        F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm")).first()
        if previous is not None:
            previous.unpersist()
        if step % checkpoint_every == 0:
            saved = new.checkpoint(eager=True)  # written from the cache, lineage cut
            new.unpersist()
            new, previous = saved, None
        else:
            previous = new
        ranks = new.select("node", "dangling", "rank")
        dangling_mass = stats["dm"] or 0.0
        if stats["diff"] < tol:
            break
    else:
        raise RuntimeError(f"pagerank did not converge in {max_iter} iterations")
    trans.unpersist()
    log.info("pagerank: %d iterations, last L1 change %.3g", step, stats["diff"])
    return nodes.select("node", "id").join(ranks.select(F.col("node").alias("id"), "rank"), "id").select("node", "rank")
