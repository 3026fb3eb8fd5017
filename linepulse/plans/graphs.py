"""Graph jobs: who calls whom, and which lines share an identity document or handset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.config import DEFAULT_DEBUT, DEFAULT_FIN, ensure_checkpoint_dir
from linepulse.functions.cleaning import in_period, is_outgoing_voice, trim_spaces
from linepulse.operators.graph import component_sizes, connected_components, core_numbers, pagerank, reliable_checkpoint
from linepulse.plans.traffic import VOICE_COLUMNS, outgoing_voice_rows
from linepulse.sources.store import Store
from linepulse.sources.tables import Tables


def call_edges(spark: SparkSession, source_dir: str, debut: str, fin: str) -> DataFrame:
    """One row per outgoing voice record with a known caller and called number."""
    voice = Tables(spark, source_dir).get("voice_traffic", *VOICE_COLUMNS)
    rows = outgoing_voice_rows(voice, debut, fin).select(trim_spaces("caller_msisdn").alias("src"),
                                                         trim_spaces("destination").alias("dst"))
    return rows.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def _prepare(spark: SparkSession, source_dir: str) -> None:
    ensure_checkpoint_dir(spark, Store.for_source(spark, source_dir).root)


def call_graph_components(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT,
                          fin: str = DEFAULT_FIN) -> DataFrame:
    """Connected groups of numbers in the undirected call graph, named by their smallest number."""
    _prepare(spark, source_dir)
    edges = call_edges(spark, source_dir, debut, fin).distinct()
    return component_sizes(connected_components(edges)).select(F.col("node").alias("number"), "component", "size")


def call_graph_pagerank(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT, fin: str = DEFAULT_FIN,
                        damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """PageRank of each number in the directed call graph, one unit of weight per call record."""
    _prepare(spark, source_dir)
    edges = call_edges(spark, source_dir, debut, fin)
    return pagerank(edges, damping=damping, tol=tol).select(F.col("node").alias("number"), "rank")


def shared_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines tied together, transitively, by a shared identity document or handset.

    Each shared value links its lines to the value's smallest line (a star, never all
    pairs), so a document or handset shared by very many lines costs one edge per line.
    """
    _prepare(spark, source_dir)
    subs = Tables(spark, source_dir).get("subscribers", "msisdn", "numero_piece", "equipment_identity")
    lines = subs.select("msisdn").where(F.col("msisdn").isNotNull()).distinct()
    stars = []
    for attribute in ("numero_piece", "equipment_identity"):
        holders = subs.where(F.col(attribute).isNotNull() & F.col("msisdn").isNotNull()).select(attribute, "msisdn")
        hubs = reliable_checkpoint(holders.groupBy(attribute).agg(F.min("msisdn").alias("hub")))
        stars.append(holders.join(hubs, attribute).select(F.col("msisdn").alias("src"), F.col("hub").alias("dst")))
    edges = reduce(DataFrame.unionByName, stars).distinct()
    groups = component_sizes(connected_components(edges)).select(F.col("node").alias("msisdn"), "component", "size")
    joined = lines.join(groups, "msisdn", "left")
    return joined.select("msisdn", F.coalesce(F.col("component"), F.col("msisdn")).alias("group_id"),
                         F.coalesce(F.col("size"), F.lit(1)).cast("bigint").alias("group_size"))


def close_calling_groups(spark: SparkSession, source_dir: str, debut: str = DEFAULT_DEBUT, fin: str = DEFAULT_FIN, k: int = 5) -> DataFrame:
    """Tightly knit calling groups: numbers that each call with at least ``k`` others of the same group.

    Every linked number comes with its ``core``; ``group_id`` and ``group_size`` are null if that is below ``k``.
    """
    _prepare(spark, source_dir)
    calls = Tables(spark, source_dir).get("voice_traffic", "caller_msisdn", "destination", "traffic_direction", "traffic_type", "day")
    pairs = calls.where(in_period("day", debut, fin) & is_outgoing_voice()).select(
        trim_spaces("caller_msisdn").alias("u"), trim_spaces("destination").alias("v")).where("u != v").distinct()
    edges = reliable_checkpoint(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    cores = core_numbers(edges)
    close = reliable_checkpoint(cores.where(F.col("core") >= k).select("node"))
    inner = edges.where("u < v").join(close.withColumnRenamed("node", "u"), "u", "left_semi").join(close.withColumnRenamed("node", "v"), "v", "left_semi")
    groups = component_sizes(connected_components(inner, "u", "v"))
    return cores.join(groups, "node", "left").select(F.col("node").alias("number"), "core", F.col("component").alias("group_id"), F.col("size").alias("group_size"))
