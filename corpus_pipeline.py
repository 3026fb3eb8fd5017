"""Prepare a corpus for training: drop toxic texts and near copies, mask personal data, mix sources, pack.

Each stage takes the documents that the last one kept, as a stored table, and the folder of the
input tables.  All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm import personal_data, queries
from linepulse.llm.ngram_join import ngram_components
from linepulse.llm.packing import pack_documents
from linepulse.llm.scratch import join_ids, saved
from linepulse.llm.source_mixing import mix_sources
from linepulse.llm.toxic_passages import fit_lexicon, toxicity
from linepulse.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score under 0.5 for toxicity."""
    lexicon = fit_lexicon(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    return docs.where(toxicity(F.col("text"), lexicon)["score"] < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = ngram_components(docs)
    copies = saved(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return join_ids(docs, copies, "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in every text."""
    return personal_data.masked(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their targets; the one taken in part is rounded.

    Documents without words weigh nothing and stay once.
    """
    mix = mix_sources(docs).groupBy("doc_id").agg(F.max("size").alias("size"), F.avg("taken").alias("taken"))
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    taken = saved(mix.select("doc_id", copies.alias("_copies")).where("_copies > 0"), "taken")
    return (join_ids(docs, taken, "inner").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
