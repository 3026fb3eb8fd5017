"""The text operators over the standard tables, one result row for each document, page or query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.llm.fill_in_middle import fill_in_middle, restored
from linepulse.llm.lm_scoring import score_texts
from linepulse.llm.ngram_join import ngram_components
from linepulse.llm.packing import pack_documents
from linepulse.llm.personal_data import KINDS, NUMBER, personal_data
from linepulse.llm.quality_rules import fails, quality_ledger
from linepulse.llm.secret_spans import common_identifiers, secret_spans
from linepulse.llm.source_mixing import mix_sources
from linepulse.llm.suffix_dedup import without_repeats
from linepulse.llm.token_alignment import align_tokens, count_links
from linepulse.llm.toxic_passages import fit_lexicon, toxicity
from linepulse.llm.url_templates import Rule, judge_urls
from linepulse.llm.vector_search import top_inner_products, whole_vectors
from linepulse.sources.tables import read_table

URL_RULES = [Rule("org", "/", False), Rule("example.org", "/es/", True), Rule("example.org", "/en/1", True),
             Rule("com", "/fr/", False), Rule("com", "/de/", True)]


def fold(doc_id: str = "doc_id") -> Column:
    """One of five parts of the documents, by the CRC-32 of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % 5


def tokenizer_path(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by rule or path template."""
    return judge_urls(read_table(spark, source_dir, "pages", ["page_id", "url"]), URL_RULES)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(read_table(spark, source_dir, "documents", ["doc_id", "source", "text"]))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    ledger = quality_ledger(read_table(spark, source_dir, "documents", ["doc_id", "text"]))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails("base-1").alias("base_failed"), (~fails("web-1")).alias("kept"), "failures")


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document, learned from four fifths of them."""
    return score_texts(read_table(spark, source_dir, "documents", ["doc_id", "text"]), fold() != 1)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, source_dir, "labels", ["doc_id", "toxic"])
    lexicon = fit_lexicon(docs, labels.where(fold() != 0))
    judged = docs.select("doc_id", (fold() == 0).alias("held_out"), toxicity(F.col("text"), lexicon).alias("t"))
    return judged.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.passages")


def _written(spans: Column, kind: str | None = None) -> Column:
    """``kind:start:end`` for each span."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind) if kind else s["kind"], s["start"], s["end"]))


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: numbers by kind, a digest of those found by form, and all places."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    found = docs.select("doc_id", secret_spans(F.col("text"), common_identifiers(docs)).alias("s"))
    write = lambda spans: F.array_join(_written(spans), ",")
    count = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(write(F.filter("s", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
                        write(F.col("s")).alias("spans"))


def personal_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: numbers by kind, a digest of what was found by form, and all places."""
    found = personal_data(read_table(spark, source_dir, "documents", ["doc_id", "text"]))
    write = lambda kinds: F.array_join(F.concat(*(_written(F.col(k.name), k.name) for k in kinds)), ",")
    return found.select("doc_id", *(F.size(k.name).cast("long").alias(f"n_{k.name}") for k in KINDS),
                        F.sha2(write(KINDS), 256).alias("base_sha256"), write((*KINDS, NUMBER)).alias("spans"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents", ["doc_id", "text"]), tokenizer_path())


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = whole_vectors(read_table(spark, source_dir, "embeddings", ["vec_id", "embedding"]))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors)


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their runs of three words."""
    return ngram_components(read_table(spark, source_dir, "documents", ["doc_id", "text"]), words=3, percent=90)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur anywhere else."""
    left = without_repeats(read_table(spark, source_dir, "documents", ["doc_id", "text"]))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenisers line up in every document, and how common their links are."""
    docs = read_table(spark, source_dir, "documents", ["doc_id", "text"])
    aligned = align_tokens(docs, tokenizer_path(name="byte_bpe_50k.json"), tokenizer_path(name="piece_bpe_32k.model"))
    total = F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    n_groups = F.when(F.col("n_a") > 0, F.length("groups") - F.length(F.translate("groups", ";", "")) + 1).otherwise(0).cast("long")
    rows = aligned.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), total.alias("n_links"), digest.alias("groups_sha256"), "links", "times")
    return count_links(rows, 32_000).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def middles_moved(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the result and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, source_dir, "documents", ["doc_id", "text"]))
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
