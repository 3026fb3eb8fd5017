"""A ledger of quality rules: each text is measured once, each rule leaves one bit.

The ledger keeps the measurements and a bitmask of the rules that a text fails.  Policies
are named sets of rules; applying another one, or asking what each rule costs, reads the
masks only, never the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linepulse.llm.words import SPACES, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
_SPACE = np.isin(np.arange(256), list(SPACES))
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_UPPER = np.isin(np.arange(256), range(ord("A"), ord("Z") + 1))
_DIGIT = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))
_MARKS = SPACES.decode()

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits")


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of a text: words, their characters, ``SYMBOLS``, lines with a word, those equal to an
    earlier line, words in runs of three that occur twice or more, capital letters A to Z, digits."""
    if not text:
        return (0,) * len(MEASURES)
    words = word_hashes(text, fold_case=False)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(data, minlength=256)
    first_bytes = np.r_[counts[:128], np.zeros(64, int), counts[192:]]
    lines = [line for line in text.split("\n") if line.strip(_MARKS)]
    repeated = 0
    if words.size > 3:
        _, which, times = np.unique(windows(words, 3), return_inverse=True, return_counts=True)
        again = times[which] > 1
        covered = np.zeros(words.size, bool)
        for place in range(3):
            covered[place:place + again.size] |= again
        repeated = int(covered.sum())
    return (words.size, int(first_bytes[~_SPACE].sum()), int(counts[_SYMBOL].sum()), len(lines), len(lines) - len(set(lines)),
            repeated, int(counts[_UPPER].sum()), int(counts[_DIGIT].sum()))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(text) for text in texts], columns=MEASURES)


# Conditions that a text fails by.  A rule's place is its bit: add new ones at the end, so stored masks keep
# their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "n_symbols > 0.3 * n_words",
    "repeated_lines": "n_dup_lines > 0.5 * n_lines",
    "short_or_long_words": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "n_upper > 0.5 * word_chars",
    "digits": "n_digits > 0.3 * word_chars",
}
BASE = ("few_words", "repeated_phrases")
# Policies are kept for good; a change is a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE,
    "web-1": (*BASE, "many_symbols", "repeated_lines", "short_or_long_words", "capitals", "digits"),
}


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def quality_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``MEASURES`` of the whole ``text`` and ``failures``, a bit for each failed rule.

    Other columns are ignored.  A null or empty text measures 0 throughout.  Each row gives one row.
    """
    measured = docs.select("doc_id", _measures("text").alias("m")).select("doc_id", "m.*")
    bits = [F.when(F.expr(fails), 1 << bit).otherwise(0).cast("long") for bit, fails in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]))


def fails(policy: str) -> Column:
    """Whether a row of the ledger fails a rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) != 0


def rule_costs(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: texts that fail it, and those that would stay without it.

    Masks are counted first, so the rules are compared over a few rows.
    """
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("mask")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
                                for rule in POLICIES[policy])))
    failed = F.col("mask").bitwiseAND(F.col("r.bit")) != 0
    return patterns.select("mask", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone"))
