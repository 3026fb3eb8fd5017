"""Find toxic passages as the segments of a text that score highest.

Words get a score from labelled documents: the log of how much more often toxic ones hold
them, with a Dirichlet prior, less ``CAUTION`` standard errors.  Words without a clear score
cost a little, and so do those that occurred shortly before; a later passage scores them again.
One scan finds every maximal segment of a text, that is, passages whose total can't be raised by
making them longer or shorter.  The best totals of clean
texts follow an extreme-value distribution.  It says how likely such a total is by chance, and
this makes the text's score.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from linepulse.llm.scratch import join_ids, saved

# The lexicon is fitted on so many labelled documents of each label at most, drawn by a hash of their ids.
FIT_DOCUMENTS = 20_000
PRIOR = 0.5
CAUTION = 2.0
# Lower scores are left out: words of a language or topic that is slightly more often toxic would add up.
LEAST_SCORE = 1.0
OTHER_WORD = -0.05
# A word that occurred at most so many words before counts like any other word, and no passage goes on over more words without a score.
APART = 100
# A text whose best passage this share of clean texts reaches by chance scores 0.5.
CHANCE = 0.002
# The distribution is fitted at these shares of clean texts; their totals count as this far apart at least.
QUANTILES = (0.9, 0.99)
LEAST_SPREAD = 0.5

_WORD = re.compile(r"[^\W\d_]+")
_PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))


class Passage(NamedTuple):
    first: int
    last: int
    total: float


class Lexicon(NamedTuple):
    """Scores of words, and the scale and location of the best totals in clean texts."""

    scores: dict[str, float]
    scale: float = 1.0
    location: float = 0.0

    def evidence(self, total: float) -> float:
        """About minus the log of the chance that a clean text has a passage with this total; 0 where it is even."""
        return self.scale * (total - self.location) + math.log(CHANCE)


def maximal_segments(scored: list[tuple[int, float]], gap: float = OTHER_WORD) -> list[Passage]:
    """All maximal segments of a sequence, given the places and scores of some items; others score ``gap``.

    One scan in linear time (Ruzzo and Tompa, "A linear time algorithm for finding all maximal scoring subsequences", 1999).
    Each segment knows the last one before it that starts from a lower total; with this one it merges as soon as the total is
    higher than at its end.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, totals before and after, the segment to merge with
    total, previous = 0.0, -1
    for place, score in scored:
        total += gap * (place - previous - 1)
        previous = place
        if score <= 0:
            total += score
            continue
        first, before = place, total
        total += score
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            first, _, before, _, lower = found[at]
            del found[at:]
            at = lower
        found.append((first, place, before, total, at))
    return [Passage(first, last, after - before) for first, last, before, after, _ in found]


def _lower(text: str) -> str:
    """In lower case with the same number of characters."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _words(text: str | None) -> list[str]:
    return _WORD.findall(_lower(text)) if text else []


def _passages(words: list[str], scores: dict[str, float]) -> list[Passage]:
    parts, last = [[]], {}
    for place, word in enumerate(words):
        if word in scores:
            again = place - last.get(word, -APART - 1) <= APART
            if parts[-1] and place - parts[-1][-1][0] > APART:
                parts.append([])
            parts[-1].append((place, OTHER_WORD if again else scores[word]))
            last[word] = place
    return [passage for part in parts for passage in maximal_segments(part)]


def _best_total(words: list[str], scores: dict[str, float]) -> float:
    return max((passage.total for passage in _passages(words, scores)), default=0.0)


@F.arrow_udf(ArrayType(StringType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([list(set(_words(text.as_py()))) for text in texts], pa.list_(pa.string()))


def _word_scores(counts: DataFrame, toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> dict[str, float]:
    odds = F.log((toxic + PRIOR) / (n_toxic + 2 * PRIOR)) - F.log((clean + PRIOR) / (n_clean + 2 * PRIOR))
    error = F.sqrt(1 / (toxic + PRIOR) + 1 / (clean + PRIOR))
    scored = counts.select("word", (odds - CAUTION * error).alias("score")).where(F.col("score") >= LEAST_SCORE)
    return {row.word: row.score for row in scored.collect()}  # words of a bounded number of documents


def fit_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1; others are left out).

    Copies of a text count once.  The distribution of clean texts is fitted on half of them, with scores learned
    from the other half.  Without toxic or clean documents the lexicon is empty.
    """
    docs = docs.select("doc_id", "text")
    drawn = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
                   .limit(FIT_DOCUMENTS) for label in (0, 1)]
    texts = join_ids(docs, saved(drawn[0].unionByName(drawn[1]), "drawn"), "inner")
    once = saved(texts.groupBy(F.xxhash64("text").alias("hash")).agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
                      .select("doc_id", "toxic", (F.col("hash") % 2 == 0).alias("learns")), "once")
    texts = join_ids(docs, once, "inner")
    sizes = {(row.toxic, row.learns): row["count"] for row in once.groupBy("toxic", "learns").count().collect()}
    n_clean, n_toxic = (sum(n for (label, _), n in sizes.items() if label == wanted) for wanted in (0, 1))
    if not n_clean or not n_toxic:
        return Lexicon({})
    number = lambda condition: F.sum(F.expr(condition).cast("long"))
    counts = saved(texts.select("toxic", "learns", F.explode(_distinct_words("text")).alias("word")).groupBy("word").agg(
        number("toxic = 1").alias("toxic"), number("toxic = 0").alias("clean"),
        number("toxic = 1 and learns").alias("half_toxic"), number("toxic = 0 and learns").alias("half_clean")), "words")
    scores = _word_scores(counts, F.col("toxic"), F.col("clean"), n_toxic, n_clean)
    half = _word_scores(counts, F.col("half_toxic"), F.col("half_clean"), sizes.get((1, True), 0), sizes.get((0, True), 0))

    @F.arrow_udf("double")
    def best(texts: pa.Array) -> pa.Array:
        return pa.array([_best_total(_words(text.as_py()), half) for text in texts], pa.float64())

    low, high = texts.where("toxic = 0 and not learns").agg(F.percentile(best("text"), F.lit(list(QUANTILES)))).first()[0] or (0, 0)
    reduced = [-math.log(-math.log(share)) for share in QUANTILES]
    scale = (reduced[1] - reduced[0]) / max(LEAST_SPREAD, high - low)
    return Lexicon(scores, scale, high - reduced[1] / scale)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """A struct of the whole text's ``score`` (0 to 1) and its significant ``passages``.

    Passages have ``start`` and ``end`` in characters and the ``evidence`` for them.  Texts that are
    null, empty or without any word of the lexicon have the lowest score.
    """
    @F.arrow_udf("score double, passages array<struct<start: int, end: int, evidence: double>>")
    def judge(texts: pa.Array) -> pa.Array:
        scores, passages = [], []
        for value in texts:
            text = value.as_py()
            found = _passages(_words(text), lexicon.scores)
            evidence = lexicon.evidence(max((p.total for p in found), default=0.0)) if lexicon.scores else math.log(CHANCE)
            beyond = [(p, e) for p in found if (e := lexicon.evidence(p.total)) >= 0]
            spans = [m.span() for m in _WORD.finditer(_lower(text))] if beyond else []
            scores.append(1 / (1 + math.exp(min(700.0, -evidence))))
            passages.append([(spans[p.first][0], spans[p.last][1], e) for p, e in beyond])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(passages, _PASSAGES)], ["score", "passages"])
    return judge(text)
