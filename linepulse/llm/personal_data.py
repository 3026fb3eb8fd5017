"""Find personal data by form, and by the words that come before it.

E-mail addresses, IP addresses, payment cards and phone numbers have forms of their own.
They are the seeds for finding other numbers that identify someone: words that often
stand right before a seed ("phone:", "card") are patterns, and a number after a good pattern is an
instance.  Patterns and instances form a graph.  A pattern is as good as the share
of its occurrences that known instances follow; an instance is known as well as its patterns
are good.  Further rounds let new instances support further patterns, until no round brings any.

Everything is a DataFrame expression.  Patterns are counted over all texts and stay in a table;
in every round, those before enough seeds and believed instances take part.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.scratch import join_ids, saved, sent_if_small

SPACE = r"\x20\x09-\x0D"
# A pattern stands before this many different seeds and instances at least, each counted as far as it is believed,
# and before known ones in this share of its occurrences.
LEAST_SUPPORT, LEAST_SHARE = 10, 0.5
# Matches whose places are worked out together.
BLOCK = 128


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    """16 to 19 digits whose weighted sum ends in 0 (Luhn)."""
    digits = F.reverse(_digits(value))
    doubled = F.transform(F.split(digits, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.length(digits).between(16, 19) & (total % 10 == 0)


def _is_address(value: Column) -> Column:
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(\.{part}){{3}}$")


class Kind(NamedTuple):
    """A pattern for the form, a character that every match has, and a test of whole matches."""

    name: str
    form: str
    needs: str
    valid: object


# A run of characters is entered at its start or where the last match ended, never within, so long runs are read once.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda v: F.lit(True)),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_address),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", "", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda v: F.length(_digits(v)).between(8, 15)),
)
# Other numbers may begin with a few capitals, as those of passports and bank accounts do.
NUMBER = Kind("found", r"(?<![0-9A-Za-z+])[A-Z]{0,4}[0-9][0-9\x20()./-]*[0-9]", "", lambda v: F.length(_digits(v)) >= 6)

_SPANS = "array<struct<start: long, end: long, value: string, before: string>>"


def _parts(text: Column, kind: Kind) -> tuple[Column, Column]:
    """All matches of a form, and the texts before each of them and after the last."""
    matches = F.when(F.contains(text, F.lit(kind.needs)), F.regexp_extract_all(text, F.lit(kind.form), F.lit(0)))
    return F.coalesce(matches, F.array().cast("array<string>")), F.split(text, kind.form, -1)


def _word_before(gap: Column) -> Column:
    return F.lower(F.regexp_extract(gap, rf"(?<![^{SPACE}])([^{SPACE}]++)[{SPACE}]*+$", 1))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(lengths: Column) -> Column:
    """The sum of all lengths before each one."""
    return F.aggregate(lengths, F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("before")), lambda state, length: F.struct(
        (state["sum"] + length).alias("sum"), F.concat(state["before"], F.array(state["sum"])).alias("before")), lambda state: state["before"])


def _located(matches: Column, gaps: Column, kind: Kind) -> Column:
    """Valid matches with their places in the text.

    Places are running sums of lengths, first over blocks of matches and then within each, since a
    list that grows by one match at a time is copied every time.
    """
    def in_block(block: Column, begin: Column) -> Column:
        before = _running(F.transform(block, lambda p: p["length"] + F.length(p["match"])))
        return F.zip_with(block, before, lambda p, start: F.struct(
            (begin + start + p["length"]).alias("start"), (begin + start + p["length"] + F.length(p["match"])).alias("end"),
            p["match"].alias("value"), p["before"].alias("before")))

    parts = F.zip_with(matches, F.slice(gaps, F.lit(1), F.size(matches)), lambda m, g: F.struct(
        m.alias("match"), F.length(g).cast("long").alias("length"), _word_before(g).alias("before")))
    blocks = _once(parts, lambda all_parts: F.transform(F.sequence(F.lit(1), F.size(all_parts), F.lit(BLOCK)), lambda at: F.slice(all_parts, at, BLOCK)))
    length = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda total, p: total + p["length"] + F.length(p["match"]))
    spans = _once(blocks, lambda cut: F.flatten(F.zip_with(cut, _running(F.transform(cut, length)), in_block)))
    return F.when(F.size(matches) > 0, F.filter(spans, lambda s: kind.valid(s["value"]))).otherwise(F.array().cast(_SPANS))


def _replaced(text: Column, matches: Column, gaps: Column, new) -> Column:
    """The text with ``new(match, gap before it)`` for each match."""
    parts = F.zip_with(gaps, matches, lambda gap, match: F.concat(gap, F.when(match.isNull(), "").otherwise(new(match, gap))))
    return F.when(F.size(matches) > 0, F.array_join(parts, "")).otherwise(text)


def located_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for each kind and for other numbers, an array of spans with the word before each."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("rest", F.col("text"))
    for kind in KINDS:
        rows = rows.withColumn("matches", _parts(F.col("text"), kind)[0])
        rows = rows.withColumn(kind.name, _located(F.col("matches"), _parts(F.col("text"), kind)[1], kind))
        # other numbers are looked for in what is left
        hidden = lambda match, _, valid=kind.valid: F.when(valid(match), F.repeat(F.lit("#"), F.length(match))).otherwise(match)
        matches, gaps = _parts(F.col("rest"), kind)
        rows = rows.withColumn("matches", matches).withColumn("rest", _replaced(F.col("rest"), F.col("matches"), gaps, hidden))
    rows = rows.withColumn("matches", _parts(F.col("rest"), NUMBER)[0])
    return rows.withColumn(NUMBER.name, _located(F.col("matches"), _parts(F.col("rest"), NUMBER)[1], NUMBER)).drop("text", "rest", "matches")


def learn_patterns(docs: DataFrame, located: DataFrame) -> DataFrame:
    """A table of each ``pattern``, a word after which a number is personal data, learned from all texts."""
    def edges(spans: Column, seed: bool) -> DataFrame:
        return located.select(F.explode(spans).alias("s")).select(
            F.col("s.before").alias("pattern"), F.col("s.value").alias("instance"), F.lit(seed).alias("seed"))

    graph = edges(F.concat(*(kind.name for kind in KINDS)), True).unionByName(edges(F.col(NUMBER.name), False))
    graph = saved(graph.where("pattern != ''").groupBy("pattern", "instance", "seed").agg(F.count(F.lit(1)).alias("times")), "graph")
    words = docs.select(F.explode(F.split(F.lower("text"), f"[{SPACE}]+")).alias("pattern"))
    occurrences = words.groupBy("pattern").agg(F.count(F.lit(1)).alias("occurrences"))
    occurrences = saved(occurrences.join(graph.select("pattern").distinct(), "pattern"), "occurrences")
    known = graph.withColumn("known", F.col("seed").cast("double"))
    considered = -1
    while True:
        support = known.groupBy("pattern").agg(F.sum("known").alias("support"), F.sum(F.col("times") * F.col("known")).alias("followed"))
        quality = saved(support.where(F.col("support") >= LEAST_SUPPORT).join(occurrences, "pattern").select(
            "pattern", (F.col("followed") / F.col("occurrences")).alias("quality")), "quality")
        accepted = quality.agg(F.count(F.lit(1)) + F.count(F.when(F.col("quality") >= LEAST_SHARE, 1))).first()[0]
        if accepted == considered:  # both numbers only grow
            break
        considered = accepted
        doubt = F.sum(F.log1p(-F.least("quality", F.lit(0.999))))
        instances = join_ids(graph.where("not seed"), quality, "inner", "pattern").groupBy("instance").agg((1 - F.exp(doubt)).alias("belief"))
        known = graph.join(saved(instances, "instances"), "instance", "left").withColumn(
            "known", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0))))
    return saved(quality.where(F.col("quality") >= LEAST_SHARE).select("pattern"), "patterns")


def _with_patterns(rows: DataFrame, located: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add ``_patterns``, those that stand before numbers in the document, or null."""
    before = located.select(F.col("doc_id").alias("_id"), F.explode(F.array_distinct(F.transform(NUMBER.name, lambda s: s["before"]))).alias("pattern"))
    own = saved(join_ids(before, patterns, "left_semi", "pattern").groupBy("_id").agg(F.collect_set("pattern").alias("_patterns")), "own")
    words = F.aggregate("_patterns", F.lit(40), lambda total, word: total + F.octet_length(word) + 16)
    return rows.join(sent_if_small(own, words), F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")


def _follows(before: Column) -> Column:
    return F.coalesce(F.array_contains("_patterns", before), F.lit(False))


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and null texts are empty.  Returns ``doc_id`` and an
    array of spans for each of ``KINDS`` and for numbers ``found`` by the words before them.  Spans have ``start`` and
    ``end`` in characters (end excluded), ``value`` and ``before``.  Matches that fail their test are left out.
    Repeated rows give repeated results.
    """
    located = saved(located_data(docs), "located")
    rows = _with_patterns(located, located, learn_patterns(docs, located))
    return rows.withColumn(NUMBER.name, F.filter(NUMBER.name, lambda s: _follows(s["before"]))).drop("_patterns")


def masked(docs: DataFrame) -> DataFrame:
    """The same rows with personal data in ``text`` replaced by its kind in brackets; null texts stay null."""
    columns, located = docs.columns, saved(located_data(docs), "located")
    docs = _with_patterns(docs, located, learn_patterns(docs, located))
    for kind in (*KINDS, NUMBER):
        matches, gaps = _parts(F.col("text"), kind)
        docs = docs.withColumn("_matches", matches)
        if kind is NUMBER:
            personal = lambda match, gap: kind.valid(match) & _follows(_word_before(gap))
        else:
            personal = lambda match, _, valid=kind.valid: valid(match)
        mask = lambda match, gap: F.when(personal(match, gap), f"[{kind.name}]").otherwise(match)
        docs = docs.withColumn("text", _replaced(F.col("text"), F.col("_matches"), gaps, mask))
    return docs.select(*columns)
