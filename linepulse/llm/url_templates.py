"""Judge page addresses by rules and, where no rule fits, by a tree of path templates.

For each host, the segments of its paths form a tree.  From the top down, a segment that
few pages share (a number, a title) becomes a wildcard unless many of them have labels, and so does
one whose labels don't tell it from its siblings: similar branches merge.  Every path ends in one template, such as
``/de/*``.  A template's share of blocked pages, among those with a label, is smoothed
towards that of the same path's template over all hosts, and this towards the overall
share; templates with half or more are rejected.

Paths are counted first, so a busy host or path costs one row for each task in a shuffle.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.llm.scratch import saved

# A segment can keep its name with so many labelled pages, or with this share of its parent's pages.
LEAST_LABELLED, LEAST_SHARE = 20, 0.02
# Branches merge when the labels' shares differ by less than so many standard errors.
LEAST_DIFFERENCE = 1.96
# Weight of the wider template, in pages.
SMOOTHING = 5.0


class Rule(NamedTuple):
    """``blocked`` holds for a host, its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    blocked: bool

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (in lower case) and ``path`` of ``url``; both are empty without ``://``."""
    rest = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), letters, letters.lower()))
                 .withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)))


def _templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to rows of ``host``, ``path``, ``pages``, ``labelled`` and ``blocked``."""
    totals = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    parts = F.split(F.expr("ltrim('/', path)"), "/")
    tree = saved(paths.withColumn("parts", parts).withColumn("template", F.lit("")), "paths")
    for level in itertools.count():
        tree = tree.withColumn("part", F.get("parts", F.lit(level)))
        here = tree.where(F.col("part").isNotNull())
        branches = saved(here.groupBy("host", "template", "part").agg(*totals), "branches")
        parents = branches.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in
                                                             ("pages", "labelled", "blocked")))
        if parents.where("all_blocked > 0 and all_blocked < all_labelled").isEmpty():
            break  # where all labels agree, no segment further down differs from its siblings
        rate = F.col("all_blocked") / F.col("all_labelled")
        others = F.col("all_labelled") - F.col("labelled")
        error = F.sqrt(rate * (1 - rate) * (1 / F.col("labelled") + 1 / others))
        difference = F.abs(F.col("blocked") / F.col("labelled") - (F.col("all_blocked") - F.col("blocked")) / others)
        named = branches.join(parents, ["host", "template"]).where(
            ((F.col("labelled") >= LEAST_LABELLED) | (F.col("pages") >= LEAST_SHARE * F.col("all_pages")))
            & (F.col("labelled") > 0) & (others > 0)
            & (difference > LEAST_DIFFERENCE * error)).select("host", "template", "part", F.lit(True).alias("named"))
        step = F.when(F.col("part").isNull(), "").when(F.col("named"), F.concat(F.lit("/"), "part")).otherwise("/*")
        tree = saved(tree.join(saved(named, "named"), ["host", "template", "part"], "left")
                         .withColumn("template", F.concat("template", step)).drop("part", "named"), "paths")
    rest = F.expr(f"repeat('/*', size(parts) - {level})")
    return tree.withColumn("template", F.concat("template", rest)).drop("parts", "part")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every page by the longest rule that fits its ``url``, else by its path template.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored.  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` (allow or block),
    ``template`` and ``blocked_share`` (its smoothed share).  The rules' verdicts are the
    labels that the templates learn from; without any, the templates allow all pages.  A null
    or odd url has an empty host and path and is judged like any other path.  Repeated rows
    give repeated results.
    """
    pages = with_host_and_path(pages.select("page_id", "url")).drop("url")
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    host, path = F.col("host"), F.col("path")
    rule = F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(host, path), F.lit(r.host + r.path)) for r in ordered))
    blocks = F.coalesce(F.lit(None).cast("boolean"), *(F.when(r.fits(host, path), F.lit(r.blocked)) for r in ordered))
    pages = saved(pages.withColumn("rule", rule).withColumn("rule_blocks", blocks), "pages")

    paths = saved(pages.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.count("rule_blocks").alias("labelled"),
        F.coalesce(F.sum(F.col("rule_blocks").cast("long")), F.lit(0)).alias("blocked")), "counts")
    total = paths.agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n")).first()
    overall = (total.b or 0) / total.n if total.n else 0.0

    def shares(tree: DataFrame, wider: Column) -> DataFrame:
        sums = tree.groupBy("host", "template").agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
        joined = tree.drop("pages", "labelled", "blocked").join(saved(sums, "templates"), ["host", "template"])
        return joined.withColumn("share", (F.col("b") + SMOOTHING * wider) / (F.col("n") + SMOOTHING)).drop("b", "n")

    everywhere = paths.groupBy(F.lit("").alias("host"), "path").agg(
        *(F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")))
    wide = saved(shares(_templates(everywhere), F.lit(overall)).select("path", F.col("share").alias("wide_share")), "wide")
    own = saved(shares(_templates(paths).join(wide, "path"), F.col("wide_share")), "own").select(
        "host", "path", "template", F.col("share").alias("blocked_share"))
    blocked = F.coalesce("rule_blocks", F.col("blocked_share") >= 0.5)
    return pages.join(own, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"), "template",
        "blocked_share")
