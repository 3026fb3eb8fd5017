"""Page verdicts and quality ledgers against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from linepulse.llm import queries
from linepulse.llm.quality_rules import POLICIES, fails, quality_ledger, rule_costs
from linepulse.llm.url_templates import Rule, judge_urls
from linepulse.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def host_and_path(url):
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def test_page_rules_match_plain_python(spark, sf001):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    urls = {r.page_id: r.url for r in read_table(spark, sf001, "pages", ["page_id", "url"]).collect()}
    got = queries.page_verdicts(spark, sf001).collect()
    assert len(got) == len(urls)
    for row in got:
        host, path = host_and_path(urls[row.page_id])
        fitting = [(rule, verdict) for rule, verdict in rules for h, p in [rule.split("/", 1)]
                   if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        assert (row.host, row.path) == (host, path)
        assert row.verdict in ("allow", "block")
        if fitting:
            assert (row.rule, row.verdict) == max(fitting, key=lambda f: len(f[0]))
        else:
            assert row.rule is None


def test_templates_generalise_rules(spark):
    # made-up pages: rules label two hosts, a third has none
    rows = [(i, f"http://{host}/{lang}/{i}") for i, (host, lang) in enumerate(
        (h, l) for h in ("a.com", "b.com", "c.net") for l in ("de", "en") for _ in range(60))]
    odd = [(900, None), (901, "no address"), (902, "http://c.net"), (903, "HTTP://C.net/de/900?q#f"), (904, "x://"), (904, "x://")]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in rows + odd], "page_id long, url string, host string")
    got = judge_urls(pages, [Rule("com", "/de/", True), Rule("com", "/en/", False)]).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.page_id: r for r in got}
    assert all(by_id[i].verdict == ("block" if "/de/" in url else "allow") for i, url in rows)
    assert (by_id[903].host, by_id[903].path, by_id[903].verdict) == ("c.net", "/de/900", "block")
    assert (by_id[900].host, by_id[900].path) == ("", "")
    assert judge_urls(pages.limit(0), [Rule("com", "/de/", True)]).count() == 0


def test_small_and_deep_sections_keep_their_names(spark):
    rules = [Rule("wide.com", f"/s{i}/a", i == 7) for i in range(60)]
    deep = "/1" * 9
    rules += [Rule("deep.com", f"{deep}/de/a", True), Rule("deep.com", f"{deep}/en/a", False)]
    urls = [f"http://wide.com/s{i}/a{n}" for i in range(60) for n in range(25)] + ["http://wide.com/s7/b", "http://wide.com/s8/b"]
    urls += [f"http://deep.com{deep}/{lang}/a{n}" for lang in ("de", "en", "en") for n in range(25)]
    urls += [f"http://deep.com{deep}/de/b", f"http://deep.com{deep}/en/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.host + r.path: r.verdict for r in judge_urls(pages, rules).where("rule is null").collect()}
    assert got == {"wide.com/s7/b": "block", "wide.com/s8/b": "allow", f"deep.com{deep}/de/b": "block", f"deep.com{deep}/en/b": "allow"}


def expected_measures(text):
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_plain_python(spark, sf001, odd_documents, no_documents):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    for row in queries.quality_verdicts(spark, sf001).collect():
        n_words, *others = expected_measures(texts[row.doc_id])
        base = n_words < 50 or 100 * others[-1] > 50 * n_words
        assert row[1:7] == (n_words, *others, base), row
        assert not (base and row.kept)
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    rows = quality_ledger(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected_measures(texts[row.doc_id])
    assert quality_ledger(no_documents).count() == 0


def test_rule_costs_follow_from_masks(spark, sf001):
    ledger = quality_ledger(read_table(spark, sf001, "documents")).cache()
    costs = {r.rule: r for r in rule_costs(ledger, "web-1").collect()}
    kept = ledger.where(~fails("web-1")).count()
    assert set(costs) == set(POLICIES["web-1"])
    assert costs["few_words"].failed == ledger.where("n_words < 50").count()
    assert all(0 <= r.failed_alone <= r.failed <= ledger.count() - kept for r in costs.values())
