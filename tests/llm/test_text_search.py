"""Secrets, personal data, toxicity, language scores and near copies against plain Python and held-out rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import string
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from linepulse.llm import queries
from linepulse.llm.lm_scoring import CLASSES, DIMENSIONS, Model, Vocabulary, WordVectors, score_texts
from linepulse.llm.ngram_join import ngram_components, shared_segments
from linepulse.llm.personal_data import masked, personal_data
from linepulse.llm.secret_spans import common_identifiers, novel_spans, pattern_spans, secret_spans
from linepulse.llm.toxic_passages import Lexicon, _best_total, fit_lexicon, maximal_segments, toxicity
from linepulse.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}


def written(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def expected_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_secrets_by_form_match_plain_python(spark, sf001):
    texts = texts_of(spark, sf001)
    for row in queries.secrets(spark, sf001).collect():
        want = expected_secrets(texts[row.doc_id])
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == k for s in want) for k in ("assign", "access", "hex")]
        assert row.base_sha256 == hashlib.sha256(written(want).encode()).hexdigest()
        assert set(written(want).split(",")) <= set(row.spans.split(","))


def test_random_strings_near_sensitive_words_are_secrets(spark, odd_documents, no_documents):
    # made-up credentials and identifiers
    secret = "q7Zp0LxV93kTnB2mWc8RfYh5"
    texts = [f"the signature is {secret} today", f"nothing special about {secret}", "private_key_configuration_loader_v2 loads a key"] + [
        f"auth uses session_manager_factory_2 for request {i}" for i in range(5)] + [f'password: "{"a" * 5}" secret = hunter22x', "café AKIA" + "Z9" * 9]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    from pyspark.sql import functions as F
    find = lambda docs: docs.select("doc_id", secret_spans(F.col("text"), common_identifiers(docs)).alias("s"))
    got = {r.doc_id: [tuple(s) for s in r.s] for r in find(docs).collect()}
    start = texts[0].index(secret)
    assert got[0] == [("novel", start, start + len(secret))]
    assert all(not got[i] for i in (1, 3, 4, 5, 6, 7))
    assert [s[0] for s in got[8]] == ["assign"] and [s[0] for s in got[9]] == ["access"]
    assert find(odd_documents).count() == odd_documents.count() and find(no_documents).count() == 0


def random_string(letters, size):
    """A made-up secret."""
    return "".join(random.Random(size).choices(letters, k=size))


def novel(text, identifiers=b""):
    return [text[start:end] for _, start, end in novel_spans(text, identifiers, pattern_spans(text))]


def test_long_secrets_are_found_to_their_end():
    secret = random_string(string.ascii_letters + string.digits + "+/", 1600)
    assert novel(f"private key {secret} and more") == [secret]


def test_secrets_of_letters_or_digits_only():
    letters, numbers = random_string(string.ascii_lowercase, 16), random_string(string.digits, 20)
    assert novel(f"auth {letters} or key {numbers}") == [letters, numbers]
    words = b"international organization telecom communications "
    assert novel("auth by telecommunications, key ------------------------", words) == []


def test_secrets_before_their_word_and_over_many_lines():
    letters = string.ascii_letters + string.digits
    secret = random_string(letters, 32)
    assert novel(f'{{"value": "{secret}", "type": "auth"}}') == [secret]
    assert novel(f"auth {'for the service ' * 10} {secret}") == [secret]
    lines = [random_string(letters, 64 + i)[:64] for i in range(25)] + ["x9Qa7+w="]
    key = "\n".join(lines)
    assert novel(f"-----BEGIN PRIVATE KEY-----\n{key}\n-----END -----") == lines


def test_long_key_files_take_little_time():
    lines = [random_string(string.ascii_letters + string.digits, i) for i in range(64, 564)]  # made-up key
    common = " ".join(f"session_manager_{i}" for i in range(4096)).encode()
    start = time.process_time()
    assert len(novel("private key\n" + "\n".join(lines), common)) == len(lines)
    assert time.process_time() - start < 2


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected_personal(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m[0])) <= 15]


# made-up personal data in odd surroundings
PERSONAL = ["a@b.co_x@y.zz a@b@c.de", "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.4", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (017) 555-7713.",
            "+1+49 30 1234567 -", "é 🙂 x.y+z@a-b.c.d é", "79927398713 4111111111111111000", "", None, "+12 " * 50, "1." * 300 + "@", "a." * 3000 + "@b.c"]


def test_personal_data_by_form_matches_plain_python(spark, sf001, odd_documents, no_documents):
    kinds = ("email", "ip", "card", "phone")
    texts = texts_of(spark, sf001)
    for row in queries.personal_spans(spark, sf001).collect():
        want = expected_personal(texts[row.doc_id])
        assert list(row[1:5]) == [sum(s[0] == k for s in want) for k in kinds]
        assert row.base_sha256 == hashlib.sha256(written(want).encode()).hexdigest()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(PERSONAL)], "doc_id long, text string, email string")
    for row in personal_data(docs).collect():
        got = [(kind, s.start, s.end) for kind in kinds for s in row[kind]]
        assert got == expected_personal(PERSONAL[row.doc_id] or ""), PERSONAL[row.doc_id]
    assert personal_data(odd_documents).count() == odd_documents.count() and personal_data(no_documents).count() == 0


def test_words_before_seeds_find_other_numbers(spark):
    # made-up phone numbers: with a country code they are seeds, others follow the same word
    texts = [f"please call phone: +1 (555) 010-{1000 + i} now" for i in range(30)] + [
        "my phone: 0171 555 0199 works", "order of 1234567 pieces", None] + [f"the number is {i}" for i in range(50)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, matches string")
    found = {r.doc_id: [s.value for s in r.found] for r in personal_data(docs).collect()}
    assert found[30] == ["0171 555 0199"] and found[31] == []
    clean = {r.doc_id: r.text for r in masked(docs).collect()}
    assert clean[0] == "please call phone: [phone] now" and clean[30] == "my phone: [found] works"
    assert clean[31] == texts[31] and clean[32] is None and masked(docs).columns == docs.columns


def test_found_numbers_bring_in_further_words(spark):
    # made-up phone numbers: "rufnummer" never stands before one with a country code
    texts = [f"phone: +1 (555) 010-{1000 + i} now" for i in range(30)] + [f"{word} 0171555{100 + i} now" for i in range(20)
             for word in ("phone:", "rufnummer")] + ["rufnummer 0999888777 now", "order 0999888111 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.value for s in r.found] for r in personal_data(docs).collect()}
    assert found[70] == ["0999888777"] and found[71] == []
    assert {r.doc_id: r.text for r in masked(docs).collect()}[70] == "rufnummer [found] now"


def test_personal_data_in_very_long_texts(spark):
    # made-up addresses and numbers
    text = " ".join(f"10.{i % 256}.{i // 256 % 256}.7 x" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, "y" * 3_000_000), (3, "1 " * 300_000)], "doc_id long, text string")
    start = time.time()
    spans = {r.doc_id: r.ip for r in personal_data(docs).collect()}
    assert time.time() - start < 120
    assert [text[s.start:s.end] for s in spans[1]] == [s.value for s in spans[1]] == text.split(" ")[::2] and not spans[2]
    assert masked(docs.where("doc_id = 1")).first().text == " ".join(["[ip] x"] * 100_000)


def test_identifiers_with_letters_follow_learned_words(spark):
    # made-up numbers; "ref" stands before seeds as often as before other numbers
    texts = [f"ref +33 6{i:08} ok" for i in range(40)] + ["ref AB123456 ok", "ref DE89 3704 0044 0532 0130 00 ok", "model AB123456 ok"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in masked(docs).collect()}
    assert (found[40], found[41], found[42]) == ("ref [found] ok", "ref [found] ok", "model AB123456 ok")


def test_segments_are_maximal():
    draw = random.Random(5)
    for _ in range(300):
        scores = [draw.choice([-1.0, -0.5, 2.0, 1.0, 3.0]) if draw.random() < 0.4 else None for _ in range(30)]
        full = [-1.0 if s is None else s for s in scores]
        got = [tuple(p) for p in maximal_segments([(i, s) for i, s in enumerate(scores) if s is not None], -1.0)]

        def split(low, high):
            """The best segment, the shortest of equals, then those on both sides of it."""
            best = max(((sum(full[a:b]), a - b, -a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0,))
            if best[0] <= 0:
                return []
            total, *_, a, b = best
            return split(low, a) + [(a, b - 1, total)] + split(b, high)
        assert got == split(0, len(full))


def test_words_score_again_in_later_passages(spark):
    from pyspark.sql import functions as F
    # made-up insults: singly, then densely; twice densely; one of them many times
    other, insults = " word" * 200, " blork snazzle grumf"
    texts = [f"blork{other} snazzle{other} grumf{other}{insults}", f"{insults}{other}{insults}", "blork " * 100]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    lexicon = Lexicon(dict.fromkeys(insults.split(), 4.0), 1.0, 1.0)
    judged = docs.select("doc_id", toxicity(F.col("text"), lexicon).alias("t")).collect()
    found = {r.doc_id: [texts[r.doc_id][p.start:p.end] for p in r.t.passages] for r in judged}
    assert found == {0: [insults.strip()], 1: [insults.strip()] * 2, 2: []}


def test_long_toxic_texts_take_linear_time():
    draw = random.Random(4)
    lexicon = {f"w{i}": draw.choice((1.5, 4.0)) for i in range(150_000)}  # made-up words
    start = time.process_time()
    for words in (list(lexicon)[:100_000], draw.choices(list(lexicon)[:1000], k=100_000), draw.choices([*lexicon, *["other"] * 9_000_000], k=300_000)):
        assert _best_total(words, lexicon) > 0
    assert time.process_time() - start < 10


def test_toxicity_on_held_out_documents(spark, odd_documents, no_documents):
    # made-up texts: insults are rare words that only toxic texts hold
    draw = random.Random(3)
    common, insults = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)], ["blork", "snazzle", "grumf"]
    rows = []
    for i in range(1200):
        words, toxic = [draw.choice(common) for _ in range(draw.randint(5, 200))], int(i % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    from pyspark.sql import functions as F
    lexicon = fit_lexicon(docs, docs.where("doc_id % 5 != 0"))
    judged = docs.where("doc_id % 5 = 0").select("toxic", "text", toxicity(F.col("text"), lexicon).alias("t")).collect()
    right = sum((r.t.score >= 0.5) == bool(r.toxic) for r in judged)
    assert right >= 0.99 * len(judged)
    assert all(any(w in r.text[p.start:p.end] for w in insults) for r in judged for p in r.t.passages)
    judge = lambda d: d.select(toxicity(F.col("text"), lexicon)["score"].alias("score"))
    assert all(0 <= r.score < 0.5 for r in judge(odd_documents).collect()) and judge(no_documents).count() == 0
    assert fit_lexicon(no_documents, docs.limit(0)).scores == {}


def test_language_scores(spark, sf001, odd_documents, no_documents):
    texts = {i: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t)), None] for i, t in texts_of(spark, sf001).items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(w for i, words in texts.items() if not held[i] for w in words)
    total = sum(counts.values())
    rows = queries.language_scores(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held[row.doc_id], len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    rest = [r for r in rows if r.held_out]
    assert sum(r.score for r in rest) > sum(r.base_score for r in rest)  # context helps on texts that it hasn't seen
    assert score_texts(no_documents, queries.fold() != 1).count() == 0
    assert score_texts(odd_documents, queries.fold() != 1).count() == odd_documents.count()
    assert score_texts(odd_documents, queries.fold() > 9).where("score is not null").count() == 0


def test_language_model_probabilities_add_up_to_one():
    draw = np.random.default_rng(3)
    weights = np.array([5.5, 2.5, 1.5, 9.5, 0.5])
    groups, bounds = np.array([0, 0, 0, 4, 4]), np.r_[0, np.cumsum(weights)]
    vocabulary = Vocabulary(*[np.empty(0)] * 5, groups=groups, bounds=bounds)
    vectors = WordVectors(draw.normal(size=(5, DIMENSIONS)).astype(np.float32), np.zeros((6, DIMENSIONS), np.float32))
    prediction = np.repeat(draw.normal(size=(1, DIMENSIONS)), 6, axis=0)
    gains = np.exp(vectors.log_gains(prediction, np.array([4, 0, -1, 2, 1, 3]), vocabulary))
    assert gains[2] == 1  # a word without vectors keeps its share
    assert math.isclose(gains[[1, 4, 3]] @ weights[:3] / weights[:3].sum(), 1, rel_tol=1e-5)
    assert math.isclose(gains[[5, 0]] @ weights[3:] / weights[3:].sum(), 1, rel_tol=1e-5)
    model = Model.start(np.ones(CLASSES))
    classes = np.arange(CLASSES)
    assert math.isclose(np.exp(model.log_probabilities(np.repeat(prediction[:1], CLASSES, axis=0), classes)).sum(), 1, rel_tol=1e-5)


def components_by_brute_force(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[j:j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * min(len(sets[a]), len(sets[b])) >= percent * max(len(sets[a]), len(sets[b])):
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies_match_brute_force(spark, sf001, words, percent):
    texts = texts_of(spark, sf001)
    docs = read_table(spark, sf001, "documents")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, words, percent).collect()}
    assert got == components_by_brute_force(texts, words, percent)


def test_chains_of_edits_match_brute_force(spark, odd_documents, no_documents):
    # made-up texts: each has a few words changed from an earlier one, so groups hold texts that are no links themselves
    draw, texts = random.Random(11), []
    for i in range(250):
        words = [f"v{draw.randrange(500)}" for _ in range(draw.choice([3, 12, 60]))] if i % 25 == 0 or not texts else draw.choice(texts[-25:]).split()
        for _ in range(draw.randint(0, max(1, len(words) // 40))):
            words[draw.randrange(len(words))] = f"v{draw.randrange(500)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, 3, 80).collect()}
    assert got == components_by_brute_force(dict(enumerate(texts)), 3, 80)
    odd = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(odd_documents, 3, 90).collect()}
    assert odd == components_by_brute_force({r.doc_id: r.text for r in odd_documents.collect()}, 3, 90)
    assert ngram_components(no_documents).count() == 0


def test_similar_sets_share_a_segment():
    draw = np.random.default_rng(2)
    for _ in range(2000):
        percent, size = int(draw.choice([80, 90, 95])), int(draw.integers(1, 300))
        one = draw.integers(0, 2 ** 63, size, np.uint64)
        changed = int(draw.integers(0, size * (100 - percent) // 100 + 1))
        other = np.concatenate([one[changed:], draw.integers(0, 2 ** 63, int(draw.integers(0, changed + 1)), np.uint64)])
        one, other = np.unique(one), np.unique(other)
        both = np.intersect1d(one, other).size
        if 0 < both and not np.array_equal(one, other) and 100 * both >= percent * (one.size + other.size - both):
            assert np.intersect1d(shared_segments(one, percent), shared_segments(other, percent)).size
