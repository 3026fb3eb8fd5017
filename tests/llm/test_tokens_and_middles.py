"""Token alignment and fill-in-middle against plain Python over whole texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from linepulse.llm import queries, token_alignment
from linepulse.llm.fill_in_middle import fill_in_middle, restored
from linepulse.llm.queries import tokenizer_path
from linepulse.llm.token_alignment import Aligner, align_tokens, count_links
from linepulse.sources.tables import read_table

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts with odd blanks, marks, scripts and strings that look like tokens.
ODD = ["don't stop", "it 's  he'll\n\n  we've", "a  b   c    d", "\ttab\r\nline \n x", "x²3 Ⅷ½ ﬁ", "文字 文字。the 🙂🙂 end", "a▁b", "<s>hi</s> <|endoftext|> <0x41>", "é naïve Straße", " x 　y z",
       "…—“quoted” ‘it’s’", "====" * 99, "─" * 3000, "   ", "\n", ".", "trail  ", "0123 4a5b,6;7", "İstanbul BELEDİYESİ.", "ждать, and then-ждать", "x́y ", "\0\0 a\0"]


@pytest.fixture(scope="module")
def tokenizers():
    a = Tokenizer.from_file(tokenizer_path(name=A_FILE))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=tokenizer_path(name=B_FILE))


def plain_alignment(tokenizers, text):
    """Groups over the whole text at once, by byte offsets."""
    a, b = tokenizers
    if not text:
        return []
    signs = token_alignment._byte_signs()
    own = a.encode(" " + text, add_special_tokens=False)
    a_tokens = [(i, bytes(signs[c] for c in token)) for i, token in zip(own.ids, own.tokens)]
    b_tokens = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if not b"".join(t for _, t in a_tokens) == b"".join(t for _, t in b_tokens) == (" " + text).encode():
        return []
    groups, n_a, n_b, i, j = [([], [])], 0, 0, 0, 0
    while i < len(a_tokens) or j < len(b_tokens):
        if n_a <= n_b:
            groups[-1][0].append(a_tokens[i][0])
            n_a, i = n_a + len(a_tokens[i][1]), i + 1
        else:
            groups[-1][1].append(b_tokens[j][0])
            n_b, j = n_b + len(b_tokens[j][1]), j + 1
        if n_a == n_b:
            groups.append(([], []))
    return groups[:-1]


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_parts_give_the_tokens_of_whole_texts(tokenizers):
    aligner = Aligner(open(tokenizer_path(name=A_FILE), encoding="utf-8").read(), open(tokenizer_path(name=B_FILE), "rb").read())
    assert aligner.cut is not token_alignment._WHOLE
    draw = random.Random(1)
    signs = "aabEzéß 'st  \n\t.,;!?-_(\"<>|09½文ж🙂́ ▁"
    texts = ODD + ["".join(draw.choices(signs, k=draw.randrange(40))) for _ in range(20_000)]
    for text, found in zip(texts, aligner.align(texts)):
        groups = plain_alignment(tokenizers, text)
        assert found.groups == written(groups), repr(text)
        links = Counter(a * 32_000 + b for own, other in groups for a in own for b in other)
        assert dict(zip(found.links.tolist(), found.times.tolist())) == links
        assert (found.n_a, found.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))


@pytest.mark.parametrize("common", [1 << 20, 50])
def test_link_counts_match_plain_python(spark, sf0001, tokenizers, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_LINKS", common)
    texts = {r.doc_id: r.text for r in read_table(spark, sf0001, "documents").collect()}
    groups = {i: plain_alignment(tokenizers, text) for i, text in texts.items()}
    links = {i: [(a, b) for own, other in found for a in own for b in other] for i, found in groups.items()}
    counts, best = Counter(link for found in links.values() for link in set(found)), {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    rows = queries.aligned_tokens(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = links[row.doc_id]
        assert tuple(row)[3:7] == (len(groups[row.doc_id]), len(own), sum(counts[l] == best[l[0]] for l in own), sum(counts[l] for l in own))
        assert row.groups_sha256 == (hashlib.sha256(written(groups[row.doc_id]).encode()).hexdigest() if own else "")


def test_large_groups_are_counted(monkeypatch):
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 0)
    aligner = Aligner(open(tokenizer_path(name=A_FILE), encoding="utf-8").read(), open(tokenizer_path(name=B_FILE), "rb").read())
    counted = aligner.align(ODD)
    monkeypatch.setattr(token_alignment, "LISTED_LINKS", 1 << 30)
    aligner.kept.clear()
    aligner.large.clear()
    for a, b in zip(counted, aligner.align(ODD)):
        assert (a.links.tolist(), a.times.tolist()) == (b.links.tolist(), b.times.tolist())


def test_alignment_of_odd_rows(spark, odd_documents, no_documents):
    paths = tokenizer_path(name=A_FILE), tokenizer_path(name=B_FILE)
    rows = count_links(align_tokens(odd_documents, *paths), 32_000).collect()
    assert len(rows) == odd_documents.count()
    assert [(r.n_a, r.n_b, r.groups, r.n_best, r.count_sum) for r in rows if r.doc_id in (0, 1)] == [(0, 0, "", 0, 0)] * 2
    assert count_links(align_tokens(no_documents, *paths), 32_000).collect() == []


def moved_by_hand(doc_id, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_come_back(spark, odd_documents, no_documents):
    texts = [*ODD, "", None, "has <P> in it", "ends with <P", "<", "one"] * 8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fill_in_middle(docs).withColumn("back", restored("output", "form")).collect()
    assert {row.form for row in rows} == {"plain", "spm", "psm"}
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == moved_by_hand(row.doc_id, text)
        assert (row.back, row.output_sha256) == (text, hashlib.sha256(row.output.encode()).hexdigest())
    assert fill_in_middle(odd_documents).count() == odd_documents.count()
    assert fill_in_middle(no_documents).collect() == []


def test_moved_middles_of_the_sample(spark, sf0001):
    texts = {r.doc_id: r.text or "" for r in read_table(spark, sf0001, "documents").collect()}
    for row in queries.middles_moved(spark, sf0001).collect():
        want = moved_by_hand(row.doc_id, texts[row.doc_id])
        assert tuple(row)[1:5] == want[:4]
        assert row.output_sha256 == hashlib.sha256(want[4].encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
