"""Removal of repeated passages against brute force, and the suffix sort against Python's."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from linepulse.llm import queries, suffix_dedup
from linepulse.llm.suffix_dedup import LENGTH, sort_suffixes, trie_order, without_repeats
from linepulse.sources.tables import read_table


def kept_by_brute_force(texts: list[bytes]) -> list[tuple[list[tuple[int, int]], bytes]]:
    times = Counter(text[i:i + LENGTH] for text in texts for i in range(len(text) - LENGTH + 1))
    found = []
    for text in texts:
        covered = bytearray(len(text) + 1)
        for i in range(len(text) - LENGTH + 1):
            if times[text[i:i + LENGTH]] > 1:
                covered[i:i + LENGTH] = b"\1" * LENGTH
        edges = [i for i in range(len(text) + 1) if covered[i] != (covered[i - 1] if i else 0)]
        found.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, c in zip(text, covered) if not c)))
    return found


def assert_as_by_brute_force(spark, texts: list[str | None]) -> None:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in without_repeats(docs).collect()}
    for i, (spans, kept) in enumerate(kept_by_brute_force([(text or "").encode() for text in texts])):
        assert ([tuple(s) for s in rows[i].removed], bytes(rows[i].kept)) == (spans, kept), i


def made_up_texts() -> list[str | None]:
    """Made-up texts that share passages around the limit, with small changes, runs, periods, zero bytes and copies."""
    draw = random.Random(5)
    noise = lambda n: "".join(draw.choices("abcdé \0文", k=n))
    shared = [noise(n) for n in (90, 130, 170, 199, 200, 201, 400, 1500)]
    texts = [None, "", "short", "x" * 900, "x" * 199, "y" * 200, "ab" * 300, noise(150) * 4, noise(90) * 5, shared[-1], shared[-1]]
    for _ in range(60):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            passage = draw.choice(shared)
            if draw.random() < 0.5:
                at = draw.randrange(len(passage))
                passage = passage[:at] + draw.choice(("", "#", noise(3))) + passage[at + 1:]
            parts += [noise(draw.choice((0, 1, 40, 300))), passage]
        texts.append("".join(parts))
    exact = "é" * 50 + noise(100).replace("é", "e")
    return [*texts, exact, "." + exact]


def test_same_bytes_go_as_by_brute_force(spark):
    assert_as_by_brute_force(spark, made_up_texts())


def test_large_buckets_and_small_pieces_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "LARGE", 5)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 10)
    monkeypatch.setattr(suffix_dedup, "PIECE", 1000)
    assert_as_by_brute_force(spark, made_up_texts())


def test_suffixes_are_sorted_with_their_common_bytes():
    draw = random.Random(2)
    suffixes = ["".join(draw.choices("ab\0", weights=(20, 1, 1), k=draw.randrange(60))).encode() for _ in range(600)]
    buckets = np.array([draw.randrange(3) for _ in suffixes])
    order, agree = sort_suffixes(buckets, suffixes)
    assert [(buckets[i], suffixes[i]) for i in order] == sorted(zip(buckets, suffixes))
    for a, b, same in zip(order, order[1:], agree[1:]):
        assert same == (len(os.path.commonprefix([suffixes[a], suffixes[b]])) if buckets[a] == buckets[b] else -1)
    order, agree = trie_order(suffixes)
    assert [suffixes[i] for i in order] == sorted(suffixes)
    assert agree[1:] == [len(os.path.commonprefix([suffixes[a], suffixes[b]])) for a, b in zip(order, order[1:])]


def test_odd_rows_and_no_rows(spark, odd_documents, no_documents):
    rows = without_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert [(r.n_bytes, r.removed) for r in rows if r.doc_id == 0] == [(0, [])]
    nameless = spark.createDataFrame([(None, "a" * 150 + "b" * 150), (None, "c" * 199), (7, "b" * 100 + "d" * 150)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in without_repeats(nameless).collect()) == [199, 250, 300]
    assert without_repeats(no_documents).collect() == []


def test_query_digests_what_is_kept(spark, sf0001):
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, sf0001, "documents").collect()}
    want = dict(zip(texts, kept_by_brute_force(list(texts.values()))))
    for row in queries.repeated_passages(spark, sf0001).collect():
        spans, kept = want[row.doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(texts[row.doc_id]), len(texts[row.doc_id]) - len(kept), len(spans))
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_workers_hold_little_more_than_their_texts():
    draw = random.Random(8)
    texts = [draw.randbytes(10_000) for _ in range(600)]
    spans = pa.array([[{"start": 50, "end": 300}]] * 600, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
    batch = pa.RecordBatch.from_arrays([pa.array(range(600)), pa.array(texts, pa.binary()), spans], ["id", "text", "spans"])
    for work, most in ((suffix_dedup.place_rows, 30e6), (suffix_dedup.cut_out, 4e6)):
        tracemalloc.start()
        rows = sum(found.num_rows for found in work(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows >= 600 and peak < most, (work.__name__, rows, peak)
