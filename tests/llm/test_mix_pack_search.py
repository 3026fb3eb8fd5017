"""Mixing, packing and vector search: targets met, exact round trips, brute force."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from linepulse.llm import packing, queries, vector_search
from linepulse.llm.packing import cut, pack_documents
from linepulse.llm.source_mixing import mix_sources
from linepulse.llm.vector_search import top_inner_products, whole_vectors
from linepulse.sources.tables import read_table


def expected_targets(sizes):
    """Share out the total by weight again and again until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {name: place % 3 + 1 for place, name in enumerate(names)}
    targets, open_names, left = {}, set(names), float(sum(sizes.values()))
    while open_names:
        level = left / sum(weights[n] for n in open_names)
        full = {n for n in open_names if level * weights[n] > 3 * sizes[n]}
        if not full:
            return targets | {n: level * weights[n] for n in open_names}
        targets |= {n: 3.0 * sizes[n] for n in full}
        left -= sum(3 * sizes[n] for n in full)
        open_names -= full
    return targets


def check_mix(docs):
    sources = defaultdict(set)
    for row in docs.select("doc_id", "source").collect():
        sources[row.doc_id].add(row.source)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    taken, size, target = defaultdict(int), defaultdict(int), {}
    for row in rows:
        [source] = sources[row.doc_id]
        assert 0 <= row.taken <= 3 * row["size"]
        taken[source] += row.taken
        size[source] += row["size"]
        target[source] = row.target
        assert row.source_size == sum(r["size"] for r in rows if sources[r.doc_id] == {source})
    for source, expected in expected_targets(size).items():
        assert math.isclose(target[source], expected, rel_tol=1e-9, abs_tol=1e-6)
        assert abs(taken[source] - expected) <= 1
    return rows


def test_mix_meets_targets(spark, sf0001, odd_documents, no_documents):
    docs = read_table(spark, sf0001, "documents")
    rows = check_mix(docs)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(7)).collect())
    check_mix(odd_documents)
    assert mix_sources(no_documents).count() == 0


def test_mix_of_a_large_source_uses_several_levels(spark):
    # made-up texts: one source with most documents, one without words
    docs = spark.range(3000).selectExpr("id as doc_id", "case when id < 5 then null when id < 2600 then 'a' else 'b' end as source",
                                        "case when id < 5 then '' else repeat('w ', cast(id % 13 as int)) end as text")
    check_mix(docs)


def check_packing(spark, docs, capacity=2048):
    path = queries.tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text for r in docs.collect()}
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts.items()}
    rows = pack_documents(docs, path, capacity).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes())
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= capacity
    return ids, pieces, sequences


def test_words_give_the_tokens_of_whole_texts(monkeypatch):
    # made-up texts with letters that end in a mark when in lower case, combining marks and odd blanks
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    monkeypatch.setattr(packing, "KEPT_BYTES", 5000)
    tokens, draw = packing.WordTokens(tokenizer.to_str()), random.Random(6)
    texts = ["BELEDİYESİ. Ünlü", "\u0958. \u212b!"] + ["".join(draw.choices("aZéİıß\u0307\u0301\u0958\u212b文9.,;!?'\" \n\t\u00a0\u3000", k=draw.randrange(30))) for _ in range(20_000)]
    for text in texts:
        assert np.frombuffer(tokens.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    tokens.of(" ".join("x" * 2000 + str(i) for i in range(50)))
    assert tokens.size <= 5000 and max(map(len, tokens)) <= packing.KEPT_LENGTH


def test_words_are_kept_when_they_come_back():
    tokens = packing.WordTokens(Tokenizer.from_file(queries.tokenizer_path()).to_str())
    once = " ".join(f"{i}x{i}" for i in range(1000))
    first = tokens.of(once)
    assert len(tokens) < 100
    assert tokens.of(once) == first and len(tokens) == 1000


def test_packing_is_a_round_trip_with_little_padding(spark, sf001, odd_documents, no_documents):
    ids, pieces, sequences = check_packing(spark, read_table(spark, sf001, "documents"))
    for doc_id, parts in pieces.items():
        assert sum(length for _, length in parts) == len(ids[doc_id])
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:]))
    used = sum(length for parts in sequences.values() for _, length in parts)
    assert used > 0.97 * 2048 * len(sequences)
    ids, pieces, _ = check_packing(spark, odd_documents, 64)
    assert set(pieces) == set(ids)
    assert pack_documents(no_documents, queries.tokenizer_path()).count() == 0


def test_cut_covers_every_length():
    for length in range(1, 5000):
        parts = list(cut(length, 2048))
        assert sum(parts) == length and max(parts) <= 2048 and len(parts) <= length // 2048 + 6


def brute_force(queries_, vectors, k):
    return {q: sorted(((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q))[:k]
            for q, v in queries_}


def test_search_matches_brute_force(spark, sf0001):
    rows = [(r.vec_id, [math.floor(256 * x) for x in r.embedding]) for r in read_table(spark, sf0001, "embeddings").collect()]
    want = brute_force([r for r in rows if r[0] % 50 == 0], rows, 5)
    got = defaultdict(list)
    for row in queries.nearest_vectors(spark, sf0001).orderBy("query_id", "rank").collect():
        got[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(got[row.query_id])
    assert got == want


def test_search_takes_ties_and_odd_vectors(spark):
    # made-up vectors: many copies, nulls, infinities, another length, values too large for exact doubles
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.5]) for i in range(9)] + [(20, None), (21, [1.0, None]), (22, [nan, 1.0]), (23, [inf, 0.0]), (24, []),
                                                 (30, [1.0, 2.0, 3.0]), (31, [1e7, 1e7]), (4, [1.0, 0.5])]
    vectors = whole_vectors(spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, score string"))
    got = top_inner_products(vectors.where("vec_id in (0, 4, 30, 31)"), vectors, 3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [
        (0, 31), (0, 30), (0, 1), (4, 31), (4, 30), (4, 0), (30, 31), (30, 0), (30, 1), (31, 30), (31, 0), (31, 1)]
    assert top_inner_products(vectors.limit(0), vectors).count() == 0
    assert top_inner_products(vectors, vectors.limit(0)).count() == 0


def test_vectors_of_all_lengths_are_candidates(spark):
    draw = random.Random(2)
    rows = [(i, [draw.randrange(-99, 99) for _ in range(i % 5)]) for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = defaultdict(list)
    for row in top_inner_products(vectors.where("vec_id % 7 = 0"), vectors).orderBy("query_id", "rank").collect():
        got[row.query_id].append((-row.score, row.vec_id))
    assert got == brute_force([r for r in rows if r[0] % 7 == 0], rows, 5)


def test_tiles_of_any_number_give_the_same_neighbours(spark, sf0001, monkeypatch):
    vectors = whole_vectors(read_table(spark, sf0001, "embeddings")).persist()
    asked = vectors.where("vec_id % 50 = 0")
    whole = sorted(top_inner_products(asked, vectors).collect())
    monkeypatch.setattr(vector_search, "TILE_BYTES", vectors.count() * 8 * len(vectors.first().vector) // 7)
    assert sorted(top_inner_products(asked, vectors).collect()) == whole
