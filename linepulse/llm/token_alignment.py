"""Align the tokens of two tokenisers over the same texts.

Tokens end at certain bytes.  Both lists of tokens can be cut where both have a token that
ends: dictionaries from ends to places give these cuts as the intersection of their keys.  The sorted cuts slice both
lists into groups, and every token of a group is linked with all of the other side's.  The number of documents that
hold a link then shows which tokens mean the same.

Words repeat, so texts are first cut where neither tokeniser ever joins bytes, and each
such part is tokenised and aligned once while it is kept.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, compress
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linepulse.llm.scratch import saved

# Aligned parts are kept up to about so many bytes, and only those of so many characters at most.
KEPT_BYTES = 140_000_000
KEPT_LENGTH = 48
# Groups with more links than this are not listed link by link; equal ones are counted first.
LISTED_LINKS = 4096
# The links found in most documents, which every task knows; the others are joined.
COMMON_LINKS = 1 << 20

# How byte-level tokenisers cut texts into words before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# They cut between these letters and marks, and before a blank after anything but white space.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_MARK = r"\x00-@\[-`{-\x7F"
_PARTS = re.compile(rf"\x20?[{_LETTER}]++(?=[{_MARK}]|\Z)|\x20?[^\s{_LETTER}]++(?=\x20)|(?:[^{_LETTER}]*+[{_LETTER}]++)+?(?=[{_MARK}]|\Z)|(?s:.+)")
_JOINED = re.compile(rf"[^▁]▁|[{_LETTER}][{_MARK}]")
_WHOLE = re.compile("(?s:.+)")


class Alignment(NamedTuple):
    """All tokens of a text; each different link comes once, in order, with the number of its occurrences."""

    n_a: int
    n_b: int
    groups: str
    links: np.ndarray
    times: np.ndarray


_NOTHING = Alignment(0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))


def common_cuts(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Where groups end, given the sizes of all tokens in bytes: in A's tokens, in B's, and in bytes."""
    a_places, b_places = (dict(zip(np.cumsum(sizes).tolist(), range(1, sizes.size + 1))) for sizes in (a_sizes, b_sizes))
    ends = sorted(a_places.keys() & b_places.keys())
    return [*map(a_places.__getitem__, ends)], [*map(b_places.__getitem__, ends)], ends


def _bytes_of(ids: Iterable[int], tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids))


def _byte_signs() -> dict[str, int]:
    """The bytes that characters stand for in a byte-level vocabulary: printable ones for themselves, then those from 256 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + place): byte for place, byte in enumerate(others)}


class Aligner:
    """Two tokenisers, and the aligned parts of texts that are kept."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.b, model = SentencePieceProcessor(model_proto=pieces), json.loads(byte_level)["model"]
        signs, self.a_bytes = _byte_signs(), [b""] * (1 + max(model["vocab"].values()))
        for token, number in model["vocab"].items():
            self.a_bytes[number] = bytes(map(signs.__getitem__, token)) if signs.keys() >= set(token) else b""
        merged = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the byte-level tokeniser's ids must follow the order of its merges")
        ranks = {token: number for number, token in enumerate(self.a_bytes) if len(token) == 1} | {self.a_bytes[number]: number for number in merged}
        self.a = tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.n_b = self.b.get_piece_size()
        plain = [i for i in range(self.n_b) if not (self.b.is_control(i) or self.b.is_unknown(i) or self.b.is_byte(i))]
        self.b_bytes = [b""] * self.n_b
        for i in plain:
            self.b_bytes[i] = self.b.id_to_piece(i).replace("▁", " ").encode()
        for i in filter(self.b.is_byte, range(self.n_b)):
            self.b_bytes[i] = bytes([int(self.b.id_to_piece(i)[3:5], 16)])
        # Tokens as they are written before another of their side, and at the end of their side.
        self.signs = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"] + [f"{i}{end}" for i in range(self.n_b) for end in ",;"]
        self.sign_sizes = np.array([*map(len, self.signs)])
        self.a_sizes, self.b_sizes = (np.array([*map(len, tokens)]) for tokens in (self.a_bytes, self.b_bytes))
        self.cut = _WHOLE if any(_JOINED.search(self.b.id_to_piece(i)) for i in plain) else _PARTS
        # For each part the numbers of tokens, their groups as text and the links of all but large groups as 64-bit numbers; None where the tokens
        # don't give the part's bytes.
        self.kept: dict[str, tuple[int, int, str, bytes] | None] = {}
        self.large: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.size = 0

    def _learn(self, parts: list[str]) -> None:
        """Tokenise and align new parts, all at once as one long text."""
        a_lists = [*map(self.a.encode_ordinary, parts)]
        # A piece model puts a blank before its text; a line end keeps it apart from the part.
        b_lists = [ids[2:] for ids in self.b.encode(["\n" + part for part in parts], num_threads=1)]
        if any(_bytes_of(chain.from_iterable(lists), tokens) != "".join(parts).encode() for lists, tokens in ((a_lists, self.a_bytes), (b_lists, self.b_bytes))):
            same = [_bytes_of(a, self.a_bytes) == _bytes_of(b, self.b_bytes) == part.encode() for part, a, b in zip(parts, a_lists, b_lists)]
            self.kept.update((part, None) for part, is_same in zip(parts, same) if not is_same)
            parts, a_lists, b_lists = ([*compress(lists, same)] for lists in (parts, a_lists, b_lists))
        a, b = (np.fromiter(chain.from_iterable(lists), np.int64) for lists in (a_lists, b_lists))
        a_cuts, b_cuts, ends = common_cuts(self.a_sizes[a], self.b_sizes[b])
        a_starts, b_starts = (np.array([0, *cuts], np.int64)[:-1] for cuts in (a_cuts, b_cuts))
        a_counts, b_counts = np.array(a_cuts, np.int64) - a_starts, np.array(b_cuts, np.int64) - b_starts
        groups, group_text_ends = self._written(a, b, a_counts, b_counts)
        numbers = a_counts * b_counts
        large = np.flatnonzero(numbers > LISTED_LINKS)
        numbers[large] = 0
        link_ends = np.cumsum(numbers)
        within = np.arange(numbers.sum()) - np.repeat(link_ends - numbers, numbers)
        width = np.repeat(b_counts, numbers)
        links = a[np.repeat(a_starts, numbers) + within // width] * self.n_b + b[np.repeat(b_starts, numbers) + within % width]
        group_ends = np.searchsorted(ends, np.cumsum([len(part.encode()) for part in parts])) + 1
        for group in large:
            (i, i_times), (j, j_times) = (np.unique(ids[start:start + count], return_counts=True) for ids, start, count in (
                (a, a_starts[group], a_counts[group]), (b, b_starts[group], b_counts[group])))
            self.large.setdefault(parts[int(np.searchsorted(group_ends, group, "right"))], []).append(
                (np.add.outer(i * self.n_b, j).ravel(), np.multiply.outer(i_times, j_times).ravel()))
        text_start, start, listed = 0, 0, links.tobytes()
        last = group_ends - 1
        for part, own, other, text_end, end in zip(parts, a_lists, b_lists, group_text_ends[last].tolist(), (8 * link_ends[last]).tolist()):
            self.kept[part] = (len(own), len(other), groups[text_start:text_end - 1], listed[start:end])
            text_start, start = text_end, end
        self.size += len(groups) + len(listed) + 4 * sum(map(len, parts)) + 450 * len(parts)

    def _written(self, a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> tuple[str, np.ndarray]:
        """All groups as one text, and where each of them ends in it."""
        signs = np.empty(a.size + b.size, np.int64)
        a_ends, b_ends = np.cumsum(a_counts), np.cumsum(b_counts)
        last_a, last_b = np.zeros(a.size, np.int64), np.zeros(b.size, np.int64)
        last_a[a_ends - 1] = last_b[b_ends - 1] = 1
        signs[np.arange(a.size) + np.repeat(b_ends - b_counts, a_counts)] = 2 * a + last_a
        signs[np.arange(b.size) + np.repeat(a_ends, b_counts)] = 2 * (b + len(self.a_bytes)) + last_b
        return "".join(map(self.signs.__getitem__, signs.tolist())), np.cumsum(self.sign_sizes[signs])[a_ends + b_ends - 1]

    def align(self, texts: list[str]) -> list[Alignment]:
        """Align whole texts with a blank before each; empty ones, and those whose tokens don't give their bytes, have no tokens."""
        if self.size > KEPT_BYTES:
            self.kept.clear()
            self.size = 0
        cut = [self.cut.findall(" " + text) if text else [] for text in texts]
        new = set().union(*cut) - self.kept.keys()
        if new:
            self._learn(list(new))
        found = [self._joined(parts) for parts in cut]
        for part in new:
            if len(part) > KEPT_LENGTH:
                del self.kept[part]
                self.large.pop(part, None)
        return found

    def _joined(self, parts: list[str]) -> Alignment:
        aligned = [*map(self.kept.__getitem__, parts)]
        if not aligned or None in aligned:
            return _NOTHING
        n_a, n_b, groups, links = zip(*aligned)
        links, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        large = [group for part in parts if part in self.large for group in self.large[part]] if self.large else []
        if large:
            every, where = np.unique(np.concatenate([links, *(ids for ids, _ in large)]), return_inverse=True)
            sums = np.zeros(every.size, np.int64)
            np.add.at(sums, where, np.concatenate([times, *(numbers for _, numbers in large)]))
            links, times = every, sums
        return Alignment(sum(n_a), sum(n_b), ";".join(groups), links, times)


_in_this_worker: dict[tuple, Aligner] = {}


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level tokeniser (A) and a piece model (B) over every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A reads the text with a blank before it, as B does by
    itself, and special tokens are ordinary text.  Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``groups`` (such as
    ``a1,a2|b1;a3|b2,b3``), ``links`` (A's id times B's vocabulary, plus B's id) and how many ``times`` each occurs.  Null
    and empty texts, and those that a tokeniser changes, have no tokens.  Repeated rows give repeated results.
    """
    files = docs.sparkSession.sparkContext.broadcast((Path(byte_level_path).read_text("utf-8"), Path(piece_path).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _in_this_worker.get(files.value)
        if aligner is None:
            _in_this_worker.clear()
            aligner = _in_this_worker[files.value] = Aligner(*files.value)
        gc.disable()  # millions of kept parts and no cycles
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, 128):
                    part = batch.slice(start, 128)
                    n_a, n_b, groups, links, times = zip(*aligner.align([text or "" for text in part.column(1).to_pylist()]))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups),
                         pa.array(links, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))], ["doc_id", "n_a", "n_b", "groups", "links", "times"])
        finally:
            gc.enable()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, groups string, links array<long>, times array<long>")


def count_links(aligned: DataFrame, b_tokens: int) -> DataFrame:
    """Add corpus-wide link counts to a table with ``links`` and ``times`` (see ``align_tokens``; ``b_tokens`` is the size of B's vocabulary).

    A link's count is the number of rows that hold it.  ``count_sum`` adds up the counts of all links of a row, and
    ``n_best`` is the number of those whose count is the highest of their A token.
    """
    aligned = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = saved(aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("count")), "counts")
    token = F.floor(F.col("link") / b_tokens)
    best = counts.groupBy(token.alias("token")).agg(F.max("count").alias("most"))
    counts = saved(counts.withColumn("token", token).join(F.broadcast(best), "token").select("link", "count", (F.col("count") == F.col("most")).alias("best")), "best")
    common = counts.orderBy(F.desc("count"), "link").limit(COMMON_LINKS).orderBy("link").toArrow()
    known = aligned.sparkSession.sparkContext.broadcast(tuple(common[name].to_numpy() for name in ("link", "count", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, numbers, best = known.value
        for batch in batches:
            n_best, sums, rare, rare_times = [], [], [], []
            for own, times in zip(batch.column(1), batch.column(2)):
                own, times = own.values.to_numpy(), times.values.to_numpy()
                place = np.minimum(np.searchsorted(links, own), max(0, links.size - 1))
                found = links[place] == own if links.size else np.zeros(own.size, bool)
                place, known_times = place[found], times[found]
                n_best.append(int(known_times[best[place]].sum()))
                sums.append(int((known_times * numbers[place]).sum()))
                rare.append(own[~found])
                rare_times.append(times[~found])
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_best, pa.int64()), pa.array(sums, pa.int64()), pa.array(rare, lists), pa.array(rare_times, lists)],
                                             ["_row", "n_best", "count_sum", "rare", "rare_times"])
    totals = aligned.select("_row", "links", "times").mapInArrow(look_up, "_row long, n_best long, count_sum long, rare array<long>, rare_times array<long>")
    if len(common) == COMMON_LINKS:
        totals = saved(totals, "totals")
        rare = totals.select("_row", F.explode(F.arrays_zip(F.col("rare").alias("link"), F.col("rare_times").alias("times"))).alias("r")).select("_row", "r.*")
        rare = rare.join(counts, "link").groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("count")).alias("rare_sum"))
        totals = totals.join(rare, "_row", "left").select("_row", (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
                                                          (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"))
    return aligned.join(totals.select("_row", "n_best", "count_sum"), "_row").drop("_row", "links", "times")
