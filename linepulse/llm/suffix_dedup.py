"""Remove long passages that occur more than once, by sorting suffixes.

A passage of ``LENGTH`` bytes is repeated if it also starts anywhere else, in the same text or
another.  In every such passage one place is singled out by what it says: the stretch of
``STRETCH`` bytes with the smallest hash.  Equal passages have the same place, so only suffixes at
these places, about one in fifty, need sorting.

* **Buckets.** Places with the same stretch form a bucket.  Buckets of one are dropped.  Places
  whose whole surroundings are equal are counted, not sorted.
* **Deep-shallow sort.** In each bucket, the texts after the places are sorted, and so are those before them, read
  backwards.  A multikey quicksort orders them by their first bytes, eight at a
  time.  What still ties is put in a blind trie, which looks at branching bytes only and
  compares each suffix once in full.
* **Passages.** Neighbours in both orders say how far texts agree on either side of a place, and
  so which passages are repeated.
* **Very large buckets** would end up in one task.  Their passages are counted by hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.llm.scratch import saved
from linepulse.llm.sieve import Sieve
from linepulse.llm.words import byte_powers, byte_values, inverse_powers, mixed

LENGTH = 200
STRETCH = 100
# Stretches in a passage, and so the most places a passage's start can be before its stretch, plus one.
WIDTH = LENGTH - STRETCH + 1
# Bytes by which the quicksort orders suffixes; the rest is done by blind tries.
SHALLOW = 24
# A bucket with more different surroundings is not sorted in one task.
LARGE = 5_000
# Texts are read in pieces of so many bytes, at most two at a time: finding places takes about a hundred times their size
# in memory, much of which a worker keeps.  Places in them have 20 bits.
PIECE = 1 << 16
_PLACE = np.uint64(20)
# Suffixes are sorted in blocks of whole buckets of about this size.
BLOCK = 20_000
# Repeated passages are cut out of about so many bytes of text at a time.
CUT = 1 << 20
# A number below the first of these differs from 0 in its last byte only, one below the second in the last two, and so on.
_BYTES = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def places(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """The places of all passages of some texts, joined in ``data`` and ending at ``ends``.

    Returns hashes of their stretches and of their surroundings, where they are, and the first and last start of the passages
    that have them.
    """
    count = data.size - LENGTH + 1
    ending = np.zeros(data.size + 1, np.int32)
    ending[ends] = 1
    within = np.cumsum(ending)
    starts = np.flatnonzero(within[LENGTH - 1:-1] == within[:count]) if count > 0 else np.empty(0, np.int64)
    if not starts.size:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values()[data] * byte_powers(data.size))])
    back = inverse_powers(data.size)
    stretches = mixed((sums[STRETCH:] - sums[:-STRETCH]) * back[:data.size - STRETCH + 1])
    ranked = np.full(-(-stretches.size // WIDTH) * WIDTH, np.iinfo(np.uint64).max)
    ranked[:stretches.size] = (stretches >> _PLACE << _PLACE) | np.arange(stretches.size, dtype=np.uint64)
    rows = ranked.reshape(-1, WIDTH)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(from_right[starts], from_left[starts + WIDTH - 1])
    chosen = (smallest & np.uint64((1 << 20) - 1)).astype(np.int64)
    new = np.flatnonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
    at, first, last = chosen[new], starts[new], starts[np.append(new[1:], starts.size) - 1]
    shape = mixed(((at - first) * WIDTH + at - last).astype(np.uint64))
    return stretches[at], mixed((sums[last + LENGTH] - sums[first]) * back[first] + shape), at, first, last


def place_rows(batches: Iterator[pa.RecordBatch], wanted: Sieve | None = None) -> Iterator[pa.RecordBatch]:
    """The rows of ``_find_places`` for batches of ids and texts."""
    def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(piece) for _, _, piece in pieces])
        ends = np.cumsum(sizes)
        stretch, around, at, first, last = places(np.frombuffer(b"".join(piece for *_, piece in pieces), np.uint8), ends)
        piece = np.searchsorted(ends, at, "right")
        ids = np.array([doc_id for doc_id, *_ in pieces], np.int64)[piece]
        shift = (np.array([start for _, start, _ in pieces], np.int64) - ends + sizes)[piece]
        new = np.ones(at.size, bool)
        new[1:] = (around[1:] != around[:-1]) | (piece[1:] != piece[:-1])
        begins = np.flatnonzero(new)
        finishes = np.append(begins[1:], at.size)[:begins.size] - 1
        if wanted:
            held = wanted.may_hold(stretch.view(np.int64)[begins])
            begins, finishes = begins[held], finishes[held]
        columns = [stretch.view(np.int64)[begins], around.view(np.int64)[begins], ids[begins], (at + shift)[begins],
                   (at + shift)[finishes], (at - first)[begins].astype(np.int16), (at - last)[begins].astype(np.int16)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["stretch", "around", "id", "at", "until", "most", "least"])

    pieces, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_buffer() or b""
            for start in range(0, max(1, len(text) - LENGTH + 1), PIECE):
                piece = text[start:start + PIECE + LENGTH - 1]
                if size + len(piece) > 2 * PIECE - 1:
                    yield batch_of(pieces)
                    pieces, size = [], 0
                if len(piece) >= LENGTH:
                    pieces.append((doc_id, start, bytes(piece)))
                    size += len(piece)
    if pieces:
        yield batch_of(pieces)


def _find_places(docs: DataFrame, wanted: Sieve | None = None) -> DataFrame:
    """``(stretch, around, id, at, until, most, least)``, if given a sieve only for stretches that it may hold.

    Passages start ``least`` to ``most`` bytes before ``at``.  Neighbouring places with the same surroundings, as in a
    text that repeats itself, are one row that goes on to ``until``.
    """
    return docs.mapInArrow(lambda batches: place_rows(batches, wanted), "stretch long, around long, id long, at long, until long, most short, least short")


def _agree(a: bytes, b: bytes) -> int:
    """The number of equal first bytes."""
    size = min(len(a), len(b))
    different = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (different.bit_length() + 7) // 8


class _Branch:
    """A node of a blind trie: suffixes below it agree in ``depth`` bytes and go on as its keys say (-1: they end)."""

    __slots__ = ("depth", "below")

    def __init__(self, depth: int, below: dict):
        self.depth, self.below = depth, below


def trie_order(suffixes: list[bytes]) -> tuple[list[int], list[int]]:
    """The order of some suffixes, and for each in this order the bytes in which it agrees with the one before (the first: -1)."""
    def key(suffix: bytes, depth: int) -> int:
        return suffix[depth] if depth < len(suffix) else -1

    root: _Branch | list[int] = [0]  # leaves are lists of equal suffixes
    for number, suffix in enumerate(suffixes[1:], 1):
        node = root
        while isinstance(node, _Branch):  # blind: only branching bytes are looked at
            node = node.below.get(key(suffix, node.depth)) or next(iter(node.below.values()))
        known = suffixes[node[0]]
        depth = _agree(suffix, known)
        if depth == len(suffix) == len(known):
            node.append(number)
            continue
        parent, node = None, root
        while isinstance(node, _Branch) and node.depth <= depth:
            parent, node = node, node.below.get(key(suffix, node.depth))
        if parent and parent.depth == depth:
            parent.below[key(suffix, depth)] = [number]
            continue
        branch = _Branch(depth, {key(known, depth): node, key(suffix, depth): [number]})
        if parent:
            parent.below[key(suffix, parent.depth)] = branch
        else:
            root = branch
    order, agree, rest = [], [], [(root, -1)]
    while rest:
        node, depth = rest.pop()
        if isinstance(node, _Branch):
            branches = [node.below[k] for k in sorted(node.below)]
            rest += [(branch, node.depth) for branch in branches[:0:-1]] + [(branches[0], depth)]
        else:
            order += node
            agree += [depth] + [len(suffixes[node[0]])] * (len(node) - 1)
    return order, agree


def sort_suffixes(bucket: np.ndarray, suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes within their buckets; returns the order, and in how many bytes each agrees with the one before
    (-1 for the first of a bucket)."""
    n, sizes = len(suffixes), np.array([len(suffix) for suffix in suffixes])
    words = np.frombuffer(b"".join(suffix[:SHALLOW].ljust(SHALLOW, b"\0") for suffix in suffixes), ">u8").reshape(n, -1).astype(np.uint64)
    order = np.lexsort((sizes, bucket))
    part = np.cumsum(np.diff(bucket[order], prepend=-1) != 0)
    agree = np.where(np.diff(part, prepend=0) != 0, -1, SHALLOW)
    for place in range(words.shape[1]):  # all parts of the quicksort at once; equal ones go a word deeper
        word = words[order, place]
        inner = np.lexsort((word, part))
        order, word = order[inner], word[inner]
        different = np.append(np.uint64(0), word[1:] ^ word[:-1])
        same = 7 - np.searchsorted(_BYTES, different, "right")
        agree = np.where((agree == SHALLOW) & (different != 0), 8 * place + same, agree)
        part = np.cumsum(agree < SHALLOW)
    begins = np.flatnonzero(agree < SHALLOW)
    for begin, end in zip(begins, np.append(begins[1:], n)):
        deep = begin + int(np.searchsorted(sizes[order[begin:end]], SHALLOW, "right")) if end - begin > 1 else end
        if end - deep > 1:
            tied = order[deep:end].copy()
            inner, depths = trie_order([suffixes[i] for i in tied])
            order[deep:end] = tied[inner]
            agree[deep + 1:end] = depths[1:]
    return order, np.where(agree < 0, -1, np.minimum(agree, np.minimum(sizes[order], np.append(0, sizes[order][:-1]))))


def repeated_passages(bucket: np.ndarray, before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each place, how far before it the first and the last repeated passage start; -1 where none is repeated."""
    n = len(before)
    ranks = []
    for texts in ([text[::-1] for text in before], after):
        order, agree = sort_suffixes(bucket, texts)
        ranks.append((np.argsort(order), agree))
    (left, left_agree), (right, right_agree) = ranks
    most = np.array([len(text) for text in before])
    least = LENGTH - STRETCH - np.array([len(text) for text in after])
    first, last = np.full(n, -1), np.full(n, -1)
    for distance in range(WIDTH):
        active = np.flatnonzero((least <= distance) & (distance <= most))
        if active.size > 1:
            same_left = np.cumsum(left_agree < distance)[left[active]]
            same_right = np.cumsum(right_agree < LENGTH - STRETCH - distance)[right[active]]
            _, which, times = np.unique(same_left * (n + 1) + same_right, return_inverse=True, return_counts=True)
            again = active[times[which] > 1]
            first[again] = distance
            last[again] = np.where(last[again] < 0, distance, last[again])
    return first, last


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add to the ``wanted`` places the texts ``before`` and ``after`` them, as far as their passages reach."""
    lists = saved(wanted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "stretch", "around", "most", "least", "large"))).alias("places")), "wanted")
    docs = docs.where(Sieve(lists.select("id")).passes("id")).join(lists, "id").select("text", "places")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column(0), batch.column(1)):
                text = text.as_buffer().to_pybytes()
                rows = pa.RecordBatch.from_struct_array(found.values)
                at, most, least = (rows[name].to_numpy() for name in ("at", "most", "least"))
                before = [text[a - m:a] for a, m in zip(at.tolist(), most.tolist())]
                after = [text[a + STRETCH:a + LENGTH - l] for a, l in zip(at.tolist(), least.tolist())]
                yield pa.RecordBatch.from_arrays([rows["stretch"], rows["around"], rows["large"], pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                                                 ["stretch", "around", "large", "before", "after"])
    return docs.mapInArrow(cut, "stretch long, around long, large boolean, before binary, after binary")


def _sorted(surroundings: DataFrame) -> DataFrame:
    """``(around, most, least)`` of repeated passages, by sorting whole buckets."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held = None
        for batch in batches:
            held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
            if held.num_rows >= BLOCK:
                stretch = held["stretch"].to_numpy()
                whole = int(np.searchsorted(stretch, stretch[-1]))  # the last bucket may go on
                if whole:
                    yield held.slice(0, whole)
                    held = held.slice(whole)
        if held:
            yield held

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            _, bucket = np.unique(block["stretch"].to_numpy(), return_inverse=True)
            first, last = repeated_passages(bucket, block["before"].to_pylist(), block["after"].to_pylist())
            found = np.flatnonzero(first >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(block["around"].to_numpy()[found]), pa.array(first[found].astype(np.int16)),
                                              pa.array(last[found].astype(np.int16))], ["around", "most", "least"])
    rows = surroundings.where("not large").select("stretch", "around", "before", "after")
    return rows.repartition("stretch").sortWithinPartitions("stretch").mapInArrow(sort, "around long, most short, least short")


def _counted(surroundings: DataFrame) -> DataFrame:
    """``(around, most, least)`` of repeated passages in buckets too large for one task, by hashes of all their passages."""
    most, least = F.octet_length("before"), LENGTH - STRETCH - F.octet_length("after")
    rows = surroundings.where("large").select("*", F.explode(F.sequence(least, most)).alias("distance"))
    text = F.concat(F.expr("substring(before, octet_length(before) - distance + 1, distance)"), F.expr(f"substring(after, 1, {LENGTH - STRETCH} - distance)"))
    passages = saved(rows.select("around", "distance", F.xxhash64("stretch", "distance", text).alias("passage")), "passages")
    again = saved(passages.groupBy("passage").agg(F.min("around").alias("a"), F.max("around").alias("b")).where("a != b").select("passage"), "again")
    found = passages.join(again, "passage", "left_semi").groupBy("around")
    return found.agg(F.max("distance").cast("short").alias("most"), F.min("distance").cast("short").alias("least"))


def _removed(docs: DataFrame) -> DataFrame:
    """``(id, spans)``: the bytes of each text that repeated passages cover; spans may overlap."""
    found = _find_places(docs).select("stretch", F.when(F.col("until") > F.col("at"), 2).otherwise(1).cast("byte").alias("times"))
    again = saved(found.groupBy("stretch").agg(F.sum("times").alias("times")).where("times > 1").select("stretch"), "stretches")
    members = saved(_find_places(docs, Sieve(again)).join(again, "stretch", "left_semi"), "places")
    classes = saved(members.groupBy("around").agg(
        F.first("stretch").alias("stretch"), F.first("most").alias("most"), F.first("least").alias("least"), F.min(F.struct("id", "at")).alias("place"),
        ((F.count(F.lit(1)) > 1) | F.max(F.col("until") > F.col("at"))).alias("repeated")), "surroundings")
    buckets = saved(classes.groupBy("stretch").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
                           .select("stretch", (F.col("size") > LARGE).alias("large")), "buckets")
    wanted = classes.join(buckets, "stretch").select("stretch", "around", "most", "least", "place.*", "large")
    surroundings = saved(_surroundings(docs, wanted), "texts")
    ranges = classes.where("repeated").select("around", "most", "least").unionByName(_sorted(surroundings))
    if not surroundings.where("large").isEmpty():
        ranges = ranges.unionByName(_counted(surroundings))
    ranges = saved(ranges.groupBy("around").agg(F.max("most").alias("most"), F.min("least").alias("least")), "ranges")
    spans = members.drop("most", "least").join(ranges, "around").select(
        "id", F.struct((F.col("at") - F.col("most")).alias("start"), (F.col("until") - F.col("least") + LENGTH).alias("end")).alias("span"))
    return saved(spans.groupBy("id").agg(F.collect_list("span").alias("spans")), "spans")


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, n_bytes, removed, kept)`` for batches of ids, texts and spans to remove, about ``CUT`` bytes of text at a time."""
    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
        begins = np.flatnonzero(np.diff(np.cumsum(sizes) // CUT, prepend=-1)).tolist()
        for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
            yield batch.slice(begin, end - begin)

    for part in (part for batch in batches for part in parts(batch)):
        sizes, spans, kept = [], [], []
        for text, found in zip(part.column(1), part.column(2)):
            text, merged, rest, at = text.as_buffer().to_pybytes(), [], [], 0
            for start, end in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            for start, end in merged:
                rest.append(text[at:start])
                at = end
            sizes.append(len(text))
            spans.append([{"start": start, "end": end} for start, end in merged])
            kept.append(b"".join([*rest, text[at:]]))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                                         ["doc_id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that a repeated passage of ``LENGTH`` bytes covers.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and null texts are empty.  Texts are
    taken as UTF-8 bytes, passages never go from one text to the next, and all are judged on the texts as they came.  Returns ``doc_id``, ``n_bytes``,
    ``removed`` (spans of bytes, end excluded, that neither overlap nor touch) and ``kept``, the other bytes joined; cuts may
    fall within a character.  A repeated row repeats its text, so all its long
    passages go.  Rows without an id are told apart by their texts; an empty table gives an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("doc_id", -1 - F.pmod(F.xxhash64(text), F.lit(1 << 62))).cast("long").alias("id"), text.cast("binary").alias("text"))
    removed = _removed(docs.select("id", "text"))

    may_change = Sieve(removed.select("id")).passes("id")
    rows = docs.where(may_change).join(removed, "id", "left").select(F.col("doc_id").cast("long"), "text", "spans")
    changed = rows.mapInArrow(cut_out, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
    return changed.unionByName(docs.where(~may_change).select(  # these stay where they are, and as they are
        F.col("doc_id").cast("long"), F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast(changed.schema["removed"].dataType).alias("removed"), F.col("text").alias("kept")))
