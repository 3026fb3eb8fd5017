"""Pack tokenised documents into sequences of a fixed length, by harmonic classes.

A piece belongs to class *k* if *k* of its length fit into a sequence, but not *k* + 1.
Sequences of class *k* take *k* pieces, so no piece is ever compared with another.  Documents
are cut so that their pieces nearly fill their share of a sequence: full sequences first,
then a piece of the largest class that fits, then the rest.  Every task packs its own documents;
pieces of sequences that are still open at its end share the last ones.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized, normalize

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Padding that a piece may leave of its share before it is cut, as a part of the share.
LOOSE = 1 / 64
# Tokens of words are kept in memory up to about so many bytes, and only those of so many characters at most.
KEPT_BYTES = 100_000_000
KEPT_LENGTH = 64
# Places to mark words that occurred, so that words of a single text aren't kept.
MARKS = 1 << 21
ENDINGS = (".", ",", ";", ":", "!", "?")
PIECE = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                   ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECE_DDL = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
             "sequence_id long, offset long")


@lru_cache(maxsize=None)
def _as_small_letter(sign: str) -> str | None:
    """A letter as the vocabulary spells it; none for signs that aren't one letter in lower case, such as those that end in a mark then."""
    small = normalize("NFC", sign).lower()
    return ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(small)[0][0] if small.isalpha() else None


def _spelling(word: str) -> str | None:
    """How the vocabulary spells a word of letters; none for other words."""
    if word.isascii():
        return word.lower() if word.isalpha() else None
    letters = list(map(_as_small_letter, word)) if word.isalpha() and is_normalized("NFC", word) else [None]
    return None if None in letters else "".join(letters)


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit numbers; words are kept from the second time on."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer, self.size = Tokenizer.from_buffer(tokenizer.encode()), 0  # takes less memory than from a string
        self.occurred = bytearray(MARKS)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in ENDINGS and word[-2:-1].isalpha() and _as_small_letter(word[-2]):  # a mark after a letter is a token of its own
            found = self[word[:-1]] + self[word[-1]]
        elif spelling := _spelling(word):  # words of letters aren't split any further before the vocabulary is applied
            found = b"".join([token.id.to_bytes(4, "little") for token in self.model.tokenize(spelling)])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            found = b"".join([i.to_bytes(4, "little") for i in ids])
        mark = hash(word) % MARKS
        if not self.occurred[mark]:
            self.occurred[mark] = 1
        elif len(word) <= KEPT_LENGTH:
            self.size += 200 + 2 * len(word) + len(found)
            if self.size > KEPT_BYTES:
                self.clear()
                self.size, self.occurred = 0, bytearray(MARKS)
            self[word] = found
        return found

    def of(self, text: str | None) -> bytes:
        """Tokens of a whole text.  The vocabulary drops white space, so words can be taken one by one."""
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


_in_this_worker: dict[str, WordTokens] = {}


def cut(length: int, capacity: int) -> Iterator[int]:
    """Lengths of a document's pieces."""
    while length:
        share = capacity // max(1, capacity // length)
        if length < capacity and share - length > LOOSE * share:
            share = capacity // (capacity // length + 1)
        yield min(length, share)
        length -= min(length, share)


def _pack(pieces: Iterator[tuple], capacity: int) -> Iterator[list[tuple]]:
    """Sequences as lists of pieces; a piece's third value is its length."""
    open_by_class: dict[int, list[tuple]] = {}
    for piece in pieces:
        count = capacity // piece[2]
        sequence = open_by_class.setdefault(count, [])
        sequence.append(piece)
        if len(sequence) == count:
            yield open_by_class.pop(count)
    # fewer than k pieces are left of each class k: the longest first, each into the emptiest sequence
    rest = sorted((piece for sequence in open_by_class.values() for piece in sequence), key=lambda p: (-p[2], p))
    last: list[tuple[int, int, list[tuple]]] = []
    for piece in rest:
        if last and last[0][0] + piece[2] <= capacity:
            used, number, sequence = last[0]
            sequence.append(piece)
            heapq.heapreplace(last, (used + piece[2], number, sequence))
        else:
            heapq.heappush(last, (piece[2], len(last), [piece]))
    yield from (sequence for _, _, sequence in last)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise and pack whole documents into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``tokenizer_path`` names a
    tokeniser file whose vocabulary drops white space.  Each document ends with ``end_id``, so a
    null or empty text is one token.  Returns a row for each piece: ``doc_id``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are packed as often as they occur.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Tokenizer.from_file(tokenizer_path).to_str())
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _in_this_worker.get(vocabulary.value)
        if tokens is None:
            _in_this_worker.clear()
            tokens = _in_this_worker[vocabulary.value] = WordTokens(vocabulary.value)

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = memoryview(tokens.of(text.as_py()) + end)
                    start, total = 0, len(ids) // 4
                    for length in cut(total, capacity):
                        yield doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), total
                        start += length

        rows, sequence_id = [], TaskContext.get().partitionId() << 40
        for sequence in _pack(pieces(), capacity):
            offset = 0
            for piece in sequence:
                rows.append((*piece, sequence_id, offset))
                offset += piece[2]
            sequence_id += 1
            if len(rows) > 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=PIECE)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], schema=PIECE)

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_DDL)
