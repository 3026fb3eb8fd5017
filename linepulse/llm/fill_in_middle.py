"""Rearrange documents so that a model learns to fill in their middle, with piece tables.

A document is a list of descriptors, each a stretch of an immutable buffer: the text itself or the
sentinels.  Cutting splits a descriptor, an arrangement permutes them, and digests read
them one after the other, so no text is copied until it is written.  The sentinels in the result say where its
parts begin; the inverse permutation puts them back in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = (SENTINELS[at:at + 3] for at in (0, 3, 6))
# The parts of a text in the order in which each form has them: 0 is the prefix, 1 the middle, 2 the suffix.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_MARKS = (PREFIX, MIDDLE, SUFFIX)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer."""

    buffer: bytes
    start: int
    end: int


class PieceTable:
    """A text as pieces of buffers that never change."""

    def __init__(self, pieces: list[Piece]):
        self.pieces = pieces

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls([Piece(text, 0, len(text))])

    def cut(self, *places: int) -> PieceTable:
        """Split pieces at some places of the whole text, in rising order; a place cut twice gives an empty piece."""
        pieces, at = [], 0
        rest = list(places)
        for buffer, start, end in self.pieces:
            while rest and rest[0] - at <= end - start:
                middle = start + rest.pop(0) - at
                pieces.append(Piece(buffer, start, middle))
                at += middle - start
                start = middle
            pieces.append(Piece(buffer, start, end))
            at += end - start
        return PieceTable(pieces)

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        """The pieces in another order, each after its sentinel."""
        marked = []
        for part in order:
            at = SENTINELS.index(_MARKS[part])
            marked += [Piece(SENTINELS, at, at + 3), self.pieces[part]]
        return PieceTable(marked)

    def chunks(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start:end] for buffer, start, end in self.pieces)

    def digest(self) -> str:
        """SHA-256 of the whole text in hexadecimal digits."""
        found = hashlib.sha256()
        for chunk in self.chunks():
            found.update(chunk)
        return found.hexdigest()

    def text(self) -> bytes:
        return b"".join(self.chunks())


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end: words with the white space before them, and white space at the end."""
    space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    last = np.ones(space.size, bool)
    last[:-1] = space[1:] & ~space[:-1]
    return np.flatnonzero(last) + 1


def restore(output: bytes, form: str) -> PieceTable:
    """The text that was arranged in this form."""
    table = PieceTable.of(output)
    if form not in FORMS:
        return table
    order = FORMS[form]
    marks = [output.index(_MARKS[part]) for part in order]
    pieces = table.cut(*(place for mark in marks for place in (mark, mark + 3))).pieces[2::2]
    return PieceTable([pieces[order.index(part)] for part in range(3)])


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Move the middle of ``rate`` % of the documents to their end.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are cut between units (see ``unit_ends``) at places drawn by a digest of
    ``seed`` and ``doc_id``, so reruns agree.  Of the texts chosen, ``suffix_first`` % begin with their suffix (form ``spm``), the others with
    their prefix (``psm``).  Null texts count as empty; empty texts and those that contain a sentinel stay as they are (``plain``).
    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain), ``output`` and
    its ``output_sha256``.  Repeated rows give repeated results, rows without an id the same draws.
    """
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_buffer().to_pybytes()
                key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
                first, second, chosen, order = (int.from_bytes(key[at:at + 4]) for at in (0, 4, 8, 12))
                ends = unit_ends(text)
                table, form, sizes = PieceTable.of(text), "plain", (None, None)
                if text and chosen % 100 < rate and not any(mark in text for mark in _MARKS):
                    form = "spm" if order % 100 < suffix_first else "psm"
                    units = sorted((first % (ends.size + 1), second % (ends.size + 1)))
                    table = table.cut(*(int(ends[unit - 1]) if unit else 0 for unit in units))
                    sizes = tuple(len(str(chunk, "utf-8", "replace")) for chunk in list(table.chunks())[:2])
                    table = table.arranged(FORMS[form])
                rows.append((doc_id, ends.size, form, *sizes, table.text(), table.digest()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.string())
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(arrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string")
    return found.withColumn("output", F.col("output").cast("string"))


@F.pandas_udf(StringType())
def restored(output: pd.Series, form: pd.Series) -> pd.Series:
    """The text that an output of ``fill_in_middle`` came from, given its form."""
    return pd.Series([None if text is None else restore(text.encode(), kind).text().decode() for text, kind in zip(output, form)], dtype=object)
