"""Find credentials in texts: by their form, and by how badly they compress.

Passwords after an assignment, access keys and long hexadecimal strings are found by
pattern.  Other strings near a word such as ``key`` or ``auth`` are compressed with
zstandard, primed with the text around them and the identifiers and long words that
are common in all documents with such words.  Names and paths shrink to a few bytes there; a string that
hardly shrinks is new and random, so it is reported as ``novel``.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")

# Words that make a string near them worth a look.
SENSITIVE = ("key", "secret", "token", "passw", "auth", "credential", "bearer", "private", "signature")
_SENSITIVE = re.compile("|".join(SENSITIVE), re.A | re.I)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{5,}")
# What may stand between the parts of a string over several lines, and a shorter last line.
_JOINT = re.compile(r"""(?:[\s"'+,;>|#*]|\\[nr"'])*""")
_LAST_LINE = re.compile(r"""["'+,\x20]*(?:\r?\n|\\n)[\x20\t"'>|#*]*([A-Za-z0-9+/_=-]{1,15})(?=["',;\x20]*(?:\r?\n|\\n|$))""")
# Characters on both sides of a candidate that prime the compressor, and in which a sensitive word makes it worth a look.
AROUND = 512
# Common identifiers that prime the compressor.
IDENTIFIERS = 4096
# A string counts as random from this share of the compressed size of a random one with its length and alphabet.
NOVELTY = 0.8
# Loads a primer about ten times faster than the highest level and finds the same matches in strings this short.
_COMPRESSION = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=18, hash_log=16, chain_log=16, search_log=6,
    write_content_size=False, write_checksum=False)
_ALPHABETS = (digits, digits + "abcdef", digits + "ABCDEF", ascii_lowercase, ascii_uppercase, ascii_uppercase + "234567",
              ascii_letters, ascii_letters + digits, ascii_letters + digits + "+/_=-")

Span = tuple[str, int, int]


def pattern_spans(text: str | None) -> list[Span]:
    """Credentials by form, for each kind from left to right without overlaps."""
    if not text:
        return []
    lower = text.lower()
    found = []
    if any(word in lower for word in _ASSIGNED):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _near_sensitive_words(text: str | None) -> list[tuple[int, int]]:
    """Places of the strings with a sensitive word on either side, and of those that adjoin them, such as lines of a key."""
    lower = text.lower() if text else ""
    words = [m.span() for m in _SENSITIVE.finditer(text)] if any(word in lower for word in SENSITIVE) else []
    blocks, near, at = [], [], 0
    for m in _CANDIDATE.finditer(text) if words else ():
        if blocks and _JOINT.fullmatch(text, blocks[-1][-1][1], m.start()):
            blocks[-1].append(m.span())
        else:
            blocks.append([m.span()])
    for block in blocks:
        while at < len(words) and words[at][1] < block[0][0] - AROUND:
            at += 1
        if at < len(words) and words[at][0] <= block[-1][1] + AROUND:
            last = _LAST_LINE.match(text, block[-1][1]) if len(block) > 1 else None
            near += [*block, last.span(1)] if last else block
    return near


def _compressed_size(value: str, primer: bytes) -> int:
    primed = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(compression_params=_COMPRESSION, dict_data=primed)
    return len(compressor.compress(value.encode())) - len(compressor.compress(b""))


@lru_cache(maxsize=4096)
def _random_size(alphabet: str, length: int) -> int:
    return _compressed_size("".join(random.Random(length).choices(alphabet, k=length)), b"")


def _is_random(value: str, primer: bytes) -> bool:
    alphabet = next(a for a in _ALPHABETS if set(value) <= set(a))
    return _compressed_size(value, primer) >= NOVELTY * _random_size(alphabet, len(value))


def novel_spans(text: str | None, identifiers: bytes, taken: list[Span]) -> list[Span]:
    """Strings near sensitive words that hardly compress and don't overlap those already ``taken``."""
    found = []
    for start, end in _near_sensitive_words(text):
        if any(a < end and start < b for _, a, b in taken):
            continue
        around = text[max(0, start - AROUND):start] + text[end:end + AROUND]
        if _is_random(text[start:end], identifiers + around.encode("utf-8", "replace")):
            found.append(("novel", start, end))
    return found


@F.pandas_udf(ArrayType(StringType()))
def _identifiers(texts: pd.Series) -> pd.Series:
    return pd.Series([sorted(set(_IDENTIFIER.findall(text))) if text and _SENSITIVE.search(text) else []
                      for text in texts], dtype=object)


def common_identifiers(docs: DataFrame) -> bytes:
    """The names and long words in most documents with a sensitive word, the commonest last (nearest to what is compressed)."""
    names = docs.select(F.explode(_identifiers("text")).alias("name")).groupBy("name").count()
    rows = names.where("count > 1").orderBy(F.desc("count"), "name").limit(IDENTIFIERS).collect()
    return " ".join(row.name for row in reversed(rows)).encode() + b" " if rows else b""


def secret_spans(text: Column, identifiers: bytes) -> Column:
    """All credentials of a whole text: an array of ``kind``, ``start`` and ``end`` (characters, end excluded).

    They come by start, then in the order of ``KINDS``.  Null and empty texts have none.
    """
    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            spans = pattern_spans(text)
            spans += novel_spans(text, identifiers, spans)
            rows.append(sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))))
        return pd.Series(rows, dtype=object)
    return find(text)
