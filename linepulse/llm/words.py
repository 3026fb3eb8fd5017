"""Words of whole texts as arrays of 64-bit hashes.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed
and carriage return; unless told otherwise, A to Z count as a to z.  Everything works on whole
arrays, about a megabyte of text at a time, so very long texts need little memory.
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
PIECE = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mixed(np.arange(256, dtype=np.uint64))
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(SPACES)] = 0
    return values


_VALUES = {fold_case: _byte_values(fold_case) for fold_case in (True, False)}
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_powers = np.cumprod(np.full(256, _STEP))
_inverses = np.ones(1, np.uint64)


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if n > _powers.size:
        _powers = np.cumprod(np.full(2 * n, _STEP))
    return _powers


def byte_values() -> np.ndarray:
    """A random number for each byte, to hash exact bytes."""
    return mixed(np.arange(256, dtype=np.uint64))


def byte_powers(n: int) -> np.ndarray:
    """What the first ``n`` bytes' values are multiplied with, so that order matters."""
    return _powers_up_to(n)[:n]


def inverse_powers(n: int) -> np.ndarray:
    """Factors that undo ``byte_powers``, so that equal bytes have equal sums wherever they stand."""
    global _inverses
    if n > _inverses.size:
        _inverses = np.cumprod(np.full(2 * n, np.uint64(pow(int(_STEP), -1, 1 << 64))))
    return _inverses[:n]


def _pieces(data: np.ndarray):
    """Cut a text between words into pieces of about ``PIECE`` bytes."""
    start = 0
    while data.size - start > PIECE:
        end = start + PIECE
        while end < data.size and not (spaces := np.flatnonzero(_IS_SPACE[data[end:end + PIECE]])).size:
            end += PIECE
        end = min(data.size, end + int(spaces[0]) if end < data.size else end)
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """One hash for each word of a text, in order; none for a null or blank text."""
    if not text:
        return np.empty(0, np.uint64)
    found = []
    for data in _pieces(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)):
        space = _IS_SPACE[data]
        begins = ~space
        begins[1:] &= space[:-1]
        starts = np.flatnonzero(begins)
        if starts.size:
            lengths = np.diff(starts, append=data.size)
            place = np.arange(starts[0], data.size) - np.repeat(starts, lengths)
            terms = _VALUES[fold_case][data[starts[0]:]] * _powers_up_to(int(lengths.max()))[place]
            found.append(mixed(np.add.reduceat(terms, starts - starts[0])))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def word_endings(text: str | None) -> np.ndarray:
    """The last two bytes of each word of a text, in order, as one number."""
    if not text:
        return np.empty(0, np.uint16)
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass") + b" ", np.uint8)
    space = _IS_SPACE[data]
    ends = np.flatnonzero(~space[:-1] & space[1:])
    return (data[ends - 1].astype(np.uint16) << 8) | data[ends]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text gives one for all its words, an empty one none."""
    if not words.size:
        return words
    size = min(size, words.size)
    total = np.full(words.size - size + 1, size, np.uint64)
    for place in range(size):
        total = total * _STEP + words[place:place + total.size]
    return mixed(total)


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words of a text, as sorted hashes."""
    return np.unique(windows(word_hashes(text), size))
