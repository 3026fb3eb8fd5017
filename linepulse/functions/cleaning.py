"""Cleaning expressions for the raw operator exports.

Raw exports carry padded numbers, numbers kept as text (``' 2 '``, ``'1.5'``, ``'x'``),
phone numbers written with ``.0`` or a country code, and ``yyyyMMdd`` day texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing space characters (only U+0020); other types become text."""
    return F.trim(col_(c).cast("string"))


def as_number(c) -> Column:
    """Read a possibly padded decimal number as a double; anything else gives NULL.

    A bare cast also reads ``NaN``, ``Infinity``, ``2d`` and hexadecimal numbers.
    """
    text = trim_spaces(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def in_period(day_col, debut: str, fin: str) -> Column:
    """Inclusive day-text range; text order is date order for yyyyMMdd."""
    return col_(day_col).between(F.lit(debut), F.lit(fin))


def strip_all_decimal_suffixes(c) -> Column:
    """Remove every ``.0`` from a phone number written as a decimal."""
    return F.replace(col_(c), F.lit(".0"), F.lit(""))


def normalize_msisdn(c, country_code: str = "221", digits: int = 9) -> Column:
    """Trim, drop one trailing ``.0``, then drop a country code before a full national number."""
    base = F.regexp_replace(trim_spaces(c), r"\.0$", "")
    return F.when(
        base.rlike(rf"^{country_code}[0-9]{{{digits}}}$"),
        F.substring(base, len(country_code) + 1, digits),
    ).otherwise(base)


def day_to_date(c) -> Column:
    """Parse a strict 8-digit yyyyMMdd text to a date; anything else gives NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(c, F.lit("yyyyMMdd")).cast("date"))


def is_outgoing_voice(direction="traffic_direction", kind="traffic_type",
                      outgoing: str = "SORTANT", voice: str = "VOIX") -> Column:
    """Outgoing voice records: both texts compared exactly, untrimmed, case sensitive."""
    return (col_(direction) == F.lit(outgoing)) & (col_(kind) == F.lit(voice))
