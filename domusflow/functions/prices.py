"""The three price readers: digits only, simple and localized.

They disagree on purpose-built inputs (cents, thousands dots, non-breaking
spaces); each job names the one it uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as Python's float() accepts it after the readers'
# clean-up: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space the localized reader removes: Python's str.split() set, which
# covers the non-breaking (U+00A0), narrow (U+202F), thin (U+2009), figure
# (U+2007) and punctuation (U+2008) spaces.
_ANY_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
# Python's str.strip() with no argument strips the same set.
_OUTER_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"


def _read_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def price_digits(text: Column) -> Column:
    """Every ASCII digit of the text, concatenated and read as a number.

    `85 000,50 €` gives 8500050: cents become digits. No digit gives null.
    """
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("double"))


def price_simple(text: Column, missing: str = "N/A") -> Column:
    """Drop ASCII spaces and `€`, read a comma as the decimal point.

    An inner non-breaking space makes the number unreadable (null), and a
    thousands dot reads as a decimal point: `85.000 €` gives 85.
    """
    cleaned = F.regexp_replace(F.translate(text, " €", ""), ",", ".")
    stripped = F.regexp_replace(cleaned, _OUTER_SPACE, "")
    return F.when(text.isNull() | (text == F.lit(missing)), F.lit(None).cast("double")).otherwise(
        _read_decimal(stripped)
    )


def price_localized(text: Column, missing: str = "N/A") -> Column:
    """Like `price_simple`, but all white space goes, and when two or more
    dots remain after the comma becomes a dot, every dot is a thousands mark.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(F.regexp_replace(text, _ANY_SPACE, ""), "€", ""), ",", "."
    )
    dots = F.length(cleaned) - F.length(F.regexp_replace(cleaned, r"\.", ""))
    unified = F.when(dots >= 2, F.regexp_replace(cleaned, r"\.", "")).otherwise(cleaned)
    return F.when(text.isNull() | (text == F.lit(missing)), F.lit(None).cast("double")).otherwise(
        _read_decimal(unified)
    )
