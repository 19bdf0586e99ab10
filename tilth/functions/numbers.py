"""Parsing numbers written by people: thousands commas, padding, signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, padded
# with white space.  Digits are ASCII only, so other scripts' digits, `nan`,
# `inf`, `1_000` and type suffixes such as `12f` are not numbers.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_commas(c: Column | str) -> Column:
    """Remove every comma, wherever it stands (``1,2,3`` becomes ``123``)."""
    return F.regexp_replace(_col(c), ",", "")


def is_number_text(c: Column | str) -> Column:
    """True when the text, commas removed, is a plain decimal number."""
    return strip_commas(c).rlike(NUMBER_PATTERN)


def parse_grouped_number(c: Column | str, dtype: str = "double", strict: bool = False) -> Column:
    """Text with thousands commas to a number.

    ``dtype`` is ``"double"`` or ``"float"``; the text is read straight into
    that precision, so ``16,777,217`` is 16777217 as a double and 16777216 as
    a float.  Text that is not a number gives NULL, or an error when
    ``strict`` is set.
    """
    text = strip_commas(c)
    ok = text.rlike(NUMBER_PATTERN)
    value = F.when(ok, text.try_cast(dtype))
    if strict:
        return F.when(_col(c).isNotNull() & ~ok, F.raise_error(F.concat(F.lit("not a number: "), _col(c)))).otherwise(
            value
        )
    return value
