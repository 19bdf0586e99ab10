"""Formatting metrics as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed(c: Column | str, digits: int = 4) -> Column:
    """Fixed-decimal text with round-half-even, as Python's ``:.4f`` prints
    (0.03125 gives ``0.0312``); NaN prints as ``nan``."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(x), F.lit("nan")).otherwise(F.format_string(f"%.{digits}f", F.bround(x, digits)))
