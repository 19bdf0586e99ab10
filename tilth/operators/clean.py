"""Parsing delimited lines by position and keeping the rows that fail.

Nothing is dropped silently: a parse adds a nullable ``reason`` column, and
``drop_malformed`` / ``rejected_rows`` split on it.  All of it is native
expressions, so the scan below keeps its column pruning and the whole
projection compiles into one code-generated stage.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.numbers import parse_grouped_number

# Reasons a worker line is not usable.
SHORT = "short"
BAD_NUMBER = "bad_number"


def split_fields(value: Column | str, sep: str = "\t") -> Column:
    """Split a line on a literal separator, keeping empty trailing fields."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(c, re.escape(sep), -1)


def parse_delimited(
    df: DataFrame,
    names: Sequence[str],
    numbers: Mapping[str, str] | None = None,
    sep: str = "\t",
    value: str = "value",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Split ``value`` on ``sep`` and name the fields by position.

    ``names`` are the leading fields; a field past the end of a short line
    is NULL, extra fields are ignored and quotes are ordinary characters.
    ``numbers`` maps field names to a numeric type (``double`` or ``float``);
    those fields are read with thousands commas removed.  ``reason`` is NULL
    for a usable line, ``short`` when the line has fewer than ``len(names)``
    fields (a blank line has one) and ``bad_number`` when a numeric field
    does not parse.  ``keep`` lists input columns to carry along (all by
    default).
    """
    numbers = dict(numbers or {})
    parts = F.col("__parts")
    n_fields = F.coalesce(F.size(parts), F.lit(0))
    fields = []
    for i, name in enumerate(names):
        raw = F.get(parts, i)
        fields.append((parse_grouped_number(raw, numbers[name]) if name in numbers else raw).alias(name))
    carried = [F.col(c) for c in (keep if keep is not None else df.columns)]
    parsed = df.select(*carried, split_fields(value, sep).alias("__parts")).select(*carried, n_fields.alias("__n"), *fields)
    bad_number = F.lit(False)
    for name in numbers:
        bad_number = bad_number | F.col(name).isNull()
    reason = F.when(F.col("__n") < len(names), F.lit(SHORT)).when(bad_number, F.lit(BAD_NUMBER))
    return parsed.withColumn("reason", reason).drop("__n")


def drop_malformed(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Only the rows that parsed."""
    return df.where(F.col(reason).isNull())


def rejected_rows(df: DataFrame, reason: str = "reason") -> DataFrame:
    """Only the rows that failed, each with its cause."""
    return df.where(F.col(reason).isNotNull())


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep, drop and rename columns in one projection."""
    out = df.select(*keep) if keep is not None else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def parse_staff_lines(lines: DataFrame, value: str = "value", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Worker export lines ``name<TAB>department<TAB>gender<TAB>salary`` to typed
    fields, salary as a double, with a reject reason."""
    return parse_delimited(
        lines,
        names=("name", "department", "gender", "salary"),
        numbers={"salary": "double"},
        sep="\t",
        value=value,
        keep=keep,
    )
