"""Column expressions. Everything here stays inside Catalyst: no Python UDFs."""

from tilth.functions.arrays import argmax_class, logsumexp, normalize_pixels, vector_to_columns
from tilth.functions.hashing import seeded_uniform
from tilth.functions.numbers import NUMBER_PATTERN, is_number_text, parse_grouped_number
from tilth.functions.text import format_fixed

__all__ = [
    "NUMBER_PATTERN",
    "argmax_class",
    "format_fixed",
    "is_number_text",
    "logsumexp",
    "normalize_pixels",
    "parse_grouped_number",
    "seeded_uniform",
    "vector_to_columns",
]
