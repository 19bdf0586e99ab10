"""Array expressions for feature vectors, logits and pixels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_to_columns(c: Column | str, names: Sequence[str]) -> list[Column]:
    """Elements of an array (or MLlib vector) column as named scalar columns."""
    arr = _col(c)
    return [F.get(arr, i).alias(name) for i, name in enumerate(names)]


def argmax_class(scores: Column | str) -> Column:
    """0-based index of the largest score; the first one wins a tie."""
    s = _col(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def logsumexp(z: Column | str) -> Column:
    """log(sum(exp(z))) computed after shifting by the maximum, so large logits
    do not overflow."""
    arr = _col(z)
    m = F.array_max(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total)


def normalize_pixels(pixels: Column | str, mean: float = 0.1307, std: float = 0.3081, scale: float = 255.0) -> Column:
    """Scale byte pixels to the standardised training range:
    ``(p / scale - mean) / std`` for each element."""
    return F.transform(_col(pixels), lambda p: (p / F.lit(scale) - F.lit(mean)) / F.lit(std))
