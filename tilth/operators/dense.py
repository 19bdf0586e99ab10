"""Small fully connected networks scored as native SQL expressions.

A network with a few dozen weights is cheaper to evaluate as generated
arithmetic inside Catalyst than through any Python worker: the logits become
ordinary projections, compiled with the rest of the stage.  The same text
runs in other SQL engines, which is how the scoring is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.arrays import argmax_class

# Layer sizes of the flower network: 4 inputs, ReLU layers of 5 and 4, 3 logits.
FLOWER_NET_SIZES = (4, 5, 4, 3)


def formula_weights(count: int) -> list[float]:
    """Deterministic parameters ``((7 j) mod 11 - 5) / 16`` for j = 0..count-1,
    used to check scoring without a trained model."""
    return [((7 * j) % 11 - 5) / 16 for j in range(count)]


def parameter_count(sizes: Sequence[int]) -> int:
    return sum((a + 1) * b for a, b in zip(sizes[:-1], sizes[1:]))


def unpack_dense(flat: Sequence[float], sizes: Sequence[int]) -> list[tuple[list[list[float]], list[float]]]:
    """Split a flat parameter list into per-layer (W, b); each W is
    output-major (one row per output unit), followed by its bias."""
    flat = [float(x) for x in flat]
    if len(flat) != parameter_count(sizes):
        raise ValueError(f"expected {parameter_count(sizes)} parameters, got {len(flat)}")
    layers, pos = [], 0
    for n_in, n_out in zip(sizes[:-1], sizes[1:]):
        w = [flat[pos + o * n_in : pos + (o + 1) * n_in] for o in range(n_out)]
        pos += n_in * n_out
        b = flat[pos : pos + n_out]
        pos += n_out
        layers.append((w, b))
    return layers


def _num(x: float) -> str:
    return f"{float(x)!r}E0" if "e" not in repr(float(x)) else repr(float(x)).upper()


def dense_logits_sql(inputs: Sequence[str], flat: Sequence[float], sizes: Sequence[int]) -> list[str]:
    """SQL expressions of the logits: ReLU after every layer but the last, in
    double precision, each unit summing its inputs in order then adding the
    bias."""
    current = list(inputs)
    layers = unpack_dense(flat, sizes)
    for li, (w, b) in enumerate(layers):
        nxt = []
        for row, bias in zip(w, b):
            terms = " + ".join(f"{_num(wj)} * ({x})" for wj, x in zip(row, current))
            unit = f"(({terms}) + {_num(bias)})"
            nxt.append(unit if li == len(layers) - 1 else f"greatest({_num(0.0)}, {unit})")
        current = nxt
    return current


def score_dense(
    df: DataFrame, inputs: Sequence[str], flat: Sequence[float], sizes: Sequence[int] = FLOWER_NET_SIZES,
    logits: str = "logits", prediction: str = "prediction",
) -> DataFrame:
    """Append the logits array and the predicted class (first largest logit)."""
    exprs = dense_logits_sql([f"CAST(`{c}` AS DOUBLE)" for c in inputs], flat, sizes)
    out = df.withColumn(logits, F.array(*[F.expr(e) for e in exprs]))
    return out.withColumn(prediction, argmax_class(logits))
