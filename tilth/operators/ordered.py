"""Running totals, exact percentiles and area under the curve, per group.

Rows of a group are never gathered in one task.  They are first counted per
distinct value, then sorted across tasks; each task adds up its own part, on top
of the totals of the parts before it (one small row per group and task).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.session import materialize


def running_totals(table: DataFrame, keys: Sequence[str], order: Column, sums: Sequence[str]) -> DataFrame:
    """Add ``<c>_upto`` and ``<c>_all`` for each column in ``sums``.

    ``table`` has one row per group and place in the order.  ``<c>_upto`` is the sum
    over the rows of the group up to and including this one, ``<c>_all`` that over the
    whole group.  NULL is a group like any other.
    """
    # The parts are checkpointed: sorted again, they could be cut elsewhere.
    placed = materialize(table.repartitionByRange(*[F.col(k) for k in keys], order).withColumn("__part", F.spark_partition_id()))
    parts = placed.groupBy(*keys, "__part").agg(*[F.sum(c).alias(f"__{c}") for c in sums])
    earlier = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = parts.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        F.col("__part").alias("__own_part"),
        *[F.coalesce(F.sum(f"__{c}").over(earlier), F.lit(0)).alias(f"__{c}_before") for c in sums],
        *[F.sum(f"__{c}").over(whole).alias(f"{c}_all") for c in sums],
    )
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys], F.col("__part") == F.col("__own_part"))
    inside = Window.partitionBy(*keys, "__part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = placed.join(offsets, same).withColumns({f"{c}_upto": F.col(f"__{c}_before") + F.sum(c).over(inside) for c in sums})
    return totals.select(*table.columns, *[f"{c}_{end}" for c in sums for end in ("upto", "all")])


def values_at_ranks(df: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Column]) -> DataFrame:
    """Per group the number ``n`` of non-NULL values and the value at each rank.

    A rank counts from 1 in ascending order, copies included, and may refer to the
    column ``n``.  Groups without a value are absent.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    placed = running_totals(counts, keys, F.col(value), ["n"]).withColumns({"__own": F.col("n"), "n": F.col("n_all")})
    at = lambda rank: F.max(F.when((rank > F.col("n_upto") - F.col("__own")) & (rank <= F.col("n_upto")), F.col(value)))
    return placed.groupBy(*keys).agg(F.max("n").alias("n"), *[at(rank).alias(name) for name, rank in ranks.items()])


def group_medians(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Per group ``n`` and the exact median: the mean of the two middle values if ``n`` is even."""
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    found = values_at_ranks(df, keys, value, {"__low": low, "__high": high})
    return found.select(*keys, "n", ((F.col("__low") + F.col("__high")) / 2).alias(out))


def group_percentiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per group ``n`` and, for each percent, the smallest value that at least so many
    percent of the values don't exceed."""
    return values_at_ranks(df, keys, value, {name: F.floor((F.col("n") * q + 99) / 100) for name, q in percents.items()})


def roc_points(scored: DataFrame, keys: Sequence[str], score: str = "score", positive: str = "positive") -> DataFrame:
    """One row per group and distinct score: ``threshold``, how many positive and other
    rows score at least that, and the group's ``auc``.

    ``auc`` is the share of pairs of a positive and another row in which the positive one
    scores higher, equal scores counting half; NULL without pairs.
    """
    hit = F.count(F.when(F.col(positive), 1))
    counts = scored.groupBy(*keys, score).agg(hit.alias("tp"), (F.count(F.lit(1)) - hit).alias("fp"))
    curve = running_totals(counts, keys, F.desc(score), ["tp", "fp"])
    # Each other row meets the positive ones above it, and half of those level with it.
    won = F.sum(F.col("fp") * (F.col("tp_upto") - F.col("tp") / 2))
    pairs = F.max(F.col("tp_all").cast("double") * F.col("fp_all"))
    areas = curve.groupBy(*keys).agg((won / F.nullif(pairs, F.lit(0.0))).alias("auc"))
    found = curve.select(*keys, F.col(score).alias("threshold"), F.col("tp_upto").alias("true_positives"), F.col("fp_upto").alias("false_positives"))
    return found.join(areas, list(keys))
