"""Grouped statistics.

All aggregates here are algebraic (sum, count, HyperLogLog sketches), so
Spark computes a partial aggregate in every map task before the shuffle.
A key that holds a large share of the rows therefore sends one small row per
task, not its rows, and needs no salting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def group_mean(df: DataFrame, keys: str | Sequence[str], value: str, alias: str = "mean") -> DataFrame:
    """Mean of ``value`` per key; NULL values are skipped, an all-NULL group
    gets a NULL mean."""
    return df.groupBy(*_cols(keys)).agg(F.avg(value).alias(alias))


def group_sum_count(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    total: str = "total",
    n: str = "n",
    mean: str | None = "mean",
) -> DataFrame:
    """Mergeable ``(total, n)`` per key, and the mean derived from them.

    Adding the ``(total, n)`` of any split of the input gives the same state,
    which is what lets a stream or a later batch merge into it.
    """
    agg = df.groupBy(*_cols(keys)).agg(F.sum(value).alias(total), F.count(value).alias(n))
    if mean:
        agg = agg.withColumn(mean, F.try_divide(F.col(total), F.col(n)))
    return agg


def merge_sum_count(states: DataFrame, keys: str | Sequence[str], total: str = "total", n: str = "n") -> DataFrame:
    """Merge several ``(total, n)`` states per key and recompute the mean."""
    return (
        states.groupBy(*_cols(keys))
        .agg(F.sum(total).alias(total), F.sum(n).alias(n))
        .withColumn("mean", F.try_divide(F.col(total), F.col(n)))
    )


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as a temporary view and run SQL text over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def row_count(df: DataFrame, alias: str = "rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def distinct_count(df: DataFrame, col: str, alias: str = "classes") -> DataFrame:
    """Exact number of distinct values of ``col``, NULL counted as one value
    (``count_distinct`` would skip it)."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(alias))


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the distinct count; mergeable across tasks."""
    return F.approx_count_distinct(col, rsd)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """First ``n`` rows, in ``order_by`` order for a repeatable answer.

    An ordered limit plans as a top-k per task followed by a merge of
    ``n`` rows per task, not a global sort.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def preview_unique(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The rows of the ``n`` smallest keys, repeated identical rows once; rows without
    a key are left out.

    The keys are found in steps, each taking up to ``n`` of the smallest rows above the
    last key found.  So every task sends ``n`` keys per step, however many distinct or
    repeated ones it holds, and the full rows never cross the network.
    """
    found: list = []
    rest = df.where(F.col(key).isNotNull()).select(key)
    while len(found) < n:
        above = rest.where(F.col(key) > F.lit(found[-1])) if found else rest
        more = [r[0] for r in above.orderBy(key).limit(n).collect()]
        if not more:
            break
        found += sorted(set(more))[: n - len(found)]
    return df.where(F.col(key).isin(found)).distinct().orderBy(key)
