"""Feature preparation: label indexes, feature arrays, repeatable splits and
mini-batch layouts.

Ranking rows inside a group (for an exact-size split or a batch position)
would normally be a window partitioned by the group alone, which puts a
whole class or shard into one task.  :func:`rank_within_groups` instead
counts rows per (group, hash bucket), takes running offsets over that small
table and ranks inside each bucket, so the sort is spread over
``groups x 2^bits`` tasks and the result is still an exact, gap-free rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tilth.functions.hashing import seeded_hash, seeded_uniform
from tilth.session import materialize

# Tables of up to this many classes become part of the plan, which lets Spark send
# them to every task.  Larger ones are numbered across tasks and meet the rows in a
# shuffled join, whose hot keys adaptive execution splits.
FEW_CLASSES = 10_000


def number_in_order(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Append the 0-based position of each row in the given total order.

    Rows are sorted across tasks and numbered inside each; only the sizes of the
    sorted parts, one number per task, are added up outside.  The sorted rows are
    checkpointed, because a second sort could cut the parts elsewhere.
    """
    placed = materialize(df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id()))
    # The id holds the part in its upper bits and the place within it in the lower 33.
    part, place = F.shiftright("__at", 33), F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    starts = [(p, start) for (p, _), start in zip(sizes, accumulate((n for _, n in sizes), initial=0))]
    before = df.sparkSession.createDataFrame(starts, "__part long, __start long")
    joined = placed.withColumn("__part", part).join(F.broadcast(before), "__part")
    return joined.select(*df.columns, (F.col("__start") + place).alias(out))


def _few_rows(table: DataFrame) -> pa.Table | None:
    """The rows of a table of classes in its order, unless there are many."""
    rows = table.limit(FEW_CLASSES + 1).toArrow()
    return rows if len(rows) <= FEW_CLASSES else None


def _number_classes(table: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """:func:`number_in_order`, in a single job when there are few classes."""
    rows = _few_rows(table.orderBy(*order))
    if rows is None:
        return number_in_order(table, order, out)
    schema = StructType([*table.schema.fields, StructField(out, LongType(), False)])
    return table.sparkSession.createDataFrame(rows.append_column(out, pa.array(range(len(rows)), pa.int64())), schema)


def index_labels(df: DataFrame, col: str, order: str = "frequencyDesc", out: str = "label") -> DataFrame:
    """Table ``(col, rows, out)`` mapping each distinct value to a 0-based id.

    ``order`` is ``frequencyDesc`` (most frequent first, ties by ascending
    text) or ``alphabetAsc`` (ascending text).  Rows where ``col`` is NULL are
    not indexed.
    """
    orders = {"frequencyDesc": [F.desc("rows"), F.asc(col)], "alphabetAsc": [F.asc(col)]}
    if order not in orders:
        raise ValueError(f"unknown order {order}")
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return _number_classes(counts, orders[order], out).withColumn(out, F.col(out).cast("int"))


def apply_index(df: DataFrame, index: DataFrame, col: str, out: str = "label", dtype: str = "double") -> DataFrame:
    """Attach the id of ``col`` from an index table; values missing from
    the index make the job fail, as an indexer with ``handleInvalid=error``."""
    ids = index.select(F.col(col).alias("__key"), F.col(out).cast(dtype).alias(out))
    joined = df.join(ids, df[col] == F.col("__key"), "left")
    checked = F.when(F.col(out).isNull(), F.raise_error(F.concat(F.lit("value not in index: "), F.col(col).cast("string"))))
    return joined.withColumn(out, F.coalesce(F.col(out), checked.cast(dtype))).drop("__key")


def index_by_frequency(df: DataFrame, col: str, out: str = "label") -> DataFrame:
    """Append a double class id, most frequent value first."""
    return apply_index(df, index_labels(df, col, "frequencyDesc", out), col, out, "double")


def index_alphabetically(df: DataFrame, col: str, out: str = "label") -> DataFrame:
    """Append an int class id in ascending order of the text."""
    return apply_index(df, index_labels(df, col, "alphabetAsc", out), col, out, "int")


def assemble_features(cols: Sequence[str], dtype: str = "double") -> Column:
    """The named columns as one array column, in the given order."""
    return F.array(*[F.col(c).cast(dtype) for c in cols])


def random_split(df: DataFrame, id_col: str, test_weight: float = 0.2, seed: int = 42, out: str = "part") -> DataFrame:
    """Label each row ``train`` or ``test`` by a seeded hash of its id: test
    when the hash value is at least ``1 - test_weight``.  Independent draw per
    row, so sizes are approximate but the choice does not depend on
    partitioning or order."""
    u = seeded_uniform(id_col, seed)
    return df.withColumn(out, F.when(u >= F.lit(1.0 - test_weight), F.lit("test")).otherwise(F.lit("train")))


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_hash: Column, id_col: str, rank: str = "rank", bits: int = 12
) -> DataFrame:
    """1-based rank of each row inside its group, ordered by ``(order_hash, id)``
    after the top ``bits`` bits of the hash; exact and repeatable.

    The ranking window is partitioned by group and hash bucket, so no single
    task sorts a whole group.  The per-bucket counts table has at most
    ``groups x 2^bits`` rows and is joined back (broadcast at run time by
    adaptive execution when it is small).
    """
    groups = list(group_cols)
    with_h = df.withColumn("__h", order_hash).withColumn("__b", F.shiftrightunsigned(F.col("__h"), 64 - bits))
    counts = with_h.groupBy(*groups, "__b").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.withColumn("__off", F.sum("__n").over(running) - F.col("__n")).drop("__n")
    joined = _join_null_safe(with_h, offsets, groups, ["__b"])
    inner = Window.partitionBy(*groups, "__b").orderBy("__h", id_col)
    return joined.withColumn(rank, F.col("__off") + F.row_number().over(inner)).drop("__h", "__b", "__off")


def _join_null_safe(left: DataFrame, right: DataFrame, null_safe_keys: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Inner join keeping the left columns, where NULL matches NULL on
    ``null_safe_keys`` (a NULL group is a group like any other)."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in right.columns])
    cond = None
    for k in null_safe_keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    for k in keys:
        c = left[k] == renamed[f"__r_{k}"]
        cond = c if cond is None else cond & c
    extra = [F.col(f"__r_{c}").alias(c) for c in right.columns if c not in (*null_safe_keys, *keys)]
    return left.join(renamed, cond, "inner").select(*[left[c] for c in left.columns], *extra)


def stratified_quotas(counts: DataFrame, label_col: str, test_size: float = 0.2, out: str = "quota") -> DataFrame:
    """Test rows per class from a table of ``label_col`` and ``n``.

    ``ceil(test_size * total)`` rows are shared out: each class gets the floor of
    its proportional share, the rest goes to the largest remainders (ties to the
    smaller class name, NULL last).  A class of one row cannot be split.
    """
    total, least = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.min(F.struct("n", F.col(label_col).cast("string")))).first()
    if total and least[0] < 2:
        raise ValueError(f"class {least[1]!r} has {least[0]} row; each class needs at least 2 to stratify")
    n_test = math.ceil(Fraction(str(test_size)) * total)
    # Decimals: the product of two row counts may exceed a long.
    share = F.col("n").cast("decimal(19,0)") * F.lit(n_test).cast("decimal(18,0)")
    whole = F.lit(max(total, 1)).cast("decimal(19,0)")
    rest = share % whole
    shares = counts.withColumns({"__rest": rest, out: ((share - rest) / whole).cast("long")})
    ranked = _number_classes(shares, [F.desc("__rest"), F.asc_nulls_last(label_col)], "__place")
    left = n_test - (ranked.agg(F.sum(out)).first()[0] or 0)
    return ranked.select(label_col, (F.col(out) + (F.col("__place") < left).cast("long")).alias(out))


def stratified_split(
    df: DataFrame, id_col: str, label_col: str, test_size: float = 0.2, seed: int = 42, out: str = "part"
) -> DataFrame:
    """Exact-size split that keeps class proportions in the test part.

    Rows are ranked inside each class by a seeded hash and the first ``quota``
    of each class go to test.
    """
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    few = _few_rows(counts)
    counts = materialize(counts) if few is None else df.sparkSession.createDataFrame(few, counts.schema)
    quotas = stratified_quotas(counts, label_col, test_size, out="__quota")
    ranked = rank_within_groups(df, [label_col], seeded_hash(id_col, seed), id_col, rank="__rank")
    with_quota = _join_null_safe(ranked, quotas, [label_col])
    part = F.when(F.col("__rank") <= F.col("__quota"), F.lit("test")).otherwise(F.lit("train"))
    return with_quota.withColumn(out, part).drop("__rank", "__quota")


def assign_minibatches(
    df: DataFrame,
    id_col: str,
    batch_size: int,
    epochs: Sequence[int] = (1,),
    shards: int = 1,
    shuffle: bool = True,
    seed: int = 42,
) -> DataFrame:
    """One row per example and epoch with its ``shard`` and ``batch``.

    The shard is fixed per example (seeded hash of the id).  Inside each
    (epoch, shard) examples take an order seeded by the epoch (or id order
    when ``shuffle`` is off) and ``batch`` is the 0-based position divided by
    ``batch_size``; the last batch may be short and is kept.
    """
    shard = F.pmod(seeded_hash(id_col, seed), F.lit(shards)).cast("int")
    with_epoch = df.withColumn("shard", shard).withColumn(
        "epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs]))
    )
    if shuffle:
        order = F.xxhash64(F.lit(seed), F.col("epoch"), F.col(id_col))
    else:
        order = F.col(id_col).cast("long").bitwiseXOR(F.lit(-(2**63)))
    ranked = rank_within_groups(with_epoch, ["epoch", "shard"], order, id_col, rank="__pos")
    return ranked.withColumn("batch", ((F.col("__pos") - 1) / batch_size).cast("int")).drop("__pos")


__all__ = [
    "apply_index",
    "assemble_features",
    "assign_minibatches",
    "index_alphabetically",
    "index_by_frequency",
    "index_labels",
    "number_in_order",
    "random_split",
    "rank_within_groups",
    "stratified_quotas",
    "stratified_split",
]
