"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold of a document, from 0: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % folds


def labelled_rows(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    folds: int,
    held_out: int,
    most: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``most`` documents outside the held-out fold.

    The ids are chosen by their hash, so every run and every partitioning
    yields the same sample.  An id that is labelled twice counts once, with its
    larger label, and of documents that share an id one is taken; rows without id or
    label are passed over.  The chosen ids, not the documents, travel to the join, so
    only chosen texts are shuffled.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & (fold(id_col, folds) != held_out))
        .groupBy(F.col(id_col).alias("__id"))
        .agg(F.max(label_col).cast("int").alias("__label"))
        .orderBy(F.xxhash64("__id"), "__id")
        .limit(most)
    )
    texts = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("__id"), texts.alias("text")).join(F.broadcast(chosen), "__id")
    return found.groupBy("__id", "__label").agg(F.min("text").alias("text")).select("text", F.col("__label").alias("label"))
