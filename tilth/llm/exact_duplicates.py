"""Exact duplicates, found through a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of documents is
first reduced to one row per digest, so no text is ever hot; those rows meet the
index in a sort-merge anti-join that leaves the index where it lies, and what is
new is appended.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.session import fresh_dir, read_table

#: Buckets of an index; choose about one per 200 MB expected.
BUCKETS = 64


class DigestIndex:
    """Digests of the texts seen so far, each with the id of the document that stays.

    ``path`` is a shared folder.  Opening a folder that already holds an index
    continues it, with the number of buckets it was made with.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path = spark, path
        self.buckets = self._settled(buckets)
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        location = f"{path}/digests".replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def _settled(self, buckets: int) -> int:
        """The number of buckets that the index was made with, noted beside its data."""
        note = f"{self.path}/buckets"
        try:
            return self.spark.read.schema("buckets int").parquet(note).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        self.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(note)
        return buckets

    def close(self) -> None:
        """Drop the session's name for the index; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, entries: DataFrame) -> None:
        """Add digests that the index lacks; one file per bucket."""
        new = entries.join(self.read().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def text_digest(text_col: str = "text") -> F.Column:
    """SHA-256 of the text in UTF-8; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))


def find_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add a batch to the index and tell for each row which document stays.

    Returns ``id_col``, ``keep_id``, ``group_size`` (rows of the batch with that
    text), ``kept`` and ``text_sha256``.  Of equal texts the largest id stays; a
    text that the index held before keeps its earlier document.  Rows that
    repeat id and text are all marked alike.  Rows without an id stay only if no
    equal text has one.
    """
    spark = docs.sparkSession
    digests = docs.select(F.col(id_col).alias("__id"), text_digest(text_col).alias("digest"))
    place = fresh_dir(spark, "digest-batch")
    digests.groupBy("digest").agg(F.max("__id").alias("keep_id"), F.count("*").alias("group_size")).write.parquet(f"{place}/texts")
    batch = spark.read.parquet(f"{place}/texts")
    index.append(batch)
    resolved = batch.drop("keep_id").join(index.read().hint("merge"), "digest")
    resolved.write.parquet(f"{place}/resolved")
    # Both sides of this join are dealt out by Spark, which splits hot digests.
    return digests.join(spark.read.parquet(f"{place}/resolved"), "digest", "left").select(
        F.col("__id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("__id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate decisions for every document against a new index."""
    index = DigestIndex(spark, fresh_dir(spark, "digest-index"))
    found = find_duplicates(read_table(spark, data_dir, "documents"), index)
    index.close()
    return found


def drop_duplicates(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each distinct text, all columns kept.

    Of rows that repeat id and text, an arbitrary one stays.
    """
    stay = find_duplicates(docs, index, id_col, text_col).where("kept").select(F.unhex("text_sha256").alias("__digest"), F.col("keep_id").alias("__keep")).distinct()
    chosen = (
        docs.withColumn("__digest", text_digest(text_col))
        .join(stay, "__digest")
        .where(F.col(id_col).eqNullSafe(F.col("__keep")))
    )
    # A shuffle of its own lets Spark split hot texts in the join before it.
    return chosen.repartition("__digest").dropDuplicates(["__digest"]).drop("__digest", "__keep")
