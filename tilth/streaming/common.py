"""Shared pieces of the streaming jobs: landing readers, triggers and the
per-micro-batch result log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType


def read_landing(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int | None = 16) -> DataFrame:
    """Parquet files arriving in a folder, oldest first; each micro-batch
    takes at most ``max_files_per_trigger`` new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing_dir)


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``{"availableNow": True}`` (the default) processes what has landed and
    stops; ``{"processingTime": "1 minute"}`` keeps running."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def batch_log_writer(path: str):
    """foreachBatch function writing each micro-batch to
    ``<path>/batch_id=<id>``; a replayed batch overwrites its own folder."""

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_complete(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by :func:`batch_log_writer`."""
    log = spark.read.parquet(path)
    newest = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == newest).drop("batch_id")


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of update output written by
    :func:`batch_log_writer`."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def wait_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until every query has stopped (for available-now triggers)."""
    for q in queries:
        q.awaitTermination()
