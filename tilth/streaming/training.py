"""Streaming per-epoch training loss from batch loss records that arrive out
of order and sometimes twice (rows shaped like ``batch_losses``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from tilth.streaming.common import batch_log_writer, latest_per_key, read_landing, with_trigger

BATCH_LOSSES_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("epoch", IntegerType()),
        StructField("shard", IntegerType()),
        StructField("batch", IntegerType()),
        StructField("n", IntegerType()),
        StructField("loss", DoubleType()),
        StructField("step_time", TimestampType()),
    ]
)
RECORD_KEY = ["run_id", "epoch", "shard", "batch"]


def start_epoch_loss_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = 16
) -> StreamingQuery:
    """Drop repeated deliveries by record key, then keep batches, examples
    and the weighted loss sum per (run_id, epoch); changed epochs are written
    each micro-batch.

    No watermark bounds the de-duplication state: a record is accepted
    however late it arrives, so the state holds every record key seen (use
    the RocksDB state store provider for large streams).
    """
    records = read_landing(spark, landing_dir, BATCH_LOSSES_SCHEMA, max_files_per_trigger)
    per_epoch = (
        records.dropDuplicates(RECORD_KEY)
        .groupBy("run_id", "epoch")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("n").cast("long").alias("examples"),
            F.sum(F.col("loss") * F.col("n")).alias("weighted_loss"),
        )
    )
    writer = (
        per_epoch.writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/epochs")
        .foreachBatch(batch_log_writer(f"{out_dir}/epochs"))
    )
    return with_trigger(writer, trigger).start()


def epoch_losses(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current (run_id, epoch, batches, examples, loss_by_sample)."""
    latest = latest_per_key(spark, f"{out_dir}/epochs", ["run_id", "epoch"])
    return latest.select(
        "run_id", "epoch", "batches", "examples", (F.col("weighted_loss") / F.col("examples")).alias("loss_by_sample")
    )
