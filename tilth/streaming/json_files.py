"""Streaming JSON export files: each landed file (rows shaped like
``staff_files``) is parsed whole into worker records; files that are not a
valid JSON array go to a corrupt-file output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tilth.sources.json_array import WORKER_RECORD_FIELDS, corrupt_json_files, records_from_json_text
from tilth.streaming.common import read_landing, with_trigger

STAFF_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("content", StringType()),
        StructField("received_at", TimestampType()),
    ]
)


def start_records_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = 4
) -> StreamingQuery:
    """Write records to ``<out_dir>/records`` and corrupt files to
    ``<out_dir>/corrupt``, one folder per micro-batch; a replayed batch
    rewrites its own folders, so every record lands once."""
    files = read_landing(spark, landing_dir, STAFF_FILES_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records_from_json_text(batch, "file_id", "content", WORKER_RECORD_FIELDS).write.mode("overwrite").parquet(
                f"{out_dir}/records/batch_id={batch_id}"
            )
            corrupt_json_files(batch, "file_id", "content", keep=("file_id", "path")).write.mode("overwrite").parquet(
                f"{out_dir}/corrupt/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = files.writeStream.option("checkpointLocation", f"{out_dir}/_checkpoints/records").foreachBatch(write)
    return with_trigger(writer, trigger).start()


def records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/records").drop("batch_id")


def corrupt_files(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/corrupt").drop("batch_id")
