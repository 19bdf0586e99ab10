"""Streaming worker-line jobs: a running per-gender salary mean and an
append-only quarantine of unparsable lines, fed by export files landing in
a folder (rows shaped like ``staff_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tilth.operators.clean import parse_staff_lines
from tilth.streaming.common import batch_log_writer, latest_complete, read_landing, with_trigger

STAFF_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source", StringType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)


def start_quarantine_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = 16
) -> StreamingQuery:
    """Append each rejected line (line_id, source, line_no, value, reason) to
    ``<out_dir>/quarantine`` exactly once."""
    lines = read_landing(spark, landing_dir, STAFF_LINES_SCHEMA, max_files_per_trigger)
    parsed = parse_staff_lines(lines, keep=("line_id", "source", "line_no", "value"))
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_id", "source", "line_no", "value", "reason")
    writer = (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
    )
    return with_trigger(writer, trigger).start()


def start_salary_mean_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, trigger: dict | None = None, max_files_per_trigger: int | None = 16
) -> list[StreamingQuery]:
    """Keep (gender, lines, total) current in ``<out_dir>/means`` and append
    rejected lines to ``<out_dir>/quarantine``.

    The running sums live in the checkpointed state store; each micro-batch
    writes the complete (gender-sized) result.
    """
    lines = read_landing(spark, landing_dir, STAFF_LINES_SCHEMA, max_files_per_trigger)
    parsed = parse_staff_lines(lines, keep=())
    sums = (
        parsed.where(F.col("reason").isNull())
        .groupBy("gender")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("salary").alias("total"))
    )
    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/means")
        .foreachBatch(batch_log_writer(f"{out_dir}/means"))
    )
    means = with_trigger(writer, trigger).start()
    return [means, start_quarantine_stream(spark, landing_dir, out_dir, trigger, max_files_per_trigger)]


def salary_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current (gender, lines, average_salary)."""
    return latest_complete(spark, f"{out_dir}/means").select(
        "gender", "lines", (F.col("total") / F.col("lines")).alias("average_salary")
    )


def quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected lines appended so far."""
    return spark.read.parquet(f"{out_dir}/quarantine").select("line_id", "source", "line_no", "value", "reason")
