"""Streaming per-model accuracy over prediction rows as they are written
(rows shaped like ``model_predictions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tilth.operators.metrics import correct_flag
from tilth.streaming.common import batch_log_writer, latest_complete, read_landing, with_trigger

PREDICTIONS_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("example_id", LongType()),
        StructField("prediction", DoubleType()),
        StructField("label", DoubleType()),
        StructField("written_at", TimestampType()),
    ]
)


def start_accuracy_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = 16,
    watermark: str | None = None,
) -> StreamingQuery:
    """Ignore rows identical to one already seen, then keep rows and correct
    counts per model (a NULL prediction is wrong).

    Without ``watermark`` every distinct row is remembered, which is exact
    for any lateness; with a delay such as ``"1 day"`` on ``written_at`` the
    de-duplication state is bounded, at the cost of ignoring rows that
    arrive later than that.
    """
    rows = read_landing(spark, landing_dir, PREDICTIONS_SCHEMA, max_files_per_trigger)
    if watermark:
        rows = rows.withWatermark("written_at", watermark).dropDuplicatesWithinWatermark()
    else:
        rows = rows.dropDuplicates()
    per_model = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(correct_flag()).cast("long").alias("correct")
    )
    writer = (
        per_model.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/accuracy")
        .foreachBatch(batch_log_writer(f"{out_dir}/accuracy"))
    )
    return with_trigger(writer, trigger).start()


def running_accuracy(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_complete(spark, f"{out_dir}/accuracy").select(
        "model", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy")
    )
