"""Per-run training result files.

Layout of one file: ``Final Test Loss: X``, ``Final Test Accuracy: Y``, a
header ``Epoch<TAB>Loss<TAB>Accuracy``, then one tab-separated line per epoch
with four decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.text import format_fixed

HEADER = "Epoch\tLoss\tAccuracy"
SUMMARY_LINES = 2
SKIPPED_LINES = 3


def _number(text: Column) -> Column:
    """Text to double; ``nan`` (any case) reads as NaN; NULL when not a number."""
    return F.when(F.lower(text) == "nan", F.lit(float("nan"))).otherwise(text.try_cast("double"))


def _trimmed_fields(value: str = "value") -> Column:
    return F.split(F.regexp_replace(F.col(value), r"^\s+|\s+$", ""), "\t", -1)


def epoch_rows(lines: DataFrame, run: str = "run_id", line_no: str = "line_no", value: str = "value") -> DataFrame:
    """Epoch lines of result files as (run, line_no, epoch, loss, accuracy).

    Lines at positions 1-3 are skipped; later lines are trimmed and split on
    tabs, and only lines with exactly three fields are kept.  A three-field
    line that is not numeric fails the job with the offending line.
    """
    parts = _trimmed_fields(value)
    body = lines.where(F.col(line_no) > SKIPPED_LINES).select(run, line_no, value, parts.alias("__f"))
    body = body.where(F.size("__f") == 3)
    epoch = F.get("__f", 0).try_cast("int")
    loss = _number(F.get("__f", 1))
    acc = _number(F.get("__f", 2))
    bad = epoch.isNull() | loss.isNull() | acc.isNull()
    failure = F.raise_error(F.concat(F.lit("not a numeric epoch line in run "), F.col(run).cast("string"), F.lit(": "), F.col(value)))
    # The check is a filter, so it runs whatever columns a later step reads.
    checked = body.where(F.coalesce(F.when(bad, failure.cast("boolean")), F.lit(True)))
    return checked.select(
        run,
        F.col(line_no).cast("int").alias(line_no),
        epoch.alias("epoch"),
        loss.alias("loss"),
        acc.alias("accuracy"),
    )


def final_metrics(lines: DataFrame, run: str = "run_id", line_no: str = "line_no", value: str = "value") -> DataFrame:
    """Per run: the two summary values and the number of epoch lines."""
    loss_text = F.regexp_extract(F.col(value), r"^\s*Final Test Loss:\s*(\S+)\s*$", 1)
    acc_text = F.regexp_extract(F.col(value), r"^\s*Final Test Accuracy:\s*(\S+)\s*$", 1)
    three = (F.col(line_no) > SKIPPED_LINES) & (F.size(_trimmed_fields(value)) == 3)
    return lines.groupBy(run).agg(
        F.max(F.when(F.col(line_no) == 1, _number(F.nullif(loss_text, F.lit(""))))).alias("final_loss"),
        F.max(F.when(F.col(line_no) == 2, _number(F.nullif(acc_text, F.lit(""))))).alias("final_accuracy"),
        F.count(F.when(three, 1)).alias("epochs"),
    )


def scan_training_logs(spark: SparkSession, path: str) -> DataFrame:
    """Result files as (run, line_no, value) lines, ``run`` being the id of
    a ``run=<id>`` folder, or else the name of the file without its extension.  Each file is read whole,
    so line positions are exact; files are read in parallel."""
    path_of = F.col("_metadata.file_path")
    folder = F.regexp_extract(path_of, r"/run=([^/]+)/[^/]+$", 1)
    name = F.regexp_extract(path_of, r"([^/]+?)(?:\.[^./]*)?$", 1)
    files = spark.read.text(path, wholetext=True).select(
        F.when(folder != "", folder).otherwise(name).alias("run"), F.regexp_replace("value", r"\n$", "").alias("value")
    )
    lines = files.select("run", F.posexplode(F.split("value", "\n", -1)).alias("pos", "value"))
    return lines.select("run", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def result_lines(history: DataFrame, finals: DataFrame, run: str = "run") -> DataFrame:
    """The lines of each run's result file as (run, line_no, value).

    ``history`` holds (run, epoch, loss, accuracy); ``finals`` holds (run,
    final_loss, final_accuracy).  Values are written with four decimals.
    """
    summary = finals.select(
        run,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("line_no"), F.concat(F.lit("Final Test Loss: "), format_fixed("final_loss")).alias("value")),
                F.struct(F.lit(2).alias("line_no"), F.concat(F.lit("Final Test Accuracy: "), format_fixed("final_accuracy")).alias("value")),
                F.struct(F.lit(3).alias("line_no"), F.lit(HEADER).alias("value")),
            )
        ).alias("l"),
    ).select(run, "l.line_no", "l.value")
    epochs = history.select(
        run,
        (F.col("epoch") + SKIPPED_LINES).cast("int").alias("line_no"),
        F.concat_ws("\t", F.col("epoch").cast("string"), format_fixed("loss"), format_fixed("accuracy")).alias("value"),
    )
    return summary.unionByName(epochs)


def sink_training_logs(history: DataFrame, finals: DataFrame, path: str, run: str = "run") -> None:
    """Write one result file per run under ``<path>/<run>=<id>/``, lines in
    order.  All lines of a run go to one task, so each run is one file."""
    lines = result_lines(history, finals, run)
    (
        lines.repartition(run)
        .sortWithinPartitions(run, "line_no")
        .select(run, "value")
        .write.mode("overwrite")
        .partitionBy(run)
        .text(path)
    )
