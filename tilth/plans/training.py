"""Training history jobs over ``batch_losses`` (run_id, epoch, shard, batch, n,
loss, step_time) and ``training_logs`` (run_id, path, line_no, value).

Batch records may arrive out of order and twice; a record is identified by
(run_id, epoch, shard, batch) and a second delivery is an identical copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators.features import number_in_order
from tilth.operators.metrics import epoch_history as epoch_history_of
from tilth.operators.ordered import group_percentiles
from tilth.session import materialize, read_table
from tilth.sources.training_logs import epoch_rows, final_metrics

RECORD_KEY = ("run_id", "epoch", "shard", "batch")


def unique_batches(batches: DataFrame) -> DataFrame:
    """Each batch record once: a second delivery is an identical copy, so a
    hash distinct over the record key and its values removes it."""
    return batches.select(*RECORD_KEY, "n", "loss").distinct()


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and epoch: batches, examples, loss weighted by batch size and
    the plain mean of batch losses."""
    batches = unique_batches(read_table(spark, data_dir, "batch_losses"))
    return epoch_history_of(batches).select("run_id", "epoch", "batches", "examples", "loss_by_sample", "loss_by_batch")


def training_log_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch lines of every run's result file as a table."""
    return epoch_rows(read_table(spark, data_dir, "training_logs")).select("run_id", "line_no", "epoch", "loss", "accuracy")


def run_final_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: final test loss, final test accuracy and the epoch line count."""
    return final_metrics(read_table(spark, data_dir, "training_logs")).select("run_id", "final_loss", "final_accuracy", "epochs")


def epoch_history_with_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training loss per epoch from batch records joined with the held-out
    accuracy logged for that epoch (the last line wins when an epoch is
    logged twice)."""
    loss = epoch_history(spark, data_dir).select("run_id", "epoch", "loss_by_sample")
    logged = latest_epochs(read_table(spark, data_dir, "training_logs"))
    return loss.join(logged, ["run_id", "epoch"], "left").select("run_id", "epoch", "loss_by_sample", "accuracy")


def latest_epochs(lines: DataFrame) -> DataFrame:
    """(run_id, epoch, loss, accuracy) of result files, once for each epoch: of
    several lines the last one counts."""
    last = F.max_by(F.struct("loss", "accuracy"), "line_no").alias("last")
    return epoch_rows(lines).groupBy("run_id", "epoch").agg(last).select("run_id", "epoch", "last.*")


def training_run_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by final accuracy, then final loss, with each run's best epoch.

    A run has diverged when its final loss or the loss of any epoch is NaN.  Such
    runs, and those without both final values, have no rank.  Epochs whose
    accuracy is NaN are never the best.
    """
    lines = read_table(spark, data_dir, "training_logs")
    best = F.max(F.when(~F.isnan("accuracy"), F.struct("accuracy", (-F.col("epoch")).alias("before"))))
    epochs = latest_epochs(lines).groupBy("run_id").agg(best.alias("best"), F.bool_or(F.isnan("loss")).alias("lost"))
    runs = final_metrics(lines).join(epochs, "run_id", "left")
    diverged = F.isnan("final_loss") | F.coalesce("lost", F.lit(False))
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("final_loss", "final_accuracy")]
    # One row for each run, read twice below.
    rated = materialize(
        runs.select(
            "run_id", "final_accuracy", "final_loss", (-F.col("best.before")).alias("best_epoch"), F.col("best.accuracy").alias("best_accuracy"),
            diverged.alias("diverged"), (~diverged & known[0] & known[1]).alias("ranked"),
        )
    )
    ranked = number_in_order(rated.where("ranked"), [F.desc("final_accuracy"), F.asc("final_loss"), F.asc("run_id")], "place")
    rest = rated.where("not ranked").withColumn("place", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(
        "run_id", (F.col("place") + 1).cast("int").alias("rank"), "final_accuracy", "final_loss", "best_epoch", "best_accuracy", "diverged"
    )


def training_curve_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch over all runs: the 10th, 50th and 90th percentile of loss and accuracy."""
    epochs = materialize(latest_epochs(read_table(spark, data_dir, "training_logs")))
    bands = epochs.groupBy("epoch").agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.isnan("loss")).alias("nan_runs"))
    for col in ("loss", "accuracy"):
        own = group_percentiles(epochs.where(~F.isnan(col)), ["epoch"], col, {f"{col}_p{q}": q for q in (10, 50, 90)})
        bands = bands.join(own.drop("n"), "epoch", "left")
    return bands


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ---------------------------------------------------------------------------

EPOCH_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT run_id, epoch, shard, batch, n, loss FROM batch_losses)
SELECT run_id, epoch, count(*) AS batches, CAST(sum(n) AS BIGINT) AS examples,
       sum(loss * n) / sum(n) AS loss_by_sample, avg(loss) AS loss_by_batch
FROM b GROUP BY run_id, epoch
"""

_READBACK_CTE = """
WITH l AS (
  SELECT run_id, line_no, string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), chr(9)) AS f
  FROM training_logs WHERE line_no > 3
), readback AS (
  SELECT run_id, line_no, CAST(f[1] AS INTEGER) AS epoch, CAST(f[2] AS DOUBLE) AS loss, CAST(f[3] AS DOUBLE) AS accuracy
  FROM l WHERE len(f) = 3
)
"""

TRAINING_LOG_READBACK_SQL = _READBACK_CTE + "SELECT * FROM readback"

RUN_FINAL_METRICS_SQL = """
SELECT run_id,
  max(CASE WHEN line_no = 1 THEN TRY_CAST(regexp_extract(value, '^\\s*Final Test Loss:\\s*(\\S+)\\s*$', 1) AS DOUBLE) END)
    AS final_loss,
  max(CASE WHEN line_no = 2 THEN TRY_CAST(regexp_extract(value, '^\\s*Final Test Accuracy:\\s*(\\S+)\\s*$', 1) AS DOUBLE) END)
    AS final_accuracy,
  count(*) FILTER (WHERE line_no > 3 AND len(string_split(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), chr(9))) = 3)
    AS epochs
FROM training_logs GROUP BY run_id
"""

EPOCH_HISTORY_WITH_ACCURACY_SQL = _READBACK_CTE + """
, b AS (SELECT DISTINCT run_id, epoch, shard, batch, n, loss FROM batch_losses),
h AS (SELECT run_id, epoch, sum(loss * n) / sum(n) AS loss_by_sample FROM b GROUP BY run_id, epoch),
a AS (SELECT run_id, epoch, arg_max(accuracy, line_no) AS accuracy FROM readback GROUP BY run_id, epoch)
SELECT h.run_id, h.epoch, h.loss_by_sample, a.accuracy FROM h LEFT JOIN a USING (run_id, epoch)
"""

_LATEST_CTE = _READBACK_CTE + """
, latest AS (SELECT run_id, epoch, arg_max(loss, line_no) AS loss, arg_max(accuracy, line_no) AS accuracy FROM readback GROUP BY run_id, epoch)
"""

TRAINING_RUN_RANKING_SQL = _LATEST_CTE + f"""
, finals AS ({RUN_FINAL_METRICS_SQL}),
best AS (SELECT run_id, max(accuracy) AS best_accuracy FROM latest WHERE NOT isnan(accuracy) GROUP BY run_id),
first_best AS (SELECT run_id, best_accuracy, min(epoch) AS best_epoch FROM best JOIN latest USING (run_id) WHERE accuracy = best_accuracy GROUP BY ALL),
lost AS (SELECT run_id, bool_or(isnan(loss)) AS lost FROM latest GROUP BY run_id),
rated AS (
  SELECT f.run_id, final_accuracy, final_loss, best_epoch, best_accuracy,
         coalesce(isnan(final_loss), false) OR coalesce(lost, false) AS diverged
  FROM finals f LEFT JOIN first_best USING (run_id) LEFT JOIN lost USING (run_id)
), able AS (
  SELECT run_id, row_number() OVER (ORDER BY final_accuracy DESC, final_loss, run_id) AS rank
  FROM rated WHERE NOT diverged AND final_loss IS NOT NULL AND final_accuracy IS NOT NULL AND NOT isnan(final_accuracy)
)
SELECT run_id, CAST(rank AS INTEGER) AS rank, final_accuracy, final_loss, best_epoch, best_accuracy, diverged
FROM rated LEFT JOIN able USING (run_id)
"""

TRAINING_CURVE_BANDS_SQL = _LATEST_CTE + """
SELECT epoch, count(*) AS runs, count(*) FILTER (WHERE isnan(loss)) AS nan_runs,
""" + ",\n".join(
    f"  quantile_disc({c}, {q / 100}) FILTER (WHERE NOT isnan({c})) AS {c}_p{q}" for c in ("loss", "accuracy") for q in (10, 50, 90)
) + """
FROM latest GROUP BY epoch
"""
