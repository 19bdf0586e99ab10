"""Prediction evaluation jobs over ``model_predictions`` (model, example_id,
prediction, label, written_at): accuracy, confusion matrices, per-class
reports, side-by-side comparison, and prediction file export and read-back.

Class ids are stored as doubles; they become ints by dropping the fraction.
Repeated rows are identical copies of one (model, example_id) row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators.metrics import accuracy, classification_report, compare_models, confusion_cells
from tilth.session import fresh_dir, read_table
from tilth.sources.csv import scan_predictions, sink_predictions

FLOWER_MODELS = ("svm", "mlp", "dense_net")


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_predictions")


def unique_predictions(preds: DataFrame) -> DataFrame:
    """Each (model, example_id) row once: repeated rows are identical copies,
    so a hash distinct over the scored columns removes them."""
    return preds.select("model", "example_id", "prediction", "label").distinct()


def as_class_ids(preds: DataFrame) -> DataFrame:
    """Scored rows with int class ids; rows without a prediction left out."""
    return preds.where(F.col("prediction").isNotNull()).select(
        "model", F.col("label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: rows, correct, accuracy and accuracy in percent (a NULL
    prediction counts as wrong)."""
    preds = unique_predictions(_predictions(spark, data_dir))
    return accuracy(preds, by="model", percent=True).select("model", "rows", "correct", "accuracy", "accuracy_percent")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the count of every (true, predicted) cell over the model's
    class grid, zero cells included."""
    cls = as_class_ids(unique_predictions(_predictions(spark, data_dir)))
    return confusion_cells(cls, by="model").select("model", "label", "prediction", "rows")


def confusion_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's confusion matrix with a row per true class and the columns
    ``p0`` to ``p10`` and ``p_other`` of predicted classes; prints its accuracy."""
    cells = confusion_matrix(spark, data_dir)
    hits = F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0))
    for r in cells.groupBy("model").agg((100.0 * hits / F.sum("rows")).alias("percent")).orderBy("model").toLocalIterator():
        print(f"{r['model']}: accuracy {r['percent']:.2f} %")
    shown = range(11)
    count = lambda chosen: F.sum(F.when(chosen, F.col("rows")).otherwise(0))
    return cells.groupBy("model", "label").agg(
        *[count(F.col("prediction") == k).alias(f"p{k}") for k in shown], count(~F.col("prediction").isin(*shown)).alias("p_other")
    )


def compare_flower_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of svm, mlp and dense_net on the examples all three scored."""
    preds = unique_predictions(_predictions(spark, data_dir))
    return compare_models(preds, FLOWER_MODELS)


def prediction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with prediction and label as int class ids (fraction dropped,
    NULL kept)."""
    preds = _predictions(spark, data_dir)
    return preds.select(
        "model", "example_id", F.col("prediction").cast("int").alias("prediction"), F.col("label").cast("int").alias("label")
    )


def export_predictions(preds: DataFrame, base: str, single_file: bool = False) -> DataFrame:
    """Write one ``<base>/<model>`` CSV folder per model (header
    prediction,label; existing output replaced) and return rows per model."""
    names = preds.where(F.col("model").isNotNull()).select("model").distinct()
    # One write per model lets Spark replace each model's earlier folder.
    for (name,) in names.orderBy("model").collect():
        sink_predictions(preds.where(F.col("model") == name), f"{base}/{name}", single_file=single_file)
    return preds.groupBy("model").agg(F.count(F.lit(1)).alias("rows"))


def export_prediction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """Every stored row, repeated rows included, written per model."""
    base = output_dir or fresh_dir(spark, "prediction-files")
    return export_predictions(_predictions(spark, data_dir), base, single_file)


def confusion(scored: DataFrame) -> DataFrame:
    """Confusion cells per model over its class grid."""
    return confusion_cells(scored, by="model")


def prediction_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Classification report per model from written prediction files.

    Scored rows (repeated rows once, NULL predictions left out) are written
    in one pass with a folder per model and read back, accuracy is printed
    side by side, the confusion matrix of each model is written next to the
    files, and the per-class report is returned.
    """
    base = output_dir or fresh_dir(spark, "prediction-report")
    scored = unique_predictions(_predictions(spark, data_dir)).where(F.col("prediction").isNotNull())
    scored.select("model", "prediction", "label").write.mode("overwrite").partitionBy("model").option("header", True).csv(f"{base}/files")
    back = scan_predictions(spark, f"{base}/files", schema="prediction double, label double, model string")
    confusion(back).write.mode("overwrite").parquet(f"{base}/confusion")
    # The report reads the cells several times: use the written table.
    cells = spark.read.parquet(f"{base}/confusion")
    for r in accuracy(back, by="model").orderBy("model").collect():
        print(f"{r['model']}: accuracy {r['accuracy']:.4f} over {r['rows']} rows")
    return classification_report(cells, by="model").select(
        "model", "row_kind", "class", "precision", "recall", "f1", "support"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  DuckDB rounds when casting a double to an int, so
# the class ids are truncated first.
# ---------------------------------------------------------------------------

PREDICTION_ACCURACY_SQL = """
WITH p AS (SELECT DISTINCT * FROM model_predictions)
SELECT model, count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) AS accuracy,
       100.0 * (count(*) FILTER (WHERE prediction = label))::DOUBLE / count(*) AS accuracy_percent
FROM p GROUP BY model
"""

_CELLS_CTE = """
WITH p AS (SELECT DISTINCT * FROM model_predictions WHERE prediction IS NOT NULL),
c AS (SELECT model, CAST(trunc(label) AS INTEGER) AS label, CAST(trunc(prediction) AS INTEGER) AS prediction FROM p),
cls AS (SELECT DISTINCT model, label AS k FROM c UNION SELECT DISTINCT model, prediction AS k FROM c),
counts AS (SELECT model, label, prediction, count(*) AS rows FROM c GROUP BY ALL),
cells AS (
  SELECT a.model, a.k AS label, b.k AS prediction, coalesce(counts.rows, 0) AS rows
  FROM cls a JOIN cls b USING (model)
  LEFT JOIN counts ON counts.model = a.model AND counts.label = a.k AND counts.prediction = b.k
)
"""

CONFUSION_MATRIX_SQL = _CELLS_CTE + "SELECT model, label, prediction, rows FROM cells"

PREDICTION_REPORT_SQL = _CELLS_CTE + """
, per AS (
  SELECT model, k AS class,
         (SELECT coalesce(sum(rows), 0) FROM cells x WHERE x.model = cls.model AND x.label = cls.k AND x.prediction = cls.k) AS tp,
         (SELECT coalesce(sum(rows), 0) FROM cells x WHERE x.model = cls.model AND x.label = cls.k) AS support,
         (SELECT coalesce(sum(rows), 0) FROM cells x WHERE x.model = cls.model AND x.prediction = cls.k) AS predicted
  FROM cls
), m AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp::DOUBLE / predicted ELSE 0.0 END AS precision,
            CASE WHEN support > 0 THEN tp::DOUBLE / support ELSE 0.0 END AS recall
  FROM per
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m
)
SELECT model, 'class' AS row_kind, class, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model, 'accuracy', NULL, sum(tp)::DOUBLE / sum(support), sum(tp)::DOUBLE / sum(support),
       sum(tp)::DOUBLE / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY model
UNION ALL
SELECT model, 'macro avg', NULL, avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY model
UNION ALL
SELECT model, 'weighted avg', NULL, sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY model
"""

CONFUSION_MATRIX_WIDE_SQL = _CELLS_CTE + f"""
SELECT model, label, {", ".join(f"CAST(sum(rows) FILTER (WHERE prediction = {k}) AS BIGINT) AS p{k}_" for k in range(11))},
       CAST(sum(rows) FILTER (WHERE prediction NOT BETWEEN 0 AND 10) AS BIGINT) AS p_other_
FROM cells GROUP BY model, label
"""
CONFUSION_MATRIX_WIDE_SQL = f"""
SELECT model, label, {", ".join(f"coalesce(p{k}_, 0) AS p{k}" for k in range(11))}, coalesce(p_other_, 0) AS p_other
FROM ({CONFUSION_MATRIX_WIDE_SQL})
"""

COMPARE_MODELS_SQL = """
WITH p AS (SELECT DISTINCT * FROM model_predictions WHERE model IN ('svm', 'mlp', 'dense_net') AND prediction IS NOT NULL),
e AS (
  SELECT example_id,
         max(CASE WHEN model = 'svm' THEN CASE WHEN prediction = label THEN 1 ELSE 0 END END) AS svm,
         max(CASE WHEN model = 'mlp' THEN CASE WHEN prediction = label THEN 1 ELSE 0 END END) AS mlp,
         max(CASE WHEN model = 'dense_net' THEN CASE WHEN prediction = label THEN 1 ELSE 0 END END) AS dense_net
  FROM p GROUP BY example_id
),
s AS (
  SELECT count(*) AS examples, avg(svm) AS svm_accuracy, avg(mlp) AS mlp_accuracy, avg(dense_net) AS dense_net_accuracy
  FROM e WHERE svm IS NOT NULL AND mlp IS NOT NULL AND dense_net IS NOT NULL
)
SELECT *, CASE WHEN dense_net_accuracy >= mlp_accuracy AND dense_net_accuracy >= svm_accuracy THEN 'dense_net'
               WHEN mlp_accuracy >= svm_accuracy THEN 'mlp' ELSE 'svm' END AS best_model
FROM s
"""

PREDICTION_IDS_SQL = """
SELECT model, example_id, CAST(trunc(prediction) AS INTEGER) AS prediction, CAST(trunc(label) AS INTEGER) AS label
FROM model_predictions
"""

EXPORT_PREDICTION_FILES_SQL = "SELECT model, count(*) AS rows FROM model_predictions GROUP BY model"
