"""Evaluation: accuracy, confusion matrices, classification reports, model
comparison, silhouette inputs, cross-entropy and epoch histories.

Every metric is a grouped aggregate over the scored rows followed by
arithmetic on class-sized tables, so nothing example-sized leaves the
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.arrays import logsumexp


def _list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def correct_flag(prediction: str = "prediction", label: str = "label") -> Column:
    """1 when the prediction equals the label; a NULL prediction counts as wrong."""
    return F.when(F.col(prediction) == F.col(label), F.lit(1)).otherwise(F.lit(0))


def accuracy(
    df: DataFrame,
    by: str | Sequence[str] = (),
    prediction: str = "prediction",
    label: str = "label",
    percent: bool = False,
) -> DataFrame:
    """rows, correct and the share correct, overall or per group."""
    aggs = [F.count(F.lit(1)).alias("rows"), F.sum(correct_flag(prediction, label)).cast("long").alias("correct")]
    keys = _list(by)
    out = (df.groupBy(*keys) if keys else df.groupBy()).agg(*aggs)
    out = out.withColumn("accuracy", F.col("correct") / F.col("rows"))
    if percent:
        out = out.withColumn("accuracy_percent", F.col("accuracy") * 100.0)
    return out


def confusion_cells(
    df: DataFrame, by: str | Sequence[str] = (), prediction: str = "prediction", label: str = "label"
) -> DataFrame:
    """Count per (group, true class, predicted class) over the class grid,
    zero cells included.  A group's classes are the sorted union of its true
    and predicted ids."""
    keys = _list(by)
    counts = df.groupBy(*keys, label, prediction).agg(F.count(F.lit(1)).alias("rows"))
    classes = (
        counts.select(*keys, F.explode(F.array(F.col(label), F.col(prediction))).alias("__c"))
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_set("__c")).alias("__classes"))
    )
    grid = classes.select(*keys, F.explode("__classes").alias(label), F.col("__classes")).select(
        *keys, label, F.explode("__classes").alias(prediction)
    )
    return grid.join(counts, [*keys, label, prediction], "left").select(
        *keys, label, prediction, F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def confusion_matrix_wide(cells: DataFrame, by: str | Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row per true class and one column per predicted class."""
    keys = _list(by)
    return cells.groupBy(*keys, label).pivot(prediction).agg(F.sum("rows")).na.fill(0)


def classification_report(
    cells: DataFrame, by: str | Sequence[str] = (), label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Precision, recall, F1 and support per class from confusion cells, plus
    ``accuracy``, ``macro avg`` and ``weighted avg`` rows per group.

    A zero denominator gives 0; the macro average covers every class in the
    grid, including classes that are only ever predicted.
    """
    keys = _list(by)
    support = cells.groupBy(*keys, F.col(label).alias("class")).agg(F.sum("rows").alias("support"))
    predicted = cells.groupBy(*keys, F.col(prediction).alias("class")).agg(F.sum("rows").alias("predicted"))
    hits = cells.where(F.col(label) == F.col(prediction)).select(*keys, F.col(label).alias("class"), F.col("rows").alias("tp"))
    per_class = support.join(predicted, [*keys, "class"], "full").join(hits, [*keys, "class"], "left")
    per_class = per_class.select(
        *keys,
        "class",
        F.coalesce("tp", F.lit(0)).alias("tp"),
        F.coalesce("predicted", F.lit(0)).alias("predicted"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"),
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per_class = per_class.withColumn("precision", p).withColumn("recall", r)
    per_class = per_class.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") > 0, 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(
            F.lit(0.0)
        ),
    )
    totals = per_class.groupBy(*keys).agg(
        F.sum("tp").alias("__tp"),
        F.sum("support").alias("__n"),
        F.avg("precision").alias("__mp"),
        F.avg("recall").alias("__mr"),
        F.avg("f1").alias("__mf"),
        F.sum(F.col("precision") * F.col("support")).alias("__wp"),
        F.sum(F.col("recall") * F.col("support")).alias("__wr"),
        F.sum(F.col("f1") * F.col("support")).alias("__wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("__tp").cast("double"), F.col("__n")), F.lit(0.0))

    def wavg(c: str) -> Column:
        return F.coalesce(F.try_divide(F.col(c), F.col("__n")), F.lit(0.0))

    summary = totals.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("accuracy").alias("row_kind"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1")),
                F.struct(F.lit("macro avg").alias("row_kind"), F.col("__mp").alias("precision"), F.col("__mr").alias("recall"), F.col("__mf").alias("f1")),
                F.struct(F.lit("weighted avg").alias("row_kind"), wavg("__wp").alias("precision"), wavg("__wr").alias("recall"), wavg("__wf").alias("f1")),
            )
        ).alias("s"),
        F.col("__n").cast("long").alias("support"),
    ).select(*keys, "s.row_kind", F.lit(None).cast("int").alias("class"), "s.precision", "s.recall", "s.f1", "support")
    classes = per_class.select(
        *keys, F.lit("class").alias("row_kind"), F.col("class").cast("int").alias("class"), "precision", "recall", "f1", "support"
    )
    return classes.unionByName(summary)


def compare_models(
    df: DataFrame,
    models: Sequence[str],
    model_col: str = "model",
    example_col: str = "example_id",
    prediction: str = "prediction",
    label: str = "label",
) -> DataFrame:
    """Accuracy of several models side by side on the examples every one of
    them scored with a non-NULL prediction, and the best model (the
    alphabetically first on ties).

    One aggregation by example turns the long table into one row per example
    with a correctness flag per model, then a global aggregate averages them.
    """
    scored = df.where(F.col(model_col).isin(list(models)) & F.col(prediction).isNotNull())
    per_example = scored.groupBy(example_col).agg(
        *[F.max(F.when(F.col(model_col) == m, correct_flag(prediction, label))).alias(m) for m in models]
    )
    present = F.lit(True)
    for m in models:
        present = present & F.col(m).isNotNull()
    complete = per_example.where(present)
    summary = complete.agg(F.count(F.lit(1)).alias("examples"), *[F.avg(m).alias(f"{m}_accuracy") for m in models])
    best = None
    for m in sorted(models, reverse=True):
        beats_all = F.lit(True)
        for other in models:
            if other != m:
                cmp = F.col(f"{m}_accuracy") >= F.col(f"{other}_accuracy") if other > m else F.col(f"{m}_accuracy") > F.col(f"{other}_accuracy")
                beats_all = beats_all & cmp
        best = F.when(beats_all, F.lit(m)) if best is None else F.when(beats_all, F.lit(m)).otherwise(best)
    return summary.withColumn("best_model", best)


def cross_entropy(logits: Column | str, label: Column | str) -> Column:
    """Per-row ``logsumexp(z) - z[label]`` on raw logits, stable for large
    values; average it for the batch loss."""
    z = F.col(logits) if isinstance(logits, str) else logits
    y = F.col(label) if isinstance(label, str) else label
    return logsumexp(z) - F.get(z, y.cast("int"))


def epoch_history(batches: DataFrame, keys: Sequence[str] = ("run_id", "epoch")) -> DataFrame:
    """Per-epoch loss from per-batch records: ``batches``, ``examples``, the
    mean weighted by batch size (``loss_by_sample``) and the plain mean of
    batch losses (``loss_by_batch``).  A NaN loss makes both NaN."""
    return batches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("n").cast("long").alias("examples"),
        (F.sum(F.col("loss") * F.col("n")) / F.sum("n")).alias("loss_by_sample"),
        F.avg("loss").alias("loss_by_batch"),
    )


def confusion_matrix(
    df: DataFrame, by: str | Sequence[str] = (), prediction: str = "prediction", label: str = "label", wide: bool = False
) -> DataFrame:
    """Count per (true, predicted) pair over the class grid, zero cells
    included; ``wide`` pivots predicted classes into columns."""
    cells = confusion_cells(df, by, prediction, label)
    return confusion_matrix_wide(cells, by, label, prediction) if wide else cells


def epoch_history_with_validation(batches: DataFrame, validation: DataFrame, keys: Sequence[str] = ("run_id", "epoch")) -> DataFrame:
    """Per-epoch losses joined with a per-epoch validation table (for example
    held-out accuracy), NULL where an epoch has no validation row."""
    return epoch_history(batches, keys).join(validation, list(keys), "left")
