"""Linear SVM and perceptron classifiers on MLlib.

Both fit with tree aggregation over the cached training rows: only
model-sized gradients travel to the driver, never example rows.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (
    LinearSVC,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    OneVsRest,
    OneVsRestModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType


def with_vector(df: DataFrame, features: str = "features", out: str = "features_vec") -> DataFrame:
    """Add the MLlib vector form of an array feature column."""
    return df.withColumn(out, array_to_vector(F.col(features)))


@dataclass
class LinearSvmModel:
    """One-vs-rest linear SVM: per class an intercept and coefficients on the
    original feature scale; the class with the largest margin wins."""

    model: OneVsRestModel
    features: str = "features"

    def coefficients(self, spark) -> DataFrame:
        rows = [
            (float(i), float(m.intercept), [float(x) for x in m.coefficients.toArray()])
            for i, m in enumerate(self.model.models)
        ]
        schema = StructType(
            [
                StructField("label", DoubleType(), False),
                StructField("intercept", DoubleType(), False),
                StructField("coefficients", ArrayType(DoubleType(), False), False),
            ]
        )
        return spark.createDataFrame(rows, schema)

    def scores(self) -> Column:
        """The margin of each class, as an array in order of the class ids.

        The margins are native expressions over the array features, so scoring
        stays inside code-generated stages.
        """
        margins = []
        for m in self.model.models:
            w = [float(x) for x in m.coefficients.toArray()]
            margin = F.lit(float(m.intercept))
            for j, wj in enumerate(w):
                margin = margin + F.lit(wj) * F.col(self.features)[j]
            margins.append(margin)
        return F.array(*margins)

    def predicted(self) -> Column:
        """The class id (double) with the largest margin."""
        return (F.array_position(self.scores(), F.array_max(self.scores())) - 1).cast("double")

    def transform(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        """Append the predicted class id."""
        return df.withColumn(prediction, self.predicted())

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)


def fit_linear_svm(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    max_iter: int = 10,
    reg: float = 0.1,
    parallelism: int = 4,
) -> LinearSvmModel:
    """One hinge-loss, L2-regularised linear classifier per class against the
    rest, on standardised features with an intercept.  Up to ``parallelism``
    per-class fits run as concurrent jobs over the same cached input."""
    data = with_vector(train.select(features, label), features, "__vec")
    svc = LinearSVC(maxIter=max_iter, regParam=reg, featuresCol="__vec", labelCol=label)
    ovr = OneVsRest(classifier=svc, featuresCol="__vec", labelCol=label, parallelism=parallelism)
    return LinearSvmModel(ovr.fit(data), features)


def cross_validate(
    train: DataFrame,
    fold_col: str,
    fits: Mapping[Hashable, Callable[[DataFrame], LinearSvmModel]],
    label: str = "label",
    parallelism: int = 4,
) -> dict[Hashable, tuple[int, int]]:
    """For each way of fitting: how many rows were scored, and how many rightly.

    Every row is scored once for each of them, by the model fitted on the other
    folds.  ``train`` should be cached: every fit passes over it many times, and all
    models score it together in one more pass.
    """
    folds = [r[0] for r in train.select(fold_col).distinct().orderBy(fold_col).collect()]
    tasks = [(name, fold) for name in fits for fold in folds]
    with ThreadPoolExecutor(parallelism) as pool:
        models = dict(zip(tasks, pool.map(lambda t: fits[t[0]](train.where(F.col(fold_col) != t[1])), tasks)))
    right = []
    for name in fits:
        own = F.coalesce(*[F.when(F.col(fold_col) == fold, models[name, fold].predicted()) for fold in folds])
        right.append(F.count_if(own == F.col(label)))
    rows, *counts = train.agg(F.count(F.lit(1)), *right).first()
    return {name: (rows, n) for name, n in zip(fits, counts)}


@dataclass
class PerceptronModel:
    """Sigmoid perceptron with a softmax output layer."""

    model: MultilayerPerceptronClassificationModel
    features: str = "features"

    @property
    def layers(self) -> list[int]:
        return [int(x) for x in self.model.getLayers()]

    def weights_table(self, spark) -> DataFrame:
        schema = StructType(
            [
                StructField("layers", ArrayType(IntegerType(), False), False),
                StructField("weights", ArrayType(DoubleType(), False), False),
            ]
        )
        return spark.createDataFrame([(self.layers, [float(x) for x in self.model.weights.toArray()])], schema)

    def transform(self, df: DataFrame, prediction: str = "prediction", probabilities: str | None = None) -> DataFrame:
        """Append the predicted class id, and on request the probability of each
        class as an array in order of the class ids."""
        named = self.model.setFeaturesCol("__vec").setPredictionCol("__pred").setProbabilityCol("__prob")
        more = [vector_to_array("__prob").alias(probabilities)] if probabilities else []
        return named.transform(with_vector(df, self.features, "__vec")).select(*df.columns, F.col("__pred").alias(prediction), *more)

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)


def fit_mlp(
    train: DataFrame,
    classes: int,
    n_features: int,
    features: str = "features",
    label: str = "label",
    hidden: Sequence[int] = (5,),
    max_iter: int = 100,
    block_size: int = 128,
    seed: int = 42,
) -> PerceptronModel:
    """Perceptron with layers ``[n_features, *hidden, classes]`` trained
    full-batch with L-BFGS."""
    data = with_vector(train.select(features, label), features, "__vec")
    mlp = MultilayerPerceptronClassifier(
        layers=[n_features, *hidden, classes],
        maxIter=max_iter,
        blockSize=block_size,
        seed=seed,
        featuresCol="__vec",
        labelCol=label,
    )
    return PerceptronModel(mlp.fit(data), features)


def score_classifier(model: LinearSvmModel | PerceptronModel, df: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Append the predicted class id (double) of a fitted SVM or perceptron."""
    return model.transform(df, prediction)
