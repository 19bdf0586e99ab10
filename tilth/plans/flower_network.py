"""Flower network jobs: train the 4-5-4-3 ReLU network with Adam on the
labelled flowers, record per-epoch training loss and held-out accuracy, and
write the run's result file.

Labels are the species' alphabetical index; the held-out part is the exact
stratified 20 %.  Each epoch's training loss is the mean of its batch losses
(each taken before its update) weighted by batch size.  Held-out accuracy of
every epoch is computed after training in one pass that scores the test rows
under all epochs' weights.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.operators import network_kernels as K
from tilth.operators.dense import score_dense
from tilth.operators.features import apply_index, assemble_features, index_labels, stratified_split
from tilth.operators.networks import InputSpec, TrainConfig, evaluate_many, fit_sharded, load_params, save_params
from tilth.plans.flowers import MEASUREMENTS, labelled_flowers
from tilth.session import fresh_dir, read_table
from tilth.sources.training_logs import sink_training_logs

SEED = 42
DENSE_NET = K.dense_stack((4, 5, 4, 3))
FEATURES = InputSpec("features", kind="features", dtype="float64")
EPOCHS = 50


def network_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """(sample_id, features, label, part): alphabetical labels and the exact
    stratified 80/20 split."""
    flowers = labelled_flowers(read_table(spark, data_dir, "flower_samples"))
    labelled = apply_index(flowers, index_labels(flowers, "species", "alphabetAsc"), "species", "label", "int")
    split = stratified_split(labelled, "sample_id", "label", 0.2, SEED)
    return split.select("sample_id", assemble_features(MEASUREMENTS).alias("features"), "label", "part")


def dense_config(shards: int, epochs: int = EPOCHS, first_epoch: int = 1) -> TrainConfig:
    return TrainConfig(
        layers=DENSE_NET,
        inputs=FEATURES,
        id_col="sample_id",
        label_col="label",
        epochs=epochs,
        batch_size=16,
        lr=0.01,
        shards=shards,
        seed=SEED,
        loss_weighting="sample",
        first_epoch=first_epoch,
    )


def train_dense(spark: SparkSession, data_dir: str, cfg: TrainConfig):
    """:func:`train_on` the stored flowers."""
    data = network_data(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return train_on(data, cfg)
    finally:
        data.unpersist()


def train_on(data: DataFrame, cfg: TrainConfig, init: np.ndarray | None = None):
    """Train on :func:`network_data` and return (result, history rows with accuracy,
    final test loss and accuracy)."""
    snapshots: dict[int, np.ndarray] = {}
    epoch_iter = iter(range(cfg.first_epoch, cfg.first_epoch + cfg.epochs))

    def keep(params: np.ndarray) -> float:
        snapshots[next(epoch_iter)] = params.copy()
        return float("nan")

    result = fit_sharded(data.where(F.col("part") == "train"), cfg, init=init, evaluate=keep)
    scores = evaluate_many(data.where(F.col("part") == "test"), cfg.layers, snapshots, cfg.inputs)
    history = []
    for h in result.history:
        rows, correct, _ = scores.get(h["epoch"], (0, 0, 0.0))
        history.append((h["epoch"], h["loss"], correct / rows if rows else float("nan")))
    last = max(scores)
    rows, correct, loss_sum = scores[last]
    finals = (loss_sum / rows, correct / rows) if rows else (float("nan"), float("nan"))
    return result, history, finals


def write_result_file(spark: SparkSession, history, finals, path: str, run: str) -> None:
    """The run's result file: final test loss and accuracy, a header, then one
    tab-separated line per epoch with four decimals."""
    hist = spark.createDataFrame([(run, *h) for h in history], "run string, epoch int, loss double, accuracy double")
    fin = spark.createDataFrame([(run, *finals)], "run string, final_loss double, final_accuracy double")
    sink_training_logs(hist, fin, path)


def _history_frame(spark: SparkSession, history) -> DataFrame:
    return spark.createDataFrame(history, "epoch int, loss double, accuracy double")


def flower_dense_net_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 4) -> DataFrame:
    """Train over ``shards`` tasks, averaging each epoch; print the final
    test metrics and write the result file; returns the epoch history."""
    result, history, finals = train_dense(spark, data_dir, dense_config(shards=shards))
    print(f"Final Test Loss: {finals[0]:.4f}")
    print(f"Final Test Accuracy: {finals[1]:.4f}")
    write_result_file(spark, history, finals, output_dir or fresh_dir(spark, "flower-dense-net-log"), "flower_dense_net")
    return _history_frame(spark, history)


def fit_dense_net_sharded(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Data-parallel training over four shards, averaging the model each
    epoch; saves the final weights and writes the result file."""
    base = output_dir or fresh_dir(spark, "flower-dense-net-sharded")
    result, history, finals = train_dense(spark, data_dir, dense_config(shards=4))
    save_params(spark, result.params, f"{base}/weights")
    write_result_file(spark, history, finals, f"{base}/log", "flower_dense_net_sharded")
    return _history_frame(spark, history)


def resume_dense_net_training(spark: SparkSession, data_dir: str, stop_after: int = 25, shards: int = 4) -> DataFrame:
    """The training of :func:`flower_dense_net_job`,
    stopped after ``stop_after`` epochs with the weights saved, then restarted
    from the saved weights with a fresh optimiser and continued to epoch 50;
    the history notes which run each epoch came from."""
    path = fresh_dir(spark, "flower-dense-net-resume")
    data = network_data(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first, h1, _ = train_on(data, dense_config(shards, epochs=stop_after))
        save_params(spark, first.params, path)
        _, h2, _ = train_on(data, dense_config(shards, epochs=EPOCHS - stop_after, first_epoch=stop_after + 1), init=load_params(spark, path))
    finally:
        data.unpersist()
    rows = [(*h, "first") for h in h1] + [(*h, "resumed") for h in h2]
    return spark.createDataFrame(rows, "epoch int, loss double, accuracy double, run string")


def score_dense_net_trained(spark: SparkSession, data_dir: str, model_dir: str | None = None, shards: int = 4) -> DataFrame:
    """Train as :func:`flower_dense_net_job` does, save the weights, load them back
    and score every labelled flower; prints the metrics of the held-out rows."""
    path = model_dir or fresh_dir(spark, "flower-dense-net-weights")
    result, _, (loss, accuracy) = train_dense(spark, data_dir, dense_config(shards=shards))
    save_params(spark, result.params, path)
    print(f"Test accuracy: {accuracy:.4f}, cross-entropy: {loss:.4f}")
    inputs = [F.col("features")[i].alias(c) for i, c in enumerate(MEASUREMENTS)]
    flowers = network_data(spark, data_dir).select("sample_id", "part", "label", *inputs)
    scored = score_dense(flowers, MEASUREMENTS, load_params(spark, path).tolist())
    return scored.select("sample_id", "part", "label", "logits", "prediction")
