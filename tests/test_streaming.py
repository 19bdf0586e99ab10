"""Streaming jobs on small landing folders built by the tests."""

import datetime as dt

import pytest

from tilth.streaming import json_files, predictions, training
from tilth.streaming.common import wait_all


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(path)


def test_json_stream_with_corrupt_file_and_restart(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    t = dt.datetime(2024, 1, 1)
    # Made-up export files for the test; file 2 is cut off mid-way.
    first = [
        (1, "a.json", '[{"Name": "Ann", "Gender": "Female", "Salary": "1,000"}]', t),
        (2, "b.json", '[{"Name": "Bob", "Gen', t),
    ]
    _land(spark, first, json_files.STAFF_FILES_SCHEMA, landing)
    wait_all([json_files.start_records_stream(spark, landing, out)])
    second = [(3, "c.json", '[{"Name": "Cy", "Salary": 5}, {"Name": "Di"}]', t)]
    _land(spark, second, json_files.STAFF_FILES_SCHEMA, landing)
    wait_all([json_files.start_records_stream(spark, landing, out)])
    wait_all([json_files.start_records_stream(spark, landing, out)])
    recs = sorted((r.file_id, r.position, r.Name, r.Salary) for r in json_files.records(spark, out).collect())
    assert recs == [(1, 0, "Ann", "1,000"), (3, 0, "Cy", "5"), (3, 1, "Di", None)]
    assert [(r.file_id, r.path) for r in json_files.corrupt_files(spark, out).collect()] == [(2, "b.json")]


def test_epoch_loss_stream_late_and_repeated(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    t = dt.datetime(2024, 1, 1)
    _land(spark, [(1, 1, 0, 0, 16, 1.0, t), (1, 1, 0, 1, 8, 4.0, t)], training.BATCH_LOSSES_SCHEMA, landing)
    wait_all([training.start_epoch_loss_stream(spark, landing, out)])
    # A repeated delivery and a late batch of the same epoch.
    _land(spark, [(1, 1, 0, 1, 8, 4.0, t), (1, 1, 1, 0, 16, 2.0, t)], training.BATCH_LOSSES_SCHEMA, landing)
    wait_all([training.start_epoch_loss_stream(spark, landing, out)])
    row = training.epoch_losses(spark, out).first()
    assert (row.batches, row.examples) == (3, 40)
    assert row.loss_by_sample == pytest.approx((16 * 1.0 + 8 * 4.0 + 16 * 2.0) / 40)


def test_accuracy_stream_ignores_repeats(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    t = dt.datetime(2024, 1, 1)
    rows = [("svm", 1, 1.0, 1.0, t), ("svm", 2, None, 0.0, t), ("svm", 1, 1.0, 1.0, t), ("mlp", 1, 2.0, 1.0, t)]
    _land(spark, rows, predictions.PREDICTIONS_SCHEMA, landing)
    wait_all([predictions.start_accuracy_stream(spark, landing, out)])
    got = {r.model: (r.rows, r.correct, r.accuracy) for r in predictions.running_accuracy(spark, out).collect()}
    assert got == {"svm": (2, 1, 0.5), "mlp": (1, 0, 0.0)}
