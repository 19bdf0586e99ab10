import math

import pytest

from oracle import assert_same_rows
from tilth.operators.metrics import epoch_history
from tilth.plans import training as T
from tilth.sources.training_logs import epoch_rows, scan_training_logs, sink_training_logs


def test_epoch_history(spark, sf_dir):
    assert_same_rows(T.epoch_history(spark, sf_dir), sf_dir, T.EPOCH_HISTORY_SQL)


def test_epoch_history_odd(spark, odd_dir):
    assert_same_rows(T.epoch_history(spark, odd_dir), odd_dir, T.EPOCH_HISTORY_SQL)


def test_readback(spark, sf_dir):
    assert_same_rows(T.training_log_readback(spark, sf_dir), sf_dir, T.TRAINING_LOG_READBACK_SQL)


def test_final_metrics(spark, sf_dir):
    df = T.run_final_metrics(spark, sf_dir)
    assert_same_rows(df, sf_dir, T.RUN_FINAL_METRICS_SQL)
    assert df.where("isnan(final_loss)").count() > 0


def test_with_accuracy(spark, sf_dir):
    assert_same_rows(T.epoch_history_with_accuracy(spark, sf_dir), sf_dir, T.EPOCH_HISTORY_WITH_ACCURACY_SQL)


def test_sample_and_batch_weighting(spark):
    df = spark.createDataFrame([(1, 1, 16, 1.0), (1, 1, 8, 4.0)], "run_id long, epoch int, n int, loss double")
    r = epoch_history(df).first()
    assert r.loss_by_sample == pytest.approx(2.0) and r.loss_by_batch == pytest.approx(2.5)


def test_bad_epoch_line_fails(spark):
    lines = [(1, 1, "Final Test Loss: 0.5"), (1, 2, "Final Test Accuracy: 0.9"), (1, 3, "Epoch\tLoss\tAccuracy"),
             (1, 4, "1\t0.5\t0.9"), (1, 5, "note\ttwo"), (1, 6, "a\tb\tc")]
    df = spark.createDataFrame(lines, "run_id long, line_no int, value string")
    with pytest.raises(Exception, match="not a numeric epoch line"):
        epoch_rows(df).collect()
    with pytest.raises(Exception, match="not a numeric epoch line"):
        epoch_rows(df).count()
    ok = epoch_rows(df.where("line_no < 6")).collect()
    assert [(r.epoch, r.loss, r.accuracy) for r in ok] == [(1, 0.5, 0.9)]


def test_log_round_trip(spark, scratch):
    hist = spark.createDataFrame(
        [("r1", e, 1.0 / e, 0.5 + e / 100) for e in range(1, 4)] + [("r2", 1, float("nan"), 0.03125)],
        "run string, epoch int, loss double, accuracy double",
    )
    finals = spark.createDataFrame([("r1", 0.1234, 0.9667), ("r2", float("nan"), 0.0)], "run string, final_loss double, final_accuracy double")
    path = f"{scratch}/logs"
    sink_training_logs(hist, finals, path)
    lines = scan_training_logs(spark, path)
    got = {(r.run, r.line_no): r.value for r in lines.collect()}
    assert got[("r1", 1)] == "Final Test Loss: 0.1234"
    assert got[("r1", 3)] == "Epoch\tLoss\tAccuracy"
    assert got[("r1", 4)] == "1\t1.0000\t0.5100"
    assert got[("r2", 4)] == "1\tnan\t0.0312"
    back = epoch_rows(lines, run="run").collect()
    assert len(back) == 4
    assert any(math.isnan(r.loss) for r in back)
