import math
import re
import threading

import numpy as np
from tilth.plans import flower_network as N
from tilth.sources.training_logs import epoch_rows, scan_training_logs


def test_sharded_job_learns_and_logs(spark, sf_dir, scratch):
    hist = N.fit_dense_net_sharded(spark, sf_dir, output_dir=f"{scratch}/run").orderBy("epoch").collect()
    assert [r.epoch for r in hist] == list(range(1, 51))
    assert all(math.isfinite(r.loss) and r.loss >= 0 for r in hist)
    assert hist[-1].accuracy >= 0.8
    lines = scan_training_logs(spark, f"{scratch}/run/log")
    back = epoch_rows(lines, run="run").orderBy("epoch").collect()
    assert [r.epoch for r in back] == list(range(1, 51))
    assert abs(back[-1].loss - hist[-1].loss) < 1e-4
    first = {r.line_no: r.value for r in lines.collect()}
    assert first[1].startswith("Final Test Loss: ") and first[3] == "Epoch\tLoss\tAccuracy"


def test_job_and_resume(spark, sf_dir, small_dir, scratch):
    hist = N.flower_dense_net_job(spark, sf_dir, output_dir=f"{scratch}/log").orderBy("epoch").collect()
    assert [r.epoch for r in hist] == list(range(1, 51))
    assert all(math.isfinite(r.loss) and r.loss >= 0 for r in hist)
    assert hist[-1].accuracy >= 0.8
    resumed = N.resume_dense_net_training(spark, small_dir, stop_after=3).orderBy("epoch").collect()
    assert [r.epoch for r in resumed] == list(range(1, 51))
    assert {r.run for r in resumed if r.epoch <= 3} == {"first"} and {r.run for r in resumed if r.epoch > 3} == {"resumed"}
    assert all(math.isfinite(r.loss) for r in resumed)


def test_resumed_run_uses_the_prepared_flowers(spark, small_dir, monkeypatch):
    prepared = []

    def prepare(*args, whole=N.network_data):
        prepared.append(args)
        return whole(*args)

    monkeypatch.setattr(N, "network_data", prepare)
    monkeypatch.setattr(N, "EPOCHS", 2)
    rows = N.resume_dense_net_training(spark, small_dir, stop_after=1).orderBy("epoch").collect()
    assert [r.run for r in rows] == ["first", "resumed"] and len(prepared) == 1


def test_trained_network_scores_flowers(spark, sf_dir):
    rows = N.score_dense_net_trained(spark, sf_dir).collect()
    test = [r for r in rows if r.part == "test"]
    assert len(rows) == N.network_data(spark, sf_dir).count() and 0 < len(test) < len(rows)
    assert sum(r.prediction == r.label for r in test) >= 0.8 * len(test)
    assert all(r.prediction == r.logits.index(max(r.logits)) for r in rows)
