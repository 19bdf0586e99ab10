"""Tuning, naming and ROC jobs on the flowers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilth.operators.classifiers import cross_validate, fit_linear_svm
from tilth.plans import flowers


def test_every_row_is_scored_without_its_own_fold(spark):
    """Made-up rows whose label follows the fold: a model that had seen a row's fold would know its label."""
    rng = np.random.default_rng(1)
    rows = [([float(f), float(rng.normal())], float(f == 2), f) for f in range(3) for _ in range(40)]
    train = spark.createDataFrame(rows, "features array<double>, label double, fold int").cache()
    seen = []

    def fit(part):
        seen.append({r.fold for r in part.select("fold").distinct().collect()})
        return fit_linear_svm(part, reg=0.01)

    found = cross_validate(train, "fold", {"a": fit}, parallelism=1)
    assert seen == [{1, 2}, {0, 2}, {0, 1}]
    # Without fold 2 there is one label only, so none of its rows can be right.
    assert found["a"][0] == 120 and found["a"][1] <= 80


def test_tuning_saves_and_tests_the_chosen_model(spark, sf_dir, scratch):
    from pyspark.ml.classification import OneVsRestModel

    rows = flowers.flower_svm_tuning(spark, sf_dir, f"{scratch}/model").collect()
    data, _ = flowers.prepared_flowers(spark, sf_dir)
    n_train = data.where("part = 'train'").count()
    assert [(r.regularisation, r.scored) for r in rows] == [(0.01, n_train), (0.1, n_train), (1.0, n_train)]
    (best,) = [r for r in rows if r.best]
    assert best.cv_accuracy == max(r.cv_accuracy for r in rows) >= 0.85 and best.test_accuracy >= 0.85
    assert all(r.test_accuracy is None for r in rows if not r.best)
    assert len(OneVsRestModel.load(f"{scratch}/model").models) == 3


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_unlabelled_flowers_are_named(spark, request, tables, capsys):
    place = request.getfixturevalue(tables)
    named = flowers.flower_species_for_unlabelled(spark, place).toPandas()
    samples = spark.read.parquet(f"{place}/flower_samples.parquet").where("species is null").dropDuplicates(["sample_id"])
    whole = samples.dropna(subset=list(flowers.MEASUREMENTS)).toPandas().set_index("sample_id")
    assert sorted(named.sample_id) == sorted(whole.index)
    assert named.probability.between(1 / 3, 1).all()
    if tables == "sf_dir":
        short = named.sample_id.map(whole.petal_length) < 2.5
        assert ((named.species == "aurea") == short).mean() >= 0.9
        assert float(capsys.readouterr().out.rsplit(" ", 1)[1]) >= 0.85


def test_curves_end_with_all_held_out_rows(spark, sf_dir):
    curves = flowers.flower_roc_curves(spark, sf_dir).toPandas()
    data, _ = flowers.prepared_flowers(spark, sf_dir)
    held_out = data.where(F.col("part") == "test").count()
    assert len(curves.groupby(["model", "species"])) == 6
    for (model, _), own in curves.groupby(["model", "species"]):
        own = own.sort_values("threshold", ascending=False)
        last = own.iloc[-1]
        assert last.true_positives + last.false_positives == held_out
        area = np.trapezoid(np.r_[0, own.true_positives] / last.true_positives, np.r_[0, own.false_positives] / last.false_positives)
        assert own.auc.nunique() == 1 and own.auc.iloc[0] == pytest.approx(area)
        assert model == "svm" or own.auc.iloc[0] >= 0.9
