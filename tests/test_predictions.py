import pytest

from oracle import assert_same_rows
from tilth.operators.metrics import classification_report, confusion_cells
from tilth.plans import predictions as P
from tilth.sources.csv import scan_predictions


def test_accuracy(spark, sf_dir):
    assert_same_rows(P.prediction_accuracy(spark, sf_dir), sf_dir, P.PREDICTION_ACCURACY_SQL)


def test_confusion_matrix(spark, sf_dir):
    df = P.confusion_matrix(spark, sf_dir)
    assert_same_rows(df, sf_dir, P.CONFUSION_MATRIX_SQL)


def test_wide_confusion_matrix(spark, sf_dir):
    assert_same_rows(P.confusion_matrix_wide(spark, sf_dir), sf_dir, P.CONFUSION_MATRIX_WIDE_SQL)


def test_compare_models(spark, sf_dir):
    assert_same_rows(P.compare_flower_models(spark, sf_dir), sf_dir, P.COMPARE_MODELS_SQL)


def test_prediction_ids(spark, sf_dir):
    assert_same_rows(P.prediction_ids(spark, sf_dir), sf_dir, P.PREDICTION_IDS_SQL)


def test_report_matches_sql(spark, sf_dir, scratch):
    df = P.prediction_report_job(spark, sf_dir, output_dir=f"{scratch}/rep")
    assert_same_rows(df, sf_dir, P.PREDICTION_REPORT_SQL)
    assert spark.read.parquet(f"{scratch}/rep/confusion").count() > 0


def test_export_round_trip(spark, sf_dir, scratch):
    base = f"{scratch}/exp"
    counts = {r.model: r.rows for r in P.export_prediction_files(spark, sf_dir, output_dir=base).collect()}
    raw = spark.read.parquet(f"{sf_dir}/model_predictions.parquet")
    for model, n in counts.items():
        back = spark.read.option("header", True).csv(f"{base}/{model}")
        assert back.columns == ["prediction", "label"]
        got = sorted((r.prediction, r.label) for r in back.selectExpr("cast(prediction as double) prediction", "cast(label as double) label").collect())
        want = sorted((r.prediction, r.label) for r in raw.where(f"model = '{model}'").select("prediction", "label").collect())
        assert len(got) == n
        assert [(p, l) for p, l in got] == [(p, l) for p, l in want] or sorted(map(str, got)) == sorted(map(str, want))
    # Writing again replaces the folders.
    P.export_prediction_files(spark, sf_dir, output_dir=base, single_file=True)
    assert len([f for f in __import__("os").listdir(f"{base}/svm") if f.endswith(".csv")]) == 1


def test_scan_predictions_by_position(spark, scratch):
    path = f"{scratch}/p.csv"
    with open(path, "w") as fh:
        fh.write("p,l\n1.0,2.0\n")
    row = scan_predictions(spark, path).first()
    assert (row.prediction, row.label) == (1, 2)


def test_report_small_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 2), (1, 0)], "label int, prediction int")
    rep = {(r.row_kind, r["class"]): r for r in classification_report(confusion_cells(df)).collect()}
    assert [rep[("class", c)].f1 for c in (0, 1, 2)] == [pytest.approx(0.5), 0.0, 0.0]
    assert rep[("macro avg", None)].f1 == pytest.approx(1 / 6)
    assert rep[("weighted avg", None)].f1 == pytest.approx(1 / 3)
    cells = confusion_cells(df).collect()
    assert len(cells) == 9 and sum(r.rows for r in cells) == 3
