"""Order statistics per group against plain versions, and the jobs built on them."""

import statistics

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tilth.operators.ordered import group_medians, group_percentiles, roc_points, running_totals
from tilth.plans import staff, training


@pytest.fixture(scope="module")
def rows():
    """One group holds most of the values, many of them equal; one has none."""
    made = [("hot", float((i * 7919) % 300)) for i in range(3000)]
    return [*made, ("one", 5.0), ("two", 1.0), ("two", 4.0), (None, 2.0), (None, 2.0), ("none", None)]


def test_medians_and_percentiles(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    groups = {g: sorted(v for k, v in rows if k == g and v is not None) for g in {g for g, _ in rows}}
    got = {r.g: (r.n, r.median) for r in group_medians(df, ["g"], "v").collect()}
    assert got == {g: (len(v), statistics.median(v)) for g, v in groups.items() if v}
    for r in group_percentiles(df, ["g"], "v", {"p10": 10, "p50": 50, "p90": 90}).collect():
        own = groups[r.g]
        for q in (10, 50, 90):
            assert r[f"p{q}"] == next(v for v in own if 100 * sum(w <= v for w in own) >= q * len(own))


def test_running_totals_of_one_group_over_many_tasks(spark):
    df = spark.range(0, 5000, 1, 7).select(F.lit(1).alias("g"), "id", F.lit(2).alias("n"))
    found = running_totals(df, ["g"], F.desc("id"), ["n"])
    assert found.where(F.col("n_upto") != 2 * (5000 - F.col("id"))).count() == 0
    assert [r.n_all for r in found.select("n_all").distinct().collect()] == [10000]


def test_area_equals_counting_pairs(spark):
    scored = [("a", (i * 37 % 11) / 10, i % 3 == 0) for i in range(60)] + [("b", 0.5, True), ("b", 0.7, True)]
    points = roc_points(spark.createDataFrame(scored, "g string, score double, positive boolean"), ["g"]).collect()
    for g in "ab":
        own = [(s, p) for k, s, p in scored if k == g]
        pairs = [1.0 if s > t else 0.5 if s == t else 0.0 for s, p in own if p for t, q in own if not q]
        for r in (r for r in points if r.g == g):
            assert r.auc == pytest.approx(statistics.mean(pairs)) if pairs else r.auc is None
            assert r.true_positives == sum(p and s >= r.threshold for s, p in own)
            assert r.false_positives == sum(not p and s >= r.threshold for s, p in own)
        assert len({s for s, _ in own}) == sum(r.g == g for r in points)


JOBS = [
    (staff.salary_gap_by_department, staff.SALARY_GAP_BY_DEPARTMENT_SQL),
    (staff.staff_current_salaries, staff.STAFF_CURRENT_SALARIES_SQL),
    (staff.staff_text_json_reconciliation, staff.STAFF_TEXT_JSON_RECONCILIATION_SQL),
    (staff.salary_state_refresh, staff.SALARY_SUM_COUNT_BY_GENDER_SQL),
    (training.training_run_ranking, training.TRAINING_RUN_RANKING_SQL),
    (training.training_curve_bands, training.TRAINING_CURVE_BANDS_SQL),
]


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, tables, job, sql):
    place = request.getfixturevalue(tables)
    assert assert_same_rows(job(spark, place), place, sql) > 0


def test_redelivered_files_replace_their_own_state(spark, scratch):
    """Made-up exports: one file comes twice, one comes back corrected, one comes back empty."""
    def deliver(files):
        lines = [(i, source, i, line, None) for source, texts in files.items() for i, line in enumerate(texts)]
        staff.store_salary_state(spark.createDataFrame(lines, "line_id long, source string, line_no int, value string, loaded_at timestamp"), f"{scratch}/state")

    first = {"in/a=1 b.tsv": ["x\td\tMale\t10", "y\td\tMale\t20"], "b": ["z\td\tFemale\t5", "bad"], "c": ["w\td\tMale\t1000"]}
    deliver(first)
    deliver({"in/a=1 b.tsv": first["in/a=1 b.tsv"]})
    deliver({"b": ["z\td\tFemale\t7"], "c": ["only a header"]})
    got = {r.gender: (r.total, r.n, r["mean"]) for r in staff.stored_salary_means(spark, f"{scratch}/state").collect()}
    assert got == {"Male": (30.0, 2, 15.0), "Female": (7.0, 1, 7.0)}


def test_training_runs_with_odd_epochs(spark, scratch):
    """Made-up result files: a NaN accuracy, a tie, a repeated epoch, and missing final values."""
    runs = {
        1: ["Final Test Loss: 0.5", "Final Test Accuracy: 0.9", "h", "1\t0.9\tnan", "2\t0.8\t0.7", "3\t0.7\t0.7"],
        2: ["Final Test Loss: 0.4", "Final Test Accuracy: 0.9", "h", "1\tnan\t0.9", "1\t0.5\t0.6"],
        3: ["Final Test Loss: nan", "Final Test Accuracy: 0.99", "h", "1\t0.1\tnan"],
        4: ["x", "Final Test Accuracy: 0.95", "h"],
        5: ["Final Test Loss: 0.1", "Final Test Accuracy: nan", "h", "1\tnan\t0.5"],
    }
    lines = [(run, f"r{run}", i, v) for run, texts in runs.items() for i, v in enumerate(texts, 1)]
    spark.createDataFrame(lines, "run_id long, path string, line_no int, value string").write.parquet(f"{scratch}/training_logs.parquet")
    got = {r.run_id: (r["rank"], r.best_epoch, r.best_accuracy, r.diverged) for r in training.training_run_ranking(spark, scratch).collect()}
    assert got == {1: (2, 2, 0.7, False), 2: (1, 1, 0.6, False), 3: (None, None, None, True), 4: (None, None, None, False), 5: (None, 1, 0.5, True)}
