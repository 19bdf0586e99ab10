"""Plan shapes: column pruning at the scan, no Python evaluation in the
expression-only jobs, and no window without a partition key over example
rows."""

import re

import pytest

from tilth.plans import flowers, predictions, staff, training


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


EXPRESSION_ONLY = [
    staff.parse_lines,
    staff.salary_mean_by_department,
    staff.salary_text_values,
    staff.staff_reject_counts_by_file,
    staff.staff_json_bad_salaries,
    flowers.flower_feature_means_by_species,
    flowers.flower_random_split,
    flowers.flower_stratified_split,
    flowers.flower_minibatches,
    flowers.score_dense_net_fixed,
    predictions.prediction_accuracy,
    predictions.confusion_matrix,
    predictions.compare_flower_models,
    training.epoch_history,
    training.training_log_readback,
]


@pytest.mark.parametrize("job", EXPRESSION_ONLY, ids=lambda j: j.__name__)
def test_no_python_and_partitioned_windows(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas", plan)
    for m in re.finditer(r"Window \[[^\n]*?\], \[([^\]]*)\]", plan):
        assert m.group(1).strip(), "window without a partition key"


def test_staff_scan_reads_only_the_text(spark, sf_dir):
    plan = _plan(staff.salary_mean_by_department(spark, sf_dir))
    assert "ReadSchema: struct<value:string>" in plan
    assert plan.count("Exchange") == 1


def test_log_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(training.training_log_readback(spark, sf_dir))
    assert "GreaterThan(line_no,3)" in plan


@pytest.mark.parametrize(
    "job",
    [staff.salary_mean_by_department, staff.salary_sum_count_by_gender, staff.approx_distinct_names_by_department, training.epoch_history],
    ids=lambda j: j.__name__,
)
def test_skewed_keys_combine_before_the_shuffle(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert exchanges
    for i in exchanges:
        # The operator feeding each shuffle is a map-side aggregate.
        assert "HashAggregate" in lines[i + 1], lines[i + 1]
    assert "partial_" in plan


def test_rank_windows_are_split_by_hash_bucket(spark, sf_dir):
    for job in (flowers.flower_stratified_split, flowers.flower_minibatches):
        plan = _plan(job(spark, sf_dir))
        specs = re.findall(r"Window \[row_number\(\)[^\n]*?\], \[([^\]]*)\]", plan)
        assert specs and all("__b" in s for s in specs), specs


def test_rank_within_one_dominant_group(spark):
    from pyspark.sql import functions as F

    from tilth.functions.hashing import seeded_hash
    from tilth.operators.features import rank_within_groups

    # One group holds nine tenths of the rows; ranks must still be exact.
    df = spark.range(0, 5000).select("id", F.when(F.col("id") % 10 == 0, "rare").otherwise("hot").alias("g"))
    ranked = rank_within_groups(df, ["g"], seeded_hash("id", 7), "id").collect()
    for g, n in (("hot", 4500), ("rare", 500)):
        assert sorted(r["rank"] for r in ranked if r.g == g) == list(range(1, n + 1))
