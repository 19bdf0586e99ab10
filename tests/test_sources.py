import os
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from tilth.operators.aggregate import group_mean, group_sum_count, row_count, sql_over_view
from tilth.operators.clean import parse_staff_lines
from tilth.operators.metrics import confusion_matrix_wide
from tilth.plans import flowers, staff
from tilth.sources.csv import scan_csv, scan_csv_texts, sink_csv_texts
from tilth.sources.text import scan_text_lines, sink_text_lines


def test_text_round_trip_gives_same_means(spark, sf_dir, scratch):
    lines = spark.read.parquet(f"{sf_dir}/staff_lines.parquet")
    sink_text_lines(lines, f"{scratch}/exports", partition_by="source")
    back = scan_text_lines(spark, f"{scratch}/exports")
    assert back.count() == lines.count()
    parsed = parse_staff_lines(back.withColumn("line_id", F.monotonically_increasing_id()))
    got = {r.gender: r.mean for r in group_mean(parsed.where("reason is null"), "gender", "salary").collect()}
    want = {r.gender: r.average_salary for r in staff.staff_salary_mean_text(spark, sf_dir, quarantine_dir=f"{scratch}/q").collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k] == pytest.approx(want[k], rel=1e-12)


def test_three_forms_of_the_mean_agree(spark, sf_dir):
    parsed = parse_staff_lines(spark.read.parquet(f"{sf_dir}/staff_lines.parquet")).where("reason is null")
    a = {r.gender: r.mean for r in group_mean(parsed, "gender", "salary").collect()}
    b = {r.gender: r.mean for r in group_sum_count(parsed, "gender", "salary").collect()}
    c = {r.gender: r.m for r in sql_over_view(parsed, "lines_view", "SELECT gender, AVG(salary) AS m FROM lines_view GROUP BY gender").collect()}
    assert a.keys() == b.keys() == c.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12) and a[k] == pytest.approx(c[k], rel=1e-12)
    assert row_count(parsed).first().rows == sum(r.n for r in group_sum_count(parsed, "gender", "salary").collect())


def test_csv_round_trip(spark, sf_dir, scratch):
    samples = spark.read.parquet(f"{sf_dir}/flower_samples.parquet").drop("measured_at")
    samples.write.option("header", True).csv(f"{scratch}/flowers")
    back = scan_csv(spark, f"{scratch}/flowers")
    assert dict(back.dtypes)["sepal_length"] == "double"
    got = {r.species: r.rows for r in flowers.unique_samples(back, ("species",)).groupBy("species").agg(F.count(F.lit(1)).alias("rows")).collect()}
    want = {r.species: r.rows for r in flowers.flower_feature_means_by_species(spark, sf_dir).collect()}
    assert got == want


def _write_idx(folder, name, images, labels, rows=28, cols=28):
    with open(os.path.join(folder, f"{name}-images-idx3-ubyte"), "wb") as fh:
        fh.write(struct.pack(">IIII", 2051, len(images), rows, cols))
        for img in images:
            fh.write(img)
    with open(os.path.join(folder, f"{name}-labels-idx1-ubyte"), "wb") as fh:
        fh.write(struct.pack(">II", 2049, len(labels)))
        fh.write(bytes(labels))


def test_byte_size_settings():
    from tilth.session import byte_size

    assert byte_size("67108864b") == 64 << 20
    assert byte_size("64m") == 64 << 20 and byte_size("1g") == 1 << 30 and byte_size("100") == 100
    with pytest.raises(ValueError):
        byte_size("lots")


def test_result_files_of_one_folder_are_separate_runs(spark, scratch):
    from tilth.sources.training_logs import scan_training_logs

    for name in ("a.txt", "b.txt"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write("Final Test Loss: 0.1\nFinal Test Accuracy: 0.9\n")
    found = scan_training_logs(spark, scratch).orderBy("run", "line_no").collect()
    assert [(r.run, r.line_no) for r in found] == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]


def _write_tiny_idx(folder, images, labels):
    os.makedirs(folder)
    with open(f"{folder}/train-images-idx3-ubyte", "wb") as f:
        f.write(struct.pack(">4I", 2051, len(images), 1, 1) + bytes(images))
    with open(f"{folder}/train-labels-idx1-ubyte", "wb") as f:
        f.write(struct.pack(">2I", 2049, len(labels)) + bytes(labels))


def test_csv_texts_come_back_unchanged(spark, scratch):
    # Made-up species names with every character that CSV treats specially.
    texts = [None, "", " both ends ", 'say "hi"', '"', "a,b", "back\\slash", '\\"', "two\nlines", "two\r\nlines", "old\rline", "007", "null", "#1"]
    df = spark.createDataFrame([(t, float(i)) for i, t in enumerate(texts)], "species string, n double").coalesce(1)
    sink_csv_texts(df, f"{scratch}/csv")
    back = scan_csv_texts(spark, f"{scratch}/csv")
    assert {float(r.n): r.species for r in back.collect()} == dict(enumerate(texts))


def test_salary_mean_of_text_files(spark, scratch):
    # Made-up worker lines; the second file ends its lines in other ways.
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w", newline="") as f:
        f.write("Ann\tIT\tF\t1,000\nBob\tIT\tM\t500\nshort\n")
    with open(f"{scratch}/in/b.txt", "w", newline="") as f:
        f.write("Cleo\tHR\tF\t2000\r\nDan\tHR\tM\tn/a\rAnn\tIT\tF\t1,000\r\n")
    got = staff.salary_mean_of_files(spark, f"{scratch}/in", quarantine_dir=f"{scratch}/q").collect()
    assert {r.gender: (r.lines, round(r.average_salary, 6)) for r in got} == {"F": (3, 1333.333333), "M": (1, 500.0)}
    rejected = spark.read.parquet(f"{scratch}/q").collect()
    assert {(os.path.basename(r.source), r.value, r.reason) for r in rejected} == {("a.txt", "short", "short"), ("b.txt", "Dan\tHR\tM\tn/a", "bad_number")}
