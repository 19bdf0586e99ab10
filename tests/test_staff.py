import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from tilth.operators.clean import parse_staff_lines
from tilth.plans import staff


def test_parse_lines_matches_sql(spark, sf_dir):
    assert_same_rows(staff.parse_lines(spark, sf_dir), sf_dir, staff.PARSE_STAFF_LINES_SQL)


def test_rejects_match_sql(spark, sf_dir):
    n = assert_same_rows(staff.staff_line_rejects(spark, sf_dir), sf_dir, staff.STAFF_LINE_REJECTS_SQL)
    assert n > 0


def test_mean_by_department_matches_sql(spark, sf_dir):
    assert_same_rows(staff.salary_mean_by_department(spark, sf_dir), sf_dir, staff.SALARY_MEAN_BY_DEPARTMENT_SQL)


def test_sum_count_by_gender_matches_sql(spark, sf_dir):
    assert_same_rows(staff.salary_sum_count_by_gender(spark, sf_dir), sf_dir, staff.SALARY_SUM_COUNT_BY_GENDER_SQL)


def test_mean_text_matches_sql_and_quarantines(spark, sf_dir, scratch):
    out = f"{scratch}/quarantine"
    means = staff.staff_salary_mean_text(spark, sf_dir, quarantine_dir=out)
    assert_same_rows(means, sf_dir, staff.STAFF_SALARY_MEAN_TEXT_SQL)
    assert_same_rows(spark.read.parquet(out), sf_dir, staff.STAFF_LINE_REJECTS_SQL)


def test_reject_counts_by_file(spark, sf_dir):
    df = staff.staff_reject_counts_by_file(spark, sf_dir)
    assert_same_rows(df, sf_dir, staff.STAFF_REJECT_COUNTS_BY_FILE_SQL)
    assert df.where("valid + short + bad_number != lines").count() == 0


def test_salary_text_values(spark, sf_dir):
    assert_same_rows(staff.salary_text_values(spark, sf_dir), sf_dir, staff.SALARY_TEXT_VALUES_SQL)


def test_approx_distinct_within_five_percent(spark, sf_dir):
    from oracle import duck_rows

    _, exact = duck_rows(sf_dir, staff.DISTINCT_NAMES_BY_DEPARTMENT_SQL)
    exact = {r[0]: (r[1], r[2]) for r in exact}
    got = {r["department"]: (r["lines"], r["names"]) for r in staff.approx_distinct_names_by_department(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (lines, names) in got.items():
        assert lines == exact[k][0]
        assert abs(names - exact[k][1]) <= 0.05 * exact[k][1]


def test_odd_tables_parse(spark, odd_dir):
    assert_same_rows(staff.parse_lines(spark, odd_dir), odd_dir, staff.PARSE_STAFF_LINES_SQL)
    assert_same_rows(staff.salary_sum_count_by_gender(spark, odd_dir), odd_dir, staff.SALARY_SUM_COUNT_BY_GENDER_SQL)


EDGE_LINES = [
    # Made-up worker lines for the test.
    (1, ""),
    (2, "   "),
    (3, "Name\tDepartment\tGender\tSalary"),
    (4, "Ann\tOps"),
    (5, "Bob\tOps\tMale\t7,500\tremark"),
    (6, 'Cy"\tOps\tMale\t1,2,3'),
    (7, "Di\t\tFemale\t-1,234.50"),
    (8, "Ed\tOps\tMale\t1e5"),
    (9, "Fa\tOps\tMale\t 42 "),
    (10, "Gi\tOps\tMale\tn/a"),
    (11, "Ha\tOps\tMale\t"),
    (12, "Io\tOps\tMale\t12f"),
    (13, "Jo\tOps\tMale\t1_000"),
    (14, "Ka\tOps\tMale\tnan"),
    (15, "Li\tOps\tMale\tinf"),
    (16, "Mo\tOps\tMale\t١٢"),
    (17, "No\tOps\tMale\t16,777,217"),
]


def test_edge_lines(spark):
    df = spark.createDataFrame(EDGE_LINES, "line_id long, value string")
    got = {r["line_id"]: r for r in parse_staff_lines(df).collect()}
    assert got[1]["reason"] == "short" and got[2]["reason"] == "short" and got[4]["reason"] == "short"
    assert got[3]["reason"] == "bad_number"
    assert got[5]["salary"] == 7500 and got[5]["reason"] is None
    assert got[6]["salary"] == 123 and got[6]["name"] == 'Cy"'
    assert got[7]["salary"] == -1234.5 and got[7]["department"] == ""
    assert got[8]["salary"] == 100000
    assert got[9]["salary"] == 42
    for i in (10, 11, 12, 13, 14, 15, 16):
        assert got[i]["salary"] is None and got[i]["reason"] == "bad_number", i
    assert got[17]["salary"] == 16777217.0
    assert got[1]["name"] == "" and got[1]["department"] is None


def test_float_precision(spark):
    from tilth.functions.numbers import parse_grouped_number

    row = spark.createDataFrame([("16,777,217",)], "s string").select(
        parse_grouped_number("s", "double").alias("d"), parse_grouped_number("s", "float").alias("f")
    ).first()
    assert row["d"] == 16777217.0 and row["f"] == 16777216.0


def test_strict_number_raises(spark):
    from tilth.functions.numbers import parse_grouped_number

    df = spark.createDataFrame([("n/a",)], "s string").select(parse_grouped_number("s", strict=True).alias("v"))
    with pytest.raises(Exception):
        df.collect()


def test_group_with_only_bad_values(spark):
    from tilth.operators.aggregate import group_mean

    df = spark.createDataFrame([(1, "a\tb\tX\tn/a"), (2, "c\td\tY\t5")], "line_id long, value string")
    parsed = parse_staff_lines(df)
    with_bad = {r["gender"]: r["mean"] for r in group_mean(parsed, "gender", "salary").collect()}
    assert with_bad == {"X": None, "Y": 5.0}
    dropped = {r["gender"] for r in group_mean(parsed.where(F.col("reason").isNull()), "gender", "salary").collect()}
    assert dropped == {"Y"}


def test_state_by_file_matches_sql_and_merges(spark, sf_dir):
    df = staff.salary_state_by_file(spark, sf_dir)
    assert_same_rows(df, sf_dir, staff.SALARY_STATE_BY_FILE_SQL)
    from tilth.operators.aggregate import merge_sum_count

    merged = {r.gender: (r.total, r.n) for r in merge_sum_count(df, "gender").collect()}
    direct = {r.gender: (r.total, r.n) for r in staff.salary_sum_count_by_gender(spark, sf_dir).collect()}
    assert merged.keys() == direct.keys()
    for k in merged:
        assert merged[k][1] == direct[k][1] and merged[k][0] == pytest.approx(direct[k][0], rel=1e-12)
