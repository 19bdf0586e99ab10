import pytest

from oracle import assert_same_rows
from tilth.plans import staff
from tilth.sources.json_array import corrupt_json_files, records_from_json_text, scan_json_array


def test_records_match_sql(spark, sf_dir, scratch):
    out = f"{scratch}/corrupt"
    n = assert_same_rows(staff.staff_records_from_json(spark, sf_dir, corrupt_dir=out), sf_dir, staff.STAFF_RECORDS_FROM_JSON_SQL)
    assert n > 0
    assert spark.read.parquet(out).columns == ["file_id", "path"]


def test_bad_salaries_match_sql(spark, sf_dir):
    assert_same_rows(staff.staff_json_bad_salaries(spark, sf_dir), sf_dir, staff.STAFF_JSON_BAD_SALARIES_SQL)


def test_sql_mean_matches_duckdb_and_dataframe_version(spark, sf_dir):
    got = staff.staff_salary_mean_sql(spark, sf_dir)
    assert got.columns == ["Gender", "Average_Salary"]
    assert_same_rows(got, sf_dir, staff.STAFF_SALARY_MEAN_SQL_SQL, rel=1e-6)
    df_version = staff.staff_salary_mean_json(spark, sf_dir).withColumnRenamed("Average Salary", "Average_Salary")
    a = sorted(got.collect(), key=lambda r: str(r[0]))
    b = sorted(df_version.collect(), key=lambda r: str(r[0]))
    assert [r[0] for r in a] == [r[0] for r in b]
    for x, y in zip(a, b):
        assert x[1] == pytest.approx(y[1], rel=1e-9)


def test_corrupt_and_odd_files(spark):
    rows = [
        # Made-up export files for the test: one good, one cut off, one object, one empty.
        (1, "w1.json", '[{"Name": "Ann", "Salary": 95000, "Gender": null, "name": "x"}, {"Name": "Bob", "Email": "b@x"}]'),
        (2, "w2.json", '[{"Name": "Cy", "Salary": "5"}, {"Name": "D'),
        (3, "w3.json", '{"Name": "Obj"}'),
        (4, "w4.json", "[]"),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, content string")
    recs = records_from_json_text(files, "file_id", "content", ("Name", "Department", "Gender", "Salary")).collect()
    assert [(r.file_id, r.position, r.Name, r.Gender, r.Salary) for r in recs] == [
        (1, 0, "Ann", None, "95000"),
        (1, 1, "Bob", None, None),
    ]
    bad = sorted(r.file_id for r in corrupt_json_files(files, "file_id", "content").collect())
    assert bad == [2, 3]


def test_required_columns(spark, scratch):
    path = f"{scratch}/w.json"
    with open(path, "w") as fh:
        fh.write('[\n {"Name": "a", "Gender": "Male"}\n]\n')
    with pytest.raises(ValueError, match="Salary"):
        scan_json_array(spark, path, required=("Gender", "Salary"))
    assert scan_json_array(spark, path, required=("Gender",)).count() == 1


def test_numbers_keep_their_text_and_trailing_text_is_corrupt(spark):
    from tilth.sources.json_array import corrupt_json_files, records_from_json_text

    # Made-up files.
    rows = [(1, '[{"Name": "A", "Salary": 12.50},\n {"Salary" : 1e5, "Name": "\\"Salary\\": 7, x"}]\n'), (2, '[{"Salary": 1}] junk'), (3, '[{"Salary": 1')]
    files = spark.createDataFrame(rows, "file_id long, content string")
    found = records_from_json_text(files, "file_id", "content", ["Name", "Salary"]).orderBy("position").collect()
    assert [(r.Name, r.Salary) for r in found] == [("A", "12.50"), ('"Salary": 7, x', "1e5")]
    assert sorted(r.file_id for r in corrupt_json_files(files, "file_id", "content", fields=["Name", "Salary"]).collect()) == [2, 3]


@pytest.mark.parametrize(
    "text",
    [
        '[{"Name": "A"}][{"Name": "B"}]',
        '[{"Name": "A"}] junk]',
        "[{'Name': 'A'}]",
        '[{"Name": "A"}], "b": [1]',
        '[{"Name": "A"}], [{"Name": "B"}]',
        '[{"Name": "A"}]], [[{"Name": "B"}]',
        '[{"Name": "A"}]}, {"b": [1]',
        "[1, 2]",
        None,
        "",
    ],
)
def test_text_that_is_no_single_array_gives_no_records(spark, text):
    """Made-up files with something besides one array of objects."""
    files = spark.createDataFrame([(1, text), (2, '[{"Name": "ok"}]')], "file_id long, content string")
    assert [r.Name for r in records_from_json_text(files, "file_id", "content", ("Name",)).collect()] == ["ok"]
    assert [r.file_id for r in corrupt_json_files(files, "file_id", "content").collect()] == [1]
