"""Worker export jobs: tab-separated lines and JSON array files to salary
statistics, with every unusable line or record kept in a side table.

Inputs
------
``staff_lines``  (line_id, source, line_no, value, loaded_at): one row per
    line of the tab-separated exports ``name, department, gender, salary``.
``staff_files``  (file_id, path, content, received_at): one row per JSON
    export file, ``content`` holding the whole file (one array of objects).

Rules shared by every line job: split on tabs; a line is valid with at least
four fields and a fourth field that, commas removed, is a plain ASCII decimal
number.  Keys are taken exactly as written (no trimming or case folding), so an
empty key is its own group.  Repeated lines each count.

Each job takes ``(spark, data_dir)``; jobs with side outputs also take an
output folder and otherwise write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilth.functions.numbers import NUMBER_PATTERN, is_number_text, parse_grouped_number
from tilth.operators.aggregate import group_sum_count, merge_sum_count, sql_over_view
from tilth.operators.clean import BAD_NUMBER, SHORT, drop_malformed, parse_staff_lines, rejected_rows, split_fields
from tilth.operators.ordered import group_medians
from tilth.session import fresh_dir, read_table
from tilth.sources.json_array import WORKER_RECORD_FIELDS, corrupt_json_files, records_from_json_text
from tilth.sources.text import scan_text_lines

# ---------------------------------------------------------------------------
# Line jobs
# ---------------------------------------------------------------------------


def parsed_staff_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and a reason (NULL when valid)."""
    return parse_staff_lines(lines, keep=("line_id",))


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per worker line: name, department, gender, salary, reason."""
    return parsed_staff_lines(read_table(spark, data_dir, "staff_lines")).select(
        "line_id", "name", "department", "gender", "salary", "reason"
    )


def line_rejects(lines: DataFrame) -> DataFrame:
    """The lines that fail to parse with source, line number, raw text and reason."""
    parsed = parse_staff_lines(lines, keep=("line_id", "source", "line_no", "value"))
    return rejected_rows(parsed).select("line_id", "source", "line_no", "value", "reason")


def staff_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected worker lines as a table, instead of printed messages."""
    return line_rejects(read_table(spark, data_dir, "staff_lines"))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Only the parsed, valid lines."""
    return drop_malformed(parse_staff_lines(lines, keep=()))


def salary_mean_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, salary total and mean per department text.

    The department key is skewed (one value holds about a tenth of the
    lines); the partial aggregate before the shuffle absorbs that.
    """
    good = valid_lines(read_table(spark, data_dir, "staff_lines"))
    return (
        group_sum_count(good, "department", "salary", total="total_salary", n="lines", mean=None)
        .withColumn("average_salary", F.col("total_salary") / F.col("lines"))
        .select("department", "lines", "total_salary", "average_salary")
    )


def salary_sum_count_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable (total, n) state per gender and the mean derived from it."""
    good = valid_lines(read_table(spark, data_dir, "staff_lines"))
    return group_sum_count(good, "gender", "salary").select("gender", "total", "n", "mean")


def salary_state_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable (total, n) salary state per export file and gender, with the
    file's landing time.

    When a file lands late or is delivered again, only its own rows change;
    adding the states of all files by gender gives the per-gender totals.
    """
    lines = read_table(spark, data_dir, "staff_lines")
    good = drop_malformed(parse_staff_lines(lines, keep=("source", "loaded_at")))
    return good.groupBy("source", "gender").agg(
        F.sum("salary").alias("total"), F.count(F.lit(1)).alias("n"), F.max("loaded_at").alias("loaded_at")
    )


def store_salary_state(lines: DataFrame, state_dir: str) -> None:
    """Put the (total, n) state of every export file in ``lines`` into a stored table.

    The table has a partition per file.  A file that is delivered again, changed or
    not, replaces its own partition only; a file without any valid line gets an
    empty state, so that nothing of its earlier delivery remains.  ``lines`` must
    hold whole files.
    """
    parsed = parse_staff_lines(lines, keep=("source", "loaded_at"))
    good = F.col("reason").isNull()
    state = parsed.groupBy("source", F.when(good, F.col("gender")).alias("gender")).agg(
        F.sum(F.when(good, F.col("salary"))).alias("total"), F.count(F.when(good, 1)).alias("n"), F.max("loaded_at").alias("loaded_at")
    )
    # All rows of a file go to one task, which writes one small file for it.
    state.repartition("source").write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("source").parquet(state_dir)


def stored_salary_means(spark: SparkSession, state_dir: str) -> DataFrame:
    """(total, n) and mean per gender over all files of a stored state."""
    states = spark.read.schema("gender string, total double, n bigint, loaded_at timestamp, source string").parquet(state_dir)
    return merge_sum_count(states.where("n > 0"), "gender").select("gender", "total", "n", "mean")


def salary_state_refresh(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Take the delivered worker lines into the stored state and return its means."""
    place = state_dir or fresh_dir(spark, "salary-state")
    store_salary_state(read_table(spark, data_dir, "staff_lines"), place)
    return stored_salary_means(spark, place)


def salary_gap_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median salary of ``Male`` and ``Female`` lines per department, and how far
    the second lies below the first, in percent of the first."""
    good = valid_lines(read_table(spark, data_dir, "staff_lines"))
    medians = group_medians(good.where(F.col("gender").isin("Male", "Female")), ["department", "gender"], "salary")
    of = lambda gender, col: F.max(F.when(F.col("gender") == gender, F.col(col)))
    both = medians.groupBy("department").agg(
        F.coalesce(of("Male", "n"), F.lit(0)).alias("male_lines"),
        F.coalesce(of("Female", "n"), F.lit(0)).alias("female_lines"),
        of("Male", "median").alias("male_median"),
        of("Female", "median").alias("female_median"),
    )
    gap = 100 * (F.col("male_median") - F.col("female_median")) / F.nullif("male_median", F.lit(0.0))
    return both.withColumn("gap_percent", gap)


def staff_current_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each worker's last known salary, and the one before it last changed.

    Lines are ordered by the month in their file's name, then by landing time and
    line id, so a file that lands late does not replace newer salaries.
    """
    parsed = drop_malformed(parse_staff_lines(read_table(spark, data_dir, "staff_lines"), keep=("line_id", "source", "loaded_at")))
    period = F.nullif(F.regexp_extract("source", r"export_([0-9]{4}_[0-9]{2})", 1), F.lit(""))
    worker = ["name", "department"]
    place = F.struct(F.replace(period, F.lit("_"), F.lit("-")).alias("period"), "loaded_at", "line_id", "gender")
    # One row per salary of a worker first: repeated lines never meet in one task.
    salaries = parsed.groupBy(*worker, "salary").agg(F.max(place).alias("last"), F.count(F.lit(1)).alias("lines"))
    newest = Window.partitionBy(*worker).orderBy(F.desc("last"))
    latest = salaries.withColumn("at", F.row_number().over(newest)).where(F.col("at") <= 2)
    now = lambda col: F.max(F.when(F.col("at") == 1, F.col(col)))
    current = latest.groupBy(*worker).agg(
        now("last").alias("last"), now("salary").alias("salary"), F.max(F.when(F.col("at") == 2, F.col("salary"))).alias("previous_salary")
    )
    counted = salaries.groupBy(*worker).agg(F.sum("lines").alias("lines"))
    return current.join(counted, worker).select(*worker, "last.gender", "salary", "last.period", "previous_salary", "lines")


def staff_text_json_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the text and the JSON exports agree on each worker's distinct salaries."""
    worker = ["name", "department", "gender"]
    lines = valid_lines(read_table(spark, data_dir, "staff_lines")).select(*worker, "salary", F.lit(True).alias("text"))
    number = parse_grouped_number("Salary", "double")
    records = json_records(read_table(spark, data_dir, "staff_files")).where(number.isNotNull())
    named = [F.coalesce(F.col(c.capitalize()), F.lit("")).alias(c) for c in worker]
    found = lines.unionByName(records.select(*named, number.alias("salary"), F.lit(False).alias("text")))
    sides = found.groupBy(*worker, "salary").agg(F.bool_or("text").alias("in_text"), F.bool_or(~F.col("text")).alias("in_json"))
    compared = sides.groupBy(*worker).agg(
        F.count_if(F.col("in_text") & F.col("in_json")).alias("in_both"),
        F.count_if(~F.col("in_json")).alias("only_text"),
        F.count_if(~F.col("in_text")).alias("only_json"),
    )
    both, text, json = F.col("in_both"), F.col("only_text"), F.col("only_json")
    status = F.when(both + json == 0, "text_only").when(both + text == 0, "json_only").when(text + json == 0, "same").otherwise("differs")
    return compared.withColumn("status", status)


def salary_mean_by_gender(lines: DataFrame) -> DataFrame:
    """Plain mean salary per gender text over valid lines."""
    return valid_lines(lines).groupBy("gender").agg(F.avg("salary").alias("average_salary"))


def staff_salary_mean_text(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Mean salary per gender from the text lines.

    Lines that do not parse are written to a quarantine table
    (line_id, source, line_no, value, reason) before the mean is returned, so
    nothing disappears without a trace.
    """
    lines = read_table(spark, data_dir, "staff_lines")
    target = quarantine_dir or fresh_dir(spark, "staff-quarantine")
    line_rejects(lines).write.mode("overwrite").parquet(target)
    return salary_mean_by_gender(lines)


def salary_mean_of_files(spark: SparkSession, path: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid lines and mean salary per gender text of the text files in a folder.

    Lines that do not parse are first written, with their file and the reason,
    to a quarantine table.
    """
    parsed = parse_staff_lines(scan_text_lines(spark, path), keep=("source", "value"))
    target = quarantine_dir or fresh_dir(spark, "staff-file-quarantine")
    rejected_rows(parsed).select("source", "value", "reason").write.mode("overwrite").parquet(target)
    return group_sum_count(drop_malformed(parsed), "gender", "salary", n="lines", mean="average_salary").select(
        "gender", "lines", "average_salary"
    )


def salary_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct salary text with its line count and parsed values."""
    lines = read_table(spark, data_dir, "staff_lines")
    parts = split_fields("value")
    texts = lines.select(parts.alias("parts")).where(F.size("parts") >= 4).select(F.get("parts", 3).alias("salary_text"))
    counted = texts.groupBy("salary_text").agg(F.count(F.lit(1)).alias("lines"))
    return counted.select(
        "salary_text",
        "lines",
        is_number_text("salary_text").alias("valid"),
        parse_grouped_number("salary_text", "double").alias("as_double"),
        parse_grouped_number("salary_text", "float").alias("as_float"),
    )


def staff_reject_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: all lines, valid lines, and rejects by reason."""
    lines = read_table(spark, data_dir, "staff_lines")
    parsed = parse_staff_lines(lines, keep=("source", "loaded_at"))
    r = F.col("reason")
    return parsed.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(r.isNull(), 1)).alias("valid"),
        F.count(F.when(r == SHORT, 1)).alias("short"),
        F.count(F.when(r == BAD_NUMBER, 1)).alias("bad_number"),
        F.max("loaded_at").alias("loaded_at"),
    )


def approx_distinct_names_by_department(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Exact valid line count and a HyperLogLog estimate of distinct names
    per department.  Sketches merge before the shuffle, so the skewed
    department costs one sketch per task.  ``precision`` 14 keeps
    every estimate well inside 5 % at a few kilobytes per department and task."""
    good = valid_lines(read_table(spark, data_dir, "staff_lines"))
    return good.groupBy("department").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("name", precision)), F.lit(0)).alias("names")
    )


# ---------------------------------------------------------------------------
# JSON file jobs
# ---------------------------------------------------------------------------


def json_records(files: DataFrame) -> DataFrame:
    """One row per record of every file whose content is a valid JSON array."""
    return records_from_json_text(files, id_col="file_id", content_col="content", fields=WORKER_RECORD_FIELDS)


def staff_records_from_json(spark: SparkSession, data_dir: str, corrupt_dir: str | None = None) -> DataFrame:
    """Worker records from whole JSON array files, one row per object.

    Files that are not valid JSON give no records; their file_id and path are
    written to ``corrupt_dir`` first.
    """
    files = read_table(spark, data_dir, "staff_files")
    target = corrupt_dir or fresh_dir(spark, "staff-json-corrupt")
    corrupt_json_files(files, id_col="file_id", content_col="content", keep=("file_id", "path")).write.mode(
        "overwrite"
    ).parquet(target)
    return json_records(files)


def staff_json_bad_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON records whose Salary is missing or not a number."""
    recs = json_records(read_table(spark, data_dir, "staff_files"))
    bad = recs.where(F.col("Salary").isNull() | ~is_number_text("Salary"))
    reason = F.when(F.col("Salary").isNull(), F.lit("missing")).otherwise(F.lit(BAD_NUMBER))
    return bad.select("file_id", "position", "Salary", reason.alias("reason"))


def records_with_float_salary(records: DataFrame) -> DataFrame:
    """Records with Salary cleaned to a single-precision number (NULL when
    not a number), as the DataFrame and SQL versions of the mean read it."""
    return records.withColumn("Salary", parse_grouped_number("Salary", "float"))


def require_columns(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Fail with the names of the missing columns (case-sensitive)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def staff_salary_mean_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean single-precision salary per Gender from the JSON records, with
    the required-column check of the DataFrame version."""
    recs = require_columns(json_records(read_table(spark, data_dir, "staff_files")), ("Gender", "Salary"))
    return records_with_float_salary(recs).groupBy("Gender").agg(F.avg("Salary").alias("Average Salary"))


# SQL text of the view query: mean salary per gender.
SALARY_MEAN_VIEW_QUERY = "SELECT Gender, AVG(Salary) AS Average_Salary FROM workers GROUP BY Gender"


def staff_salary_mean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-gender JSON mean as SQL text over a registered view."""
    recs = records_with_float_salary(json_records(read_table(spark, data_dir, "staff_files")))
    return sql_over_view(recs.select("Name", "Department", "Gender", "Salary"), "workers", SALARY_MEAN_VIEW_QUERY)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.
# ---------------------------------------------------------------------------

_NUM = NUMBER_PATTERN

_PARSED_LINES_CTE = f"""
WITH split AS (
  SELECT line_id, source, line_no, value, loaded_at, string_split(value, chr(9)) AS parts FROM staff_lines
), fields AS (
  SELECT *, len(parts) AS nf, replace(parts[4], ',', '') AS s FROM split
), parsed AS (
  SELECT line_id, source, line_no, value, loaded_at, nf,
         parts[1] AS name, parts[2] AS department, parts[3] AS gender,
         CASE WHEN nf >= 4 AND regexp_matches(s, '{_NUM}')
              THEN CAST(regexp_replace(s, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS salary
  FROM fields
), lines AS (
  SELECT *, CASE WHEN nf < 4 THEN 'short' WHEN salary IS NULL THEN 'bad_number' END AS reason FROM parsed
)
"""

PARSE_STAFF_LINES_SQL = _PARSED_LINES_CTE + "SELECT line_id, name, department, gender, salary, reason FROM lines"

STAFF_LINE_REJECTS_SQL = (
    _PARSED_LINES_CTE + "SELECT line_id, source, line_no, value, reason FROM lines WHERE reason IS NOT NULL"
)

SALARY_MEAN_BY_DEPARTMENT_SQL = _PARSED_LINES_CTE + """
SELECT department, count(*) AS lines, sum(salary) AS total_salary, sum(salary) / count(*) AS average_salary
FROM lines WHERE reason IS NULL GROUP BY department
"""

SALARY_SUM_COUNT_BY_GENDER_SQL = _PARSED_LINES_CTE + """
SELECT gender, sum(salary) AS total, count(*) AS n, sum(salary) / count(*) AS mean
FROM lines WHERE reason IS NULL GROUP BY gender
"""

STAFF_SALARY_MEAN_TEXT_SQL = _PARSED_LINES_CTE + """
SELECT gender, avg(salary) AS average_salary FROM lines WHERE reason IS NULL GROUP BY gender
"""

STAFF_REJECT_COUNTS_BY_FILE_SQL = _PARSED_LINES_CTE + """
SELECT source, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'short') AS short,
       count(*) FILTER (WHERE reason = 'bad_number') AS bad_number, max(loaded_at) AS loaded_at
FROM lines GROUP BY source
"""

SALARY_TEXT_VALUES_SQL = f"""
WITH split AS (SELECT string_split(value, chr(9)) AS parts FROM staff_lines),
texts AS (SELECT parts[4] AS salary_text FROM split WHERE len(parts) >= 4),
counted AS (SELECT salary_text, count(*) AS lines FROM texts GROUP BY salary_text),
cleaned AS (SELECT *, replace(salary_text, ',', '') AS s FROM counted)
SELECT salary_text, lines, regexp_matches(s, '{_NUM}') AS valid,
       CASE WHEN regexp_matches(s, '{_NUM}') THEN CAST(regexp_replace(s, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END
         AS as_double,
       CASE WHEN regexp_matches(s, '{_NUM}') THEN CAST(regexp_replace(s, '^\\s+|\\s+$', '', 'g') AS FLOAT) END
         AS as_float
FROM cleaned
"""

# The exact distinct count; the job's estimate must stay within 5 % of it.
DISTINCT_NAMES_BY_DEPARTMENT_SQL = _PARSED_LINES_CTE + """
SELECT department, count(*) AS lines, count(DISTINCT name) AS names
FROM lines WHERE reason IS NULL GROUP BY department
"""

_JSON_RECORDS_CTE = """
WITH files AS (
  SELECT file_id, path, CAST(content AS JSON) AS j FROM staff_files
  WHERE json_valid(content) AND json_type(content) = 'ARRAY'
), records AS (
  SELECT file_id, unnest(CAST(j AS JSON[])) AS rec, generate_subscripts(CAST(j AS JSON[]), 1) - 1 AS position
  FROM files
), worker_records AS (
  SELECT file_id, CAST(position AS INTEGER) AS position,
         json_extract_string(rec, '$.Name') AS Name, json_extract_string(rec, '$.Department') AS Department,
         json_extract_string(rec, '$.Gender') AS Gender, json_extract_string(rec, '$.Salary') AS Salary
  FROM records
)
"""

STAFF_RECORDS_FROM_JSON_SQL = _JSON_RECORDS_CTE + "SELECT * FROM worker_records"

STAFF_JSON_BAD_SALARIES_SQL = _JSON_RECORDS_CTE + f"""
SELECT file_id, position, Salary, CASE WHEN Salary IS NULL THEN 'missing' ELSE 'bad_number' END AS reason
FROM worker_records
WHERE Salary IS NULL OR NOT regexp_matches(replace(Salary, ',', ''), '{_NUM}')
"""

STAFF_SALARY_MEAN_SQL_SQL = _JSON_RECORDS_CTE + f"""
SELECT Gender, avg(CASE WHEN regexp_matches(replace(Salary, ',', ''), '{_NUM}')
                        THEN CAST(regexp_replace(replace(Salary, ',', ''), '^\\s+|\\s+$', '', 'g') AS FLOAT) END)
         AS Average_Salary
FROM worker_records GROUP BY Gender
"""

STAFF_SALARY_MEAN_JSON_SQL = STAFF_SALARY_MEAN_SQL_SQL.replace("AS Average_Salary", 'AS "Average Salary"')

SALARY_STATE_BY_FILE_SQL = _PARSED_LINES_CTE + """
SELECT source, gender, sum(salary) AS total, count(*) AS n, max(loaded_at) AS loaded_at
FROM lines WHERE reason IS NULL GROUP BY source, gender
"""

SALARY_GAP_BY_DEPARTMENT_SQL = _PARSED_LINES_CTE + """
SELECT department, count(*) FILTER (WHERE gender = 'Male') AS male_lines, count(*) FILTER (WHERE gender = 'Female') AS female_lines,
       median(salary) FILTER (WHERE gender = 'Male') AS male_median, median(salary) FILTER (WHERE gender = 'Female') AS female_median,
       100 * (male_median - female_median) / nullif(male_median, 0) AS gap_percent
FROM lines WHERE reason IS NULL AND gender IN ('Male', 'Female') GROUP BY department
"""

STAFF_CURRENT_SALARIES_SQL = _PARSED_LINES_CTE + """
, placed AS (
  SELECT *, replace(nullif(regexp_extract(source, 'export_([0-9]{4}_[0-9]{2})', 1), ''), '_', '-') AS period
  FROM lines WHERE reason IS NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY name, department ORDER BY period DESC NULLS LAST, loaded_at DESC, line_id DESC) AS back
  FROM placed
), last_lines AS (SELECT * FROM numbered WHERE back = 1)
SELECT l.name, l.department, l.gender, l.salary, l.period,
       arg_min(n.salary, n.back) FILTER (WHERE n.salary <> l.salary) AS previous_salary, count(*) AS lines
FROM last_lines l JOIN numbered n ON n.name = l.name AND n.department = l.department
GROUP BY l.name, l.department, l.gender, l.salary, l.period
"""

STAFF_TEXT_JSON_RECONCILIATION_SQL = _PARSED_LINES_CTE + _JSON_RECORDS_CTE.replace("WITH files", ", files", 1) + f"""
, from_text AS (SELECT DISTINCT name, department, gender, salary FROM lines WHERE reason IS NULL),
from_json AS (
  SELECT DISTINCT coalesce(Name, '') AS name, coalesce(Department, '') AS department, coalesce(Gender, '') AS gender,
         CAST(trim(replace(Salary, ',', '')) AS DOUBLE) AS salary
  FROM worker_records WHERE regexp_matches(replace(Salary, ',', ''), '{_NUM}')
), merged AS (
  SELECT name, department, gender, salary, max(t) AS t, max(j) AS j
  FROM (SELECT *, 1 AS t, 0 AS j FROM from_text UNION ALL SELECT *, 0, 1 FROM from_json) GROUP BY ALL
)
SELECT name, department, gender, count(*) FILTER (WHERE t + j = 2) AS in_both, count(*) FILTER (WHERE j = 0) AS only_text,
       count(*) FILTER (WHERE t = 0) AS only_json,
       CASE WHEN max(j) = 0 THEN 'text_only' WHEN max(t) = 0 THEN 'json_only' WHEN min(t + j) = 2 THEN 'same' ELSE 'differs' END AS status
FROM merged GROUP BY name, department, gender
"""
