"""Multi-line JSON array files: one top-level array of objects per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Keys of a worker record, matched case-sensitively.
WORKER_RECORD_FIELDS = ("Name", "Department", "Gender", "Salary")


def record_array_type(fields: Sequence[str]) -> ArrayType:
    """``array<struct<...>>`` with every field read as text.  A JSON number
    read as text keeps its digits (95000 stays '95000')."""
    return ArrayType(StructType([StructField(f, StringType(), True) for f in fields]))


def parse_json_array(content: Column, fields: Sequence[str]) -> Column:
    """The parsed array, or NULL when the text is not a JSON array of objects (a
    single object, truncated or otherwise broken text, or text after the array).

    A parser stops after the first value, so the text is read as part of a larger one:
    as the only element of an array, and as the only field of an object.  Text after
    the array would break one or the other.
    """
    names = "|".join(f"\\Q{f}\\E" for f in fields)
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    # Quoted, a number keeps its text as written (12.50, 1e5).
    quoted = F.regexp_replace(content, rf'("(?:{names})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')
    alone = F.json_array_length(F.concat(F.lit("["), content, F.lit("]"))) == 1
    inner = StructType([StructField("a", record_array_type(fields)), StructField("broken", StringType())])
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
    parsed = F.from_json(F.concat(F.lit('{"a":'), quoted, F.lit("}")), inner, strict)
    return F.when(alone & parsed["broken"].isNull(), parsed["a"])


def records_from_json_text(
    df: DataFrame,
    id_col: str,
    content_col: str,
    fields: Sequence[str],
    position: str = "position",
) -> DataFrame:
    """One row per object of each content that is a valid JSON array.

    The file is parsed whole (``from_json`` over the full text), so records
    spanning lines are fine.  A content that is not valid JSON parses to NULL
    and contributes no rows; see :func:`corrupt_json_files`.
    """
    parsed = df.select(F.col(id_col), parse_json_array(F.col(content_col), fields).alias("__records"))
    exploded = parsed.select(F.col(id_col), F.posexplode("__records").alias(position, "__rec"))
    return exploded.select(
        F.col(id_col), F.col(position).cast("int").alias(position), *[F.col("__rec")[f].alias(f) for f in fields]
    )


def corrupt_json_files(
    df: DataFrame, id_col: str, content_col: str, keep: Sequence[str] = (), fields: Sequence[str] = ("_",)
) -> DataFrame:
    """Rows whose content is not a valid JSON array of objects."""
    parsed = parse_json_array(F.col(content_col), fields)
    cols = list(dict.fromkeys([id_col, *keep]))
    return df.where(parsed.isNull()).select(*cols)


def scan_json_array(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read JSON array files as rows (``multiLine``), inferring the schema when
    none is given, and fail naming any required column that is missing."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df
