"""CSV readers and writers for tables, prediction files and cluster exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header line; types inferred only when no schema is given
    (inference costs an extra pass over the files)."""
    reader = spark.read.option("header", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


# Stands for a missing field while parsing; no text holds these two noncharacters.
MISSING = "\uffff\uffff"


def scan_csv_texts(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line, every column as the exact text of its field.

    Quotes inside a field are doubled, fields may hold line breaks, and only an
    empty field without quotes is NULL.  Since a line break may belong to a field,
    each file is read by one task.
    """
    return spark.read.options(header=True, multiLine=True, escape='"', nullValue=MISSING, emptyValue="").csv(path)


def sink_csv_texts(df: DataFrame, path: str) -> None:
    """Write CSV that :func:`scan_csv_texts` reads back unchanged."""
    df.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def scan_predictions(
    spark: SparkSession, path: str, names: Sequence[str] = ("prediction", "label"), schema: str | None = None
) -> DataFrame:
    """Prediction files read by column position (prediction first) as integer
    class ids; ``1.0`` is read through a double, so it becomes 1.  With a
    ``schema``, which may name folder keys after the file's columns, all of its
    columns are returned."""
    if schema is not None:
        typed = spark.read.schema(schema).option("header", True).csv(path)
        return typed.withColumns({n: F.col(n).cast("int") for n in names})
    raw = spark.read.option("header", True).csv(path)
    if len(raw.columns) < len(names):
        raise ValueError(f"expected at least {len(names)} columns in {path}, found {raw.columns}")
    renamed = raw.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(raw.columns, names)])
    return renamed.select(*[F.col(n).cast("double").cast("int").alias(n) for n in names])


def sink_predictions(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    columns: Sequence[str] = ("prediction", "label"),
) -> None:
    """Write ``prediction,label`` with a header, replacing earlier output.
    ``single_file`` funnels the rows through one task; leave it off for large
    outputs."""
    out = df.select(*columns)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").option("header", True).csv(path)


def sink_clusters(df: DataFrame, path: str, columns: Sequence[str] = ("x", "y", "prediction"), single_file: bool = False) -> None:
    """Write coordinates and the 0-based cluster id as CSV with a header and
    no index column."""
    sink_predictions(df, path, single_file=single_file, columns=columns)
