"""Plain text files, one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str, with_source: bool = True) -> DataFrame:
    """One row per line (``value``), with the file it came from (``source``).
    Large files split across tasks at line boundaries."""
    lines = spark.read.text(path)
    if with_source:
        return lines.select(F.col("_metadata.file_path").alias("source"), "value")
    return lines


def sink_text_lines(df: DataFrame, path: str, value: str = "value", partition_by: str | None = None) -> None:
    """Write one line per row, replacing earlier output; ``partition_by``
    writes one folder per key."""
    writer = df.select(*([partition_by] if partition_by else []), value).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
