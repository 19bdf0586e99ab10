"""Session-level helpers: where working data goes and how tables are read.

Jobs that cut lineage or write side outputs need a folder every executor can
see.  The cluster names it in ``spark.checkpoint.dir``; we only fall back to a
fresh local folder when nothing is configured (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up when missing."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = tempfile.mkdtemp(prefix="tilth-checkpoint-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut the lineage of an iterative plan with a reliable checkpoint.

    Reliable checkpoints live in the shared checkpoint folder, so a lost
    executor does not force a recompute from the start of the lineage.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    # Writing a checkpoint is a second job over the same lineage; keep the
    # rows cached meanwhile so they are computed once.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=eager)
    finally:
        if eager:
            cached.unpersist()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable in Python workers.

    Jobs that run Python in tasks (pandas UDFs, ``mapInArrow``) pickle
    functions that refer to this package.  When it is not installed on the
    executors, it is zipped once per application and added with
    ``addPyFile``, as ``--py-files`` would.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if sc.applicationId in _SHIPPED or "site-packages" in pkg_dir.split(os.sep):
        # Installed packages are present on every executor already.
        return
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="tilth-pyfiles-"), "tilth.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def byte_size(text: str) -> int:
    """A Spark byte-size setting (``67108864b``, ``64m``, ``1g``) in bytes."""
    import re

    m = re.fullmatch(r"\s*(\d+)\s*([kmgtp]?)(?:i?b)?\s*", str(text).lower())
    if not m:
        raise ValueError(f"not a byte size: {text!r}")
    return int(m.group(1)) * 1024 ** "_kmgtp".index(m.group(2) or "_")


def sized_for_iterations(df: DataFrame, row_bytes: int) -> DataFrame:
    """Persist ``df`` for an iterative solver with a partition count fitted to
    its size.

    Each solver iteration is a job with one task per partition, so a small
    training set spread over many partitions pays task overhead on every
    iteration.  The rows are counted once (which also fills the cache) and
    the partitions are merged, without a shuffle, down to one per
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` of data; large inputs
    keep their partitioning.  Returns the persisted frame to use and release.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = cached.count()
    target = byte_size(df.sparkSession.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
    wanted = max(1, -(-rows * row_bytes // max(target, 1)))
    current = cached.rdd.getNumPartitions()
    if wanted >= current:
        return cached
    narrow = cached.coalesce(wanted).persist(StorageLevel.MEMORY_AND_DISK)
    narrow.count()
    cached.unpersist()
    return narrow
