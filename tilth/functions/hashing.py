"""Seeded, partition-independent pseudo-random numbers derived from ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(id_col: Column | str, seed: int = 42) -> Column:
    """A value in [0, 1) fixed by ``seed`` and the row's id.

    It is the first 8 hex digits of md5("<seed>:<id>") read as an unsigned
    32-bit number, divided by 2^32.  Unlike ``rand`` or ``randomSplit`` it does
    not depend on partitioning or row order, and any engine with md5 can
    reproduce it.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def seeded_hash(id_col: Column | str, seed: int) -> Column:
    """A 64-bit seeded hash of the id, for shuffled orders and shard choice."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.xxhash64(F.lit(seed), c)
