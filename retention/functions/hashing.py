"""Repeatable per-row randomness.

``rand(seed)`` depends on how rows are partitioned, so a retry or a different cluster size
would draw different numbers.  These draws depend only on the seed and the row's key: the
first 32 bits of ``md5('<seed>:<key>...')``.  Any SQL engine with md5 reproduces them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def seeded_hash(seed, *keys) -> Column:
    """A long in [0, 2^32) from the seed and the key columns."""
    parts = [F.lit(str(seed))] + [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("long")


def seeded_uniform(seed, *keys) -> Column:
    """A double in [0, 1) from the seed and the key columns."""
    return seeded_hash(seed, *keys) / F.lit(TWO_POW_32)


def duckdb_uniform(seed, *keys: str) -> str:
    """The same draw as SQL text for DuckDB, for tests."""
    args = " || ':' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(('0x' || substr(md5({args}), 1, 8)) AS BIGINT) / 4294967296.0)"
