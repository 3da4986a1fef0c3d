"""Intermediate tables kept in the shared folder of the session.

A stored table cuts the lineage of what follows: a lost executor costs only
its running tasks, and the planner knows the real size of what it reads, so
it broadcasts a table only when that table is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared root and read it back."""
    path = new_run_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key: Column, size: int, n_keys: int) -> DataFrame:
    """Rows of about ``size`` of the ``n_keys`` distinct values of ``key``, a 64-bit hash; all of them if fewer.

    The hash alone decides, so every task picks its own rows, and picks them again when rerun.
    """
    if n_keys <= size:
        return df
    return df.where(key < F.lit(-(2**63) + 2**64 * size // n_keys))
