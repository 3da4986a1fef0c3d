"""Joins of facts to dimensions.

* :func:`lookup` is a left join that keeps every fact row.  Fact rows whose
  key is NULL can never match, yet an equi-join would still send all of them
  to the single partition of the NULL hash.  They are given a distinct
  non-matching key built from the row's own id instead, so they spread
  evenly (deterministically, so a retried task routes them the same way).
* :func:`point_in_time_join` links a fact to the version of a type-2
  dimension that was valid at the fact's time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of the spread key given to NULL join keys; no real id starts with it.
_NULL_SPREAD_PREFIX = "\u0000null:"


def spread_null_key(key: Column, spread_by: Column | None) -> Column:
    """``key``, or for a NULL key a unique text that matches nothing."""
    if spread_by is None:
        return key
    return F.coalesce(key.cast("string"), F.concat(F.lit(_NULL_SPREAD_PREFIX), spread_by.cast("string")))


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    columns: Sequence[str],
    spread_by: str | None = None,
    broadcast: bool = False,
) -> DataFrame:
    """Left join ``fact`` to ``dim`` on ``fact_key == dim_key``, adding ``columns``.

    ``dim`` must hold at most one row per key.  ``broadcast=True`` is for
    dimensions of fixed size; for others adaptive execution chooses the join by
    the sizes it finds, and splits skewed partitions.
    """
    right = dim.select(F.col(dim_key).alias("_dim_key"), *columns)
    if broadcast:
        right = F.broadcast(right)
    left_key = spread_null_key(F.col(fact_key), F.col(spread_by) if spread_by else None)
    joined = fact.withColumn("_fact_key", left_key).join(
        right, F.col("_fact_key") == F.col("_dim_key"), "left"
    )
    return joined.drop("_fact_key", "_dim_key")


def point_in_time_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    fact_ts: str,
    columns: Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    fact_id: str | None = None,
) -> DataFrame:
    """Left join each fact row to the dimension version valid at ``fact_ts``.

    A version covers ``[valid_from, valid_to)``, open-ended when ``valid_to``
    is NULL.  Facts before a key's first version, or with a NULL time, match
    nothing.  Versions of a key never overlap, so at most one matches and the
    fact keeps its row count.  The join is an equi-join on the key with the
    validity test as a residual condition.
    """
    right = dim.select(
        F.col(dim_key).alias("_dim_key"),
        F.col(valid_from).alias("_valid_from"),
        F.col(valid_to).alias("_valid_to"),
        *columns,
    )
    left_key = spread_null_key(F.col(fact_key), F.col(fact_id) if fact_id else None)
    ts = F.col(fact_ts)
    cond = (
        (F.col("_fact_key") == F.col("_dim_key"))
        & (ts >= F.col("_valid_from"))
        & (F.col("_valid_to").isNull() | (ts < F.col("_valid_to")))
    )
    joined = fact.withColumn("_fact_key", left_key).join(right, cond, "left")
    return joined.drop("_fact_key", "_dim_key", "_valid_from", "_valid_to")
