"""Keyed merges (upserts) and extraction cursors.

Parquet tables cannot be updated in place.  :func:`changed_rows` gives the rows
that a merge adds or replaces, to be written beside the table; :func:`upsert`
gives the whole new table: target rows whose key is not in the batch, plus the
batch's winning row per key.  The batch's keys are usually few compared to the
target; adaptive execution then broadcasts them, and the target is scanned
and filtered where it lies.  Writing the result to a new location
(see :mod:`starmart.sources.tables`) makes the replacement atomic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import try_instant
from starmart.operators.latest import latest_by_key


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    key: str | Sequence[str] = "id",
    order: str = "load_seq",
    latest_wins: bool = True,
) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``key``.

    Within the batch the row with the greatest ``order`` wins (copies count
    once).  With ``latest_wins`` a batch row replaces a target row only when
    its ``order`` is not smaller, so re-applying any earlier batch changes
    nothing; without it the incoming row always replaces, even if older.
    NULL values in the winning row are taken as they are.  Columns that the
    batch lacks keep the target's values; columns that only the batch has are
    NULL in other rows.  An empty batch leaves the target as it is.
    """
    keys = _keys(key)
    incoming = latest_by_key(batch, keys, order)
    if target is None:
        return incoming
    batch_keys = incoming.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_new_{k}"))
        cond = c if cond is None else cond & c
    lacking = [c for c in target.columns if c not in batch.columns]
    if lacking:
        stored = target.select(*[F.col(k).alias(f"_new_{k}") for k in keys], *lacking)
        incoming = incoming.join(stored, cond, "left").drop(*[f"_new_{k}" for k in keys])
    untouched = target.join(batch_keys, cond, "left_anti")
    if not latest_wins:
        return untouched.unionByName(incoming, allowMissingColumns=True)
    # Only target rows whose key is in the batch compete with it; the rest of
    # the target is scanned and passed through without a shuffle.
    contested = target.join(batch_keys, cond, "left_semi")
    winners = latest_by_key(contested.unionByName(incoming, allowMissingColumns=True), keys, order)
    return untouched.unionByName(winners, allowMissingColumns=True)


def changed_rows(
    target: DataFrame,
    batch: DataFrame,
    key: str = "id",
    order: str = "load_seq",
    latest_wins: bool = True,
) -> DataFrame:
    """The whole rows that merging ``batch`` adds to ``target`` or replaces there.

    Rules are those of :func:`upsert`; with ``latest_wins``, rows that the
    target already holds in the same or a later ``order`` are left out.  Of
    equal ones in different runs, the row of the later run counts.
    """
    incoming = latest_by_key(batch, key, order)
    lacking = [c for c in target.columns if c not in batch.columns]
    if not (latest_wins or lacking):
        return incoming
    position = F.struct(order, *[c for c in ("load_run",) if c in target.columns and c in batch.columns])
    compared = [position.alias("_stored_order")] if latest_wins else []
    same = F.col(key).eqNullSafe(F.col("_stored_key"))
    # Few target rows compete with the batch; the others are filtered where they lie.
    stored = target.select(F.col(key).alias("_stored_key"), *compared, *lacking).join(
        batch.select(key).distinct(), same, "left_semi"
    )
    joined = incoming.join(stored, same, "left")
    if latest_wins:
        joined = joined.where(F.col("_stored_order").isNull() | (position > F.col("_stored_order")))
    return joined.drop("_stored_key", "_stored_order")


def incremental_filter(df: DataFrame, cursor: Column | str, watermark: Column | dt.datetime | None) -> DataFrame:
    """Rows changed strictly after the watermark; every row when there is none.

    A NULL cursor value is dropped when a watermark exists.
    """
    if watermark is None:
        return df
    c = F.col(cursor) if isinstance(cursor, str) else cursor
    w = watermark if isinstance(watermark, Column) else F.lit(watermark).cast("timestamp")
    return df.where(c > w)


def filter_by_cursor_state(
    rows: DataFrame, state: DataFrame, entity_col: str, cursor: Column, inclusive: bool = False
) -> DataFrame:
    """Per entity, rows whose cursor value is after the entity's saved cursor.

    Entities without a saved cursor keep every row.  The cursor table has one
    row per entity, so it joins as a broadcast.
    """
    marks = state.select(F.col("entity_name").alias("_entity"), F.col("last_updated_at").alias("_mark"))
    joined = rows.join(F.broadcast(marks), F.col(entity_col) == F.col("_entity"), "left")
    after = (cursor >= F.col("_mark")) if inclusive else (cursor > F.col("_mark"))
    return joined.where(F.col("_mark").isNull() | F.coalesce(after, F.lit(False))).drop("_entity", "_mark")


def max_cursor(df: DataFrame, cursor: str = "updated_at", group: Sequence[str] = ()) -> DataFrame:
    """Greatest parsable ISO-8601 instant of ``cursor`` (per ``group``); NULL if none.

    Empty, NULL and unparsable values are skipped, never an error.  Instants
    compare as times, not as text.
    """
    m = F.max(try_instant(cursor)).alias("max_updated_at")
    return df.groupBy(*group).agg(m)


def advance_watermarks(
    state: DataFrame, maxima: DataFrame, run_at: dt.datetime | Column | None = None
) -> DataFrame:
    """New cursor table after a load.

    ``maxima`` has ``entity_name`` and ``max_updated_at``.  An entity with a
    non-NULL maximum gets ``last_updated_at`` = the greater of its old cursor
    and the maximum, and ``last_run_at`` = ``run_at``; an entity with a NULL
    maximum keeps its old row.  The saved cursor never moves backwards.
    """
    run = run_at if isinstance(run_at, Column) else (
        F.lit(run_at).cast("timestamp") if run_at is not None else F.current_timestamp()
    )
    new = maxima.where(F.col("max_updated_at").isNotNull()).select(
        F.col("entity_name").alias("_e"), F.col("max_updated_at").alias("_m")
    )
    old = state.select("entity_name", "last_updated_at", "last_run_at")
    joined = old.join(F.broadcast(new), F.col("entity_name") == F.col("_e"), "full_outer")
    moved = F.col("_m").isNotNull()
    return joined.select(
        F.coalesce(F.col("entity_name"), F.col("_e")).alias("entity_name"),
        F.when(moved, F.greatest(F.col("last_updated_at"), F.col("_m")))
        .otherwise(F.col("last_updated_at")).alias("last_updated_at"),
        F.when(moved, run).otherwise(F.col("last_run_at")).alias("last_run_at"),
    )
