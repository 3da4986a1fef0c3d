"""Type-2 history (SCD2) with the timestamp strategy.

A history row is one version of a key: its attributes, ``dbt_valid_from``,
``dbt_valid_to`` (NULL while open), ``dbt_updated_at`` and ``dbt_scd_id``.
Rules, applied run by run:

1. A new key opens a version whose validity starts at its ``updated_at``.
2. When ``updated_at`` is strictly later than the open version's start, that
   version closes at ``updated_at`` and a new one opens, even if no attribute
   changed.
3. An equal, earlier or NULL ``updated_at`` changes nothing.  A key whose open
   version started at NULL can therefore never change again.
4. A key missing from a run stays open; a soft delete is an ordinary version.

:func:`scd2_merge` takes a batch that may hold many runs (one row per key and
run, ordered by a run column) and gives exactly the history that applying the
runs one at a time would give.  A daily load passes one run; a backfill passes
all of them in a single distributed job.  Only open versions take part in the
merge, and only those whose key is in the batch: every other row passes
through untouched, so the history is never rebuilt from raw data and a daily
merge does work in proportion to the day's changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import scd_id

VALID_FROM = "dbt_valid_from"
VALID_TO = "dbt_valid_to"
UPDATED_AT = "dbt_updated_at"
SCD_ID = "dbt_scd_id"
HISTORY_COLUMNS = [SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO]


def empty_history(batch: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """An empty history with the columns :func:`scd2_merge` produces for ``batch``."""
    spark = batch.sparkSession
    shape = batch.select(
        key,
        *attrs,
        F.lit(None).cast("string").alias(SCD_ID),
        F.lit(None).cast("timestamp").alias(UPDATED_AT),
        F.lit(None).cast("timestamp").alias(VALID_FROM),
        F.lit(None).cast("timestamp").alias(VALID_TO),
    )
    return spark.createDataFrame([], shape.schema)


def _attributes(batch: DataFrame, key: str, updated_at: str, run: str | None, attrs: Sequence[str] | None) -> list[str]:
    return [c for c in batch.columns if c not in (key, updated_at, run)] if attrs is None else list(attrs)


def scd2_merge(
    history: DataFrame | None,
    batch: DataFrame,
    key: str,
    updated_at: str = "updated_at",
    run: str | None = None,
    attrs: Sequence[str] | None = None,
) -> DataFrame:
    """Apply a batch of snapshot rows to a type-2 history; the whole new history.

    ``batch`` holds at most one row per key and run; ``run`` orders runs (omit
    it for a single-run batch).  ``updated_at`` must be a timestamp column.
    ``attrs`` are the attribute columns to keep (default: every batch column
    but the key, run and ``updated_at``).
    """
    versions = _versions(history, batch, key, updated_at, run, attrs).drop("_prior")
    if history is None:
        return versions
    # Closed versions and the open versions of other keys pass through without a shuffle.
    batch_keys = batch.select(F.col(key).alias("_batch_key")).distinct()
    is_open = F.col(VALID_TO).isNull()
    untouched = history.where(~is_open).unionByName(
        history.where(is_open).join(batch_keys, F.col(key).eqNullSafe(F.col("_batch_key")), "left_anti")
    )
    return untouched.select(*versions.columns).unionByName(versions)


def scd2_changes(
    history: DataFrame | None,
    batch: DataFrame,
    key: str,
    updated_at: str = "updated_at",
    run: str | None = None,
    attrs: Sequence[str] | None = None,
) -> DataFrame:
    """Only the versions that :func:`scd2_merge` opens or closes; they replace those of equal ``dbt_scd_id``."""
    versions = _versions(history, batch, key, updated_at, run, attrs)
    return versions.where((F.col("_prior") == 0) | F.col(VALID_TO).isNotNull()).drop("_prior")


def _versions(
    history: DataFrame | None,
    batch: DataFrame,
    key: str,
    updated_at: str,
    run: str | None,
    attrs: Sequence[str] | None,
) -> DataFrame:
    """Versions of the batch's keys from the open one on; ``_prior`` is 1 for those the history had."""
    attrs = _attributes(batch, key, updated_at, run, attrs)
    order = F.col(run) if run is not None else F.lit(0)

    sequence = events = batch.select(
        key,
        *attrs,
        F.col(updated_at).cast("timestamp").alias("_u"),
        order.alias("_run"),
        F.lit(0).alias("_prior"),
        F.lit(None).cast("string").alias(SCD_ID),
    )
    if history is not None:
        # Only open versions of keys in the batch can change.
        batch_keys = batch.select(F.col(key).alias("_batch_key")).distinct()
        current = history.where(F.col(VALID_TO).isNull())
        prior = current.join(batch_keys, F.col(key).eqNullSafe(F.col("_batch_key")), "left_semi").select(
            key,
            *attrs,
            F.col(VALID_FROM).alias("_u"),
            F.lit(None).cast(events.schema["_run"].dataType).alias("_run"),
            F.lit(1).alias("_prior"),
            SCD_ID,
        )
        sequence = prior.unionByName(events)

    in_order = Window.partitionBy(key).orderBy(F.col("_prior").desc(), F.col("_run"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    position = F.row_number().over(in_order)
    # The first element fixes whether the key can ever move: an open version
    # that started at NULL compares as unknown against every later time.
    locked = F.first("_u", ignorenulls=False).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ).isNull()
    later = F.col("_u") > F.max("_u").over(before)
    opens = (position == 1) | (~locked & F.coalesce(later, F.lit(False)))

    versions = (
        sequence.withColumn("_opens", opens)
        .where(F.col("_opens"))
        .withColumn(VALID_TO, F.lead("_u").over(in_order))
    )
    return versions.select(
        key,
        *attrs,
        F.coalesce(F.col(SCD_ID), scd_id(F.col(key), F.col("_u"))).alias(SCD_ID),
        F.col("_u").alias(UPDATED_AT),
        F.col("_u").alias(VALID_FROM),
        VALID_TO,
        "_prior",
    )
