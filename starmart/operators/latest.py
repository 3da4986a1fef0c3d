"""Latest-arrival selection: the row of a key that arrived last.

The ERP feed delivers a key many times (new versions, re-sends, replays).  The
row that counts is the one with the greatest arrival position.  Rows equal in
arrival position are exact copies, so any of them may be taken.

Selection is ``row_number() = 1`` over the key ordered by arrival.  Spark
plans it with a partial group limit before the shuffle, so each map task
sends at most one row per key: a key that holds a third of all rows reaches
the reducer as one row per map task, not as one huge group.  Unlike an
aggregate over a struct of all columns, the window lets Catalyst prune the
columns a query does not use down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_by_key(df: DataFrame, key: str | Sequence[str] = "id", order: str = "load_seq") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all columns kept."""
    by_arrival = Window.partitionBy(*_keys(key)).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(by_arrival)).where(F.col("_rank") == 1).drop("_rank")


def current_rows(raw: DataFrame, up_to_run: int | None = None, key: str = "id") -> DataFrame:
    """Current raw row of every id, optionally as of a run (``load_run <= up_to_run``)."""
    if up_to_run is not None:
        raw = raw.where(F.col("load_run") <= F.lit(up_to_run))
    return latest_by_key(raw, key, "load_seq")


def current_row_changes(raw: DataFrame, key: str = "id") -> DataFrame:
    """Every (id, run) at which the id's current raw row changes.

    A run sees, per id, the row of greatest ``load_seq`` among rows with
    ``load_run`` up to that run.  The result holds one row per id and run where
    that row differs from the one the previous run saw, with all raw columns
    of the new current row.  Replaying these rows run by run is equivalent to
    replaying every run, because unchanged runs repeat the previous row.

    Rows of two runs share a ``load_seq`` only where a row landed from the API
    took the number that the next feed row then got; the later run counts.

    The per-(id, run) reduction comes first, so a single id carries at most
    one row per run into the window that follows.
    """
    per_run = latest_by_key(raw, [key, "load_run"], "load_seq")
    by_run = Window.partitionBy(key).orderBy("load_run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seen = F.max("load_seq").over(by_run)
    return (
        per_run.withColumn("_seen", seen)
        .where(F.col("_seen").isNull() | (F.col("load_seq") >= F.col("_seen")))
        .drop("_seen")
    )
