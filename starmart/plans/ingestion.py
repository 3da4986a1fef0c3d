"""Ingestion: apply extraction batches to the lake, then save cursors.

The lake holds one keyed, all-text table per entity.  Each load writes only the
rows that its batch adds or replaces (:func:`starmart.operators.merge.changed_rows`)
beside the table, and readers put them in place; only after every lake table of the
load is published are the cursors saved, also as a new version of the state
table.  A stop between the two therefore leaves the lake ahead of its
cursors, and re-applying the batch is harmless because the latest arrival
wins and copies count once.

Batches may span many daily runs.  Because the merge keeps the latest
arrival per key whatever order batches come in, applying runs ``a..b`` as one
batch gives the same lake as applying them one at a time, so a backfill of a
thousand runs is one distributed job per entity rather than a thousand.  The
cursors of every run in the batch are saved all the same, so that a backfill
can start again from any of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from starmart.operators.latest import latest_by_key
from starmart.operators.merge import advance_watermarks, changed_rows, max_cursor, upsert
from starmart.sources.feeds import ENTITIES, INCREMENTAL_ENTITIES
from starmart.plans.staging import sql_current
from starmart.session import together
from starmart.sources.tables import CHANGE_NUMBER, latest_version, publish, table_parts

# After so many loads a table is written anew, so that readers have few changes to put in place.
MAX_CHANGES = 30

# Table of the cursors that each daily run reached.
RUN_CURSORS = "_run_cursors"

STATE_SCHEMA = StructType([
    StructField("entity_name", StringType()),
    StructField("last_updated_at", TimestampType()),
    StructField("last_run_at", TimestampType()),
])


class LakeStore:
    """Versioned lake tables and cursor state under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, entity: str, key: str | Sequence[str] = "id") -> DataFrame | None:
        """The table with the changes of all loads in place; None if there is none."""
        version, changes = table_parts(self.spark, self._dir(entity))
        if version is None:
            return None
        table = self.spark.read.parquet(version)
        if not changes:
            return table
        added = self.spark.read.option("mergeSchema", "true").parquet(*changes)
        return upsert(table, added, key, CHANGE_NUMBER, latest_wins=False).drop(CHANGE_NUMBER)

    def add(self, entity: str, rows: DataFrame, key: str | Sequence[str] = "id") -> DataFrame:
        """Add rows, or replace those of the same key, writing nothing else."""
        version, changes = table_parts(self.spark, self._dir(entity))
        if version is None:
            return self.write(entity, rows)
        publish(rows, self._dir(entity), changes=True)
        table = self.read(entity, key)
        return self.write(entity, table) if len(changes) >= MAX_CHANGES else table

    def write(self, entity: str, df: DataFrame) -> DataFrame:
        return self.spark.read.parquet(publish(df, self._dir(entity)))

    def read_state(self) -> DataFrame:
        version = latest_version(self.spark, self._dir("_cursor_state"))
        if version is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.parquet(version)

    def write_state(self, state: DataFrame) -> DataFrame:
        return self.spark.read.parquet(publish(state, self._dir("_cursor_state")))

    def seed_state(self, state: DataFrame) -> DataFrame:
        return self.write_state(state.select(*STATE_SCHEMA.fieldNames()))

    def last_completed_run(self) -> int:
        """The last run whose lake write and cursor save both finished (0 if none)."""
        version = latest_version(self.spark, self._dir("_progress"))
        if version is None:
            return 0
        return self.spark.read.parquet(version).first()["last_run"]

    def mark_completed(self, last_run: int) -> None:
        publish(self.spark.range(1).select(F.lit(last_run).cast("int").alias("last_run")), self._dir("_progress"))


def apply_batch(store: LakeStore, entity: str, batch: DataFrame, latest_wins: bool = True,
                order: str = "load_seq") -> DataFrame:
    """Merge one entity's batch into its lake table, writing only the rows that change."""
    table = store.read(entity)
    if table is None:
        return store.write(entity, latest_by_key(batch, "id", order))
    return store.add(entity, changed_rows(table, batch, "id", order, latest_wins))


def entity_maxima(batches: dict[str, DataFrame]) -> DataFrame | None:
    """Greatest parsable ``updated_at`` of each incremental entity's batch."""
    parts = [
        max_cursor(b).select(F.lit(e).alias("entity_name"), "max_updated_at")
        for e, b in batches.items()
        if e in INCREMENTAL_ENTITIES
    ]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_cursors(store: LakeStore, batches: dict[str, DataFrame], run_at: dt.datetime | None) -> DataFrame:
    """Advance and publish the cursors of the incremental entities in ``batches``."""
    maxima = entity_maxima(batches)
    state = store.read_state()
    if maxima is None:
        return state
    return store.write_state(advance_watermarks(state, maxima, run_at))


def save_run_cursors(
    store: LakeStore, batches: dict[str, DataFrame], first: int, last: int, run_at: dt.datetime | None
) -> DataFrame:
    """Save the cursors that each run from ``first`` to ``last`` reached, then advance the current ones.

    A run without a parsable ``updated_at`` moves no cursor and gets no row.
    """
    reached = None
    for entity in INCREMENTAL_ENTITIES:
        if entity in batches:
            maxima = max_cursor(batches[entity], group=["load_run"]).where(F.col("max_updated_at").isNotNull())
            maxima = maxima.select(F.lit(entity).alias("entity_name"), "load_run", "max_updated_at")
            reached = maxima if reached is None else reached.unionByName(maxima)
    state = store.read_state()
    if reached is None:
        return state
    # One row per entity and run.
    so_far = F.max("max_updated_at").over(Window.partitionBy("entity_name").orderBy("load_run"))
    saved = store.add(
        RUN_CURSORS,
        reached.join(F.broadcast(state), "entity_name", "left").select(
            "entity_name", "load_run", F.greatest(so_far, "last_updated_at").alias("last_updated_at")
        ),
        ["entity_name", "load_run"],
    )
    return store.write_state(advance_watermarks(state, _latest_of_runs(saved, first, last), run_at))


def _latest_of_runs(run_cursors: DataFrame, first: int, last: int) -> DataFrame:
    chosen = run_cursors.where(F.col("load_run").between(first, last))
    return chosen.groupBy("entity_name").agg(F.max("last_updated_at").alias("max_updated_at"))


def ingest_runs(
    store: LakeStore,
    feeds: dict[str, DataFrame],
    runs: Iterable[tuple[int, int]],
    run_at: dt.datetime | None = None,
    stop_before_cursor_of: int | None = None,
) -> None:
    """Apply feed rows run range by run range: lake tables first, then cursors.

    ``runs`` lists inclusive ``(first, last)`` load-run ranges applied in
    order.  ``stop_before_cursor_of`` simulates a stop after the lake write of
    the range ending at that run and before its cursors are saved.
    """
    for first, last in runs:
        batches = {
            e: f.where((F.col("load_run") >= first) & (F.col("load_run") <= last))
            for e, f in feeds.items()
        }
        together(*[partial(apply_batch, store, entity, batch) for entity, batch in batches.items()])
        if stop_before_cursor_of is not None and last == stop_before_cursor_of:
            return
        save_run_cursors(store, batches, first, last, run_at)
        store.mark_completed(last)


def rewind(store: LakeStore, before_run: int, run_at: dt.datetime | None = None) -> None:
    """Set cursors and the completed-run mark back to just before ``before_run``.

    A backfill is a rewind followed by :func:`resume_runs`: the cursors are
    those saved for the earlier runs, and the lake keeps its rows (re-applied
    runs cannot lower a key's latest arrival).
    """
    saved = store.read(RUN_CURSORS, ["entity_name", "load_run"])
    if saved is not None:
        empty = store.spark.createDataFrame([], STATE_SCHEMA)
        store.write_state(advance_watermarks(empty, _latest_of_runs(saved, 1, before_run - 1), run_at))
    store.mark_completed(before_run - 1)


def resume_runs(store: LakeStore, feeds: dict[str, DataFrame], last_run: int,
                run_at: dt.datetime | None = None) -> None:
    """Continue ingestion after the last completed run, up to ``last_run``.

    A stop between a lake write and its cursor save leaves that run
    uncompleted, so it is applied again; the merge makes the repeat harmless.
    """
    first = store.last_completed_run() + 1
    if first <= last_run:
        ingest_runs(store, feeds, [(first, last_run)], run_at)


def lake_keys(store: LakeStore, entities: Iterable[str] = ENTITIES) -> DataFrame:
    """One row per (entity, id) of the lake with its winning load_run and load_seq."""
    parts = []
    for e in entities:
        table = store.read(e)
        if table is not None:
            parts.append(table.select(F.lit(e).alias("entity"), "id", "load_run", "load_seq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of what feed ingestion leaves in the lake, used in tests:
# per entity and id, the row of greatest arrival position.
def _lake_sql(columns: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{e}' AS entity, {columns} FROM {sql_current('erp_' + e)}" for e in ENTITIES
    )


INGEST_FEED_RUNS_SQL = _lake_sql("id, load_run, load_seq")
LAKE_KEYS_SQL = _lake_sql("id, load_seq")
UPSERT_ORDER_ITEMS_SQL = f"SELECT * FROM {sql_current('erp_order_items')}"
