"""Copying the lake to the warehouse.

Incremental entities copy only rows changed at or after the warehouse's own
latest ``updated_at`` (inclusive, so rows sharing the boundary instant are
never missed) and merge them by id.  Stores and employees, which the source
reloads whole, merge every lake row; warehouse rows whose id left the lake
stay.  In both cases the lake row replaces the warehouse row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import try_instant
from starmart.functions.conversions import ISO_INSTANT_PATTERN
from starmart.plans.ingestion import LakeStore, apply_batch
from starmart.plans.staging import sql_current
from starmart.sources.feeds import ENTITIES, INCREMENTAL_ENTITIES


def changed_since(lake: DataFrame, warehouse: DataFrame | None, cursor: str = "updated_at") -> DataFrame:
    """Lake rows whose cursor is at or after the warehouse's greatest cursor value.

    The warehouse maximum is a single value; it is read with a one-row
    aggregate and compared as a literal.
    """
    if warehouse is None:
        return lake
    last = warehouse.agg(F.max(try_instant(cursor)).alias("m")).first()["m"]
    if last is None:
        return lake
    return lake.where(try_instant(cursor) >= F.lit(last))


def sync_incremental(store: LakeStore, entity: str, lake: DataFrame, warehouse_before: DataFrame | None = None) -> DataFrame:
    """Merge changed lake rows into the warehouse copy of ``entity``; return the new copy."""
    if warehouse_before is not None:
        store.write(entity, warehouse_before)
    current = store.read(entity)
    batch = changed_since(lake, current)
    return apply_batch(store, entity, batch, latest_wins=False)


def sync_full(store: LakeStore, entity: str, source: DataFrame, warehouse_before: DataFrame | None = None) -> DataFrame:
    """Merge the whole source into the warehouse copy; ids that left the source stay."""
    if warehouse_before is not None:
        store.write(entity, warehouse_before)
    return apply_batch(store, entity, source, latest_wins=False)


def sync_all(lake: LakeStore, warehouse: LakeStore) -> None:
    """Copy all lake entities: incremental merge for six, full merge for the rest."""
    for entity in ENTITIES:
        source = lake.read(entity)
        if source is None:
            continue
        if entity in INCREMENTAL_ENTITIES:
            sync_incremental(warehouse, entity, source)
        else:
            sync_full(warehouse, entity, source)


def outdated_copies(lake: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Ids whose lake row the warehouse lacks or holds in another version, whatever their update times."""
    held = warehouse.select(F.col("id").alias("_id"), F.col("load_seq").alias("warehouse_load_seq"))
    return (
        lake.select("id", F.col("load_seq").alias("lake_load_seq"))
        .join(held, F.col("id") == F.col("_id"), "left")
        .where(~F.col("lake_load_seq").eqNullSafe(F.col("warehouse_load_seq")))
        .select(
            "id",
            F.when(F.col("_id").isNull(), "missing").otherwise("outdated").alias("problem"),
            "lake_load_seq",
            "warehouse_load_seq",
        )
    )


def repair(lake: LakeStore, warehouse: LakeStore, entities=ENTITIES) -> DataFrame:
    """Copy every row that the warehouse lacks or holds in another version; the rows found, by entity."""
    found = None
    for entity in entities:
        rows = outdated_copies(lake.read(entity), warehouse.read(entity)).select(F.lit(entity).alias("entity"), "*")
        found = rows if found is None else found.unionByName(rows)
    found = warehouse.write("_repaired", found)
    for entity in entities:
        ids = found.where(F.col("entity") == entity).select("id")
        apply_batch(warehouse, entity, lake.read(entity).join(ids, "id", "left_semi"), latest_wins=False)
    return found


# DuckDB statements of the warehouse copies, used in tests.
_SQL_INSTANT = (
    "CASE WHEN regexp_full_match({c}, '" + ISO_INSTANT_PATTERN[1:-1] + "') "
    "THEN TRY_CAST({c} AS TIMESTAMPTZ) END"
)


def _sql_incremental(entity: str, as_of_run: int) -> str:
    lake = sql_current(f"erp_{entity}")
    before = f"(SELECT * FROM erp_{entity} WHERE load_run <= {as_of_run} QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_seq DESC) = 1)"
    ts = _SQL_INSTANT.replace("{c}", "updated_at")
    return f"""
SELECT '{entity}' AS entity, id, load_seq FROM (
  WITH wh AS {before},
  changed AS (SELECT * FROM {lake} l WHERE {ts} >= (SELECT max({ts}) FROM wh))
  SELECT id, load_seq FROM changed
  UNION ALL SELECT id, load_seq FROM wh WHERE id NOT IN (SELECT id FROM changed)
)"""


def _sql_full(entity: str, as_of_run: int) -> str:
    lake = sql_current(f"erp_{entity}")
    before = f"(SELECT * FROM erp_{entity} WHERE load_run <= {as_of_run} QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_seq DESC) = 1)"
    return f"""
SELECT '{entity}' AS entity, id, load_seq FROM (
  SELECT id, load_seq FROM {lake}
  UNION ALL SELECT id, load_seq FROM {before} wh WHERE id NOT IN (SELECT id FROM {lake})
)"""


SYNC_INCREMENTAL_PAYMENTS_SQL = f"SELECT id, load_seq FROM ({_sql_incremental('payments', 1000)})"
SYNC_LAKE_TO_WAREHOUSE_SQL = "\nUNION ALL\n".join(
    _sql_incremental(e, 1000) if e in INCREMENTAL_ENTITIES else _sql_full(e, 1000) for e in ENTITIES
)
REPAIR_WAREHOUSE_COPY_SQL = f"""
WITH wh AS ({SYNC_LAKE_TO_WAREHOUSE_SQL}),
lake AS ({" UNION ALL ".join(f"SELECT '{e}' AS entity, id, load_seq FROM {sql_current('erp_' + e)}" for e in ENTITIES)})
SELECT l.entity, l.id, CASE WHEN w.id IS NULL THEN 'missing' ELSE 'outdated' END AS problem,
       l.load_seq AS lake_load_seq, w.load_seq AS warehouse_load_seq
FROM lake l LEFT JOIN wh w ON w.entity = l.entity AND w.id = l.id
WHERE w.load_seq IS DISTINCT FROM l.load_seq
"""
