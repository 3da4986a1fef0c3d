"""Customer and product histories (type 2) built from the raw change feeds.

Each daily run snapshots the staged current rows; :func:`snapshot_batch`
derives, from the whole feed, the staged row every run would have seen where
it differs from the run before, so one call of
:func:`starmart.operators.scd2.scd2_merge` replays any number of runs.
Staging comes before the snapshot, so the history holds typed, masked rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.latest import current_row_changes
from starmart.operators.scd2 import SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO, scd2_changes, scd2_merge
from starmart.plans.staging import STG_CUSTOMERS_SQL, STG_PRODUCTS_SQL, stg_customers, stg_products

RUN = "load_run"


def snapshot_batch(raw: DataFrame, stager, up_to_run: int | None = None) -> DataFrame:
    """Staged rows as each run's snapshot saw them, one row per id and changing run."""
    if up_to_run is not None:
        raw = raw.where(F.col(RUN) <= F.lit(up_to_run))
    return stager(current_row_changes(raw), keep=[RUN])


def snap_customers(history: DataFrame | None, raw_customers: DataFrame) -> DataFrame:
    """Apply the customer feed's runs to a customer history (empty when ``None``)."""
    batch = snapshot_batch(raw_customers, stg_customers)
    return scd2_merge(history, batch, "customer_id", "updated_at", run=RUN)


def snap_products(history: DataFrame | None, raw_products: DataFrame) -> DataFrame:
    """Apply the product feed's runs to a product history (empty when ``None``)."""
    batch = snapshot_batch(raw_products, stg_products)
    return scd2_merge(history, batch, "product_id", "updated_at", run=RUN)


def load_history(
    store,
    name: str,
    raw: DataFrame,
    stager,
    key: str,
    loads: list[tuple[int, int]],
) -> DataFrame:
    """Apply successive loads of daily runs to a published history table.

    The staged current-row changes of the whole feed are derived once and
    published; each load then adds the versions that its runs open or close.
    The history is carried from load to load, never rewritten or rebuilt from
    raw rows.  ``store`` is a :class:`starmart.plans.ingestion.LakeStore`.
    """
    changes = store.write(f"{name}_changes", stager(current_row_changes(raw), keep=[RUN]))
    for first, last in loads:
        batch = changes.where((F.col(RUN) >= F.lit(first)) & (F.col(RUN) <= F.lit(last)))
        store.add(name, scd2_changes(store.read(name, SCD_ID), batch, key, "updated_at", run=RUN), SCD_ID)
    return store.read(name, SCD_ID)


def extend_history(store, name: str, before: DataFrame | None, batch: DataFrame, stager, key: str) -> DataFrame:
    """Apply the raw rows of new runs to a kept history.

    ``before`` is the lake table that the runs came upon: a run's snapshot only
    changes where a row is newer than the one the lake held.
    """
    rows = batch.withColumn("_held", F.lit(False))
    if before is not None:
        ids = batch.select(F.col("id").alias("_batch_id")).distinct()
        held = before.join(ids, F.col("id") == F.col("_batch_id"), "left_semi")
        rows = rows.unionByName(held.select(*batch.columns, F.lit(True).alias("_held")))
    rows = current_row_changes(rows).where(~F.col("_held")).drop("_held")
    snapshots = stager(rows, keep=[RUN])
    if before is not None:
        # Stored, so that the join with the whole history knows how few keys have new rows.
        snapshots = store.write(f"{name}_snapshots", snapshots)
    changes = scd2_changes(store.read(name, SCD_ID), snapshots, key, "updated_at", run=RUN)
    return store.add(name, changes, SCD_ID)


def yearly_loads(last_run: int, runs_per_load: int = 365) -> list[tuple[int, int]]:
    """Run ranges of about a year each, covering runs 1..last_run."""
    return [(s, min(s + runs_per_load - 1, last_run)) for s in range(1, last_run + 1, runs_per_load)]


CUSTOMER_SNAPSHOT_COLUMNS = [
    "customer_id", "customer_name", "segment", "tier", "city", "state", "is_deleted",
    SCD_ID, VALID_FROM, VALID_TO, UPDATED_AT,
]
PRODUCT_SNAPSHOT_COLUMNS = [
    "product_id", "product_name", "category", "price", "cost", "is_deleted",
    SCD_ID, VALID_FROM, VALID_TO, UPDATED_AT,
]


def _snapshot_sql(table: str, key: str, staged_select: str) -> str:
    """DuckDB statement of the type-2 history, replaying every run one by one.

    For each run, each id's current row is the one of greatest ``load_seq``
    among rows landed up to that run; a run opens a version when that row's
    ``updated_at`` is later than every earlier run's, unless the id's first
    version started at NULL.
    """
    return f"""
WITH runs AS (SELECT DISTINCT load_run AS run FROM {table}),
seen AS (
  SELECT r.run, t.* FROM runs r JOIN {table} t ON t.load_run <= r.run
  QUALIFY row_number() OVER (PARTITION BY r.run, t.id ORDER BY t.load_seq DESC) = 1
),
staged AS (SELECT run, {staged_select} FROM seen),
marked AS (
  SELECT *,
    row_number() OVER (PARTITION BY {key} ORDER BY run) AS pos,
    first_value(updated_at) OVER (PARTITION BY {key} ORDER BY run) AS first_u,
    max(updated_at) OVER (PARTITION BY {key} ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM staged
),
versions AS (
  SELECT * FROM marked
  WHERE pos = 1 OR (first_u IS NOT NULL AND updated_at > prev_max)
)
SELECT *,
  md5({key} || '|' || coalesce(strftime(updated_at, '%Y-%m-%d %H:%M:%S')
      || CASE WHEN microsecond(updated_at) % 1000000 = 0 THEN ''
              ELSE '.' || rtrim(lpad(CAST(microsecond(updated_at) % 1000000 AS VARCHAR), 6, '0'), '0') END
      || '+00', '')) AS dbt_scd_id,
  updated_at AS dbt_valid_from,
  lead(updated_at) OVER (PARTITION BY {key} ORDER BY run) AS dbt_valid_to,
  updated_at AS dbt_updated_at
FROM versions
"""


def _select_from(sql_stage: str) -> str:
    """The select list of a staging statement."""
    return sql_stage.split("\nFROM (SELECT * FROM", 1)[0].split("SELECT", 1)[1]


# Customer history after replaying all runs (DuckDB statement, for testing).
SNAP_CUSTOMERS_HISTORY_SQL = _snapshot_sql("erp_customers", "customer_id", _select_from(STG_CUSTOMERS_SQL))
SNAP_CUSTOMERS_SQL = f"SELECT {', '.join(CUSTOMER_SNAPSHOT_COLUMNS)} FROM ({SNAP_CUSTOMERS_HISTORY_SQL})"
# Product history after replaying all runs (DuckDB statement, for testing).
SNAP_PRODUCTS_HISTORY_SQL = _snapshot_sql("erp_products", "product_id", _select_from(STG_PRODUCTS_SQL))
SNAP_PRODUCTS_SQL = f"SELECT {', '.join(PRODUCT_SNAPSHOT_COLUMNS)} FROM ({SNAP_PRODUCTS_HISTORY_SQL})"

# History of the raw customer text columns (DuckDB statement, for testing).
SCD2_MERGE_RAW_CUSTOMERS_SQL = f"""
SELECT customer_id, dbt_scd_id AS scd_id, dbt_valid_from AS valid_from, dbt_valid_to AS valid_to,
       city, segment, is_deleted_text
FROM ({_snapshot_sql(
    "erp_customers",
    "customer_id",
    "id AS customer_id, (CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at, "
    "city, segment, is_deleted AS is_deleted_text",
)})
"""
