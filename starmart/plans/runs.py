"""Whole runs: publish the marts in order, and the end-to-end daily run.

Dimensions are published first and read back, so every fact joins the
published dimension tables (the order a warehouse build must follow); facts
and the quarantine come next, then the data-quality report.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import try_instant
from starmart.operators.latest import latest_by_key
from starmart.operators.merge import filter_by_cursor_state
from starmart.plans import quality, refresh
from starmart.plans.history import extend_history
from starmart.plans.ingestion import LakeStore, ingest_runs
from starmart.plans.staging import stg_customers, stg_products
from starmart.plans.warehouse import Warehouse
from starmart.session import together
from starmart.sources import pages as page_source
from starmart.sources.feeds import AUDIT, ENTITIES, ENTITY_COLUMNS, read_feed, read_table
from starmart.sources.tables import publish, read_published


# Column of landed rows: whether staging can convert every value.
CONVERTIBLE = "is_convertible"
HISTORIES = (("customers", stg_customers, "customer_id"), ("products", stg_products, "product_id"))

def build_marts(wh: Warehouse, root: str) -> DataFrame:
    """Publish dimensions, then facts and quarantine, as replaced tables under ``root``.

    Returns one row per published table: name, location and row count.
    """
    spark = wh.spark
    published: list[tuple[str, str, int]] = []
    # Facts read the published dimensions, so no other copy of these is needed.
    wh.cut_lineage = False
    for names in (Warehouse.DIMENSIONS, Warehouse.FACTS):
        # Built before they are published together, as they share staged tables.
        built = {name: getattr(wh, name)() for name in names}
        locations = together(*[partial(publish, table, f"{root}/{name}") for name, table in built.items()])
        tables = [spark.read.parquet(location) for location in locations]
        published += zip(built, locations, together(*[table.count for table in tables]))
        if names is Warehouse.DIMENSIONS:
            wh._memo.update({f"dim:{name[len('dim_'):]}": table for name, table in zip(built, tables)})
    return spark.createDataFrame(published, "table_name string, location string, row_count bigint")


def marts_from(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: refresh.read_mart(spark, root, name) for name in Warehouse.DIMENSIONS + Warehouse.FACTS}


def page_rows(records: DataFrame, carried: list[str], state: DataFrame, entity: str, known: DataFrame) -> DataFrame:
    """Page records of an entity newer than its saved cursor, as whole raw rows: one per id, latest arrival.

    An entity without a saved cursor keeps every record.  ``carried`` are the
    columns that pages have; the others are those of ``known``, the current
    raw rows, or NULL for a new id.  Rows carry the ``load_run`` of their page.
    """
    updated_at = try_instant(F.try_element_at(F.col("record"), F.lit("updated_at")))
    kept = filter_by_cursor_state(records, state, "entity", updated_at)
    columns = [*ENTITY_COLUMNS[entity], "created_at", "updated_at"]
    rows = page_source.latest_records(kept, entity, [c for c in carried if c in columns])
    rows = rows.where(F.col("id").isNotNull())
    lacking = [c for c in columns if c not in rows.columns]
    stored = refresh.only(known, "id", rows.select("id")).select(F.col("id").alias("_id"), *lacking)
    return rows.join(stored, F.col("id") == F.col("_id"), "left").select(*columns, "load_run")


def daily_run(spark: SparkSession, data_dir: str, root: str, run_at: dt.datetime | None = None) -> DataFrame:
    """End-to-end daily run; returns the data-quality report of the published marts.

    The warehouse kept under ``root`` takes up only the runs that it has not
    completed yet; on an empty ``root`` these are all runs.

    1. Land the new rows: API page records newer than the saved cursors join
       the raw feeds as the latest arrivals.
    2. Quarantine raw values that staging cannot convert (added to
       ``quarantine/raw_quarantine``), so one bad value does not stop the run.
       Landed rows say whether they convert, so their texts are tried once.
    3. Extend the kept histories and the lake, advance the cursors, then build
       and publish the marts in order.
    4. Evaluate every data-quality rule and publish the report.
    """
    lake, landing = LakeStore(spark, f"{root}/lake"), LakeStore(spark, f"{root}/landing")
    done = lake.last_completed_run()
    if done == 0:
        lake.seed_state(read_table(spark, data_dir, "cursor_state"))
    is_new = F.col("load_run") > done
    pages = read_table(spark, data_dir, "api_pages").where(is_new)
    # The distinct entity names of the pages: a handful of values.
    paged = [r["entity"] for r in pages.select("entity").distinct().collect() if r["entity"] in ENTITY_COLUMNS]
    records = page_source.read_pages(pages)

    carried = page_source.carried_columns(records, {c for entity in paged for c in [*ENTITY_COLUMNS[entity], *AUDIT]}) if paged else {}

    def land(entity: str) -> tuple[DataFrame, int]:
        """An entity's new rows, stored with whether staging can convert them, and their last run."""
        rows = read_feed(spark, data_dir, entity).where(is_new)
        if entity in paged:
            # Page rows arrive after every feed row; there is one per id, so a
            # single arrival position for all of them orders them correctly.
            held = lake.read(entity)
            after = max(_greatest(table, "load_seq") for table in (rows, held))
            known = latest_by_key(rows if held is None else rows.unionByName(held.select(*rows.columns)))
            landed = page_rows(records, carried.get(entity, []), lake.read_state(), entity, known)
            rows = rows.unionByName(landed.withColumn("load_seq", F.lit(after + 1).cast("bigint")))
        rows = landing.write(entity, rows.withColumn(CONVERTIBLE, quality.is_convertible(quality.CONVERSIONS[entity])))
        return rows, _greatest(rows, "load_run")

    bad, batches, last = None, {}, done
    for entity, (rows, run) in zip(ENTITIES, together(*[partial(land, entity) for entity in ENTITIES])):
        last = max(last, run)
        failed = rows.where(~F.col(CONVERTIBLE))
        invalid = quality.invalid_raw_values(failed, f"erp_{entity}", quality.CONVERSIONS[entity], row_keys=("id", "load_seq"))
        bad = invalid if bad is None else bad.unionByName(invalid)
        batches[entity] = rows.where(CONVERTIBLE).drop(CONVERTIBLE)
    LakeStore(spark, f"{root}/quarantine").add("raw_quarantine", bad, ["table_name", "column_name", "id", "load_seq"])

    report = quality.run_checks(_apply(spark, data_dir, root, batches, done + 1, last, run_at))
    return spark.read.parquet(publish(report, f"{root}/check_report"))


def _greatest(table: DataFrame | None, column: str) -> int:
    return (table.agg(F.max(column)).first()[0] or 0) if table is not None else 0


def apply_runs(
    spark: SparkSession, data_dir: str, root: str, first: int, last: int, run_at: dt.datetime | None = None
) -> dict[str, DataFrame]:
    """Bring the warehouse kept under ``root`` up to date with the feed rows of some runs.

    Only rows of runs ``first`` to ``last`` are read from the feeds.  Returns
    the marts.  Applying runs again changes nothing.

    What reaches a warehouse that already holds runs is landed first.  The feeds
    are then read once, and every join with the kept tables knows how few rows
    arrived, so it filters those tables where they lie instead of shuffling them.
    """
    is_chosen = F.col("load_run").between(first, last)
    batches = {entity: read_feed(spark, data_dir, entity).where(is_chosen) for entity in ENTITIES}
    if LakeStore(spark, f"{root}/lake").last_completed_run() > 0:
        landing = LakeStore(spark, f"{root}/landing")
        batches = dict(zip(batches, together(*[partial(landing.write, entity, batch) for entity, batch in batches.items()])))
    return _apply(spark, data_dir, root, batches, first, last, run_at)


def _apply(
    spark: SparkSession,
    data_dir: str,
    root: str,
    batches: dict[str, DataFrame],
    first: int,
    last: int,
    run_at: dt.datetime | None,
) -> dict[str, DataFrame]:
    """Apply the raw rows of some runs to the kept histories and lake, then publish the marts.

    Histories come first, because they are extended from the lake as it was:
    after a stop anywhere the same rows can be applied again.  The lake is
    published before its cursors.  The first load builds the marts and report
    totals; later ones refresh the rows that they touch.  After a load that
    stopped halfway the next one builds them anew.
    """
    lake, kept = LakeStore(spark, f"{root}/lake"), LakeStore(spark, f"{root}/history")
    extended = together(*[
        partial(extend_history, kept, entity, lake.read(entity), batches[entity], stager, key) for entity, stager, key in HISTORIES
    ])
    histories = {entity: history for (entity, _, _), history in zip(HISTORIES, extended)}
    before, totals = {entity: lake.read(entity) for entity in ENTITIES}, LakeStore(spark, f"{root}/totals")
    is_whole = totals.last_completed_run() > 0
    totals.mark_completed(0)
    ingest_runs(lake, batches, [(first, last)], run_at)
    tables = {entity: lake.read(entity) for entity in ENTITIES}
    wh = Warehouse(spark, data_dir, run_at=run_at, raw_tables=tables, histories=histories, one_row_per_id=True)
    if is_whole:
        changes = refresh.MartRefresh(wh, f"{root}/marts", f"{root}/changes", before, batches).run()
        refresh.refresh_totals(totals, changes)
    else:
        build_marts(wh, f"{root}/marts")
        refresh.build_totals(totals, marts_from(spark, f"{root}/marts"))
    marts = marts_from(spark, f"{root}/marts")
    reports = refresh.reports_from_totals(totals, marts)
    together(*[partial(publish, report, f"{root}/reports/{name}") for name, report in reports.items()])
    totals.mark_completed(last)
    return marts


def published_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The reports that the last load published."""
    return {name: read_published(spark, f"{root}/reports/{name}") for name in refresh.REPORT_GROUPS}


def refreshed_mart_rows(spark: SparkSession, root: str) -> DataFrame:
    """What the last load changed in the marts kept under ``root``: ``table_name, row_key, change``."""
    log, found = LakeStore(spark, f"{root}/changes"), None
    for name, key in refresh.MART_KEYS.items():
        changes = log.read(name, key).where(F.col("change").isNotNull())
        rows = changes.select(F.lit(name).alias("table_name"), "row_key", "change")
        found = rows if found is None else found.unionByName(rows)
    return found


def changed_mart_rows(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows that differ between two builds of the marts: ``table_name, row_key, change``.

    ``change`` is 'added', 'removed' or 'changed'.  NULLs are equal, and the
    time at which a payment was flagged doesn't count.
    """
    found = None
    for name, key in refresh.MART_KEYS.items():
        compared = [c for c in after[name].columns if c not in (key, "flagged_at")]
        old = before[name].select(F.col(key).alias("_old_key"), F.struct(*compared).alias("_old"))
        new = after[name].select(F.col(key).alias("_new_key"), F.struct(*compared).alias("_new"))
        change = (
            F.when(F.col("_old_key").isNull(), "added")
            .when(F.col("_new_key").isNull(), "removed")
            .when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
        )
        rows = (
            old.join(new, F.col("_old_key") == F.col("_new_key"), "full_outer")
            .select(F.lit(name).alias("table_name"), F.coalesce("_new_key", "_old_key").alias("row_key"), change.alias("change"))
            .where(F.col("change").isNotNull())
        )
        found = rows if found is None else found.unionByName(rows)
    return found
