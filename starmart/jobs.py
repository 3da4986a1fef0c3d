"""Runnable jobs: each takes a Spark session and a folder of raw tables.

Every job reads the ``erp_*`` feeds (and, for ingestion, ``api_pages`` and
``cursor_state``) from ``data_dir`` and returns a DataFrame.  Jobs whose
product is a published table write it (see :mod:`starmart.sources.tables`)
and return it as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import (
    REDACTED,
    email_domain,
    email_hash,
    keys,
    masked_name,
    to_instant,
    try_instant,
    utc_date,
)
from starmart.functions.conversions import ISO_INSTANT_PATTERN
from starmart.operators import checks, merge, scd2
from starmart.operators.latest import current_rows, latest_by_key
from starmart.plans import history, ingestion, insights, quality, refresh, reports, runs, staging, sync, trends
from starmart.plans.history import CUSTOMER_SNAPSHOT_COLUMNS, PRODUCT_SNAPSHOT_COLUMNS
from starmart.plans.staging import sql_current
from starmart.plans.warehouse import Warehouse
from starmart.session import new_run_dir, use_utc
from starmart.sources import feeds, pages
from starmart.sources.feeds import ENTITIES, ENTITY_COLUMNS, INCREMENTAL_ENTITIES, read_feed, read_table
from starmart.sources.tables import materialize
from starmart.streaming import feeds as streams
from starmart.streaming import pages as page_streams

# Entities whose records the API's pages carry.
PAGED_ENTITIES = ("customers", "products", "orders", "payments")


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse(spark, data_dir)


# staging -------------------------------------------------------------------
def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customer rows, typed, with personal data masked."""
    return _wh(spark, data_dir).staged("customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current product rows, typed; name, cost and price renamed."""
    return _wh(spark, data_dir).staged("products")


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current store rows, typed."""
    return _wh(spark, data_dir).staged("stores")


def stg_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current staff rows, typed, with a display name."""
    return _wh(spark, data_dir).staged("employees")


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order rows with typed amounts and milestone times."""
    return _wh(spark, data_dir).staged("orders")


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines, typed, with gross revenue."""
    return _wh(spark, data_dir).staged("order_items")


def stg_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current payments, typed, with a refund flag."""
    return _wh(spark, data_dir).staged("payments")


def stg_inventory_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock movements with signed quantities."""
    return _wh(spark, data_dir).staged("inventory_movements")


# history and dimensions ----------------------------------------------------
def _loaded_history(spark: SparkSession, data_dir: str, entity: str, stager, key: str) -> DataFrame:
    """History kept as a published table, loaded a year of daily runs at a time."""
    raw = read_feed(spark, data_dir, entity)
    store = ingestion.LakeStore(spark, new_run_dir(spark, f"{entity}-history"))
    loads = history.yearly_loads(_last_run({entity: raw}))
    return history.load_history(store, "history", raw, stager, key, loads)


def snap_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history after all daily runs, kept as a published table."""
    use_utc(spark)
    hist = _loaded_history(spark, data_dir, "customers", staging.stg_customers, "customer_id")
    return hist.select(*CUSTOMER_SNAPSHOT_COLUMNS)


def snap_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product price and category history after all daily runs, kept as a table."""
    use_utc(spark)
    hist = _loaded_history(spark, data_dir, "products", staging.stg_products, "product_id")
    return hist.select(*PRODUCT_SNAPSHOT_COLUMNS)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one row per history version with key and current flag."""
    return Warehouse(spark, data_dir, cut_lineage=False).dim_customer()


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one row per price/category version."""
    return Warehouse(spark, data_dir, cut_lineage=False).dim_product()


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store dimension (type 1)."""
    return Warehouse(spark, data_dir, cut_lineage=False).dim_store()


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff dimension (type 1); deleted staff kept."""
    return Warehouse(spark, data_dir, cut_lineage=False).dim_employee()


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment methods over all payments, NULL included."""
    return Warehouse(spark, data_dir, cut_lineage=False).dim_payment_method()


# facts (published as replaced tables) ----------------------------------------
def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact, one row per order line, published as a replaced table."""
    return materialize(_wh(spark, data_dir).fct_sales(), "fct_sales")


def fct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments fact of valid payments, published as a replaced table."""
    return materialize(_wh(spark, data_dir).fct_payments(), "fct_payments")


def fct_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily units in, out and net per product and store, published."""
    return materialize(_wh(spark, data_dir).fct_inventory_daily(), "fct_inventory_daily")


def fct_order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lifecycle snapshot with status-implied milestones, published."""
    return materialize(_wh(spark, data_dir).fct_order_lifecycle(), "fct_order_lifecycle")


def flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of zero and unexplained negative payments, published."""
    return materialize(_wh(spark, data_dir).flagged_payments(), "flagged_payments")


# reports -------------------------------------------------------------------
def revenue_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue per store name and city, largest first."""
    wh = _wh(spark, data_dir)
    return reports.revenue_by_store(wh.fct_sales(keys=("store",)), wh.dim_store())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and revenue per order by segment of current customers."""
    wh = _wh(spark, data_dir)
    return reports.customer_segments(wh.fct_sales(keys=("customer",)), wh.dim_customer())


def payment_method_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount of non-refund payments per method."""
    wh = _wh(spark, data_dir)
    return reports.payment_method_split(wh.fct_payments(keys=("payment_method",)), wh.dim_payment_method())


def flagged_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and amount of quarantined payments per reason."""
    return reports.flagged_summary(_wh(spark, data_dir).flagged_payments())


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten product names with the highest net revenue, with units sold."""
    wh = _wh(spark, data_dir)
    return reports.top_products(wh.fct_sales(keys=("product",)), wh.dim_product())


# data quality --------------------------------------------------------------
def _marts(wh: Warehouse) -> dict[str, DataFrame]:
    """All marts, with facts written once as Parquet, of which every rule reads its columns."""
    marts = {name: getattr(wh, name)() for name in Warehouse.DIMENSIONS}
    root = new_run_dir(wh.spark, "checked-marts")
    marts.update({name: materialize(getattr(wh, name)(), name, root=root) for name in Warehouse.FACTS})
    return marts


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with a NULL in a required column."""
    return quality.sales_not_null(_wh(spark, data_dir).fct_sales(keys=()))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales keys seen more than once."""
    return quality.sales_unique(_wh(spark, data_dir).fct_sales())


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales keys missing from their parent dimension."""
    wh = _wh(spark, data_dir)
    sales = materialize(wh.fct_sales(), "fct_sales", root=new_run_dir(spark, "checked-marts"))
    return quality.sales_relationships(sales, {name: getattr(wh, name)() for name in Warehouse.DIMENSIONS})


def check_no_negative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning: sales lines with negative net revenue."""
    return checks.check_no_negative_revenue(_wh(spark, data_dir).fct_sales(keys=()))


def check_no_flagged_in_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments both in the payments fact and in the quarantine."""
    wh = _wh(spark, data_dir)
    return checks.check_no_flagged_in_fact(wh.fct_payments(keys=()), wh.flagged_payments())


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared data-quality rule with its failure count."""
    return quality.run_checks(_marts(_wh(spark, data_dir)))


def validate_raw_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values staging cannot convert, published as a quarantine table."""
    wh = _wh(spark, data_dir)
    parts = [
        quality.invalid_raw_values(wh.current(entity), f"erp_{entity}", conversions)
        for entity, conversions in quality.CONVERSIONS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return materialize(out, "raw_quarantine", root=new_run_dir(spark, "quarantine"))


def check_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose history has other than one open version, or overlaps."""
    return quality.check_history_integrity(_wh(spark, data_dir).customer_history())


def check_partition_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts showing payments split into fact, quarantine and NULL amount."""
    wh = _wh(spark, data_dir)
    return quality.check_partition_payments(wh.staged("payments"), wh.fct_payments(keys=()), wh.flagged_payments())


# analyses ------------------------------------------------------------------
def _lines(wh: Warehouse) -> DataFrame:
    return insights.sale_lines(wh.staged("order_items"), wh.staged("orders"))


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale linked to the customer and product versions valid when it happened."""
    wh = _wh(spark, data_dir)
    linked = insights.sales_as_of(_lines(wh), wh.dim_customer(), wh.dim_product())
    return linked.select("order_item_id", "sale_ts", "customer_sk", "product_sk")


def inventory_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand per product and store after each movement day."""
    daily = insights.daily_net_movement(_wh(spark, data_dir).staged("inventory_movements"))
    return insights.inventory_running_balance(daily)


def inventory_balance_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock on hand per product and store for every day of its span."""
    daily = insights.daily_net_movement(_wh(spark, data_dir).staged("inventory_movements"))
    return insights.inventory_balance_dense(insights.inventory_running_balance(daily))


def order_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their real milestone times and whole-day lags."""
    return insights.order_milestones(_wh(spark, data_dir).staged("orders"))


def fulfilment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: delivered orders, mean hours to delivery, orders stuck in paid."""
    return insights.fulfilment_metrics(insights.order_milestones(_wh(spark, data_dir).staged("orders")))


def weekly_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week net revenue change per store."""
    wh = _wh(spark, data_dir)
    return insights.weekly_store_growth(wh.fct_sales(keys=("store",)), wh.dim_store())


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers classed as high value, regular or at risk."""
    wh = _wh(spark, data_dir)
    current = wh.dim_customer().where("is_current")
    return insights.customer_value_tiers(_lines(wh), current)


def category_margin_vs_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: mean margin of current products beside line discounts."""
    wh = _wh(spark, data_dir)
    current = wh.dim_product().where("is_current")
    return insights.category_margin_vs_discount(current, wh.staged("order_items"))


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines whose order never arrived."""
    wh = _wh(spark, data_dir)
    return insights.orphan_order_items(wh.current("order_items"), wh.raw("orders"))


def weekly_flagged_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined payments per week of payment time."""
    wh = _wh(spark, data_dir)
    return insights.weekly_flagged_trend(wh.flagged_payments(), wh.staged("payments"))


def deleted_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past purchases of customers whose current version is deleted."""
    wh = _wh(spark, data_dir)
    return insights.deleted_customer_sales(_lines(wh), wh.dim_customer())


def discount_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and discount rate: units, revenue and margin, to see whether discounts pay."""
    wh = _wh(spark, data_dir)
    return insights.discount_payoff(_lines(wh), wh.dim_product())


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by month of first purchase: how many buy again in later months."""
    return insights.customer_retention(_lines(_wh(spark, data_dir)))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    lines = _wh(spark, data_dir).staged("order_items").select("order_id", "product_id")
    baskets = materialize(lines.dropna().distinct(), "baskets", root=new_run_dir(spark, "baskets"))
    return insights.products_bought_together(baskets)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals beside net payments: settled, underpaid, overpaid or unpaid."""
    wh = _wh(spark, data_dir)
    return insights.payment_reconciliation(wh.staged("orders"), wh.fct_payments(keys=()))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and daily run: rows landed, replayed copies, late and unparsable rows."""
    parts = [insights.feed_freshness(f, e) for e, f in _feeds(spark, data_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flagged_payment_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, whether the share of flagged payments has started to rise, and since when."""
    return trends.flagged_payment_alarm(_wh(spark, data_dir).staged("payments"))


def store_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, whether weekly revenue grows, shrinks or stays flat."""
    wh = _wh(spark, data_dir)
    return trends.store_sales_trend(wh.fct_sales(keys=("store",)), wh.dim_store())


def distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers, orders and products per store and period, from stored daily sets."""
    use_utc(spark)
    root = new_run_dir(spark, "buyers")
    lines = materialize(_lines(_wh(spark, data_dir)), "lines", root=root)
    numbers = trends.numbered_values(lines, ("customer_id", "order_id", "product_id"))
    daily = trends.daily_buyer_sets(lines, materialize(numbers, "numbers", root=root))
    return trends.distinct_buyers(materialize(daily, "daily_sets", root=root))


def outdated_lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose last arrival is older than a row that it replaced."""
    found = None
    for entity, feed in _feeds(use_utc(spark), data_dir).items():
        rows = trends.outdated_rows(feed, entity)
        found = rows if found is None else found.unionByName(rows)
    return found


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue around every price change of a product."""
    wh = _wh(spark, data_dir)
    return trends.price_change_effect(_lines(wh), wh.product_history())


def holiday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per store and public holiday beside the usual one of that weekday."""
    wh = _wh(spark, data_dir)
    return trends.holiday_sales(wh.fct_sales(keys=("store",)), wh.dim_store())


def category_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly net revenue by the category valid at each sale."""
    wh = _wh(spark, data_dir)
    linked = insights.sales_as_of(_lines(wh), wh.dim_customer(), wh.dim_product())
    return insights.category_revenue_as_of(linked)


# ingestion and sources -----------------------------------------------------
def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages")


def _cursor_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cursor_state")


def _feeds(spark: SparkSession, data_dir: str, entities=ENTITIES) -> dict[str, DataFrame]:
    return {e: read_feed(spark, data_dir, e) for e in entities}


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the landed pages; pages that are not valid JSON are published as a report."""
    landed = _pages(spark, data_dir)
    materialize(pages.unparsable_pages(landed), "unparsable_pages", root=new_run_dir(spark, "pages"))
    records = pages.read_pages(landed)
    return records.select("fetch_id", "entity", "load_run", "page_no", "record_pos", "record_id")


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records in long all-text form, columns fixed by each entity's first record."""
    return pages.land_raw(pages.read_pages(_pages(spark, data_dir)))


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw store table with its declared all-text schema."""
    return feeds.read_source(spark, data_dir, "erp_stores")


def incremental_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows changed strictly after their entity's saved cursor."""
    parts = [
        f.select(F.lit(e).alias("entity"), "id", "load_seq", to_instant("updated_at").alias("updated_at"))
        for e, f in _feeds(spark, data_dir, INCREMENTAL_ENTITIES).items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return merge.filter_by_cursor_state(rows, _cursor_state(spark, data_dir), "entity", F.col("updated_at"))


def max_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest parsable update time per feed."""
    parts = [
        merge.max_cursor(f).select(F.lit(e).alias("entity"), "max_updated_at")
        for e, f in _feeds(spark, data_dir).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def advance_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """New extraction cursors, published after the lake tables they cover."""
    store = ingestion.LakeStore(spark, new_run_dir(spark, "lake"))
    store.seed_state(_cursor_state(spark, data_dir))
    batches = _feeds(spark, data_dir, INCREMENTAL_ENTITIES)
    for entity, batch in batches.items():
        ingestion.apply_batch(store, entity, batch)
    return ingestion.save_cursors(store, batches, None)


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line feed merged into a keyed table: latest arrival wins."""
    store = ingestion.LakeStore(spark, new_run_dir(spark, "lake"))
    items = read_feed(spark, data_dir, "order_items")
    return ingestion.apply_batch(store, "order_items", items)


def _raw_columns(entity: str) -> list[str]:
    return [*ENTITY_COLUMNS[entity], "created_at", "updated_at"]


def _land_pages(spark: SparkSession, data_dir: str) -> ingestion.LakeStore:
    """A lake of the feeds' current rows, into which the columns that page records carry are merged.

    Each row tells its ``source``.  The cursors are saved after the lake.
    """
    state, records = _cursor_state(spark, data_dir), pages.read_pages(_pages(spark, data_dir))
    updated_at = try_instant(F.try_element_at(F.col("record"), F.lit("updated_at")))
    kept = merge.filter_by_cursor_state(records, state, "entity", updated_at)
    store = ingestion.LakeStore(spark, new_run_dir(spark, "lake"))
    store.seed_state(state)
    carried = pages.carried_columns(records, {c for entity in PAGED_ENTITIES for c in _raw_columns(entity)})
    landed = {}
    for entity in PAGED_ENTITIES:
        current = current_rows(read_feed(spark, data_dir, entity)).withColumn("source", F.lit("feed"))
        store.write(entity, current)
        columns = [c for c in carried.get(entity, []) if c in current.columns]
        landed[entity] = pages.latest_records(kept, entity, columns).drop("load_run").withColumn("source", F.lit("page"))
        ingestion.apply_batch(store, entity, landed[entity], latest_wins=False, order="id")
    ingestion.save_cursors(store, {e: rows for e, rows in landed.items() if "updated_at" in rows.columns}, None)
    return store


def ingest_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows per entity after landing API page records over the feeds."""
    store = _land_pages(spark, data_dir)
    # The few entities present in the pages, also those without a record newer than the cursor.
    named = {row["entity"] for row in _pages(spark, data_dir).select("entity").distinct().collect()}
    parts = [
        store.read(e).select(F.lit(e).alias("entity"), "id", "source", "updated_at") for e in PAGED_ENTITIES if e in named
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cursor state after landing the API pages into the lake."""
    return _land_pages(spark, data_dir).read_state()


def merge_partial_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake value, by column, after merging page records that carry only some columns."""
    store, out = _land_pages(spark, data_dir), None
    for entity in PAGED_ENTITIES:
        table = store.read(entity).where(F.col("id").isNotNull()).drop("source")
        columns = [c for c in table.columns if c not in ("id", "load_run", "load_seq")]
        values = table.unpivot("id", columns, "column_name", "value").select(F.lit(entity).alias("entity"), "*")
        out = values if out is None else out.unionByName(values)
    return out


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake values that staging cannot convert; the other rows are staged."""
    use_utc(spark)
    store, root = _land_pages(spark, data_dir), new_run_dir(spark, "quarantine")
    out = None
    for entity, conversions in quality.CONVERSIONS.items():
        rows = store.read(entity).where(F.col("id").isNotNull()) if entity in PAGED_ENTITIES else current_rows(read_feed(spark, data_dir, entity))
        held_back = quality.invalid_raw_values(rows, f"erp_{entity}", conversions)
        out = held_back if out is None else out.unionByName(held_back)
        materialize(staging.STAGERS[entity](rows.where(quality.is_convertible(conversions))), f"stg_{entity}", root=root)
    return materialize(out, "raw_quarantine", root=root)


def _last_run(feeds_: dict[str, DataFrame]) -> int:
    maxima = [f.agg(F.max("load_run")).first()[0] for f in feeds_.values()]
    return max(m for m in maxima if m is not None)


def ingest_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake keys after replaying every feed batch, with the cursors of every run saved."""
    feeds_ = _feeds(spark, data_dir)
    store = ingestion.LakeStore(spark, new_run_dir(spark, "lake"))
    store.seed_state(_cursor_state(spark, data_dir).limit(0))
    ingestion.ingest_runs(store, feeds_, [(1, _last_run(feeds_))])
    return ingestion.lake_keys(store)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str, stop_run: int = 700) -> DataFrame:
    """Lake keys after a stop between a lake write and its cursor write, then a restart."""
    feeds_ = _feeds(spark, data_dir)
    last = _last_run(feeds_)
    store = ingestion.LakeStore(spark, new_run_dir(spark, "lake"))
    ingestion.ingest_runs(store, feeds_, [(1, stop_run - 1), (stop_run, stop_run)],
                          stop_before_cursor_of=stop_run)
    ingestion.resume_runs(store, feeds_, last)
    return ingestion.lake_keys(store).select("entity", "id", "load_seq")


def ingest_replay_from_run(spark: SparkSession, data_dir: str, from_run: int = 900) -> DataFrame:
    """Lake keys after a backfill re-applies the later runs; unchanged."""
    feeds_ = _feeds(spark, data_dir)
    last = _last_run(feeds_)
    store = ingestion.LakeStore(spark, new_run_dir(spark, "lake"))
    ingestion.ingest_runs(store, feeds_, [(1, last)])
    ingestion.rewind(store, from_run)
    ingestion.resume_runs(store, feeds_, last)
    return ingestion.lake_keys(store).select("entity", "id", "load_seq")


def sync_incremental(spark: SparkSession, data_dir: str, as_of_run: int = 1000) -> DataFrame:
    """Warehouse payments after an inclusive incremental copy from the lake."""
    lake = current_rows(read_feed(spark, data_dir, "payments"))
    target = ingestion.LakeStore(spark, new_run_dir(spark, "warehouse"))
    synced = sync.sync_incremental(target, "payments", lake, current_rows(read_feed(spark, data_dir, "payments"), as_of_run))
    return synced.select("id", "load_seq")


def _synced_stores(
    spark: SparkSession, data_dir: str, as_of_run: int
) -> tuple[ingestion.LakeStore, ingestion.LakeStore]:
    """The lake, and a warehouse of an earlier run after copying all lake entities to it."""
    feeds_ = _feeds(spark, data_dir)
    lake = ingestion.LakeStore(spark, new_run_dir(spark, "lake"))
    ingestion.ingest_runs(lake, feeds_, [(1, _last_run(feeds_))])
    warehouse = ingestion.LakeStore(spark, new_run_dir(spark, "warehouse"))
    for e, f in feeds_.items():
        warehouse.write(e, current_rows(f, as_of_run))
    sync.sync_all(lake, warehouse)
    return lake, warehouse


def sync_lake_to_warehouse(spark: SparkSession, data_dir: str, as_of_run: int = 1000) -> DataFrame:
    """Warehouse keys after copying all eight lake entities."""
    _, warehouse = _synced_stores(spark, data_dir, as_of_run)
    return ingestion.lake_keys(warehouse).select("entity", "id", "load_seq")


def repair_warehouse_copy(spark: SparkSession, data_dir: str, as_of_run: int = 1000) -> DataFrame:
    """Lake rows that the incremental copy left missing or outdated, now copied."""
    return sync.repair(*_synced_stores(spark, data_dir, as_of_run))


def materialize_dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store dimension published as a replaced table and read back."""
    dim = Warehouse(spark, data_dir, cut_lineage=False).dim_store()
    return materialize(dim, "dim_store", root=new_run_dir(spark, "marts"))


def _raw_customer_attrs(changes: DataFrame, keep=()) -> DataFrame:
    return changes.select(
        F.col("id").alias("customer_id"),
        to_instant("updated_at").alias("updated_at"),
        "city",
        "segment",
        F.col("is_deleted").alias("is_deleted_text"),
        *keep,
    )


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of the raw customer rows over all daily runs, kept as a table."""
    hist = _loaded_history(spark, data_dir, "customers", _raw_customer_attrs, "customer_id")
    return hist.select(
        "customer_id",
        F.col(scd2.SCD_ID).alias("scd_id"),
        F.col(scd2.VALID_FROM).alias("valid_from"),
        F.col(scd2.VALID_TO).alias("valid_to"),
        "city",
        "segment",
        "is_deleted_text",
    )


# streaming -----------------------------------------------------------------
def _stream_store(spark: SparkSession, purpose: str) -> tuple[ingestion.LakeStore, str]:
    root = new_run_dir(spark, purpose)
    return ingestion.LakeStore(spark, f"{root}/tables"), f"{root}/checkpoint"


def streaming_order_items_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed order-line table maintained by a stream over the feed."""
    store, checkpoint = _stream_store(spark, "stream-order-items")
    stream = streams.feed_stream(spark, data_dir, "order_items")
    table = streams.upsert_stream(stream, store, "order_items", checkpoint)
    return table.select("id", "order_id", "line_total", "updated_at", "load_seq")


def streaming_customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer history maintained by a stream, one micro-batch at a time."""
    use_utc(spark)
    store, checkpoint = _stream_store(spark, "stream-customer-history")
    stream = streams.feed_stream(spark, data_dir, "customers")
    history = streams.customer_snapshot_stream(stream, store, checkpoint)
    return history.select(
        "customer_id", scd2.VALID_FROM, scd2.VALID_TO, scd2.SCD_ID, "city", "segment"
    )


def streaming_page_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """API pages loaded as a stream into a lake of the feeds' current rows; how each chain ended."""
    store, checkpoint = _stream_store(spark, "stream-pages")
    store.seed_state(_cursor_state(spark, data_dir))
    for entity in PAGED_ENTITIES:
        store.write(entity, current_rows(read_feed(spark, data_dir, entity)))
    return page_streams.load_pages(page_streams.page_stream(spark, data_dir), store, list(PAGED_ENTITIES), checkpoint)


def streaming_flagged_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment quarantine maintained by a stream over the payment feed."""
    use_utc(spark)
    store, checkpoint = _stream_store(spark, "stream-quarantine")
    stream = streams.feed_stream(spark, data_dir, "payments")
    flagged = streams.quarantine_stream(stream, store, checkpoint)
    return flagged.select("payment_id", "order_id", "amount_paid", "flag_reason", "flagged_at")


# whole runs ----------------------------------------------------------------
def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dimensions, then facts and quarantine; one row per published table."""
    return runs.build_marts(_wh(spark, data_dir), new_run_dir(spark, "marts"))


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land pages, quarantine bad values, build and check the marts; the check report."""
    use_utc(spark)
    return runs.daily_run(spark, data_dir, new_run_dir(spark, "daily"))


def incremental_daily_run(spark: SparkSession, data_dir: str, run: int = 1096) -> DataFrame:
    """Mart rows that change when one day's feed rows reach yesterday's warehouse."""
    use_utc(spark)
    root = new_run_dir(spark, "kept-warehouse")
    runs.apply_runs(spark, data_dir, root, 1, run - 1)
    runs.apply_runs(spark, data_dir, root, run, run)
    return runs.refreshed_mart_rows(spark, root)


def refresh_reports(spark: SparkSession, data_dir: str, run: int = 1096) -> DataFrame:
    """Report figures that move when one day's feed rows reach yesterday's warehouse."""
    use_utc(spark)
    root = new_run_dir(spark, "kept-warehouse")
    runs.apply_runs(spark, data_dir, root, 1, run - 1)
    yesterday = runs.published_reports(spark, root)
    runs.apply_runs(spark, data_dir, root, run, run)
    return refresh.report_changes(yesterday, runs.published_reports(spark, root))


# masking and keys over every raw row ----------------------------------------
def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer row with its personal data masked."""
    raw = read_feed(spark, data_dir, "customers")
    return raw.select(
        "load_seq",
        "id",
        masked_name("first_name", "last_name").alias("customer_name"),
        email_hash("email").alias("email_hash"),
        email_domain("email").alias("email_domain"),
        F.lit(REDACTED).alias("phone"),
        F.lit(REDACTED).alias("address"),
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-product-store key of every raw stock movement."""
    raw = read_feed(spark, data_dir, "inventory_movements")
    day = utc_date(to_instant("moved_at")).cast("string")
    return raw.select("load_seq", "id", keys.surrogate_key(day, "product_id", "store_id").alias("inventory_key"))


# DuckDB statements of what some jobs above return, used in tests.
READ_SOURCE_SQL = "SELECT * FROM erp_stores"

MASK_PII_SQL = """
SELECT load_seq, id, left(first_name, 1) || '. ' || last_name AS customer_name,
       md5(lower(trim(email, ' '))) AS email_hash, split_part(email, '@', 2) AS email_domain,
       'REDACTED' AS phone, 'REDACTED' AS address
FROM erp_customers
"""

SURROGATE_KEY_SQL = """
SELECT load_seq, id,
       md5(coalesce(strftime(CAST(CAST(moved_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d'),
                    '_dbt_utils_surrogate_key_null_')
           || '-' || coalesce(product_id, '_dbt_utils_surrogate_key_null_')
           || '-' || coalesce(store_id, '_dbt_utils_surrogate_key_null_')) AS inventory_key
FROM erp_inventory_movements
"""

INCREMENTAL_FILTER_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, t.id, t.load_seq, (CAST(t.updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS updated_at
FROM erp_{e} t LEFT JOIN cursor_state c ON c.entity_name = '{e}'
WHERE c.entity_name IS NULL OR CAST(t.updated_at AS TIMESTAMPTZ) > c.last_updated_at"""
    for e in INCREMENTAL_ENTITIES
)

MAX_CURSOR_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity,
       max(CASE WHEN regexp_full_match(updated_at, '{ISO_INSTANT_PATTERN[1:-1]}')
                THEN TRY_CAST(updated_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END) AS max_updated_at
FROM erp_{e}"""
    for e in ENTITIES
)

INGEST_ENTITIES_SQL = f"""
WITH r AS ({pages.PAGE_RECORDS_SQL}),
kept AS (
  SELECT r.* FROM r LEFT JOIN cursor_state c ON c.entity_name = r.entity
  WHERE c.entity_name IS NULL
     OR (CASE WHEN regexp_full_match(json_extract_string(r.record, '$.updated_at'), '{ISO_INSTANT_PATTERN[1:-1]}')
              THEN TRY_CAST(json_extract_string(r.record, '$.updated_at') AS TIMESTAMPTZ) END) > c.last_updated_at
),
won AS (
  SELECT entity, json_extract_string(record, '$.id') AS id, json_extract_string(record, '$.updated_at') AS updated_at
  FROM kept
  QUALIFY row_number() OVER (PARTITION BY entity, json_extract_string(record, '$.id')
                             ORDER BY fetch_id DESC, page_no DESC, record_pos DESC) = 1
),
feed AS ({" UNION ALL ".join(
    f"SELECT '{e}' AS entity, id, updated_at FROM {sql_current('erp_' + e)}"
    for e in ("customers", "products", "orders", "payments")
)})
SELECT entity, id, 'page' AS source, updated_at FROM won
UNION ALL
SELECT f.entity, f.id, 'feed', f.updated_at FROM feed f
WHERE f.entity IN (SELECT DISTINCT entity FROM api_pages)
  AND NOT EXISTS (SELECT 1 FROM won w WHERE w.entity = f.entity AND w.id IS NOT DISTINCT FROM f.id)
"""
