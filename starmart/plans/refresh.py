"""Marts and reports brought up to date from the rows that a load changed.

A load names the raw ids that it delivered.  From them follow the mart rows it
can have changed: a fact row changes with its own line, with its order, and
when one of its dimensions gets a new key (a new version of a customer or
product, a store or employee seen for the first time).  Only those rows are
built again and compared with the ones kept; what differs is written beside the
table as a change.

Reports come from totals per dimension key.  A total is corrected by taking off
what the rebuilt rows added to it before and adding what they add now, so a
late, corrected or withdrawn row leaves the same totals as a full run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import surrogate_key, utc_date
from starmart.plans import dimensions, facts, reports
from starmart.plans.ingestion import LakeStore
from starmart.plans.staging import STAGERS
from starmart.plans.warehouse import Warehouse
from starmart.session import together

# Surrogate key of every mart that is built from the feeds.
MART_KEYS = {
    "dim_customer": "customer_sk",
    "dim_product": "product_sk",
    "dim_store": "store_sk",
    "dim_employee": "employee_sk",
    "dim_payment_method": "payment_method_sk",
    "fct_sales": "sales_sk",
    "fct_payments": "payment_sk",
    "fct_inventory_daily": "inventory_sk",
    "fct_order_lifecycle": "lifecycle_sk",
    "flagged_payments": "flagged_payment_sk",
}
# The time at which a payment was flagged says nothing about the payment.
UNCOMPARED = ("flagged_at",)
# Marks the change that takes a row out of a mart.
_GONE = "_gone"


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A mart kept under ``root``, with the changes of all loads in place."""
    table = LakeStore(spark, root).read(name, MART_KEYS.get(name, "date_sk"))
    if table is None:
        raise FileNotFoundError(f"no committed version of {root}/{name}")
    return table.where(~F.coalesce(_GONE, F.lit(False))).drop(_GONE) if _GONE in table.columns else table


def only(rows: DataFrame, column: str, *ids: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is among the values of one-column tables; the others are filtered where they lie."""
    wanted = ids[0].toDF("_wanted")
    for more in ids[1:]:
        wanted = wanted.unionByName(more.toDF("_wanted"))
    return rows.join(wanted.distinct(), F.col(column) == F.col("_wanted"), "left_semi")


def compared(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Old and new rows of each key side by side: ``row_key, change, old, new``.

    ``change`` is 'added', 'removed', 'changed', or NULL for equal rows.
    """
    counted = [c for c in new.columns if c not in UNCOMPARED]
    before = old.select(F.col(key).alias("_old_key"), F.struct(*new.columns).alias("old"))
    after = new.select(F.col(key).alias("_new_key"), F.struct(*new.columns).alias("new"))
    differs = ~F.struct(*[F.col(f"old.{c}") for c in counted]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in counted]))
    change = F.when(F.col("_old_key").isNull(), "added").when(F.col("_new_key").isNull(), "removed").when(differs, "changed")
    joined = before.join(after, F.col("_old_key") == F.col("_new_key"), "full_outer")
    return joined.select(F.coalesce("_new_key", "_old_key").alias("row_key"), change.alias("change"), "old", "new")


class MartRefresh:
    """One load's refresh of the marts under ``root``.

    ``wh`` is the warehouse with the load's rows in it, ``before`` the lake
    tables as the load found them, and ``batches`` its raw rows.  What is
    compared is kept under ``changes``, one table per mart, for the totals and
    for whoever wants to know what a load did.
    """

    def __init__(self, wh: Warehouse, root: str, changes: str, before: dict[str, DataFrame], batches: dict[str, DataFrame]):
        self.wh, self.spark, self.root, self.before = wh, wh.spark, root, before
        self.log = LakeStore(wh.spark, changes)
        self.ids = {entity: batch.select("id").distinct() for entity, batch in batches.items()}
        self.compared: dict[str, DataFrame] = {}

    def _refresh(self, name: str, new: DataFrame, scope: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Compare the rebuilt rows with those of the mart in the same scope, and write what differs."""
        key = MART_KEYS[name]
        found = self.log.write(name, compared(scope(read_mart(self.spark, self.root, name)), new, key))
        self.compared[name] = found
        changed = found.where(F.col("change").isNotNull())
        columns = [F.col(f"new.{c}").alias(c) for c in new.columns if c != key]
        rows = changed.select(F.col("row_key").alias(key), *columns, (F.col("change") == "removed").alias(_GONE))
        LakeStore(self.spark, self.root).add(name, rows, key)
        return found

    def _arrived(self, name: str, column: str) -> DataFrame:
        """Natural keys for which a dimension has a new surrogate key."""
        return self.compared[name].where(F.col("change") == "added").select(f"new.{column}").distinct()

    def run(self) -> dict[str, DataFrame]:
        """Refresh all marts in order; returns the compared rows of each."""
        self._dimensions()
        self._facts()
        return self.compared

    def _dimensions(self) -> None:
        wh = self.wh

        def versioned(name: str, key: str, entity: str, history: DataFrame) -> None:
            delivered = self.ids[entity]
            self._refresh(name, getattr(dimensions, name)(only(history, key, delivered)), lambda old: only(old, key, delivered))

        def latest(name: str, key: str, entity: str) -> None:
            delivered = self.ids[entity]
            rows = STAGERS[entity](only(wh.current(entity), "id", delivered))
            self._refresh(name, getattr(dimensions, name)(rows), lambda old: only(old, key, delivered))

        together(
            lambda: versioned("dim_customer", "customer_id", "customers", wh.customer_history()),
            lambda: versioned("dim_product", "product_id", "products", wh.product_history()),
            lambda: latest("dim_store", "store_id", "stores"),
            lambda: latest("dim_employee", "employee_id", "employees"),
            # One column of the payments, reduced before it is shuffled.
            lambda: self._refresh("dim_payment_method", dimensions.dim_payment_method(wh.staged("payments")), lambda old: old),
        )

    def _facts(self) -> None:
        orders = self.wh.current("orders")
        dims = {name: read_mart(self.spark, self.root, name) for name in Warehouse.DIMENSIONS if name in MART_KEYS}
        customers, products = self._arrived("dim_customer", "customer_id"), self._arrived("dim_product", "product_id")
        stores, staff = self._arrived("dim_store", "store_id"), self._arrived("dim_employee", "employee_id")
        touched = self._kept(
            "touched_orders", self.ids["orders"], only(orders, "customer_id", customers).select("id"),
            only(orders, "store_id", stores).select("id"), only(orders, "employee_id", staff).select("id"),
        )
        together(
            lambda: self._lifecycles(dims, touched),
            lambda: self._sales(dims, touched, products),
            lambda: self._payments(dims, touched, customers),
            lambda: self._inventory(dims, products, stores),
        )

    def _lifecycles(self, dims: dict[str, DataFrame], touched: DataFrame) -> None:
        orders = STAGERS["orders"](only(self.wh.current("orders"), "id", touched))
        customers = self._current(dims["dim_customer"], "customer_id", orders)
        rows = facts.fct_order_lifecycle(orders, customers, dims["dim_store"], dims["dim_employee"])
        self._refresh("fct_order_lifecycle", rows, lambda old: only(old, "order_id", touched))

    def _sales(self, dims: dict[str, DataFrame], touched: DataFrame, products: DataFrame) -> None:
        """Sales lines: those with a new product key, and all lines of orders that changed or got lines.

        What a changed order adds to a total can only be taken off again from all its lines.  A new
        product key leaves a line's order and customer as they were, so its order's other lines stay.
        """
        items, delivered = self.wh.current("order_items"), self.ids["order_items"]
        of_products = only(items, "product_id", products)
        baskets = self._kept(
            "touched_baskets", touched, only(items, "id", delivered).select("order_id"),
            only(read_mart(self.spark, self.root, "fct_sales"), "order_item_id", delivered).select("order_id"),
        )
        ids, order_ids = together(
            lambda: self._kept("touched_lines", delivered, only(items, "order_id", baskets).select("id"), of_products.select("id")),
            lambda: self._kept("orders_of_lines", baskets, of_products.select("order_id")),
        )
        lines = STAGERS["order_items"](only(items, "id", ids))
        orders = STAGERS["orders"](only(self.wh.current("orders"), "id", order_ids))
        rows = facts.fct_sales(
            lines, orders, self._current(dims["dim_customer"], "customer_id", orders),
            self._current(dims["dim_product"], "product_id", lines), dims["dim_store"], dims["dim_employee"],
        )
        self._refresh("fct_sales", rows, lambda old: only(old, "order_item_id", ids))

    def _payments(self, dims: dict[str, DataFrame], touched: DataFrame, customers: DataFrame) -> None:
        payments = self.wh.current("payments")
        ids = self._kept(
            "touched_payments", self.ids["payments"], only(payments, "order_id", touched).select("id"),
            only(payments, "customer_id", customers).select("id"),
        )
        paid = STAGERS["payments"](only(payments, "id", ids))
        orders = STAGERS["orders"](only(self.wh.current("orders"), "id", paid.select("order_id")))
        rows = facts.fct_payments(
            paid, orders, self._current(dims["dim_customer"], "customer_id", paid), dims["dim_store"], dims["dim_payment_method"]
        )
        self._refresh("fct_payments", rows, lambda old: only(old, "payment_id", ids))
        self._refresh("flagged_payments", facts.flagged_payments(paid, self.wh.run_at), lambda old: only(old, "payment_id", ids))

    def _inventory(self, dims: dict[str, DataFrame], products: DataFrame, stores: DataFrame) -> None:
        """Daily stock: the days, products and stores of delivered movements, as they were and as they are.

        Converting a movement's time costs far more than comparing ids, so only movements of a
        touched product and store are converted.
        """
        movements, delivered = self.wh.current("inventory_movements"), self.ids["inventory_movements"]

        def keyed(raw: DataFrame) -> DataFrame:
            day = utc_date("movement_date").cast("string")
            return STAGERS["inventory_movements"](raw).withColumn("_key", surrogate_key(day, "product_id", "store_id"))

        touched = only(movements, "id", delivered).unionByName(only(self.before["inventory_movements"], "id", delivered))
        for column, arrived in (("product_id", products), ("store_id", stores)):
            touched = touched.unionByName(only(movements, column, arrived))
        groups = self.log.write("touched_stock", keyed(touched).select("_key", "product_id", "store_id").distinct())
        places = groups.select(F.col("product_id").alias("_product"), F.col("store_id").alias("_store")).distinct()
        same_place = F.col("product_id").eqNullSafe(F.col("_product")) & F.col("store_id").eqNullSafe(F.col("_store"))
        rows = only(keyed(movements.join(places, same_place, "left_semi")), "_key", groups.select("_key")).drop("_key")
        stock = facts.fct_inventory_daily(rows, self._current(dims["dim_product"], "product_id", rows), dims["dim_store"])
        self._refresh("fct_inventory_daily", stock, lambda old: only(old, "inventory_sk", groups.select("_key")))

    def _current(self, dim: DataFrame, key: str, rows: DataFrame) -> DataFrame:
        """Current versions of a dimension that ``rows`` refer to."""
        return only(dim.where("is_current"), key, rows.select(key))

    def _kept(self, name: str, *ids: DataFrame) -> DataFrame:
        """The distinct values of one-column tables, stored, as several marts are filtered by them."""
        found = ids[0].toDF("id")
        for more in ids[1:]:
            found = found.unionByName(more.toDF("id"))
        return self.log.write(name, found.where(F.col("id").isNotNull()).distinct())


@dataclass(frozen=True)
class Totals:
    """Sums of a fact per dimension key, from which a report is read."""

    fact: str
    key: str
    sums: tuple[str, ...]
    counts_orders: bool = False
    condition: str = "true"

    def of(self, rows: DataFrame, sign: int = 1) -> DataFrame:
        """``rows``, the sum and number of values of each measure, and orders if asked for, per key."""
        kept = rows.where(F.expr(self.condition) & F.col(self.key).isNotNull())
        measures = [F.count(F.lit(1)).alias("rows")]
        for name in self.sums:
            measures += [F.sum(name).cast(reports.SUM).alias(name), F.count(name).alias(f"n_{name}")]
        if self.counts_orders:
            measures.append(F.countDistinct("order_id").alias("orders"))
        summed = kept.groupBy(self.key).agg(*measures)
        return summed.select(self.key, *[(F.col(c) * sign).cast(t).alias(c) for c, t in summed.dtypes if c != self.key])


# A customer's orders are whole: all lines of an order have its customer, so distinct orders add up over customers.
TOTALS = {
    "sales_by_store": Totals("fct_sales", "store_sk", ("net_revenue",)),
    "sales_by_customer": Totals("fct_sales", "customer_sk", ("net_revenue",), counts_orders=True),
    "sales_by_product": Totals("fct_sales", "product_sk", ("net_revenue", "quantity")),
    "payments_by_method": Totals("fct_payments", "payment_method_sk", ("amount_paid",), condition="NOT is_refund"),
    "flagged_by_reason": Totals("flagged_payments", "flag_reason", ("amount_paid",)),
}


def _added_up(parts: DataFrame, key: str) -> DataFrame:
    types = {c: t for c, t in parts.dtypes if c != key}
    return parts.groupBy(key).agg(*[F.sum(c).cast(t).alias(c) for c, t in types.items()])


def build_totals(store: LakeStore, marts: dict[str, DataFrame]) -> None:
    """Sum up whole facts and keep the totals."""
    together(*[partial(store.write, name, totals.of(marts[totals.fact])) for name, totals in TOTALS.items()])


def refresh_totals(store: LakeStore, compared_rows: dict[str, DataFrame]) -> None:
    """Correct the kept totals by the old and new rows that a refresh compared."""

    def correct(name: str, totals: Totals) -> None:
        rows = compared_rows[totals.fact]
        old, new = (rows.where(F.col(side).isNotNull()).select(f"{side}.*") for side in ("old", "new"))
        # Stored, so that the join with all totals knows how few of them move.
        moved = store.write(f"{name}_moved", totals.of(new).unionByName(totals.of(old, sign=-1)))
        kept = only(store.read(name, totals.key), totals.key, moved.select(totals.key))
        store.add(name, _added_up(kept.unionByName(moved), totals.key), totals.key)

    together(*[partial(correct, name, totals) for name, totals in TOTALS.items()])


def _sum(measure: str) -> Column:
    """A total's sum over several keys: NULL where no row had a value, as in a plain sum."""
    return F.when(F.sum(f"n_{measure}") > 0, F.sum(measure))


def reports_from_totals(store: LakeStore, marts: dict[str, DataFrame], top: int = 10) -> dict[str, DataFrame]:
    """The five reports from the kept totals and the dimensions."""
    totals = {name: store.read(name, spec.key).where("rows > 0") for name, spec in TOTALS.items()}
    stores = totals["sales_by_store"].join(marts["dim_store"], "store_sk").groupBy("store_name", "city")
    customers = totals["sales_by_customer"].join(marts["dim_customer"].where("is_current"), "customer_sk").groupBy("segment")
    segments = customers.agg(F.sum("orders").alias("total_orders"), _sum("net_revenue").cast(reports.SUM).alias("total_revenue"))
    products = totals["sales_by_product"].join(marts["dim_product"].where("is_current"), "product_sk").groupBy("product_name", "category")
    methods = totals["payments_by_method"].join(marts["dim_payment_method"], "payment_method_sk").groupBy("method_name")
    return {
        "revenue_by_store": stores.agg(_sum("net_revenue").cast(reports.SUM).alias("total_revenue")),
        "customer_segments": segments.withColumn("avg_order_value", reports.per_order("total_revenue", "total_orders")),
        "payment_method_split": methods.agg(
            F.sum("rows").alias("payment_count"), _sum("amount_paid").cast(reports.SUM).alias("total_amount")
        ),
        "flagged_summary": totals["flagged_by_reason"].select(
            "flag_reason", F.col("rows").alias("flagged_count"), F.when(F.col("n_amount_paid") > 0, F.col("amount_paid")).alias("total_amount")
        ),
        "top_products": reports.best_products(
            products.agg(
                _sum("net_revenue").cast(reports.SUM).alias("total_revenue"), _sum("quantity").cast("bigint").alias("total_units")
            ),
            top,
        ),
    }


# The columns that name a row of each report.
REPORT_GROUPS = {
    "revenue_by_store": ("store_name", "city"),
    "customer_segments": ("segment",),
    "payment_method_split": ("method_name",),
    "flagged_summary": ("flag_reason",),
    "top_products": ("product_name", "category"),
}


def report_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every figure that differs between two states of the reports: one row per report, group and measure."""
    figures = None
    for name, groups in REPORT_GROUPS.items():
        for side, table in (("before", before[name]), ("after", after[name])):
            measures = [c for c in table.columns if c not in groups]
            values = [F.struct(F.lit(m).alias("measure"), F.col(m).cast(reports.SUM).alias("value")) for m in measures]
            second = F.col(groups[1]) if len(groups) > 1 else F.lit(None).cast("string")
            rows = table.select(
                F.lit(name).alias("report"), F.col(groups[0]).alias("group_1"), second.alias("group_2"), F.inline(F.array(*values))
            ).withColumnRenamed("value", side)
            figures = rows if figures is None else figures.unionByName(rows, allowMissingColumns=True)
    # A grouping, unlike a join, lets NULL groups meet.
    sides = figures.groupBy("report", "group_1", "group_2", "measure").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return sides.where(~F.col("before").eqNullSafe(F.col("after")))
