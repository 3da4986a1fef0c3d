"""Analyses over the warehouse: point-in-time links, stock balances, order
milestones, fulfilment, growth, customer value, margins and anomalies.

These answer the questions the marts are built for but do not model
directly; for instance the sales fact links to the *current* customer and
product, while :func:`sales_as_of` links each sale to the version that was
valid when it happened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import elapsed_hours, try_instant, utc_date, week_start, whole_days
from starmart.functions.conversions import ISO_INSTANT_PATTERN
from starmart.operators.joins import lookup, point_in_time_join
from starmart.operators.ranking import rank_desc
from starmart.plans.dimensions import DIM_CUSTOMER_SQL, DIM_PRODUCT_SQL, DIM_STORE_SQL
from starmart.plans.facts import FCT_PAYMENTS_SQL, FCT_SALES_SQL, FLAGGED_PAYMENTS_SQL
from starmart.plans.staging import (
    STG_INVENTORY_MOVEMENTS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PAYMENTS_SQL,
    sql_current,
)
from starmart.sources.feeds import ENTITIES

SUM = "decimal(22,2)"
AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def sale_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with their order's customer, store and time.

    ``sale_ts`` is the order's ``ordered_at``, else the line's ``created_at``.
    Lines without an order keep NULL order attributes.
    """
    order_cols = orders.select(
        F.col("order_id").alias("_oid"),
        F.col("customer_id").alias("customer_id"),
        F.col("store_id").alias("store_id"),
        F.col("ordered_at").alias("ordered_at"),
    )
    lines = items.select(
        "order_item_id", "order_id", "product_id", "quantity", "discount_pct", "net_revenue",
        "created_at",
    )
    lines = lookup(lines, order_cols, "order_id", "_oid", ["customer_id", "store_id", "ordered_at"],
                   spread_by="order_item_id", broadcast=False)
    return lines.withColumn("sale_ts", F.coalesce(F.col("ordered_at"), F.col("created_at")))


def sales_as_of(lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each sale linked to the customer and product versions valid at its time."""
    linked = point_in_time_join(lines, dim_customer, "customer_id", "customer_id", "sale_ts",
                                ["customer_sk"], fact_id="order_item_id")
    return point_in_time_join(linked, dim_product, "product_id", "product_id", "sale_ts",
                              ["product_sk", F.col("category").alias("category_as_of")],
                              fact_id="order_item_id")


def daily_net_movement(movements: DataFrame) -> DataFrame:
    """Net units per (product_id, store_id, UTC day) with at least one movement."""
    return (
        movements.select("product_id", "store_id", utc_date("movement_date").alias("day"), "quantity")
        .groupBy("product_id", "store_id", "day")
        .agg(F.sum("quantity").cast("bigint").alias("net"))
    )


def inventory_running_balance(daily: DataFrame) -> DataFrame:
    """Stock on hand per pair and movement day: the running sum of daily net movement.

    Movements are summed per day first, so a pair's window holds at most one
    row per calendar day however many movements it has.  Movements without a
    day are no earlier than any day: they form their own row and do not enter
    the dated balances.
    """
    undated = F.col("day").isNull()
    running = Window.partitionBy("product_id", "store_id", undated).orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "product_id", "store_id", "day", F.sum("net").over(running).cast("bigint").alias("balance")
    )


def inventory_balance_dense(balance: DataFrame) -> DataFrame:
    """The running balance for every day from a pair's first movement day to its last.

    Each movement day's balance is repeated over the days up to the next
    movement day, so no calendar needs to be joined.
    """
    by_day = Window.partitionBy("product_id", "store_id").orderBy("day")
    next_day = F.lead("day").over(by_day)
    spans = balance.withColumn(
        "_until", F.coalesce(F.date_sub(next_day, 1), F.col("day"))
    )
    return spans.select(
        "product_id",
        "store_id",
        F.explode(F.sequence(F.col("day"), F.col("_until"))).alias("day"),
        "balance",
    )


def order_milestones(orders: DataFrame) -> DataFrame:
    """Order lifecycle from the real milestone times, with whole-day lags."""
    return orders.select(
        "order_id", "store_id", "status", "ordered_at", "paid_at", "shipped_at", "delivered_at",
        "cancelled_at",
        whole_days("paid_at", "ordered_at").alias("days_to_pay"),
        whole_days("shipped_at", "paid_at").alias("days_to_ship"),
        whole_days("delivered_at", "shipped_at").alias("days_to_deliver"),
    )


def fulfilment_metrics(milestones: DataFrame, as_of: dt.datetime = AS_OF, stuck_days: int = 7) -> DataFrame:
    """Per store: delivered orders, mean hours to delivery, orders stuck in 'paid', fastest flag."""
    cutoff = F.lit(as_of - dt.timedelta(days=stuck_days)).cast("timestamp")
    delivered = F.col("delivered_at").isNotNull()
    per_store = milestones.groupBy("store_id").agg(
        F.count(F.when(delivered, F.lit(1))).cast("bigint").alias("delivered_orders"),
        F.avg(F.when(delivered, elapsed_hours("delivered_at", "ordered_at"))).alias("avg_hours_to_deliver"),
        F.count(F.when((F.col("status") == "paid") & (F.col("paid_at") < cutoff), F.lit(1)))
        .cast("bigint").alias("stuck_paid"),
    )
    # One row per store, so all of them fit in one window; each average is
    # computed once and compared with itself.
    all_stores = Window.partitionBy(F.lit(1))
    return per_store.withColumn("_best", F.min("avg_hours_to_deliver").over(all_stores)).select(
        "store_id", "delivered_orders", "avg_hours_to_deliver", "stuck_paid",
        F.coalesce(F.col("avg_hours_to_deliver") == F.col("_best"), F.lit(False)).alias("fastest"),
    )


def weekly_store_growth(sales: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Net revenue per store and week, beside the calendar week just before."""
    sale_day = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    weekly = (
        sales.select("store_sk", "date_sk", "net_revenue")
        .join(dim_store.select("store_sk", "store_id"), "store_sk", "inner")
        .groupBy("store_id", week_start(sale_day).alias("week_start"))
        .agg(F.sum("net_revenue").cast(SUM).alias("revenue"))
    )
    previous = weekly.select(
        F.col("store_id").alias("_sid"),
        F.date_add(F.col("week_start"), 7).alias("_week"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = weekly.join(
        previous,
        F.col("store_id").eqNullSafe(F.col("_sid")) & (F.col("week_start") == F.col("_week")),
        "left",
    )
    change = (F.col("revenue") - F.col("prev_revenue")).cast("decimal(23,2)")
    pct = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        change.cast("double") / F.col("prev_revenue").cast("double"),
    )
    return joined.select(
        "store_id", "week_start", "revenue", "prev_revenue", change.alias("change"), pct.alias("pct_change")
    )


def customer_value_tiers(
    lines: DataFrame,
    current_customers: DataFrame,
    as_of: dt.datetime = AS_OF,
    at_risk_days: int = 180,
    top_share: float = 0.1,
) -> DataFrame:
    """High-value, regular and at-risk customers from their sales.

    A customer is at risk when the last order is more than ``at_risk_days``
    before ``as_of``; otherwise high value when ranked (by revenue, ties
    sharing a rank) within the top ``top_share`` of customers; else regular.
    """
    mine = lines.join(current_customers.select("customer_id"), "customer_id", "left_semi")
    per_customer = mine.groupBy("customer_id").agg(
        F.sum("net_revenue").cast(SUM).alias("revenue"),
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.max("ordered_at").alias("last_order"),
    )
    ranked = rank_desc(per_customer, "revenue", "_rank", total_col="_customers")
    limit = F.ceil(F.lit(top_share) * F.col("_customers"))
    stale = F.col("last_order") < F.lit(as_of - dt.timedelta(days=at_risk_days)).cast("timestamp")
    tier = (
        F.when(stale, F.lit("at_risk"))
        .when(F.col("_rank") <= limit, F.lit("high_value"))
        .otherwise(F.lit("regular"))
    )
    return ranked.select("customer_id", "revenue", "orders", "last_order", tier.alias("tier"))


def category_margin_vs_discount(current_products: DataFrame, items: DataFrame) -> DataFrame:
    """Per category of current products: mean margin and margin rate, beside line discounts."""
    price, cost = F.col("price"), F.col("cost")
    margins = current_products.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.avg((price - cost).cast("double")).alias("avg_margin"),
        F.avg(F.when(price > 0, (price - cost).cast("double") / price.cast("double"))).alias("avg_margin_pct"),
    )
    product_category = current_products.select(F.col("product_id").alias("_pid"), F.col("category").alias("_cat"))
    lines = items.select("product_id", "discount_pct").join(
        product_category, F.col("product_id") == F.col("_pid"), "inner"
    )
    discounts = lines.groupBy("_cat").agg(
        F.avg(F.col("discount_pct").cast("double")).alias("avg_discount_pct"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    joined = margins.join(discounts, F.col("category").eqNullSafe(F.col("_cat")), "left")
    return joined.select(
        "category", "products", "avg_margin", "avg_margin_pct", "avg_discount_pct",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def orphan_order_items(items: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """Current lines whose order id is NULL or never arrived in the order feed."""
    known = orders_raw.select(F.col("id").alias("_oid"))
    return items.join(known, F.col("order_id") == F.col("_oid"), "left_anti").select(
        F.col("id").alias("order_item_id"), "order_id", "product_id", "line_total"
    )


def weekly_flagged_trend(flagged: DataFrame, payments: DataFrame) -> DataFrame:
    """Flagged payments per week (Monday, UTC) of payment time; NULL time is a group."""
    joined = flagged.select("payment_id", "amount_paid").join(
        payments.select("payment_id", "paid_at"), "payment_id", "inner"
    )
    return joined.groupBy(week_start(utc_date("paid_at")).alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("flagged_count"),
        F.sum("amount_paid").cast(SUM).alias("total_amount"),
    )


def deleted_customer_sales(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Past purchases of customers whose current version is soft-deleted."""
    deleted = dim_customer.where(F.col("is_current") & F.col("is_deleted")).select("customer_id")
    mine = lines.join(deleted, "customer_id", "left_semi")
    return mine.groupBy("customer_id").agg(
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("net_revenue").cast(SUM).alias("revenue"),
        F.max("ordered_at").alias("last_order"),
    )


def category_revenue_as_of(linked: DataFrame) -> DataFrame:
    """Quarterly net revenue by the product category valid when each sale happened."""
    day = utc_date("sale_ts")
    return linked.groupBy(
        F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.col("category_as_of").alias("category")
    ).agg(
        F.sum("net_revenue").cast(SUM).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )



def discount_payoff(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units, revenue and margin per category and discount rate.

    Category and cost are those of the product version valid at the sale.
    Margins count only lines with a quantity, revenue and cost.
    """
    sold = point_in_time_join(
        lines, dim_product, "product_id", "product_id", "sale_ts", ["category", "cost"], fact_id="order_item_id"
    )
    costed = F.col("quantity").isNotNull() & F.col("net_revenue").isNotNull() & F.col("cost").isNotNull()
    costed_revenue = F.sum(F.when(costed, F.col("net_revenue")))
    grouped = sold.groupBy("category", "discount_pct").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("net_revenue").cast(SUM).alias("revenue"),
        F.count(F.when(costed, 1)).alias("costed_lines"),
        F.sum(F.when(costed, F.col("quantity") * F.col("cost"))).cast("decimal(33,2)").alias("cost"),
        costed_revenue.cast(SUM).alias("_costed_revenue"),
    )
    margin = (F.col("_costed_revenue") - F.col("cost")).cast("decimal(34,2)")
    return grouped.select(
        "category", "discount_pct", "lines", "units",
        (F.col("units").cast("double") / F.col("lines")).alias("units_per_line"),
        "revenue", "costed_lines", "cost", margin.alias("margin"),
        F.when(F.col("_costed_revenue") != 0, margin.cast("double") / F.col("_costed_revenue").cast("double"))
        .alias("margin_rate"),
    )


def customer_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each month of first purchase buy again in later months, and for how much."""
    monthly = (
        lines.where(F.col("customer_id").isNotNull() & F.col("sale_ts").isNotNull())
        .groupBy("customer_id", F.trunc(utc_date("sale_ts"), "month").alias("month"))
        .agg(F.sum("net_revenue").alias("revenue"))
    )
    # A customer has one row a month here, so no customer is large.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(SUM).alias("revenue"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def products_bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    ``baskets`` has each (order_id, product_id) once, without NULLs, and is
    read several times.  Pairs are made order by order, so their number grows
    with the lines of an order, not with a product's orders.
    """
    orders = baskets.select("order_id").distinct().count()
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    other = baskets.select(F.col("order_id").alias("_order"), F.col("product_id").alias("product_b"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(other, (F.col("order_id") == F.col("_order")) & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        counts = holding.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}"))
        pairs = pairs.join(counts, f"product_{side}")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * F.lit(float(orders)) / chance).alias("lift"),
    )


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: its total beside what was paid and refunded, and the balance left.

    ``payments`` are the valid payments (the payments fact).  Refunds count by
    their absolute amount.  ``state`` is 'unpaid' (no payment), 'settled'
    (balance 0), 'underpaid', 'overpaid', or 'unknown total' if the order has none.  Payments of unknown orders are
    not reported here (see the payments fact).
    """
    a = F.col("amount_paid")
    per_order = payments.groupBy(F.col("order_id").alias("_oid")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum(F.when(~F.col("is_refund"), a).otherwise(F.lit(0))).cast(SUM).alias("paid"),
        F.sum(F.when(F.col("is_refund"), F.abs(a)).otherwise(F.lit(0))).cast(SUM).alias("refunded"),
    )
    joined = orders.select("order_id", "status", "total_amount").join(
        per_order, F.col("order_id") == F.col("_oid"), "left"
    )
    net = (F.coalesce(F.col("paid"), F.lit(0)) - F.coalesce(F.col("refunded"), F.lit(0))).cast("decimal(23,2)")
    balance = (F.col("total_amount") - net).cast("decimal(24,2)")
    state = (
        F.when(F.col("_oid").isNull(), F.lit("unpaid"))
        .when(F.col("total_amount").isNull(), F.lit("unknown total"))
        .when(balance == 0, F.lit("settled"))
        .when(balance > 0, F.lit("underpaid"))
        .otherwise(F.lit("overpaid"))
    )
    return joined.select(
        "order_id", "status", "total_amount",
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce(F.col("paid"), F.lit(0)).cast(SUM).alias("paid"),
        F.coalesce(F.col("refunded"), F.lit(0)).cast(SUM).alias("refunded"),
        net.alias("net_paid"), balance.alias("balance"), state.alias("state"),
    )


RUN_ONE = dt.date(2023, 1, 1)


def feed_freshness(raw: DataFrame, entity: str, late_after_days: int = 1) -> DataFrame:
    """Per daily run of a raw feed: rows landed, replayed copies and late arrivals.

    Run ``n`` extracts day ``n`` (run 1 is 2023-01-01).  A row is late when it
    lands more than ``late_after_days`` runs after the run of its
    ``updated_at`` day; rows whose ``updated_at`` does not parse are counted
    apart.  Copies share an arrival position, so replayed copies are the rows
    beyond the distinct positions of the run.
    """
    updated = utc_date(try_instant("updated_at"))
    due_run = F.datediff(updated, F.lit(RUN_ONE)) + 1
    lateness = F.col("load_run") - due_run
    return raw.groupBy("load_run").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        (F.count(F.lit(1)) - F.countDistinct("load_seq")).cast("bigint").alias("replayed"),
        F.count(F.when(lateness > late_after_days, F.lit(1))).cast("bigint").alias("late_rows"),
        F.max(lateness).cast("int").alias("max_runs_late"),
        F.count(F.when(updated.isNull(), F.lit(1))).cast("bigint").alias("unparsable"),
    ).select(F.lit(entity).alias("entity"), "*")


# DuckDB statements of the same analyses, used to test the code above.
SALE_LINES_SQL = f"""
SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.discount_pct, i.net_revenue,
       i.created_at, o.customer_id, o.store_id, o.ordered_at,
       coalesce(o.ordered_at, i.created_at) AS sale_ts
FROM ({STG_ORDER_ITEMS_SQL}) i LEFT JOIN ({STG_ORDERS_SQL}) o ON i.order_id = o.order_id
"""

_AS_OF_SQL = f"""
SELECT l.*, dc.customer_sk, dp.product_sk, dp.category AS category_as_of
FROM ({SALE_LINES_SQL}) l
LEFT JOIN ({DIM_CUSTOMER_SQL}) dc ON dc.customer_id = l.customer_id
     AND l.sale_ts >= dc.valid_from AND (dc.valid_to IS NULL OR l.sale_ts < dc.valid_to)
LEFT JOIN ({DIM_PRODUCT_SQL}) dp ON dp.product_id = l.product_id
     AND l.sale_ts >= dp.valid_from AND (dp.valid_to IS NULL OR l.sale_ts < dp.valid_to)
"""

POINT_IN_TIME_JOIN_SQL = f"SELECT order_item_id, sale_ts, customer_sk, product_sk FROM ({_AS_OF_SQL})"

CATEGORY_REVENUE_AS_OF_SQL = f"""
SELECT CAST(year(sale_ts) AS INTEGER) AS year, CAST(quarter(sale_ts) AS INTEGER) AS quarter,
       category_as_of AS category, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS revenue,
       count(*) AS lines
FROM ({_AS_OF_SQL}) GROUP BY ALL
"""

DELETED_CUSTOMER_SALES_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS revenue, max(ordered_at) AS last_order
FROM ({SALE_LINES_SQL})
WHERE customer_id IN (SELECT customer_id FROM ({DIM_CUSTOMER_SQL}) WHERE is_current AND is_deleted)
GROUP BY customer_id
"""

CUSTOMER_VALUE_TIERS_SQL = f"""
WITH per AS (
  SELECT customer_id, CAST(sum(net_revenue) AS DECIMAL(22,2)) AS revenue,
         count(DISTINCT order_id) AS orders, max(ordered_at) AS last_order
  FROM ({SALE_LINES_SQL})
  WHERE customer_id IN (SELECT customer_id FROM ({DIM_CUSTOMER_SQL}) WHERE is_current)
  GROUP BY customer_id
), ranked AS (
  SELECT *, rank() OVER (ORDER BY revenue DESC NULLS LAST) AS rk, count(*) OVER () AS n FROM per
)
SELECT customer_id, revenue, orders, last_order,
       CASE WHEN last_order < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 180 DAY THEN 'at_risk'
            WHEN rk <= ceil(0.1 * n) THEN 'high_value' ELSE 'regular' END AS tier
FROM ranked
"""

WEEKLY_STORE_GROWTH_SQL = f"""
WITH w AS (
  SELECT ds.store_id,
         CAST(date_trunc('week', strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d')) AS DATE) AS week_start,
         CAST(sum(f.net_revenue) AS DECIMAL(22,2)) AS revenue
  FROM ({FCT_SALES_SQL}) f JOIN ({DIM_STORE_SQL}) ds ON f.store_sk = ds.store_sk
  GROUP BY ALL
)
SELECT a.store_id, a.week_start, a.revenue, b.revenue AS prev_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(23,2)) AS change,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
            THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS pct_change
FROM w a LEFT JOIN w b
  ON a.store_id IS NOT DISTINCT FROM b.store_id AND b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)
"""

ORDER_MILESTONES_SQL = f"""
SELECT order_id, store_id, status, ordered_at, paid_at, shipped_at, delivered_at, cancelled_at,
       CAST(trunc(epoch(paid_at - ordered_at) / 86400) AS INTEGER) AS days_to_pay,
       CAST(trunc(epoch(shipped_at - paid_at) / 86400) AS INTEGER) AS days_to_ship,
       CAST(trunc(epoch(delivered_at - shipped_at) / 86400) AS INTEGER) AS days_to_deliver
FROM ({STG_ORDERS_SQL})
"""

FULFILMENT_METRICS_SQL = f"""
WITH per AS (
  SELECT store_id, count(delivered_at) AS delivered_orders,
         avg(CASE WHEN delivered_at IS NOT NULL THEN epoch(delivered_at - ordered_at) / 3600.0 END) AS avg_hours_to_deliver,
         count(*) FILTER (WHERE status = 'paid' AND paid_at < TIMESTAMP '2025-12-25 00:00:00') AS stuck_paid
  FROM ({STG_ORDERS_SQL}) GROUP BY store_id
)
SELECT store_id, delivered_orders, avg_hours_to_deliver, stuck_paid,
       coalesce(avg_hours_to_deliver = min(avg_hours_to_deliver) OVER (), false) AS fastest
FROM per
"""

CATEGORY_MARGIN_VS_DISCOUNT_SQL = f"""
WITH dp AS (SELECT * FROM ({DIM_PRODUCT_SQL}) WHERE is_current),
m AS (
  SELECT category, count(*) AS products, CAST(avg(price - cost) AS DOUBLE) AS avg_margin,
         CAST(avg(CASE WHEN price > 0 THEN (price - cost) / price END) AS DOUBLE) AS avg_margin_pct
  FROM dp GROUP BY category
),
d AS (
  SELECT dp.category, CAST(avg(i.discount_pct) AS DOUBLE) AS avg_discount_pct, count(*) AS lines
  FROM ({STG_ORDER_ITEMS_SQL}) i JOIN dp ON i.product_id = dp.product_id GROUP BY dp.category
)
SELECT m.category, m.products, m.avg_margin, m.avg_margin_pct, d.avg_discount_pct,
       coalesce(d.lines, 0) AS lines
FROM m LEFT JOIN d ON m.category IS NOT DISTINCT FROM d.category
"""

ORPHAN_ORDER_ITEMS_SQL = f"""
SELECT id AS order_item_id, order_id, product_id, line_total
FROM {sql_current('erp_order_items')} i
WHERE NOT EXISTS (SELECT 1 FROM erp_orders o WHERE o.id = i.order_id)
"""

WEEKLY_FLAGGED_TREND_SQL = f"""
SELECT CAST(date_trunc('week', p.paid_at) AS DATE) AS week_start, count(*) AS flagged_count,
       CAST(sum(f.amount_paid) AS DECIMAL(22,2)) AS total_amount
FROM ({FLAGGED_PAYMENTS_SQL}) f JOIN ({STG_PAYMENTS_SQL}) p ON f.payment_id = p.payment_id
GROUP BY 1
"""

_DAILY_NET_SQL = f"""
SELECT product_id, store_id, CAST(movement_date AS DATE) AS day, sum(quantity) AS net
FROM ({STG_INVENTORY_MOVEMENTS_SQL}) GROUP BY ALL
"""

INVENTORY_RUNNING_BALANCE_SQL = f"""
SELECT product_id, store_id, day,
       CAST(sum(net) OVER (PARTITION BY product_id, store_id, day IS NULL ORDER BY day
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM ({_DAILY_NET_SQL})
"""

INVENTORY_BALANCE_DENSE_SQL = f"""
WITH b AS ({INVENTORY_RUNNING_BALANCE_SQL}),
span AS (SELECT product_id, store_id, min(day) AS lo, max(day) AS hi FROM b GROUP BY ALL),
days AS (
  SELECT product_id, store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT d.product_id, d.store_id, d.day,
       last_value(b.balance IGNORE NULLS) OVER (
         PARTITION BY d.product_id, d.store_id ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
       ) AS balance
FROM days d LEFT JOIN b
  ON b.product_id IS NOT DISTINCT FROM d.product_id AND b.store_id IS NOT DISTINCT FROM d.store_id AND b.day = d.day
"""


PAYMENT_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT order_id, count(*) AS payments,
         CAST(sum(CASE WHEN NOT is_refund THEN amount_paid ELSE 0 END) AS DECIMAL(22,2)) AS paid,
         CAST(sum(CASE WHEN is_refund THEN abs(amount_paid) ELSE 0 END) AS DECIMAL(22,2)) AS refunded
  FROM ({FCT_PAYMENTS_SQL}) GROUP BY order_id
)
SELECT o.order_id, o.status, o.total_amount, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(22,2)) AS paid,
       CAST(coalesce(p.refunded, 0) AS DECIMAL(22,2)) AS refunded,
       CAST(coalesce(p.paid, 0) - coalesce(p.refunded, 0) AS DECIMAL(23,2)) AS net_paid,
       CAST(o.total_amount - (coalesce(p.paid, 0) - coalesce(p.refunded, 0)) AS DECIMAL(24,2)) AS balance,
       CASE WHEN p.order_id IS NULL THEN 'unpaid'
            WHEN o.total_amount IS NULL THEN 'unknown total'
            WHEN o.total_amount - (coalesce(p.paid, 0) - coalesce(p.refunded, 0)) = 0 THEN 'settled'
            WHEN o.total_amount - (coalesce(p.paid, 0) - coalesce(p.refunded, 0)) > 0 THEN 'underpaid'
            ELSE 'overpaid' END AS state
FROM ({STG_ORDERS_SQL}) o LEFT JOIN p ON o.order_id = p.order_id
"""

FEED_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{e}' AS entity, load_run, count(*) AS rows, count(*) - count(DISTINCT load_seq) AS replayed,
       count(*) FILTER (WHERE load_run - due > 1) AS late_rows, CAST(max(load_run - due) AS INTEGER) AS max_runs_late,
       count(*) FILTER (WHERE due IS NULL) AS unparsable
FROM (SELECT load_run, load_seq,
             date_diff('day', DATE '2023-01-01',
                       CAST((CASE WHEN regexp_full_match(updated_at, '{ISO_INSTANT_PATTERN[1:-1]}')
                                  THEN TRY_CAST(updated_at AS TIMESTAMPTZ) END) AT TIME ZONE 'UTC' AS DATE)) + 1 AS due
      FROM erp_{e})
GROUP BY load_run"""
    for e in ENTITIES
)

DISCOUNT_PAYOFF_SQL = f"""
WITH s AS (
  SELECT l.*, dp.category, dp.cost AS unit_cost,
         l.quantity IS NOT NULL AND l.net_revenue IS NOT NULL AND dp.cost IS NOT NULL AS costed
  FROM ({SALE_LINES_SQL}) l
  LEFT JOIN ({DIM_PRODUCT_SQL}) dp ON dp.product_id = l.product_id
       AND l.sale_ts >= dp.valid_from AND (dp.valid_to IS NULL OR l.sale_ts < dp.valid_to)
), g AS (
  SELECT category, discount_pct, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
         CAST(sum(net_revenue) AS DECIMAL(22,2)) AS revenue, count(*) FILTER (WHERE costed) AS costed_lines,
         CAST(sum(quantity * unit_cost) FILTER (WHERE costed) AS DECIMAL(33,2)) AS cost,
         CAST(sum(net_revenue) FILTER (WHERE costed) AS DECIMAL(22,2)) AS costed_revenue
  FROM s GROUP BY ALL
)
SELECT category, discount_pct, lines, units, CAST(units AS DOUBLE) / lines AS units_per_line, revenue, costed_lines,
       cost, costed_revenue - cost AS margin,
       CAST(costed_revenue - cost AS DOUBLE) / nullif(CAST(costed_revenue AS DOUBLE), 0) AS margin_rate
FROM g
"""

CUSTOMER_RETENTION_SQL = f"""
WITH s AS (
  SELECT customer_id, CAST(date_trunc('month', sale_ts) AS DATE) AS month, net_revenue
  FROM ({SALE_LINES_SQL}) WHERE customer_id IS NOT NULL AND sale_ts IS NOT NULL
), c AS (SELECT customer_id, min(month) AS cohort_month FROM s GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(net_revenue) AS DECIMAL(22,2)) AS revenue
FROM s JOIN c USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM ({STG_ORDER_ITEMS_SQL})
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM pairs JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
