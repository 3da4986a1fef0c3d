"""Facts and the payment quarantine.

Every dimension join is a left join that keeps unmatched facts with a NULL
key, and facts link to the *current* version of customers and products.  Date
keys are computed from the fact's own UTC time, not looked up.

Adaptive execution chooses how each join runs by the sizes it finds; NULL keys
are spread so orphan rows do not pile into one partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import date_key, surrogate_key, utc_date, utc_date_key, whole_days
from starmart.operators.joins import lookup
from starmart.plans.dimensions import (
    DIM_CUSTOMER_SQL,
    DIM_EMPLOYEE_SQL,
    DIM_PAYMENT_METHOD_SQL,
    DIM_PRODUCT_SQL,
    DIM_STORE_SQL,
    sql_key,
)
from starmart.plans.staging import (
    STG_INVENTORY_MOVEMENTS_SQL,
    STG_ORDER_ITEMS_SQL,
    STG_ORDERS_SQL,
    STG_PAYMENTS_SQL,
)


def current_versions(dim: DataFrame, key: str, sk: str) -> DataFrame:
    return dim.where(F.col("is_current")).select(key, sk)


def fct_sales(
    items: DataFrame,
    orders: DataFrame,
    dim_customer: DataFrame | None,
    dim_product: DataFrame | None,
    dim_store: DataFrame | None,
    dim_employee: DataFrame | None,
) -> DataFrame:
    """One row per order line, with its order's keys and the order discount.

    The order's ``discount_amount`` repeats on each of its lines (summing it
    over lines overcounts).  No filter on status, deletion or currency.

    Every dimension join is a left join on a key that is unique in the
    dimension, so it never changes the rows.  A report that needs only some
    keys passes ``None`` for the other dimensions; their keys are then NULL
    and the dimension is not built at all.
    """
    order_cols = orders.select(
        F.col("order_id").alias("_order_id"),
        F.col("customer_id").alias("_customer_id"),
        F.col("store_id").alias("_store_id"),
        F.col("employee_id").alias("_employee_id"),
        F.col("ordered_at").alias("_ordered_at"),
        F.col("discount_amount").alias("_discount_amount"),
    )
    if dim_customer is not None:
        dim_customer = current_versions(dim_customer, "customer_id", "customer_sk")
    # There are far fewer orders than lines, so their dimensions are joined before the lines are.
    for dim, order_key, dim_key, sk in (
        (dim_customer, "_customer_id", "customer_id", "customer_sk"),
        (dim_store, "_store_id", "store_id", "store_sk"),
        (dim_employee, "_employee_id", "employee_id", "employee_sk"),
    ):
        if dim is None:
            order_cols = order_cols.withColumn(sk, F.lit(None).cast("string"))
        else:
            order_cols = lookup(order_cols, dim, order_key, dim_key, [sk], spread_by="_order_id")
    lines = items.select(
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "gross_revenue",
        "net_revenue", "created_at",
    )
    lines = lookup(
        lines, order_cols, "order_id", "_order_id",
        ["_ordered_at", "_discount_amount", "customer_sk", "store_sk", "employee_sk"], spread_by="order_item_id",
        broadcast=False,
    )
    if dim_product is None:
        lines = lines.withColumn("product_sk", F.lit(None).cast("string"))
    else:
        products = current_versions(dim_product, "product_id", "product_sk")
        lines = lookup(lines, products, "product_id", "product_id", ["product_sk"], spread_by="order_item_id")
    return lines.select(
        surrogate_key("order_item_id").alias("sales_sk"),
        "order_item_id",
        "order_id",
        utc_date_key(F.coalesce(F.col("_ordered_at"), F.col("created_at"))).alias("date_sk"),
        "customer_sk",
        "product_sk",
        "store_sk",
        "employee_sk",
        "quantity",
        "unit_price",
        F.col("_discount_amount").alias("discount_amount"),
        "gross_revenue",
        "net_revenue",
    )


def is_valid_payment(amount: str = "amount_paid", refund: str = "is_refund") -> F.Column:
    """Non-NULL, non-zero, and not a negative amount without a refund."""
    a = F.col(amount)
    return a.isNotNull() & (a != 0) & ~((a < 0) & ~F.col(refund))


def is_anomalous_payment(amount: str = "amount_paid", refund: str = "is_refund") -> F.Column:
    """Zero, or negative without a refund.  NULL amounts are neither valid nor anomalous."""
    a = F.col(amount)
    return F.coalesce((a == 0) | ((a < 0) & ~F.col(refund)), F.lit(False))


def fct_payments(
    payments: DataFrame,
    orders: DataFrame,
    dim_customer: DataFrame | None,
    dim_store: DataFrame | None,
    dim_payment_method: DataFrame | None,
) -> DataFrame:
    """Valid payments with customer (the payment's own), store (the order's), method and date keys.

    As in :func:`fct_sales`, a dimension passed as ``None`` leaves its key
    NULL and is not built.
    """
    kept = payments.where(is_valid_payment()).select(
        "payment_id", "order_id", "customer_id", "payment_method", "amount_paid", "is_refund",
        "paid_at",
    )
    if dim_store is not None:
        order_store = orders.select(F.col("order_id").alias("_oid"), F.col("store_id").alias("_store_id"))
        kept = lookup(kept, order_store, "order_id", "_oid", ["_store_id"], spread_by="payment_id",
                      broadcast=False)
        kept = lookup(kept, dim_store, "_store_id", "store_id", ["store_sk"])
    else:
        kept = kept.withColumn("store_sk", F.lit(None).cast("string"))
    if dim_customer is not None:
        kept = lookup(kept, current_versions(dim_customer, "customer_id", "customer_sk"),
                      "customer_id", "customer_id", ["customer_sk"], spread_by="payment_id")
    else:
        kept = kept.withColumn("customer_sk", F.lit(None).cast("string"))
    if dim_payment_method is not None:
        kept = lookup(kept, dim_payment_method, "payment_method", "method_name", ["payment_method_sk"],
                      spread_by="payment_id")
    else:
        kept = kept.withColumn("payment_method_sk", F.lit(None).cast("string"))
    return kept.select(
        surrogate_key("payment_id").alias("payment_sk"),
        "payment_id",
        "order_id",
        utc_date_key("paid_at").alias("date_sk"),
        "customer_sk",
        "store_sk",
        "payment_method_sk",
        "amount_paid",
        "is_refund",
    )


def flagged_payments(payments: DataFrame, run_at: dt.datetime | None = None) -> DataFrame:
    """Quarantine of zero and unexplained negative payments, with a reason and the run time."""
    a = F.col("amount_paid")
    reason = (
        F.when(a == 0, F.lit("zero_amount"))
        .when((a < 0) & ~F.col("is_refund"), F.lit("unexplained_negative"))
        .otherwise(F.lit("unknown_anomaly"))
    )
    flagged_at = F.lit(run_at).cast("timestamp") if run_at is not None else F.current_timestamp()
    return payments.where(is_anomalous_payment()).select(
        surrogate_key("payment_id").alias("flagged_payment_sk"),
        "payment_id",
        "order_id",
        "amount_paid",
        reason.alias("flag_reason"),
        flagged_at.alias("flagged_at"),
    )


def fct_inventory_daily(movements: DataFrame, dim_product: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Units in, out and that day's net per UTC day, product and store with a movement.

    The sign of the quantity decides direction; ``movement_type`` is ignored.
    Movements aggregate before any join, so the joins see one row per group.
    """
    q = F.col("quantity")
    daily = (
        movements.select(utc_date("movement_date").alias("day"), "product_id", "store_id", "quantity")
        .groupBy("day", "product_id", "store_id")
        .agg(
            F.sum(F.when(q > 0, q).otherwise(F.lit(0))).cast("bigint").alias("quantity_in"),
            F.sum(F.when(q < 0, -q).otherwise(F.lit(0))).cast("bigint").alias("quantity_out"),
        )
    )
    daily = lookup(daily, current_versions(dim_product, "product_id", "product_sk"),
                   "product_id", "product_id", ["product_sk"])
    daily = lookup(daily, dim_store, "store_id", "store_id", ["store_sk"])
    return daily.select(
        surrogate_key(F.col("day").cast("string"), "product_id", "store_id").alias("inventory_sk"),
        date_key("day").alias("snapshot_date_sk"),
        "product_sk",
        "store_sk",
        "quantity_in",
        "quantity_out",
        (F.col("quantity_in") - F.col("quantity_out")).alias("quantity_on_hand"),
    )


def fct_order_lifecycle(
    orders: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, dim_employee: DataFrame
) -> DataFrame:
    """One row per order with milestone times filled from its status.

    Status compares exactly.  Paid, shipped and delivered times are all the
    order's ``updated_at`` when the status implies them, so the lags are 0 or
    NULL; :func:`starmart.plans.insights.order_milestones` uses the real times.
    """
    s = F.col("status")
    u = F.col("updated_at")
    timed = orders.select(
        "order_id", "customer_id", "store_id", "employee_id", "created_at",
        F.when(s == "pending", F.col("created_at")).alias("pending_at"),
        F.when(s.isin("paid", "shipped", "delivered"), u).alias("paid_at"),
        F.when(s.isin("shipped", "delivered"), u).alias("shipped_at"),
        F.when(s == "delivered", u).alias("delivered_at"),
        F.when(s == "cancelled", u).alias("cancelled_at"),
        s.alias("current_status"),
    )
    timed = lookup(timed, current_versions(dim_customer, "customer_id", "customer_sk"),
                   "customer_id", "customer_id", ["customer_sk"], spread_by="order_id")
    timed = lookup(timed, dim_store, "store_id", "store_id", ["store_sk"])
    timed = lookup(timed, dim_employee, "employee_id", "employee_id", ["employee_sk"],
                   spread_by="order_id")
    return timed.select(
        surrogate_key("order_id").alias("lifecycle_sk"),
        "order_id",
        utc_date_key("created_at").alias("order_date_sk"),
        "customer_sk",
        "store_sk",
        "employee_sk",
        "pending_at",
        "paid_at",
        "shipped_at",
        "delivered_at",
        "cancelled_at",
        "current_status",
        whole_days("shipped_at", "paid_at").alias("days_to_ship"),
        whole_days("delivered_at", "shipped_at").alias("days_to_deliver"),
    )


# DuckDB statements of the same facts, used to test the code above.
def _sql_date_key(ts: str) -> str:
    return f"CAST(strftime({ts}, '%Y%m%d') AS INTEGER)"


FCT_SALES_SQL = f"""
WITH i AS ({STG_ORDER_ITEMS_SQL}), o AS ({STG_ORDERS_SQL}),
dc AS (SELECT * FROM ({DIM_CUSTOMER_SQL}) WHERE is_current),
dp AS (SELECT * FROM ({DIM_PRODUCT_SQL}) WHERE is_current),
ds AS ({DIM_STORE_SQL}), de AS ({DIM_EMPLOYEE_SQL})
SELECT {sql_key('i.order_item_id')} AS sales_sk, i.order_item_id, i.order_id,
       {_sql_date_key('coalesce(o.ordered_at, i.created_at)')} AS date_sk,
       dc.customer_sk, dp.product_sk, ds.store_sk, de.employee_sk, i.quantity, i.unit_price,
       o.discount_amount, i.gross_revenue, i.net_revenue
FROM i LEFT JOIN o ON i.order_id = o.order_id
LEFT JOIN dc ON dc.customer_id = o.customer_id
LEFT JOIN dp ON dp.product_id = i.product_id
LEFT JOIN ds ON ds.store_id = o.store_id
LEFT JOIN de ON de.employee_id = o.employee_id
"""

FCT_PAYMENTS_SQL = f"""
WITH p AS ({STG_PAYMENTS_SQL}), o AS ({STG_ORDERS_SQL}),
dc AS (SELECT * FROM ({DIM_CUSTOMER_SQL}) WHERE is_current),
ds AS ({DIM_STORE_SQL}), dm AS ({DIM_PAYMENT_METHOD_SQL})
SELECT {sql_key('p.payment_id')} AS payment_sk, p.payment_id, p.order_id,
       {_sql_date_key('p.paid_at')} AS date_sk, dc.customer_sk, ds.store_sk,
       dm.payment_method_sk, p.amount_paid, p.is_refund
FROM p LEFT JOIN o ON p.order_id = o.order_id
LEFT JOIN dc ON dc.customer_id = p.customer_id
LEFT JOIN ds ON ds.store_id = o.store_id
LEFT JOIN dm ON dm.method_name = p.payment_method
WHERE p.amount_paid IS NOT NULL AND p.amount_paid <> 0 AND NOT (p.amount_paid < 0 AND NOT p.is_refund)
"""

FLAGGED_PAYMENTS_SQL = f"""
SELECT {sql_key('payment_id')} AS flagged_payment_sk, payment_id, order_id, amount_paid,
       CASE WHEN amount_paid = 0 THEN 'zero_amount'
            WHEN amount_paid < 0 AND NOT is_refund THEN 'unexplained_negative'
            ELSE 'unknown_anomaly' END AS flag_reason
FROM ({STG_PAYMENTS_SQL})
WHERE amount_paid = 0 OR (amount_paid < 0 AND NOT is_refund)
"""

FCT_INVENTORY_DAILY_SQL = f"""
WITH m AS ({STG_INVENTORY_MOVEMENTS_SQL}),
dp AS (SELECT * FROM ({DIM_PRODUCT_SQL}) WHERE is_current), ds AS ({DIM_STORE_SQL}),
d AS (
  SELECT CAST(movement_date AS DATE) AS day, product_id, store_id,
         CAST(sum(CASE WHEN quantity > 0 THEN quantity ELSE 0 END) AS BIGINT) AS quantity_in,
         CAST(sum(CASE WHEN quantity < 0 THEN -quantity ELSE 0 END) AS BIGINT) AS quantity_out
  FROM m GROUP BY ALL
)
SELECT {sql_key("strftime(d.day, '%Y-%m-%d')", 'd.product_id', 'd.store_id')} AS inventory_sk,
       {_sql_date_key('d.day')} AS snapshot_date_sk, dp.product_sk, ds.store_sk,
       quantity_in, quantity_out, quantity_in - quantity_out AS quantity_on_hand
FROM d LEFT JOIN dp ON dp.product_id = d.product_id LEFT JOIN ds ON ds.store_id = d.store_id
"""

FCT_ORDER_LIFECYCLE_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}),
dc AS (SELECT * FROM ({DIM_CUSTOMER_SQL}) WHERE is_current), ds AS ({DIM_STORE_SQL}), de AS ({DIM_EMPLOYEE_SQL}),
t AS (
  SELECT *, CASE WHEN status = 'pending' THEN created_at END AS pending_at_,
         CASE WHEN status IN ('paid','shipped','delivered') THEN updated_at END AS paid_at_,
         CASE WHEN status IN ('shipped','delivered') THEN updated_at END AS shipped_at_,
         CASE WHEN status = 'delivered' THEN updated_at END AS delivered_at_,
         CASE WHEN status = 'cancelled' THEN updated_at END AS cancelled_at_
  FROM o
)
SELECT {sql_key('t.order_id')} AS lifecycle_sk, t.order_id, {_sql_date_key('t.created_at')} AS order_date_sk,
       dc.customer_sk, ds.store_sk, de.employee_sk,
       pending_at_ AS pending_at, paid_at_ AS paid_at, shipped_at_ AS shipped_at,
       delivered_at_ AS delivered_at, cancelled_at_ AS cancelled_at, t.status AS current_status,
       CAST(trunc(epoch(shipped_at_ - paid_at_) / 86400) AS INTEGER) AS days_to_ship,
       CAST(trunc(epoch(delivered_at_ - shipped_at_) / 86400) AS INTEGER) AS days_to_deliver
FROM t LEFT JOIN dc ON dc.customer_id = t.customer_id
LEFT JOIN ds ON ds.store_id = t.store_id LEFT JOIN de ON de.employee_id = t.employee_id
"""
