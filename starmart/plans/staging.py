"""Staging: typed, renamed and masked views of the current raw rows.

Each ``stg_*`` function takes raw rows that are already one per id (see
:func:`starmart.operators.latest.current_rows`) and returns a lazy projection.
Columns named in ``keep`` (such as ``load_run``) are passed through at the end.
None filters or dedupes.  Conversions are strict: text that does not convert
fails the query rather than turning into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    PERCENT,
    email_domain,
    email_hash,
    masked_name,
    to_boolean,
    to_date,
    to_decimal,
    to_instant,
    to_integer,
    to_money,
)
from starmart.functions.masking import REDACTED


def _audit() -> list:
    return [to_instant("created_at").alias("created_at"), to_instant("updated_at").alias("updated_at")]


def stg_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed customers with personal data masked; the raw email is not output."""
    return raw.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        masked_name("first_name", "last_name").alias("customer_name"),
        email_hash("email").alias("email_hash"),
        email_domain("email").alias("email_domain"),
        F.lit(REDACTED).alias("phone"),
        "segment",
        "tier",
        F.lit(REDACTED).alias("address"),
        "city",
        "state",
        to_boolean("is_deleted").alias("is_deleted"),
        to_instant("effective_from").alias("effective_from"),
        *_audit(),
        *keep,
    )


def stg_products(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed products; ``name``, ``cost_price`` and ``selling_price`` renamed."""
    return raw.select(
        F.col("id").alias("product_id"),
        F.col("name").alias("product_name"),
        "sku",
        "category",
        "sub_category",
        "brand",
        "supplier",
        to_money("cost_price").alias("cost"),
        to_money("selling_price").alias("price"),
        to_boolean("is_deleted").alias("is_deleted"),
        to_instant("effective_from").alias("effective_from"),
        *_audit(),
        *keep,
    )


def stg_stores(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed stores; address and phone are kept as sent."""
    return raw.select(
        F.col("id").alias("store_id"),
        F.col("name").alias("store_name"),
        "city",
        "state",
        "address",
        "phone",
        "manager_name",
        to_date("opened_date").alias("opened_date"),
        *_audit(),
        *keep,
    )


def stg_employees(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed staff with a display name; staff email stays in clear."""
    return raw.select(
        F.col("id").alias("employee_id"),
        "store_id",
        "first_name",
        "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
        "email",
        "role",
        to_date("hired_date").alias("hire_date"),
        to_boolean("is_deleted").alias("is_deleted"),
        *_audit(),
        *keep,
    )


def stg_orders(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed orders: two amounts and five milestone times.  Status is kept as sent."""
    return raw.select(
        F.col("id").alias("order_id"),
        "customer_id",
        "store_id",
        "employee_id",
        "status",
        "discount_code",
        to_money("discount_amount").alias("discount_amount"),
        to_money("total_amount").alias("total_amount"),
        "currency",
        *[to_instant(c).alias(c) for c in ("ordered_at", "paid_at", "shipped_at", "delivered_at", "cancelled_at")],
        *_audit(),
        *keep,
    )


def stg_order_items(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed order lines.

    ``gross_revenue`` is the converted unit price times quantity, exact.
    ``net_revenue`` is the source's ``line_total`` taken as given: never
    recomputed from price, quantity or discount, and possibly negative.
    """
    unit_price = to_money("unit_price")
    quantity = to_integer("quantity")
    return raw.select(
        F.col("id").alias("order_item_id"),
        "order_id",
        "product_id",
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        to_decimal("discount_pct", PERCENT).alias("discount_pct"),
        (unit_price * quantity.cast("decimal(10,0)")).cast("decimal(23,2)").alias("gross_revenue"),
        to_money("line_total").alias("net_revenue"),
        *_audit(),
        *keep,
    )


def refund_flag(
    payment_type: str = "payment_type", amount: str = "amount_paid", negative_is_refund: bool = True
) -> F.Column:
    """True when the type mentions a refund in any case, or (by default) the amount is negative.

    With ``negative_is_refund=False`` only the type decides, so a negative
    amount without a refund type stays a non-refund and can be quarantined as
    an unexplained negative.
    """
    flag = F.when(F.col(payment_type).ilike("%refund%"), F.lit(True))
    if negative_is_refund:
        flag = flag.when(F.col(amount) < 0, F.lit(True))
    return flag.otherwise(F.lit(False))


def stg_payments(raw: DataFrame, keep: Sequence[str] = (), negative_is_refund: bool = True) -> DataFrame:
    """Typed payments with a never-NULL refund flag (see :func:`refund_flag`)."""
    typed = raw.select(
        F.col("id").alias("payment_id"),
        "order_id",
        "customer_id",
        F.col("payment_method_id").alias("payment_method"),
        to_money("amount_paid").alias("amount_paid"),
        "currency",
        "status",
        "payment_type",
        to_instant("paid_at").alias("paid_at"),
        *_audit(),
        *keep,
    )
    return typed.select(
        *[c for c in typed.columns if c not in ("paid_at", "created_at", "updated_at", *keep)],
        refund_flag(negative_is_refund=negative_is_refund).alias("is_refund"),
        "paid_at",
        "created_at",
        "updated_at",
        *keep,
    )


def stg_inventory_movements(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed stock movements with signed integer quantities."""
    return raw.select(
        F.col("id").alias("movement_id"),
        "product_id",
        "store_id",
        "movement_type",
        to_integer("quantity").alias("quantity"),
        "reference_id",
        "reference_type",
        to_instant("moved_at").alias("movement_date"),
        *_audit(),
        *keep,
    )


STAGERS = {
    "customers": stg_customers,
    "products": stg_products,
    "stores": stg_stores,
    "employees": stg_employees,
    "orders": stg_orders,
    "order_items": stg_order_items,
    "payments": stg_payments,
    "inventory_movements": stg_inventory_movements,
}


# SQL statements of the same staging, for DuckDB over the raw tables registered
# as views under their names.  They state independently what each staged view
# returns and are used to test the DataFrame code above.
def sql_ts(c: str) -> str:
    return f"(CAST({c} AS TIMESTAMPTZ) AT TIME ZONE 'UTC')"


def sql_money(c: str, dtype: str = "DECIMAL(12,2)") -> str:
    return f"CAST({c} AS {dtype})"


def sql_bool(c: str) -> str:
    return (
        f"CASE WHEN lower(trim({c})) IN ('t','true','y','yes','on','1') THEN true "
        f"WHEN lower(trim({c})) IN ('f','false','n','no','off','0') THEN false END"
    )


def sql_current(table: str) -> str:
    return (
        f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_seq DESC) = 1)"
    )


STG_CUSTOMERS_SQL = f"""
SELECT id AS customer_id, first_name, last_name,
       left(first_name, 1) || '. ' || last_name AS customer_name,
       md5(lower(trim(email, ' '))) AS email_hash,
       split_part(email, '@', 2) AS email_domain,
       'REDACTED' AS phone, segment, tier, 'REDACTED' AS address, city, state,
       {sql_bool('is_deleted')} AS is_deleted,
       {sql_ts('effective_from')} AS effective_from,
       {sql_ts('created_at')} AS created_at, {sql_ts('updated_at')} AS updated_at
FROM {sql_current('erp_customers')}
"""

STG_PRODUCTS_SQL = f"""
SELECT id AS product_id, name AS product_name, sku, category, sub_category, brand, supplier,
       {sql_money('cost_price')} AS cost, {sql_money('selling_price')} AS price,
       {sql_bool('is_deleted')} AS is_deleted, {sql_ts('effective_from')} AS effective_from,
       {sql_ts('created_at')} AS created_at, {sql_ts('updated_at')} AS updated_at
FROM {sql_current('erp_products')}
"""

STG_STORES_SQL = f"""
SELECT id AS store_id, name AS store_name, city, state, address, phone, manager_name,
       CAST(opened_date AS DATE) AS opened_date,
       {sql_ts('created_at')} AS created_at, {sql_ts('updated_at')} AS updated_at
FROM {sql_current('erp_stores')}
"""

STG_EMPLOYEES_SQL = f"""
SELECT id AS employee_id, store_id, first_name, last_name,
       first_name || ' ' || last_name AS employee_name, email, role,
       CAST(hired_date AS DATE) AS hire_date, {sql_bool('is_deleted')} AS is_deleted,
       {sql_ts('created_at')} AS created_at, {sql_ts('updated_at')} AS updated_at
FROM {sql_current('erp_employees')}
"""

STG_ORDERS_SQL = f"""
SELECT id AS order_id, customer_id, store_id, employee_id, status, discount_code,
       {sql_money('discount_amount')} AS discount_amount, {sql_money('total_amount')} AS total_amount,
       currency, {sql_ts('ordered_at')} AS ordered_at, {sql_ts('paid_at')} AS paid_at,
       {sql_ts('shipped_at')} AS shipped_at, {sql_ts('delivered_at')} AS delivered_at,
       {sql_ts('cancelled_at')} AS cancelled_at,
       {sql_ts('created_at')} AS created_at, {sql_ts('updated_at')} AS updated_at
FROM {sql_current('erp_orders')}
"""

STG_ORDER_ITEMS_SQL = f"""
SELECT id AS order_item_id, order_id, product_id, CAST(quantity AS INTEGER) AS quantity,
       {sql_money('unit_price')} AS unit_price, {sql_money('discount_pct', 'DECIMAL(5,2)')} AS discount_pct,
       CAST({sql_money('unit_price')} * CAST(quantity AS INTEGER) AS DECIMAL(23,2)) AS gross_revenue,
       {sql_money('line_total')} AS net_revenue,
       {sql_ts('created_at')} AS created_at, {sql_ts('updated_at')} AS updated_at
FROM {sql_current('erp_order_items')}
"""

STG_PAYMENTS_SQL = f"""
SELECT id AS payment_id, order_id, customer_id, payment_method_id AS payment_method,
       {sql_money('amount_paid')} AS amount_paid, currency, status, payment_type,
       CASE WHEN payment_type ILIKE '%refund%' THEN true
            WHEN {sql_money('amount_paid')} < 0 THEN true ELSE false END AS is_refund,
       {sql_ts('paid_at')} AS paid_at,
       {sql_ts('created_at')} AS created_at, {sql_ts('updated_at')} AS updated_at
FROM {sql_current('erp_payments')}
"""

STG_INVENTORY_MOVEMENTS_SQL = f"""
SELECT id AS movement_id, product_id, store_id, movement_type, CAST(quantity AS INTEGER) AS quantity,
       reference_id, reference_type, {sql_ts('moved_at')} AS movement_date,
       {sql_ts('created_at')} AS created_at, {sql_ts('updated_at')} AS updated_at
FROM {sql_current('erp_inventory_movements')}
"""
