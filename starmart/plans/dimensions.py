"""Dimensions of the star schema.

Customer and product are type 2 (one row per history version, keyed by the
natural key and the version id); store, employee and payment method are
type 1; the calendar is generated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import NULL_KEY_TEXT, date_key, surrogate_key
from starmart.operators.scd2 import SCD_ID, VALID_FROM, VALID_TO
from starmart.plans.history import SNAP_CUSTOMERS_HISTORY_SQL, SNAP_PRODUCTS_HISTORY_SQL
from starmart.plans.staging import STG_EMPLOYEES_SQL, STG_PAYMENTS_SQL, STG_STORES_SQL

# Nigerian public holidays of the default calendar, 2023 to 2025.
NIGERIAN_HOLIDAYS = [
    "2023-01-01", "2023-04-07", "2023-04-10", "2023-05-01",
    "2023-06-12", "2023-10-01", "2023-12-25", "2023-12-26",
    "2024-01-01", "2024-03-29", "2024-04-01", "2024-05-01",
    "2024-06-12", "2024-10-01", "2024-12-25", "2024-12-26",
    "2025-01-01", "2025-04-18", "2025-04-21", "2025-05-01",
    "2025-06-12", "2025-10-01", "2025-12-25", "2025-12-26",
]
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2026-01-01"  # exclusive


def _versioned(history: DataFrame, key: str, sk: str, attrs: Sequence[str]) -> DataFrame:
    return history.select(
        surrogate_key(key, SCD_ID).alias(sk),
        key,
        *attrs,
        F.col(VALID_FROM).alias("valid_from"),
        F.col(VALID_TO).alias("valid_to"),
        F.col(VALID_TO).isNull().alias("is_current"),
    )


def dim_customer(history: DataFrame) -> DataFrame:
    """One row per customer version; ``email_hash``/``email_domain`` stand for the email."""
    attrs = [
        "customer_name", "email_hash", "email_domain", "phone", "segment", "city", "state",
        "is_deleted",
    ]
    return _versioned(history, "customer_id", "customer_sk", attrs)


def dim_product(history: DataFrame) -> DataFrame:
    """One row per product price/category version."""
    attrs = [
        "product_name", "category", "sub_category", "brand", "supplier", "price", "cost",
        "is_deleted",
    ]
    return _versioned(history, "product_id", "product_sk", attrs)


def dim_store(stores: DataFrame) -> DataFrame:
    """Type 1 store dimension from staged stores, unmasked."""
    return stores.select(
        surrogate_key("store_id").alias("store_sk"),
        "store_id", "store_name", "city", "state", "address", "phone", "manager_name",
    )


def dim_employee(employees: DataFrame) -> DataFrame:
    """Type 1 staff dimension; soft-deleted staff stay, without the flag."""
    return employees.select(
        surrogate_key("employee_id").alias("employee_sk"),
        "employee_id", "employee_name", "role", "store_id", "hire_date",
    )


def dim_payment_method(payments: DataFrame) -> DataFrame:
    """Distinct method ids over all staged payments, NULL included as one method."""
    methods = payments.select(F.col("payment_method").alias("method_name")).distinct()
    return methods.select(surrogate_key("method_name").alias("payment_method_sk"), "method_name")


def _padded(text: F.Column) -> F.Column:
    # Month and day names padded to nine characters, as SQL to_char prints them.
    return F.rpad(text, 9, " ")


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end`` (column ``date``).

    Generated from a range of day numbers, so it is produced in parallel and
    its size is fixed by its bounds.
    """
    first = dt.date.fromisoformat(start)
    n_days = (dt.date.fromisoformat(end) - first).days
    return spark.range(0, max(n_days, 0)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))


def dim_date(
    spark: SparkSession,
    start: str = CALENDAR_START,
    end: str = CALENDAR_END,
    holidays: Sequence[str] = NIGERIAN_HOLIDAYS,
) -> DataFrame:
    """Calendar attributes of every day of :func:`date_spine`; holidays join as a broadcast list."""
    days = date_spine(spark, start, end)
    holiday_rows = spark.createDataFrame([(h,) for h in holidays], "h string").select(
        F.col("h").cast("date").alias("holiday_date")
    ).distinct()
    d = F.col("date")
    day_name = _padded(F.date_format(d, "EEEE"))
    is_holiday = F.col("holiday_date").isNotNull()
    return days.join(F.broadcast(holiday_rows), d == F.col("holiday_date"), "left").select(
        date_key(d).alias("date_sk"),
        d.alias("date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        _padded(F.date_format(d, "MMMM")).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        day_name.alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        is_holiday.alias("is_public_holiday"),
        F.when(is_holiday, F.concat(day_name, F.lit(" Holiday"))).alias("holiday_name"),
    )


# DuckDB statements of the same dimensions, used to test the code above.
def sql_key(*cols: str) -> str:
    parts = [f"coalesce(CAST({c} AS VARCHAR), '{NULL_KEY_TEXT}')" for c in cols]
    return "md5(" + " || '-' || ".join(parts) + ")"


DIM_CUSTOMER_SQL = f"""
SELECT {sql_key('customer_id', 'dbt_scd_id')} AS customer_sk, customer_id, customer_name,
       email_hash, email_domain, phone, segment, city, state, is_deleted,
       dbt_valid_from AS valid_from, dbt_valid_to AS valid_to, dbt_valid_to IS NULL AS is_current
FROM ({SNAP_CUSTOMERS_HISTORY_SQL})
"""

DIM_PRODUCT_SQL = f"""
SELECT {sql_key('product_id', 'dbt_scd_id')} AS product_sk, product_id, product_name, category,
       sub_category, brand, supplier, price, cost, is_deleted,
       dbt_valid_from AS valid_from, dbt_valid_to AS valid_to, dbt_valid_to IS NULL AS is_current
FROM ({SNAP_PRODUCTS_HISTORY_SQL})
"""

DIM_STORE_SQL = f"""
SELECT {sql_key('store_id')} AS store_sk, store_id, store_name, city, state, address, phone, manager_name
FROM ({STG_STORES_SQL})
"""

DIM_EMPLOYEE_SQL = f"""
SELECT {sql_key('employee_id')} AS employee_sk, employee_id, employee_name, role, store_id, hire_date
FROM ({STG_EMPLOYEES_SQL})
"""

DIM_PAYMENT_METHOD_SQL = f"""
SELECT {sql_key('payment_method')} AS payment_method_sk, payment_method AS method_name
FROM ({STG_PAYMENTS_SQL}) GROUP BY payment_method
"""
