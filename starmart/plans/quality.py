"""Data-quality rules of the marts and checks of the raw feeds and histories.

The rules are declared as data (:data:`RULES`): 22 not-null, 11 unique and 15
relationship tests over the marts, plus two custom checks.  :func:`run_checks`
evaluates all of them in one aggregation that reads each mart once, and returns
one row per rule with its failure count.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import (
    try_boolean,
    try_date,
    try_decimal,
    try_instant,
    try_integer,
    try_money,
)
from starmart.operators.checks import (
    check_not_null,
    check_relationship,
    check_unique,
)
from starmart.functions.conversions import ISO_INSTANT_PATTERN, PERCENT
from starmart.plans.dimensions import DIM_CUSTOMER_SQL, DIM_EMPLOYEE_SQL, DIM_PRODUCT_SQL, DIM_STORE_SQL
from starmart.plans.facts import FCT_PAYMENTS_SQL, FCT_SALES_SQL, FLAGGED_PAYMENTS_SQL
from starmart.plans.history import SNAP_CUSTOMERS_HISTORY_SQL
from starmart.plans.staging import STG_PAYMENTS_SQL, sql_current

# Declared rules: (model, column, test, parent model, parent column).
RULES = [
    ("fct_sales", "sales_sk", "not_null", None, None),
    ("fct_sales", "sales_sk", "unique", None, None),
    ("fct_sales", "date_sk", "not_null", None, None),
    ("fct_sales", "date_sk", "relationships", "dim_date", "date_sk"),
    ("fct_sales", "customer_sk", "relationships", "dim_customer", "customer_sk"),
    ("fct_sales", "product_sk", "relationships", "dim_product", "product_sk"),
    ("fct_sales", "store_sk", "relationships", "dim_store", "store_sk"),
    ("fct_sales", "employee_sk", "relationships", "dim_employee", "employee_sk"),
    ("fct_sales", "net_revenue", "not_null", None, None),
    ("fct_payments", "payment_sk", "not_null", None, None),
    ("fct_payments", "payment_sk", "unique", None, None),
    ("fct_payments", "date_sk", "not_null", None, None),
    ("fct_payments", "date_sk", "relationships", "dim_date", "date_sk"),
    ("fct_payments", "customer_sk", "relationships", "dim_customer", "customer_sk"),
    ("fct_payments", "store_sk", "relationships", "dim_store", "store_sk"),
    ("fct_payments", "payment_method_sk", "relationships", "dim_payment_method", "payment_method_sk"),
    ("fct_payments", "amount_paid", "not_null", None, None),
    ("fct_inventory_daily", "inventory_sk", "not_null", None, None),
    ("fct_inventory_daily", "inventory_sk", "unique", None, None),
    ("fct_inventory_daily", "snapshot_date_sk", "not_null", None, None),
    ("fct_inventory_daily", "snapshot_date_sk", "relationships", "dim_date", "date_sk"),
    ("fct_inventory_daily", "product_sk", "relationships", "dim_product", "product_sk"),
    ("fct_inventory_daily", "store_sk", "relationships", "dim_store", "store_sk"),
    ("fct_order_lifecycle", "lifecycle_sk", "not_null", None, None),
    ("fct_order_lifecycle", "lifecycle_sk", "unique", None, None),
    ("fct_order_lifecycle", "order_date_sk", "not_null", None, None),
    ("fct_order_lifecycle", "order_date_sk", "relationships", "dim_date", "date_sk"),
    ("fct_order_lifecycle", "customer_sk", "relationships", "dim_customer", "customer_sk"),
    ("fct_order_lifecycle", "store_sk", "relationships", "dim_store", "store_sk"),
    ("dim_customer", "customer_sk", "not_null", None, None),
    ("dim_customer", "customer_sk", "unique", None, None),
    ("dim_customer", "customer_id", "not_null", None, None),
    ("dim_product", "product_sk", "not_null", None, None),
    ("dim_product", "product_sk", "unique", None, None),
    ("dim_product", "product_id", "not_null", None, None),
    ("dim_store", "store_sk", "not_null", None, None),
    ("dim_store", "store_sk", "unique", None, None),
    ("dim_store", "store_id", "not_null", None, None),
    ("dim_employee", "employee_sk", "not_null", None, None),
    ("dim_employee", "employee_sk", "unique", None, None),
    ("dim_employee", "employee_id", "not_null", None, None),
    ("dim_date", "date_sk", "not_null", None, None),
    ("dim_date", "date_sk", "unique", None, None),
    ("dim_payment_method", "payment_method_sk", "not_null", None, None),
    ("dim_payment_method", "payment_method_sk", "unique", None, None),
    ("flagged_payments", "flagged_payment_sk", "not_null", None, None),
    ("flagged_payments", "flagged_payment_sk", "unique", None, None),
    ("flagged_payments", "payment_id", "not_null", None, None),
]

SALES_REQUIRED = ["sales_sk", "date_sk", "net_revenue"]
SALES_PARENTS = [
    ("date_sk", "dim_date"),
    ("customer_sk", "dim_customer"),
    ("product_sk", "dim_product"),
    ("store_sk", "dim_store"),
    ("employee_sk", "dim_employee"),
]


def sales_not_null(sales: DataFrame) -> DataFrame:
    return check_not_null(sales, SALES_REQUIRED, "sales_sk")


def sales_unique(sales: DataFrame) -> DataFrame:
    return check_unique(sales, "sales_sk")


def sales_relationships(sales: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Sales keys missing from their parent dimension: key name, value and the line's key."""
    parts = []
    for key, parent in SALES_PARENTS:
        orphans = check_relationship(sales, key, dims[parent], key, row_id="sales_sk")
        parts.append(
            orphans.select(
                F.lit(key).alias("key_name"),
                F.col(key).cast("string").alias("key_value"),
                "sales_sk",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Checks beyond the declared rules; the second one's values must not be in the other table.
CUSTOM_CHECKS = [
    ("fct_sales", "net_revenue", "no_negative_revenue", None, None),
    ("fct_payments", "payment_id", "no_flagged_in_fact", "flagged_payments", "payment_id"),
]
# Checks whose failures are warnings.
WARNINGS = ["no_negative_revenue"]


def _tested_values(tables: Mapping[str, DataFrame], rules: list[tuple]) -> DataFrame:
    """What each rule looks at: ``rule_id``, ``value``, and whether it stands in the parent table.

    Every table is read once for all of its rules, and values that can't fail
    are left out at once.
    """
    looks: dict[str, list[Column]] = {}
    for rule_id, (model, column, test, parent, field) in enumerate(rules, start=1):
        value = F.col(column)
        tested = {"not_null": value.isNull(), "no_negative_revenue": value < 0}.get(test)
        # Rules on single rows only count them; the others compare values.
        shown = value.cast("string") if tested is None else F.lit(None).cast("string")
        sides = [(model, value.isNotNull() if tested is None else tested, shown, False)]
        if parent:
            sides.append((parent, F.col(field).isNotNull(), F.col(field).cast("string"), True))
        for table, counts, shown, in_parent in sides:
            look = F.struct(F.lit(rule_id).alias("rule_id"), shown.alias("value"), F.lit(in_parent).alias("in_parent"))
            looks.setdefault(table, []).append(F.when(counts, look))
    parts = [tables[table].select(F.inline(F.array_compact(F.array(*found)))) for table, found in looks.items()]
    return reduce(DataFrame.unionByName, parts)


def run_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Evaluate every declared rule plus the two custom checks; one row per rule.

    ``tables`` maps mart names (as in :data:`RULES`) to DataFrames, ideally
    published tables.  All rules share one aggregation by rule and value, so
    each table is read once and a frequent key is counted before any shuffle.
    Failures are rows, except for repeated values of unique rules and payments
    that are also in quarantine: those count once.
    Columns: rule_id, model, column_name, test, parent, severity, failures,
    status.
    """
    rules = [*RULES, *CUSTOM_CHECKS]
    listed = next(iter(tables.values())).sparkSession.createDataFrame(
        [
            (i, model, column, test, f"{parent}.{field}" if test == "relationships" else None,
             "warn" if test in WARNINGS else "error")
            for i, (model, column, test, parent, field) in enumerate(rules, start=1)
        ],
        "rule_id int, model string, column_name string, test string, parent string, severity string",
    )
    values = _tested_values(tables, rules).groupBy("rule_id", "value").agg(
        F.count_if(~F.col("in_parent")).alias("rows"), F.bool_or("in_parent").alias("has_parent")
    )
    # At most one row per rule, so both sides of the join are small.
    counts = values.groupBy("rule_id").agg(
        F.sum("rows").alias("all"),
        F.count_if(F.col("rows") > 1).alias("repeated"),
        F.sum(F.when(~F.col("has_parent"), F.col("rows"))).alias("orphans"),
        F.count_if(F.col("has_parent") & (F.col("rows") > 0)).alias("shared"),
    )
    failures = (
        F.when(F.col("test") == "unique", F.col("repeated"))
        .when(F.col("test") == "relationships", F.col("orphans"))
        .when(F.col("test") == "no_flagged_in_fact", F.col("shared"))
        .otherwise(F.col("all"))
    )
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .when(F.col("severity") == "warn", F.lit("warn"))
        .otherwise(F.lit("fail"))
    )
    return (
        listed.join(F.broadcast(counts), "rule_id", "left")
        .select(*listed.columns, F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"))
        .withColumn("status", status)
    )


def check_history_integrity(history: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys with other than one open version, or with overlapping validity.

    Versions of a key sorted by start overlap exactly when a version starts
    before the latest end among the versions before it (an open version ends
    at infinity).
    """
    open_counts = (
        history.groupBy(key)
        .agg(F.count(F.when(F.col("dbt_valid_to").isNull(), F.lit(1))).alias("_open"))
        .where(F.col("_open") != 1)
        .select(key, F.lit("open_count").alias("problem"))
    )
    by_start = Window.partitionBy(key).orderBy("dbt_valid_from").rowsBetween(
        Window.unboundedPreceding, -1
    )
    far = F.lit("9999-12-31 00:00:00").cast("timestamp")
    end = F.coalesce(F.col("dbt_valid_to"), far)
    overlaps = (
        history.withColumn("_prev_end", F.max(end).over(by_start))
        .where(F.col("dbt_valid_from") < F.col("_prev_end"))
        .select(key, F.lit("overlap").alias("problem"))
        .distinct()
    )
    return open_counts.unionByName(overlaps)


def check_partition_payments(
    payments: DataFrame, fact: DataFrame, flagged: DataFrame
) -> DataFrame:
    """Counts showing that payments split into fact, quarantine and NULL amount.

    One row: total, in_fact, in_flagged, null_amount.  The groups are
    disjoint when ``in_fact + in_flagged + null_amount == total``; a payment in
    two groups would be counted twice and break the equality.
    """
    tagged = (
        payments.select("payment_id", "amount_paid")
        .join(fact.select("payment_id", F.lit(1).alias("_fact")), "payment_id", "left")
        .join(flagged.select("payment_id", F.lit(1).alias("_flag")), "payment_id", "left")
    )
    return tagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count("_fact").cast("bigint").alias("in_fact"),
        F.count("_flag").cast("bigint").alias("in_flagged"),
        F.count(F.when(F.col("amount_paid").isNull(), F.lit(1))).cast("bigint").alias("null_amount"),
    )


# Columns staging converts, per feed, and how.
CONVERSIONS: dict[str, list[tuple[str, str]]] = {
    "customers": [("is_deleted", "boolean"), ("effective_from", "timestamp"),
                  ("created_at", "timestamp"), ("updated_at", "timestamp")],
    "products": [("cost_price", "money"), ("selling_price", "money"), ("is_deleted", "boolean"),
                 ("effective_from", "timestamp"), ("created_at", "timestamp"),
                 ("updated_at", "timestamp")],
    "stores": [("opened_date", "date"), ("created_at", "timestamp"), ("updated_at", "timestamp")],
    "employees": [("hired_date", "date"), ("is_deleted", "boolean"), ("created_at", "timestamp"),
                  ("updated_at", "timestamp")],
    "orders": [("discount_amount", "money"), ("total_amount", "money"),
               ("ordered_at", "timestamp"), ("paid_at", "timestamp"), ("shipped_at", "timestamp"),
               ("delivered_at", "timestamp"), ("cancelled_at", "timestamp"),
               ("created_at", "timestamp"), ("updated_at", "timestamp")],
    "order_items": [("quantity", "integer"), ("unit_price", "money"), ("discount_pct", "percent"),
                    ("line_total", "money"), ("created_at", "timestamp"),
                    ("updated_at", "timestamp")],
    "payments": [("amount_paid", "money"), ("paid_at", "timestamp"), ("created_at", "timestamp"),
                 ("updated_at", "timestamp")],
    "inventory_movements": [("quantity", "integer"), ("moved_at", "timestamp"),
                            ("created_at", "timestamp"), ("updated_at", "timestamp")],
}

_READERS = {
    "boolean": try_boolean,
    "timestamp": try_instant,
    "date": try_date,
    "integer": try_integer,
    "money": try_money,
    "percent": lambda c: try_decimal(c, PERCENT),
}


def is_convertible(conversions: list[tuple[str, str]]) -> Column:
    """Whether staging can convert every value of a raw row."""
    return reduce(
        and_, (F.col(c).isNull() | _READERS[kind](F.col(c)).isNotNull() for c, kind in conversions)
    )


def invalid_raw_values(
    current: DataFrame,
    table_name: str,
    conversions: list[tuple[str, str]],
    row_keys: tuple[str, ...] = ("id",),
) -> DataFrame:
    """Raw values that staging could not convert: one row per (column, row), one scan."""
    failures = F.array(*[
        F.when(
            F.col(c).isNotNull() & _READERS[kind](F.col(c)).isNull(),
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")),
        )
        for c, kind in conversions
    ])
    return (
        current.select(*row_keys, F.explode(failures).alias("f"))
        .where(F.col("f").isNotNull())
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("f.column_name").alias("column_name"),
            *row_keys,
            F.col("f.raw_value").alias("raw_value"),
        )
    )


# DuckDB statements of the same checks, used to test the code above.
_CALENDAR_KEYS_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk
FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)
"""

CHECK_NOT_NULL_SQL = f"""
WITH f AS ({FCT_SALES_SQL})
SELECT 'sales_sk' AS column_name, sales_sk FROM f WHERE sales_sk IS NULL
UNION ALL SELECT 'date_sk', sales_sk FROM f WHERE date_sk IS NULL
UNION ALL SELECT 'net_revenue', sales_sk FROM f WHERE net_revenue IS NULL
"""

CHECK_UNIQUE_SQL = f"""
SELECT sales_sk, count(*) AS n FROM ({FCT_SALES_SQL})
WHERE sales_sk IS NOT NULL GROUP BY sales_sk HAVING count(*) > 1
"""

CHECK_RELATIONSHIP_SQL = f"""
WITH f AS ({FCT_SALES_SQL})
SELECT 'date_sk' AS key_name, CAST(date_sk AS VARCHAR) AS key_value, sales_sk FROM f
 WHERE date_sk IS NOT NULL AND date_sk NOT IN (SELECT date_sk FROM ({_CALENDAR_KEYS_SQL}))
UNION ALL SELECT 'customer_sk', customer_sk, sales_sk FROM f
 WHERE customer_sk IS NOT NULL AND customer_sk NOT IN (SELECT customer_sk FROM ({DIM_CUSTOMER_SQL}))
UNION ALL SELECT 'product_sk', product_sk, sales_sk FROM f
 WHERE product_sk IS NOT NULL AND product_sk NOT IN (SELECT product_sk FROM ({DIM_PRODUCT_SQL}))
UNION ALL SELECT 'store_sk', store_sk, sales_sk FROM f
 WHERE store_sk IS NOT NULL AND store_sk NOT IN (SELECT store_sk FROM ({DIM_STORE_SQL}))
UNION ALL SELECT 'employee_sk', employee_sk, sales_sk FROM f
 WHERE employee_sk IS NOT NULL AND employee_sk NOT IN (SELECT employee_sk FROM ({DIM_EMPLOYEE_SQL}))
"""

CHECK_NO_NEGATIVE_REVENUE_SQL = f"""
SELECT sales_sk, order_item_id, net_revenue FROM ({FCT_SALES_SQL}) WHERE net_revenue < 0
"""

CHECK_NO_FLAGGED_IN_FACT_SQL = f"""
SELECT DISTINCT payment_id FROM ({FCT_PAYMENTS_SQL})
WHERE payment_id IN (SELECT payment_id FROM ({FLAGGED_PAYMENTS_SQL}))
"""

CHECK_PARTITION_PAYMENTS_SQL = f"""
WITH p AS ({STG_PAYMENTS_SQL})
SELECT count(*) AS total,
       count(*) FILTER (WHERE payment_id IN (SELECT payment_id FROM ({FCT_PAYMENTS_SQL}))) AS in_fact,
       count(*) FILTER (WHERE payment_id IN (SELECT payment_id FROM ({FLAGGED_PAYMENTS_SQL}))) AS in_flagged,
       count(*) FILTER (WHERE amount_paid IS NULL) AS null_amount
FROM p
"""

CHECK_HISTORY_INTEGRITY_SQL = f"""
WITH h AS ({SNAP_CUSTOMERS_HISTORY_SQL})
SELECT customer_id, 'open_count' AS problem FROM h GROUP BY customer_id
 HAVING count(*) FILTER (WHERE dbt_valid_to IS NULL) <> 1
UNION ALL
SELECT DISTINCT a.customer_id, 'overlap' FROM h a JOIN h b
  ON a.customer_id = b.customer_id AND a.dbt_scd_id <> b.dbt_scd_id
 AND a.dbt_valid_from >= b.dbt_valid_from
 AND a.dbt_valid_from < coalesce(b.dbt_valid_to, TIMESTAMP '9999-12-31')
 AND (a.dbt_valid_from > b.dbt_valid_from OR a.dbt_scd_id > b.dbt_scd_id)
"""


def _sql_invalid(kind: str, c: str) -> str:
    if kind == "boolean":
        return (f"lower(trim({c})) NOT IN ('t','true','y','yes','on','1','f','false','n','no','off','0')")
    if kind == "timestamp":
        return (f"NOT (regexp_full_match({c}, '{ISO_INSTANT_PATTERN[1:-1]}') "
                f"AND TRY_CAST({c} AS TIMESTAMPTZ) IS NOT NULL)")
    if kind == "date":
        return f"NOT (regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND TRY_CAST({c} AS DATE) IS NOT NULL)"
    if kind == "integer":
        return f"TRY_CAST(trim({c}) AS INTEGER) IS NULL OR NOT regexp_full_match({c}, '\\s*[+-]?\\d+\\s*')"
    dtype = "DECIMAL(5,2)" if kind == "percent" else "DECIMAL(12,2)"
    return (f"NOT (regexp_full_match({c}, '\\s*[+-]?(\\d+(\\.\\d*)?|\\.\\d+)\\s*') "
            f"AND TRY_CAST(trim({c}) AS {dtype}) IS NOT NULL)")


VALIDATE_RAW_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT 'erp_{entity}' AS table_name, '{c}' AS column_name, id, {c} AS raw_value "
    f"FROM {sql_current('erp_' + entity)} WHERE {c} IS NOT NULL AND ({_sql_invalid(kind, c)})"
    for entity, conversions in CONVERSIONS.items()
    for c, kind in conversions
)
