"""The eight raw ERP feeds and their declared all-text schemas.

Each feed is a Parquet table named ``erp_<entity>`` in a data folder.  Every
business column is text exactly as the source API sends it; the two landing
columns are typed: ``load_run`` (daily extraction run, 1 = 2023-01-01) and
``load_seq`` (arrival position, larger arrived later).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

AUDIT = ["created_at", "updated_at"]
LANDING = ["load_run", "load_seq"]

# Business columns of each entity, in the order the source sends them.
ENTITY_COLUMNS: dict[str, list[str]] = {
    "stores": ["id", "name", "city", "state", "address", "phone", "manager_name", "opened_date"],
    "employees": [
        "id", "store_id", "first_name", "last_name", "email", "role", "hired_date", "is_deleted",
    ],
    "customers": [
        "id", "first_name", "last_name", "email", "phone", "address", "segment", "tier",
        "city", "state", "is_deleted", "effective_from",
    ],
    "products": [
        "id", "name", "sku", "category", "sub_category", "brand", "supplier", "cost_price",
        "selling_price", "is_deleted", "effective_from",
    ],
    "orders": [
        "id", "customer_id", "store_id", "employee_id", "status", "discount_code",
        "discount_amount", "total_amount", "currency", "ordered_at", "paid_at", "shipped_at",
        "delivered_at", "cancelled_at",
    ],
    "order_items": [
        "id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "line_total",
    ],
    "payments": [
        "id", "order_id", "customer_id", "payment_method_id", "amount_paid", "currency",
        "status", "payment_type", "paid_at",
    ],
    "inventory_movements": [
        "id", "product_id", "store_id", "movement_type", "quantity", "reference_id",
        "reference_type", "moved_at",
    ],
}

ENTITIES = list(ENTITY_COLUMNS)
# Feeds extracted by cursor; stores and employees are reloaded whole each run.
INCREMENTAL_ENTITIES = [
    "customers", "products", "orders", "order_items", "payments", "inventory_movements",
]
FULL_RELOAD_ENTITIES = ["stores", "employees"]


def raw_schema(entity: str) -> StructType:
    """Declared schema of a raw feed: all text plus the typed landing columns."""
    text = [StructField(c, StringType()) for c in ENTITY_COLUMNS[entity] + AUDIT]
    return StructType(
        text + [StructField("load_run", IntegerType()), StructField("load_seq", LongType())]
    )


def table_name(entity: str) -> str:
    return f"erp_{entity}"


def read_feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Scan one raw feed with its declared schema; no dedupe, trimming or typing."""
    path = f"{data_dir.rstrip('/')}/{table_name(entity)}.parquet"
    return spark.read.schema(raw_schema(entity)).parquet(path)


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a named raw table (``erp_stores`` or ``stores``) with its declared schema."""
    entity = name[len("erp_"):] if name.startswith("erp_") else name
    if entity not in ENTITY_COLUMNS:
        raise ValueError(f"unknown raw table: {name}")
    return read_feed(spark, data_dir, entity)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan any other Parquet table of a data folder by name."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
