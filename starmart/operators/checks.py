"""Data-quality checks.  A check returns its offending rows; it passes when empty.

Each check is a distributed query (filters, aggregations and anti joins), so
it runs over whole tables without collecting anything; counting its rows is
the only action a caller needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def check_not_null(df: DataFrame, columns: Sequence[str], row_id: str) -> DataFrame:
    """One row per (column, row) where a required column is NULL.

    All columns are tested in a single scan; a row NULL in two columns
    appears twice.
    """
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return (
        df.select(F.col(row_id), F.explode(flags).alias("column_name"))
        .where(F.col("column_name").isNotNull())
        .select("column_name", row_id)
    )


def check_unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Non-NULL values seen more than once, with their count; NULLs never fail."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, field: str, row_id: str | None = None
) -> DataFrame:
    """Child rows whose non-NULL key is missing from the parent; NULL keys pass."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    keep = [column] + ([row_id] if row_id and row_id != column else [])
    orphans = child.where(F.col(column).isNotNull()).select(*keep).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )
    return orphans


def check_no_negative_revenue(sales: DataFrame) -> DataFrame:
    """Sales lines with negative net revenue (a warning, not a failure)."""
    return sales.where(F.col("net_revenue") < 0).select("sales_sk", "order_item_id", "net_revenue")


def check_no_flagged_in_fact(payments: DataFrame, flagged: DataFrame) -> DataFrame:
    """Payments present both in the payments fact and in the quarantine."""
    return (
        payments.select("payment_id")
        .join(flagged.select("payment_id"), "payment_id", "left_semi")
        .distinct()
    )
