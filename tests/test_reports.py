"""Reports and analyses on a few rows made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starmart.plans import insights

SALES = "store_sk string, customer_sk string, product_sk string, order_id string, quantity int, net_revenue decimal(18,2), date_sk int"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _sales(spark):
    return spark.createDataFrame(
        [
            ("s1", "c1", "p1", "o1", 2, D("10.00"), 20250106),
            ("s1", "c1", "p2", "o1", 1, D("5.00"), 20250112),
            ("s2", "c2", "p1", "o2", 1, D("15.00"), 20250113),
            ("s1", "c3", "p3", "o3", 3, D("30.00"), 20250113),
            (None, None, None, "o4", 9, D("99.00"), None),
            ("s3", "c2", "p2", "o5", 1, None, 20250113),
        ],
        SALES,
    )


def _stores(spark):
    rows = [("s1", "A", "Main", "Lagos"), ("s2", "B", "Side", "Abuja"), ("s3", "C", "New", None)]
    return spark.createDataFrame(rows, "store_sk string, store_id string, store_name string, city string")


def test_weekly_growth_compares_with_the_week_just_before(spark):
    found = {(r[0], r[1]): tuple(r)[2:] for r in insights.weekly_store_growth(_sales(spark), _stores(spark)).collect()}
    assert found == {
        ("A", dt.date(2025, 1, 6)): (D("15.00"), None, None, None),
        ("A", dt.date(2025, 1, 13)): (D("30.00"), D("15.00"), D("15.00"), 1.0),
        ("B", dt.date(2025, 1, 13)): (D("15.00"), None, None, None),
        ("C", dt.date(2025, 1, 13)): (None, None, None, None),
    }


def test_margins_skip_free_products_and_discounts_skip_unknown_rates(spark):
    products = spark.createDataFrame(
        [("p1", "food", D("10.00"), D("6.00")), ("p2", "food", D("0.00"), D("2.00")), ("p3", None, D("5.00"), None)],
        "product_id string, category string, price decimal(12,2), cost decimal(12,2)",
    )
    lines = spark.createDataFrame(
        [("p1", D("0.10")), ("p2", D("0.30")), ("p1", None), (None, D("0.90"))], "product_id string, discount_pct decimal(5,2)"
    )
    found = {r["category"]: tuple(r)[1:] for r in insights.category_margin_vs_discount(products, lines).collect()}
    assert found == {"food": (2, 1.0, 0.4, 0.2, 3), None: (1, None, None, None, 0)}


def test_sales_of_deleted_customers_and_by_category_of_the_time(spark):
    day = [dt.datetime(2025, 3, 31, 23), dt.datetime(2025, 4, 1)]
    lines = spark.createDataFrame(
        [("c1", "o1", D("1.00"), day[0], "food"), ("c1", "o1", D("2.00"), day[0], "food"),
         ("c1", "o2", None, day[1], "toys"), ("c2", "o3", D("7.00"), day[1], None), (None, "o4", D("9.00"), day[1], "toys")],
        "customer_id string, order_id string, net_revenue decimal(18,2), ordered_at timestamp, category_as_of string",
    )
    customers = spark.createDataFrame(
        [("c1", False, False), ("c1", True, True), ("c2", False, True), ("c2", True, False)],
        "customer_id string, is_current boolean, is_deleted boolean",
    )
    assert _rows(insights.deleted_customer_sales(lines, customers)) == [("c1", 2, 3, D("3.00"), day[1])]
    by_quarter = insights.category_revenue_as_of(lines.withColumnRenamed("ordered_at", "sale_ts"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in by_quarter.collect()} == {
        (2025, 1, "food"): (D("3.00"), 2), (2025, 2, "toys"): (D("9.00"), 2), (2025, 2, None): (D("7.00"), 1),
    }
