"""Merges, page parsing, checks and streams on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from starmart.operators.checks import check_no_flagged_in_fact
from starmart.operators.merge import upsert
from starmart.plans.ingestion import LakeStore
from starmart.plans.insights import fulfilment_metrics, payment_reconciliation
from starmart.plans.quality import check_history_integrity
from starmart.sources.pages import read_pages


def test_a_merge_keeps_columns_that_the_batch_lacks(spark):
    target = spark.createDataFrame([("a", 1, "x", "p"), ("b", 1, "y", "q")], "id string, load_seq int, v string, w string")
    batch = spark.createDataFrame([("a", 2, None), ("c", 2, "z")], "id string, load_seq int, v string")
    for latest_wins in (True, False):
        merged = {r["id"]: (r["v"], r["w"]) for r in upsert(target, batch, latest_wins=latest_wins).collect()}
        assert merged == {"a": (None, "p"), "b": ("y", "q"), "c": ("z", None)}


def test_pages_with_text_after_the_object_end_their_chain(spark):
    body = '{"data": [{"id": "%s"}], "has_more": true, "next_cursor": "n"}'
    bodies = [body % "1", body % "2" + " trailing", body % "3"]
    pages = spark.createDataFrame(
        [("orders", 1, 7, n, dt.datetime(2026, 1, 1), text) for n, text in enumerate(bodies, 1)],
        "entity string, load_run int, fetch_id bigint, page_no int, fetched_at timestamp, body string",
    )
    assert [r["record_id"] for r in read_pages(pages).collect()] == ["1"]


def test_orders_without_a_total_are_not_overpaid(spark):
    orders = spark.createDataFrame(
        [("o1", "paid", None), ("o2", "paid", Decimal("5.00")), ("o3", "paid", Decimal("5.00"))],
        "order_id string, status string, total_amount decimal(18,2)",
    )
    payments = spark.createDataFrame(
        [("o1", Decimal("5.00"), False), ("o2", Decimal("5.00"), False)],
        "order_id string, amount_paid decimal(18,2), is_refund boolean",
    )
    states = {r["order_id"]: r["state"] for r in payment_reconciliation(orders, payments).collect()}
    assert states == {"o1": "unknown total", "o2": "settled", "o3": "unpaid"}


def test_all_stores_with_the_shortest_delivery_are_fastest(spark):
    start = dt.datetime(2025, 1, 1)
    rows = [("a", 1), ("a", 3), ("b", 2), ("c", 5), ("d", None)]
    milestones = spark.createDataFrame(
        [(s, "delivered", start, start, h and start + dt.timedelta(hours=h)) for s, h in rows],
        "store_id string, status string, ordered_at timestamp, paid_at timestamp, delivered_at timestamp",
    )
    found = {r["store_id"]: r["fastest"] for r in fulfilment_metrics(milestones).collect()}
    assert found == {"a": True, "b": True, "c": False, "d": False}


def test_history_check_finds_overlaps_and_missing_open_versions(spark):
    day = [dt.datetime(2025, 1, n) for n in range(1, 6)]
    history = spark.createDataFrame(
        [
            ("good", day[0], day[1]), ("good", day[1], None),
            ("overlapping", day[0], day[3]), ("overlapping", day[2], None),
            ("closed", day[0], day[1]), ("open twice", day[0], None), ("open twice", day[1], None),
        ],
        "customer_id string, dbt_valid_from timestamp, dbt_valid_to timestamp",
    )
    found = {r["customer_id"] for r in check_history_integrity(history).collect()}
    assert found == {"overlapping", "closed", "open twice"}


def test_payments_in_fact_and_quarantine_are_found(spark):
    fact = spark.createDataFrame([("p1",), ("p2",)], "payment_id string")
    flagged = spark.createDataFrame([("p2",), ("p3",)], "payment_id string")
    assert [r["payment_id"] for r in check_no_flagged_in_fact(fact, flagged).collect()] == ["p2"]
