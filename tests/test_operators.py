"""Small hand-built cases for the operators, including odd rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions import email_domain, email_hash, masked_name, scd_id, surrogate_key, to_instant, whole_days
from starmart.operators.checks import check_not_null, check_relationship, check_unique
from starmart.operators.joins import point_in_time_join
from starmart.operators.latest import current_row_changes, latest_by_key
from starmart.operators.merge import advance_watermarks, max_cursor, upsert
from starmart.operators.ranking import rank_desc
from starmart.operators.scd2 import scd2_merge
from starmart.plans.dimensions import dim_date
from starmart.plans.facts import fct_order_lifecycle, flagged_payments, is_valid_payment
from starmart.plans.insights import daily_net_movement, inventory_balance_dense, inventory_running_balance
from starmart.plans.staging import stg_order_items, stg_payments
from starmart.sources.pages import land_raw, read_pages

T = dt.datetime


def ts(s):
    return T.fromisoformat(s)


# --- type-2 history -----------------------------------------------------------
SCD_RUNS = [
    # (run, city, updated_at) for customer C001; run 5 has no row.
    (1, "Lagos", "2024-01-01 00:00:00"),
    (2, "Abuja", "2024-02-15 00:00:00"),
    (3, "Abuja", "2024-02-15 00:00:00"),
    (4, "Kano", "2024-02-10 00:00:00"),
    (6, "Abuja", "2024-03-01 00:00:00"),
]


def _batch(spark, rows):
    df = spark.createDataFrame(rows, "run int, city string, u string")
    return df.select(F.lit("C001").alias("id"), "run", "city", F.col("u").cast("timestamp").alias("updated_at"))


def test_scd2_rules_run_by_run(spark):
    history = None
    for row in SCD_RUNS:
        history = scd2_merge(history, _batch(spark, [row]), "id", "updated_at", run="run")
        history = spark.createDataFrame(history.collect(), history.schema)
    got = sorted((r.city, r.dbt_valid_from, r.dbt_valid_to) for r in history.collect())
    assert got == [
        ("Abuja", ts("2024-02-15 00:00:00"), ts("2024-03-01 00:00:00")),
        ("Abuja", ts("2024-03-01 00:00:00"), None),
        ("Lagos", ts("2024-01-01 00:00:00"), ts("2024-02-15 00:00:00")),
    ]


def test_scd2_many_runs_in_one_batch_equal_run_by_run(spark):
    bulk = scd2_merge(None, _batch(spark, SCD_RUNS), "id", "updated_at", run="run")
    history = None
    for row in SCD_RUNS:
        history = scd2_merge(history, _batch(spark, [row]), "id", "updated_at", run="run")
        history = spark.createDataFrame(history.collect(), history.schema)
    cols = ["city", "dbt_scd_id", "dbt_valid_from", "dbt_valid_to", "dbt_updated_at"]
    assert sorted(bulk.select(cols).collect()) == sorted(history.select(cols).collect())


def test_scd2_first_version_at_null_never_moves(spark):
    rows = [(1, "Lagos", None), (2, "Abuja", "2024-02-15 00:00:00")]
    hist = scd2_merge(None, _batch(spark, rows), "id", "updated_at", run="run").collect()
    assert [(r.city, r.dbt_valid_from, r.dbt_valid_to) for r in hist] == [("Lagos", None, None)]


def test_scd_id_renders_postgres_text(spark):
    row = spark.range(1).select(
        scd_id(F.lit("C001"), F.lit("2024-01-01 00:00:00.12").cast("timestamp")).alias("a"),
        F.md5(F.lit("C001|2024-01-01 00:00:00.12+00")).alias("b"),
        scd_id(F.lit("C001"), F.lit(None).cast("timestamp")).alias("c"),
        F.md5(F.lit("C001|")).alias("d"),
    ).first()
    assert row.a == row.b and row.c == row.d


def test_current_row_changes_ignores_older_late_rows(spark):
    raw = spark.createDataFrame(
        [("A", 1, 10, "x"), ("A", 2, 5, "late-but-older"), ("A", 3, 11, "y"), ("A", 3, 11, "y")],
        "id string, load_run int, load_seq bigint, v string",
    )
    got = sorted((r.load_run, r.v) for r in current_row_changes(raw).collect())
    assert got == [(1, "x"), (3, "y")]


# --- keys and masking -----------------------------------------------------------
def test_surrogate_keys_and_masking(spark):
    # Names and email are made up for the test.
    row = spark.range(1).select(
        surrogate_key(F.lit("C001")).alias("one"),
        surrogate_key(F.lit(None).cast("string")).alias("null"),
        surrogate_key(F.lit("2024-01-05"), F.lit("P042"), F.lit("S1")).alias("three"),
        masked_name(F.lit("Ada"), F.lit("Obi")).alias("name"),
        masked_name(F.lit(None).cast("string"), F.lit("Obi")).alias("no_name"),
        email_hash(F.lit(" Ada@Example.com")).alias("hash"),
        email_domain(F.lit(" Ada@Example.com")).alias("domain"),
        email_domain(F.lit("no-at-sign")).alias("no_domain"),
    ).first()
    assert row.one == "928c6512b3a8a0dc74a93ee63e77842a"
    assert row.null == "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    assert row.three == "46cf2579900d0cb1a7d63ea01a57f181"
    assert (row.name, row.no_name) == ("A. Obi", None)
    assert row.hash == "3e3417d7ef77d5932a6734b916515ed5"
    assert (row.domain, row.no_domain) == ("Example.com", "")


def test_keys_do_not_depend_on_session_zone(spark):
    df = spark.range(1).select(to_instant(F.lit("2024-01-05T23:30:00+00:00")).alias("t"))
    from starmart.functions import utc_date_key, utc_text

    values = []
    for zone in ("UTC", "Africa/Lagos", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        values.append(df.select(utc_date_key("t"), utc_text("t")).first())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert values[0] == values[1] == values[2]
    assert values[0][0] == 20240105 and values[0][1] == "2024-01-05 23:30:00+00"


# --- staging conversions ----------------------------------------------------------
def _raw_item(spark, price, qty):
    return spark.createDataFrame(
        [("L1", "O1", "P1", qty, price, None, "3.03", "2024-01-01T00:00:00Z", "2024-01-01T00:00:00Z")],
        "id string, order_id string, product_id string, quantity string, unit_price string, "
        "discount_pct string, line_total string, created_at string, updated_at string",
    )


def test_money_rounds_half_away_from_zero(spark):
    row = stg_order_items(_raw_item(spark, "1.005", "3")).first()
    assert row.unit_price == Decimal("1.01") and row.gross_revenue == Decimal("3.03")


def test_bad_text_fails_the_load(spark):
    with pytest.raises(Exception, match="cannot convert"):
        stg_order_items(_raw_item(spark, "1.005", "3.0")).collect()
    bad_time = spark.range(1).select(to_instant(F.lit("2024-13-45T00:00:00Z")).alias("t"))
    with pytest.raises(Exception):
        bad_time.collect()


def test_whole_days_truncate_elapsed_time(spark):
    row = spark.range(1).select(
        whole_days(F.lit("2024-01-02 01:00:00").cast("timestamp"), F.lit("2024-01-01 23:00:00").cast("timestamp")).alias("a"),
        whole_days(F.lit("2024-01-12 00:00:00").cast("timestamp"), F.lit("2024-01-08 00:00:00").cast("timestamp")).alias("b"),
    ).first()
    assert (row.a, row.b) == (0, 4)


# --- payments -----------------------------------------------------------------------
def test_payment_split(spark):
    raw = spark.createDataFrame(
        [
            ("Y1", "100.00", "sale"), ("Y2", "100.00", None), ("Y3", "100.00", "Partial_REFUND"),
            ("Y4", "-50.00", "sale"), ("Y5", "0", "refund"), ("Y6", "-0.004", "sale"), ("Y7", None, "sale"),
        ],
        "id string, amount_paid string, payment_type string",
    ).select(
        "id", F.lit("O1").alias("order_id"), F.lit("C1").alias("customer_id"),
        F.lit("PM-CARD").alias("payment_method_id"), "amount_paid", F.lit("NGN").alias("currency"),
        F.lit("completed").alias("status"), "payment_type",
        *[F.lit("2024-01-01T00:00:00Z").alias(c) for c in ("paid_at", "created_at", "updated_at")],
    )
    staged = stg_payments(raw)
    refund = {r.payment_id: r.is_refund for r in staged.collect()}
    assert refund == {"Y1": False, "Y2": False, "Y3": True, "Y4": True, "Y5": True, "Y6": False, "Y7": False}
    valid = {r.payment_id for r in staged.where(is_valid_payment()).collect()}
    assert valid == {"Y1", "Y2", "Y3", "Y4"}
    flagged = {r.payment_id: r.flag_reason for r in flagged_payments(staged, dt.datetime(2026, 1, 1)).collect()}
    assert flagged == {"Y5": "zero_amount", "Y6": "zero_amount"}
    strict = stg_payments(raw, negative_is_refund=False)
    strict_flags = {r.payment_id: r.flag_reason for r in flagged_payments(strict).collect()}
    assert strict_flags == {"Y4": "unexplained_negative", "Y5": "zero_amount", "Y6": "zero_amount"}


# --- lifecycle ------------------------------------------------------------------------
def test_lifecycle_milestones_follow_status(spark):
    c, u = "2024-01-01 00:00:00", "2024-01-05 00:00:00"
    orders = spark.createDataFrame(
        [(s, c, u) for s in ("pending", "paid", "shipped", "delivered", "cancelled", "PAID", None)],
        "status string, created_at string, updated_at string",
    ).select(
        F.concat(F.lit("O-"), F.coalesce("status", F.lit("null"))).alias("order_id"),
        F.lit(None).cast("string").alias("customer_id"), F.lit(None).cast("string").alias("store_id"),
        F.lit(None).cast("string").alias("employee_id"), "status",
        F.col("created_at").cast("timestamp").alias("created_at"),
        F.col("updated_at").cast("timestamp").alias("updated_at"),
    )
    empty_dim = spark.createDataFrame([], "customer_id string, customer_sk string, is_current boolean")
    stores = spark.createDataFrame([], "store_id string, store_sk string")
    staff = spark.createDataFrame([], "employee_id string, employee_sk string")
    rows = {r.current_status: r for r in fct_order_lifecycle(orders, empty_dim, stores, staff).collect()}
    assert rows["pending"].pending_at is not None and rows["pending"].paid_at is None
    assert rows["shipped"].days_to_ship == 0 and rows["shipped"].delivered_at is None
    assert rows["delivered"].days_to_deliver == 0
    assert rows["cancelled"].cancelled_at is not None and rows["cancelled"].paid_at is None
    for odd in ("PAID", None):
        r = rows[odd]
        assert (r.pending_at, r.paid_at, r.shipped_at, r.delivered_at, r.cancelled_at) == (None,) * 5


# --- calendar -----------------------------------------------------------------------------
def test_calendar(spark):
    from starmart.plans.dimensions import date_spine

    assert date_spine(spark, "2024-02-28", "2024-03-01").count() == 2
    assert date_spine(spark, "2024-03-01", "2024-03-01").count() == 0
    cal = dim_date(spark)
    assert cal.count() == 1096
    assert cal.where("is_weekend").count() == 313
    assert cal.where("is_public_holiday").count() == 24
    d1 = cal.where("date = DATE'2023-01-01'").first()
    assert (d1.year, d1.week_of_year, d1.day_of_week, d1.is_public_holiday) == (2023, 52, 7, True)
    assert d1.holiday_name == "Sunday    Holiday" and d1.month_name == "January  "
    d2 = cal.where("date = DATE'2024-12-30'").first()
    assert (d2.year, d2.week_of_year, d2.day_of_week) == (2024, 1, 1)


# --- inventory ------------------------------------------------------------------------------
def test_inventory_balances(spark):
    moves = spark.createDataFrame(
        [("P1", "S1", "2024-01-01 08:00:00", 10), ("P1", "S1", "2024-01-01 09:00:00", -3),
         ("P1", "S1", "2024-01-03 10:00:00", -2)],
        "product_id string, store_id string, t string, quantity int",
    ).select("product_id", "store_id", F.col("t").cast("timestamp").alias("movement_date"), "quantity")
    balance = inventory_running_balance(daily_net_movement(moves))
    assert [(str(r.day), r.balance) for r in balance.orderBy("day").collect()] == [("2024-01-01", 7), ("2024-01-03", 5)]
    dense = inventory_balance_dense(balance).orderBy("day").collect()
    assert [(str(r.day), r.balance) for r in dense] == [("2024-01-01", 7), ("2024-01-02", 7), ("2024-01-03", 5)]


# --- point in time ---------------------------------------------------------------------------
def test_point_in_time_join(spark):
    versions = spark.createDataFrame(
        [("C001", "k-lagos", ts("2024-01-01 00:00:00"), ts("2024-02-15 00:00:00")),
         ("C001", "k-abuja", ts("2024-02-15 00:00:00"), None)],
        "customer_id string, customer_sk string, valid_from timestamp, valid_to timestamp",
    )
    sales = spark.createDataFrame(
        [("L1", "C001", ts("2024-01-20 00:00:00")), ("L2", "C001", ts("2024-02-15 00:00:00")),
         ("L3", "C001", ts("2023-12-01 00:00:00")), ("L4", None, ts("2024-01-20 00:00:00"))],
        "order_item_id string, customer_id string, sale_ts timestamp",
    )
    got = {r.order_item_id: r.customer_sk for r in point_in_time_join(
        sales, versions, "customer_id", "customer_id", "sale_ts", ["customer_sk"], fact_id="order_item_id"
    ).collect()}
    assert got == {"L1": "k-lagos", "L2": "k-abuja", "L3": None, "L4": None}


# --- ranking ------------------------------------------------------------------------------------
def test_rank_matches_brute_force(spark):
    values = [5, 3, 5, None, 1, 3, 3, 9, None, 0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: (r.rank, r.n) for r in rank_desc(df, "v", "rank", buckets=4, total_col="n").collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = 1 + (len(present) if v is None else sum(1 for w in present if w > v))
        assert got[i] == (expected, len(values))


# --- pages and landing ------------------------------------------------------------------------------
def _page(fetch_id, page_no, body, entity="customers"):
    return (entity, 1097, fetch_id, page_no, ts("2026-01-01 02:00:00"), body)


def test_page_chains_and_landing(spark):
    # Page bodies are made up for the test; one is deliberately truncated.
    def rec(i):
        return {"id": i, "a": "x"}

    pages = spark.createDataFrame(
        [
            _page(0, 1, json.dumps({"data": [rec("C1"), rec("C2")], "has_more": True, "next_cursor": "c1"})),
            _page(0, 2, json.dumps({"data": [{"id": "C3", "b": "y"}], "has_more": True})),
            _page(0, 3, json.dumps({"data": [rec("C4")], "has_more": False})),
            _page(1, 1, json.dumps({"has_more": True, "next_cursor": "c"})),
            _page(1, 2, '{"data": [{"id": "C9"'),
            _page(1, 3, json.dumps({"data": [rec("C8")], "has_more": False})),
        ],
        "entity string, load_run int, fetch_id bigint, page_no int, fetched_at timestamp, body string",
    )
    records = read_pages(pages)
    got = sorted((r.fetch_id, r.page_no, r.record_pos, r.record_id) for r in records.collect())
    assert got == [(0, 1, 1, "C1"), (0, 1, 2, "C2"), (0, 2, 1, "C3")]
    landed = {(r.record_pos, r.page_no, r.column_name): r.value for r in land_raw(records).collect()}
    assert landed[(1, 2, "a")] is None and (1, 2, "b") not in landed and landed[(1, 1, "a")] == "x"


# --- merges and cursors --------------------------------------------------------------------------------
def test_upsert_rules(spark):
    target = spark.createDataFrame([("A", "old", 5), ("B", "keep", 1)], "id string, v string, load_seq bigint")
    batch = spark.createDataFrame([("A", None, 3), ("C", "new", 2), ("C", "new", 2)], "id string, v string, load_seq bigint")
    incoming_wins = {r.id: (r.v, r.load_seq) for r in upsert(target, batch, latest_wins=False).collect()}
    assert incoming_wins == {"A": (None, 3), "B": ("keep", 1), "C": ("new", 2)}
    latest = upsert(target, batch)
    assert {r.id: r.load_seq for r in latest.collect()} == {"A": 5, "B": 1, "C": 2}
    again = upsert(latest, batch)
    assert sorted(again.collect()) == sorted(latest.collect())


def test_max_cursor_compares_instants_and_skips_junk(spark):
    df = spark.createDataFrame(
        [("2024-03-01T00:30:00+01:00",), ("2024-02-29T23:45:00Z",), ("junk",), (None,), ("",), ("2024",)],
        "updated_at string",
    )
    assert max_cursor(df).first().max_updated_at == ts("2024-02-29 23:45:00")


def test_advance_watermarks_never_moves_back(spark):
    state = spark.createDataFrame(
        [("customers", ts("2024-05-01 00:00:00"), ts("2024-05-01 01:00:00")),
         ("products", ts("2024-01-01 00:00:00"), ts("2024-01-01 01:00:00"))],
        "entity_name string, last_updated_at timestamp, last_run_at timestamp",
    )
    maxima = spark.createDataFrame(
        [("customers", ts("2024-04-01 00:00:00")), ("orders", ts("2024-06-01 00:00:00")), ("payments", None)],
        "entity_name string, max_updated_at timestamp",
    )
    run = dt.datetime(2024, 7, 1)
    got = {r.entity_name: (r.last_updated_at, r.last_run_at) for r in advance_watermarks(state, maxima, run).collect()}
    assert got == {
        "customers": (ts("2024-05-01 00:00:00"), run),
        "products": (ts("2024-01-01 00:00:00"), ts("2024-01-01 01:00:00")),
        "orders": (ts("2024-06-01 00:00:00"), run),
    }


# --- checks fail on corrupted input, pass on NULL keys ---------------------------------------------------
def test_checks(spark):
    child = spark.createDataFrame([("r1", None), ("r2", None), ("r3", "k1"), ("r4", "zz"), ("r4", "k1")], "rid string, k string")
    parent = spark.createDataFrame([("k1",)], "k string")
    assert check_not_null(child, ["k"], "rid").count() == 2
    assert check_unique(child, "k").collect()[0].asDict() == {"k": "k1", "n": 2}
    assert [r.k for r in check_relationship(child, "k", parent, "k").collect()] == ["zz"]
    clean = child.where("k = 'k1' and rid = 'r3'")
    assert check_unique(clean, "k").count() == 0 and check_relationship(clean, "k", parent, "k").count() == 0


def test_latest_by_key_keeps_one_copy(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("A", 2), ("B", 1)], "id string, load_seq bigint")
    assert sorted((r.id, r.load_seq) for r in latest_by_key(df).collect()) == [("A", 2), ("B", 1)]
