"""Whole jobs over the smallest data folder: equivalences, invariants and brute-force checks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.latest import current_rows
from starmart.plans import runs
from starmart.plans.ingestion import LakeStore, apply_batch
from starmart.plans.warehouse import Warehouse
from starmart.sources.feeds import ENTITIES, raw_schema, read_feed
from starmart.sources.tables import table_parts


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _expected_lake(spark, folder):
    parts = [current_rows(read_feed(spark, folder, e)).select(F.lit(e).alias("entity"), "id", "load_seq") for e in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _rows(out, ["entity", "id", "load_seq"])


def test_feed_ingestion_resume_and_replay_agree(spark, small_dir):
    expected = _expected_lake(spark, small_dir)
    assert _rows(jobs.ingest_feed_runs(spark, small_dir), ["entity", "id", "load_seq"]) == expected
    assert _rows(jobs.ingest_resume_after_stop(spark, small_dir), ["entity", "id", "load_seq"]) == expected
    assert _rows(jobs.ingest_replay_from_run(spark, small_dir), ["entity", "id", "load_seq"]) == expected


def test_streaming_loads_equal_batch_loads(spark, small_dir):
    cols = ["id", "order_id", "line_total", "updated_at", "load_seq"]
    assert _rows(jobs.streaming_order_items_upsert(spark, small_dir), cols) == _rows(jobs.upsert(spark, small_dir), cols)
    hist = ["customer_id", "dbt_valid_from", "dbt_valid_to", "dbt_scd_id", "city", "segment"]
    assert _rows(jobs.streaming_customer_snapshots(spark, small_dir), hist) == _rows(jobs.snap_customers(spark, small_dir), hist)
    flagged = ["payment_id", "order_id", "amount_paid", "flag_reason"]
    assert _rows(jobs.streaming_flagged_payments(spark, small_dir), flagged) == _rows(jobs.flagged_payments(spark, small_dir), flagged)


def test_history_and_payment_invariants(spark, small_dir):
    assert jobs.check_history_integrity(spark, small_dir).count() == 0
    split = jobs.check_partition_payments(spark, small_dir).first()
    assert split.in_fact + split.in_flagged + split.null_amount == split.total
    assert jobs.check_no_flagged_in_fact(spark, small_dir).count() == 0
    sales = jobs.fct_sales(spark, small_dir)
    assert sales.count() == read_feed(spark, small_dir, "order_items").select("id").distinct().count()


def test_scd2_merge_matches_customer_history(spark, small_dir):
    raw = jobs.scd2_merge(spark, small_dir).select("customer_id", "scd_id", "valid_from", "valid_to")
    snap = jobs.snap_customers(spark, small_dir).select("customer_id", "dbt_scd_id", "dbt_valid_from", "dbt_valid_to")
    assert sorted(raw.collect()) == sorted(snap.collect())


def test_customer_value_tiers_brute_force(spark, small_dir):
    got = {r.customer_id: r for r in jobs.customer_value_tiers(spark, small_dir).collect()}
    revenues = sorted((r.revenue for r in got.values()), reverse=True)
    limit = math.ceil(0.1 * len(got))
    import datetime as dt

    as_of = dt.datetime(2026, 1, 1)
    for r in got.values():
        rank = 1 + sum(1 for v in revenues if v > r.revenue)
        if r.last_order < as_of - dt.timedelta(days=180):
            expected = "at_risk"
        elif rank <= limit:
            expected = "high_value"
        else:
            expected = "regular"
        assert r.tier == expected


def test_orphans_and_point_in_time(spark, small_dir):
    orphans = {r.order_item_id for r in jobs.orphan_order_items(spark, small_dir).collect()}
    sales = {r.order_item_id: r for r in jobs.fct_sales(spark, small_dir).collect()}
    for line in orphans:
        assert sales[line].store_sk is None and sales[line].customer_sk is None
    linked = jobs.point_in_time_join(spark, small_dir)
    assert linked.count() == len(sales)


def test_validation_finds_corrupted_values(spark, small_dir, tmp_path):
    # Corrupted copies made up for the test: a bad price, a bad time and a bad flag.
    for table in ("erp_products",):
        src = spark.read.parquet(f"{small_dir}/{table}.parquet")
        first = src.orderBy("load_seq").limit(1)
        bad = first.withColumn("load_seq", F.lit(10**12)).withColumn("cost_price", F.lit("12,50")) \
            .withColumn("updated_at", F.lit("yesterday")).withColumn("is_deleted", F.lit("maybe"))
        src.unionByName(bad).write.parquet(str(tmp_path / f"{table}.parquet"))
    for e in ENTITIES:
        if e != "products":
            spark.read.parquet(f"{small_dir}/erp_{e}.parquet").write.parquet(str(tmp_path / f"erp_{e}.parquet"))
    found = {(r.table_name, r.column_name, r.raw_value) for r in jobs.validate_raw_types(spark, str(tmp_path)).collect()}
    assert {("erp_products", "cost_price", "12,50"), ("erp_products", "updated_at", "yesterday"),
            ("erp_products", "is_deleted", "maybe")} <= found
    assert jobs.validate_raw_types(spark, small_dir).count() == 0


def test_materialize_reads_back_the_dimension(spark, small_dir):
    cols = ["store_sk", "store_id", "store_name", "city"]
    assert _rows(jobs.materialize_dim_store(spark, small_dir), cols) == _rows(jobs.dim_store(spark, small_dir), cols)


def test_daily_run_lands_pages_and_checks_marts(spark, small_dir, tmp_path):
    from starmart.plans import runs
    from starmart.sources.pages import read_pages

    root = str(tmp_path / "daily")
    report = runs.daily_run(spark, small_dir, root)
    assert report.count() == 50
    assert report.where("test = 'no_flagged_in_fact'").first().failures == 0
    marts = runs.marts_from(spark, f"{root}/marts")
    page_ids = {r.record_id for r in read_pages(spark.read.parquet(f"{small_dir}/api_pages.parquet"))
                .where("entity = 'customers'").collect()}
    known = {r.customer_id for r in marts["dim_customer"].select("customer_id").collect()}
    assert page_ids & known
    # Landed rows say whether they convert; those that don't are in quarantine.
    held_back = {(r.table_name, r.id) for r in LakeStore(spark, f"{root}/quarantine").read("raw_quarantine").collect()}
    failed = {(f"erp_{e}", r.id) for e in ENTITIES for r in LakeStore(spark, f"{root}/landing").read(e).where("NOT is_convertible").collect()}
    assert failed == held_back
    # Pages carry few columns; an order that one updates keeps the others.
    feed = current_rows(read_feed(spark, small_dir, "orders")).select("id", "store_id", "employee_id", "ordered_at")
    kept = ["id", "store_id", "employee_id", "ordered_at"]
    landed = LakeStore(spark, f"{root}/lake").read("orders")
    assert landed.where("load_run > 1096").count() > 0
    assert landed.join(feed.select("id"), "id", "left_semi").select(*kept).exceptAll(feed).count() == 0


def test_a_feed_row_after_a_page_row_wins(spark, tmp_path):
    store = LakeStore(spark, str(tmp_path))
    schema = "id string, city string, load_run int, load_seq long"
    apply_batch(store, "customers", spark.createDataFrame([("a", "from a page", 1097, 8)], schema))
    table = apply_batch(store, "customers", spark.createDataFrame([("a", "from the feed", 1098, 8)], schema))
    assert table.first().city == "from the feed"


def test_a_second_daily_run_takes_up_only_new_runs_and_equals_a_rebuild(spark, small_dir, tmp_path):
    for day, last in (("yesterday", 1000), ("today", 1096)):
        for e in ENTITIES:
            read_feed(spark, small_dir, e).where(F.col("load_run") <= last).write.parquet(str(tmp_path / day / f"erp_{e}.parquet"))
        pages = spark.read.parquet(f"{small_dir}/api_pages.parquet")
        pages.where("false").write.parquet(str(tmp_path / day / "api_pages.parquet"))
        spark.read.parquet(f"{small_dir}/cursor_state.parquet").write.parquet(str(tmp_path / day / "cursor_state.parquet"))
    kept = str(tmp_path / "kept")
    runs.daily_run(spark, str(tmp_path / "yesterday"), kept)
    cursors = {r.entity_name: r.last_updated_at for r in LakeStore(spark, f"{kept}/lake").read_state().collect()}
    runs.daily_run(spark, str(tmp_path / "today"), kept)
    landed = LakeStore(spark, f"{kept}/landing").read("order_items")
    assert landed.agg(F.min("load_run")).first()[0] > 1000
    advanced = {r.entity_name: r.last_updated_at for r in LakeStore(spark, f"{kept}/lake").read_state().collect()}
    assert all(advanced[e] >= cursor for e, cursor in cursors.items())
    runs.build_marts(Warehouse(spark, small_dir), str(tmp_path / "rebuilt"))
    rebuilt = runs.marts_from(spark, str(tmp_path / "rebuilt"))
    assert runs.changed_mart_rows(runs.marts_from(spark, f"{kept}/marts"), rebuilt).count() == 0


def test_run_checks_fail_on_corrupted_marts(spark, small_dir):
    from starmart.plans import quality
    from starmart.plans.warehouse import Warehouse

    wh = Warehouse(spark, small_dir)
    marts = {name: getattr(wh, name)() for name in Warehouse.DIMENSIONS + Warehouse.FACTS}
    clean = {(r.model, r.column_name, r.test): r.failures for r in quality.run_checks(marts).collect()}
    # Corruptions made up for the test: a repeated sales line, a line pointing
    # at a store that does not exist, a store without its natural key, and a
    # valid payment that is in quarantine twice.
    sales = marts["fct_sales"]
    one = sales.limit(1)
    marts["fct_sales"] = sales.unionByName(one).unionByName(one.withColumn("store_sk", F.lit("no-such-store")))
    marts["dim_store"] = marts["dim_store"].unionByName(
        marts["dim_store"].limit(1).withColumn("store_id", F.lit(None).cast("string")).withColumn("store_sk", F.lit("extra"))
    )
    valid = marts["fct_payments"].limit(1).select("payment_id")
    marts["flagged_payments"] = marts["flagged_payments"].unionByName(valid.union(valid), allowMissingColumns=True)
    bad = {(r.model, r.column_name, r.test): r.failures for r in quality.run_checks(marts).collect()}
    assert bad[("fct_sales", "sales_sk", "unique")] == clean[("fct_sales", "sales_sk", "unique")] + 1
    assert bad[("fct_sales", "store_sk", "relationships")] == clean[("fct_sales", "store_sk", "relationships")] + 1
    assert bad[("dim_store", "store_id", "not_null")] == 1
    assert bad[("flagged_payments", "flagged_payment_sk", "not_null")] == 2
    assert (clean[("fct_payments", "payment_id", "no_flagged_in_fact")], bad[("fct_payments", "payment_id", "no_flagged_in_fact")]) == (0, 1)
    assert len(bad) == len(quality.RULES) + 2


def test_resume_starts_after_the_last_completed_run(spark, small_dir, tmp_path):
    from starmart.plans import ingestion

    feeds = {"payments": read_feed(spark, small_dir, "payments")}
    store = ingestion.LakeStore(spark, str(tmp_path / "lake"))
    ingestion.ingest_runs(store, feeds, [(1, 499), (500, 500)], stop_before_cursor_of=500)
    assert store.last_completed_run() == 499
    ingestion.resume_runs(store, feeds, 1096)
    assert store.last_completed_run() == 1096
    expected = _rows(current_rows(feeds["payments"]), ["id", "load_seq"])
    assert _rows(store.read("payments"), ["id", "load_seq"]) == expected


def test_rewind_sets_cursors_back(spark, small_dir, tmp_path):
    from starmart.functions import try_instant
    from starmart.plans import ingestion

    feeds = {"orders": read_feed(spark, small_dir, "orders")}
    store = ingestion.LakeStore(spark, str(tmp_path / "lake"))
    ingestion.ingest_runs(store, feeds, [(1, 1096)])
    saved = store.read(ingestion.RUN_CURSORS, ["entity_name", "load_run"])
    assert saved.count() == feeds["orders"].select("load_run").distinct().count()
    ingestion.rewind(store, 900)
    assert store.last_completed_run() == 899
    cursor = store.read_state().where("entity_name = 'orders'").first().last_updated_at
    expected = feeds["orders"].where("load_run < 900").agg(F.max(try_instant("updated_at"))).first()[0]
    assert cursor == expected


def test_a_load_writes_only_what_it_changes_and_a_repeat_changes_nothing(spark, tmp_path):
    store = LakeStore(spark, str(tmp_path))
    schema = "id string, city string, load_seq long"
    apply_batch(store, "stores", spark.createDataFrame([("a", "x", 1), ("b", "y", 2), ("c", "z", 3)], schema))
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "stores").rglob("*.parquet")}
    batch = spark.createDataFrame([("b", None, 5), ("a", "old", 0), ("d", "w", 6)], schema)
    for _ in range(2):
        table = apply_batch(store, "stores", batch)
        assert sorted(table.collect()) == [("a", "x", 1), ("b", None, 5), ("c", "z", 3), ("d", "w", 6)]
    assert all(f.stat().st_mtime_ns == changed for f, changed in before.items())
    _, (first, second) = table_parts(spark, str(tmp_path / "stores"))
    assert spark.read.parquet(first).count() == 2 and spark.read.parquet(second).count() == 0


def test_one_day_on_yesterdays_warehouse_equals_a_full_rebuild(spark, small_dir, tmp_path):
    yesterday = runs.apply_runs(spark, small_dir, str(tmp_path / "kept"), 1, 1095)
    today = runs.apply_runs(spark, small_dir, str(tmp_path / "kept"), 1096, 1096)
    runs.build_marts(Warehouse(spark, small_dir), str(tmp_path / "rebuilt"))
    rebuilt = runs.marts_from(spark, str(tmp_path / "rebuilt"))
    assert runs.changed_mart_rows(today, rebuilt).count() == 0
    assert runs.changed_mart_rows(yesterday, today).count() > 0
    again = runs.apply_runs(spark, small_dir, str(tmp_path / "kept"), 1096, 1096)
    assert runs.changed_mart_rows(today, again).count() == 0


def test_page_columns_merge_and_bad_values_are_held_back(spark, small_dir):
    merged = jobs.merge_partial_batch(spark, small_dir)
    assert merged.groupBy("entity", "id", "column_name").count().where("count > 1").count() == 0
    invalid = jobs.raw_quarantine(spark, small_dir)
    lake = merged.select(F.concat(F.lit("erp_"), "entity").alias("table_name"), "column_name", "id", "value")
    paged = invalid.where(F.col("table_name").isin(*[f"erp_{e}" for e in jobs.PAGED_ENTITIES]))
    assert paged.select(*paged.columns).exceptAll(lake.toDF(*paged.columns)).count() == 0


def test_a_new_product_version_compares_only_that_products_lines(spark, tmp_path):
    # Feed rows made up for the test: one order of two products, one of which changes on the second day.
    shared = {"created_at": "2023-01-01T08:00:00Z", "updated_at": "2023-01-01T08:00:00Z", "load_run": 1, "load_seq": 1}
    product = {"name": "Tea", "category": "Drinks", "cost_price": "1.00", "selling_price": "2.00", "is_deleted": "false"}
    line = {"order_id": "O1", "quantity": "1", "unit_price": "2.00", "line_total": "2.00"}
    rows = {
        "customers": [{"id": "C1", "segment": "Retail", "is_deleted": "false"}],
        "products": [
            {"id": "P1", **product}, {"id": "P2", **product},
            {"id": "P1", **product, "updated_at": "2023-01-02T08:00:00Z", "load_run": 2, "load_seq": 2},
        ],
        "orders": [{"id": "O1", "customer_id": "C1", "status": "paid", "ordered_at": "2023-01-01T08:00:00Z"}],
        "order_items": [{"id": "L1", "product_id": "P1", **line}, {"id": "L2", "product_id": "P2", **line}],
        "inventory_movements": [{"id": "M1", "product_id": "P1", "quantity": "5", "moved_at": "2023-01-01T08:00:00Z"}],
    }
    for entity in ENTITIES:
        schema = raw_schema(entity)
        feed = [tuple({**shared, **row}.get(c) for c in schema.names) for row in rows.get(entity, [])]
        spark.createDataFrame(feed, schema).write.parquet(str(tmp_path / "feeds" / f"erp_{entity}.parquet"))
    kept = str(tmp_path / "kept")
    before = runs.apply_runs(spark, str(tmp_path / "feeds"), kept, 1, 1)["fct_sales"].collect()
    marts = runs.apply_runs(spark, str(tmp_path / "feeds"), kept, 2, 2)
    compared = LakeStore(spark, f"{kept}/changes").read("fct_sales", "sales_sk")
    assert [(r.new.order_item_id, r.change) for r in compared.collect()] == [("L1", "changed")]
    old, new = ({r.order_item_id: r.product_sk for r in table} for table in (before, marts["fct_sales"].collect()))
    assert old["L1"] != new["L1"] and old["L2"] == new["L2"]
    # The stock of the product, held at no known store, follows to the new key as well.
    assert [r.product_sk for r in marts["fct_inventory_daily"].collect()] == [new["L1"]]
    segments = runs.published_reports(spark, kept)["customer_segments"].collect()
    assert [(r.segment, r.total_orders, r.total_revenue) for r in segments] == [("Retail", 1, 4)]
