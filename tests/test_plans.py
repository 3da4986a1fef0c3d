"""Plan shapes the jobs rely on at scale: pruned scans, map-side reduction, no Python."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from starmart.functions import surrogate_key, to_instant, to_money
from starmart.operators.latest import current_rows
from starmart.plans import runs
from starmart.plans.warehouse import Warehouse
from starmart.session import checkpoint_dir
from starmart.sources.feeds import read_feed
from starmart.sources.tables import publish


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_rows_reduce_before_the_shuffle_and_prune_columns(spark, small_dir):
    current = current_rows(read_feed(spark, small_dir, "order_items")).select("id", "line_total")
    plan = _plan(current)
    assert plan.count("WindowGroupLimit") >= 2
    assert "ReadSchema: struct<id:string,line_total:string,load_seq:bigint>" in plan


def test_strict_conversions_read_a_text_once(spark):
    for convert in (to_instant, to_money):
        assert str(convert("text")).count("rlike(") == 1


def test_inventory_aggregates_before_joining_dimensions(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    plan = _plan(wh.fct_inventory_daily())
    assert plan.index("Join") < plan.index("HashAggregate")


def test_jobs_stay_in_the_jvm(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    for df in (wh.fct_sales(), wh.fct_payments(), wh.customer_history(), wh.staged("customers")):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_run_cutoff_reaches_the_scan(spark, small_dir):
    plan = _plan(current_rows(read_feed(spark, small_dir, "payments"), up_to_run=10))
    assert "PushedFilters: [IsNotNull(load_run), LessThanOrEqual(load_run,10)]" in plan


def test_key_filters_pass_the_latest_row_window(spark, small_dir):
    one = current_rows(read_feed(spark, small_dir, "orders")).where(F.col("id") == "O000000000001")
    assert "EqualTo(id,O000000000001)" in _plan(one)


def test_published_keys_take_little_more_than_half_of_their_text(spark, tmp_path):
    keys = spark.range(20_000).coalesce(1).select(surrogate_key("id").alias("key"))
    folder = Path(publish(keys, str(tmp_path / "keys")))
    assert sum(part.stat().st_size for part in folder.glob("*.parquet")) < 24 * 20_000


def test_building_marts_writes_each_dimension_once(spark, small_dir, tmp_path):
    lineage_cuts = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(lineage_cuts.glob("**/rdd-*"))
    runs.build_marts(Warehouse(spark, small_dir), str(tmp_path / "marts"))
    assert set(lineage_cuts.glob("**/rdd-*")) == before
