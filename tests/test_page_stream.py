"""API pages loaded as a stream, with a stop in the middle of the chains."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.latest import current_rows
from starmart.plans.ingestion import LakeStore
from starmart.sources.feeds import read_feed, read_table
from starmart.streaming.pages import load_pages, page_stream


def _values(store):
    """Every lake value by entity, id and column."""
    return {
        (entity, row["id"], name): row[name]
        for entity in jobs.PAGED_ENTITIES
        for row in store.read(entity).drop("load_run", "load_seq").collect()
        for name in row.asDict()
        if name != "id"
    }


def test_a_stop_in_the_middle_of_the_chains_changes_nothing(spark, small_dir, tmp_path):
    landed = read_table(spark, small_dir, "api_pages")
    store, folder = LakeStore(spark, str(tmp_path / "lake")), tmp_path / "landing"
    store.seed_state(read_table(spark, small_dir, "cursor_state"))
    for entity in jobs.PAGED_ENTITIES:
        store.write(entity, current_rows(read_feed(spark, small_dir, entity)))
    for number, part in enumerate((F.col("page_no") == 1, F.col("page_no") > 1)):
        landed.where(part).coalesce(1).write.parquet(str(folder / f"api_pages_{number}.parquet"))
        report = load_pages(page_stream(spark, str(folder)), store, list(jobs.PAGED_ENTITIES), str(tmp_path / "checkpoint"))
    whole = jobs.streaming_page_load(spark, small_dir)
    assert sorted(report.select(*whole.columns).collect()) == sorted(whole.collect())
    kept = {r["fetch_id"]: r["n"] for r in jobs.read_pages(spark, small_dir).groupBy("fetch_id").agg(F.count("*").alias("n")).collect()}
    assert {r["fetch_id"]: r["records"] for r in whole.collect() if r["records"]} == kept
    merged = {(r["entity"], r["id"], r["column_name"]): r["value"] for r in jobs.merge_partial_batch(spark, small_dir).collect()}
    assert _values(store) == merged
