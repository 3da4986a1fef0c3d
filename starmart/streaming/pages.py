"""API pages loaded as a stream into the lake.

Pages land in a keyed table, micro-batch by micro-batch; the stream's
checkpoint remembers which files it has read.  When what has landed is drained,
the chains that grew go on at the page after the last one applied.  An API page
names the next one, so a chain's pages land in order, but a load may stop
anywhere in a chain.

The record that arrived last (by fetch, page and position) counts for each id,
whatever load brought it: the winning record of every id is kept beside the
lake, and a load merges only those that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import try_instant
from starmart.operators.latest import latest_by_key
from starmart.operators.merge import filter_by_cursor_state
from starmart.plans.ingestion import LakeStore, apply_batch, save_cursors
from starmart.plans.refresh import only
from starmart.sources import pages
from starmart.streaming.feeds import drain

PAGE_KEY = ["fetch_id", "page_no"]


def page_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed API pages as a stream of Parquet files."""
    path = f"{data_dir.rstrip('/')}/api_pages*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def load_pages(stream: DataFrame, store: LakeStore, entities: list[str], checkpoint: str) -> DataFrame:
    """Drain ``stream`` into the lake tables of ``entities`` in ``store``; return the report of every chain.

    Records count if they are newer than the cursors that the store held when
    the stream began, also after a restart.  Progress and the advanced cursors
    are saved after the lake, so a load that stopped before is repeated, which
    changes nothing.  Bodies that aren't valid JSON are listed in the store's
    ``unparsable_pages``.
    """
    if store.read("cursors_before_pages", "entity_name") is None:
        store.write("cursors_before_pages", store.read_state())

    def land(batch: DataFrame, epoch_id: int) -> None:
        store.add("landed_pages", batch.dropDuplicates(PAGE_KEY), PAGE_KEY)

    drain(stream, land, checkpoint)
    landed, progress = store.read("landed_pages", PAGE_KEY), store.read("page_chains", "fetch_id")
    counts = landed.groupBy(F.col("fetch_id").alias("_fetch_id")).agg(F.count(F.lit(1)).alias("_landed"))
    if progress is None:
        done = counts.select(F.col("_fetch_id").alias("fetch_id"), F.lit(0).alias("pages_landed"), F.lit(0).alias("applied_to"))
    else:
        done = progress.select("fetch_id", "pages_landed", "applied_to")
    grown = counts.join(done, F.col("_fetch_id") == F.col("fetch_id"), "left").where(
        F.col("_landed") > F.coalesce("pages_landed", F.lit(0))
    )
    grown = store.write("grown_chains", grown.select("_fetch_id", F.coalesce("applied_to", F.lit(0)).alias("_applied_to")))
    chains = only(landed, "fetch_id", grown.select("_fetch_id"))
    records = pages.read_pages(chains).join(grown, F.col("fetch_id") == F.col("_fetch_id"))
    records = store.write("new_records", records.where(F.col("page_no") > F.col("_applied_to")).drop("_fetch_id", "_applied_to"))

    _merge(store, records, entities)
    store.write("unparsable_pages", pages.unparsable_pages(landed))
    reached = chains.groupBy(F.col("fetch_id").alias("_fetch_id")).agg(F.max("page_no").alias("applied_to"))
    report = pages.chain_report(chains).join(reached, F.col("fetch_id") == F.col("_fetch_id")).drop("_fetch_id")
    return store.add("page_chains", report, "fetch_id").drop("applied_to")


def _merge(store: LakeStore, records: DataFrame, entities: list[str]) -> None:
    """Merge new records into the lake tables, with only the columns that an entity's first record has."""
    known = store.read("page_columns", "entity")
    first = pages.first_record_columns(records)
    if known is not None:
        first = first.join(known.select("entity"), "entity", "left_anti")
    # One row per entity.
    carried = {row["entity"]: row["columns"] for row in store.add("page_columns", first, "entity").collect()}
    updated_at = try_instant(F.try_element_at(F.col("record"), F.lit("updated_at")))
    kept = filter_by_cursor_state(records, store.read("cursors_before_pages", "entity_name"), "entity", updated_at)
    batches = {}
    for entity in entities:
        own = kept.where((F.col("entity") == entity) & F.col("record_id").isNotNull())
        own = own.select(F.col("record_id").alias("id"), "record", F.struct(*pages.ORDER).alias("arrival"))
        winners = only(apply_batch(store, f"page_records_{entity}", own, order="arrival"), "id", own.select("id"))
        table = store.read(entity)
        columns = [c for c in carried.get(entity, []) if c in table.columns and c != "id"]
        rows = winners.select("id", *[F.try_element_at("record", F.lit(c)).alias(c) for c in columns])
        apply_batch(store, entity, latest_by_key(rows, "id", "id"), latest_wins=False, order="id")
        if "updated_at" in columns:
            batches[entity] = rows
    save_cursors(store, batches, None)
