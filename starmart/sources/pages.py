"""Landed API pages: flatten page envelopes into records and land them as text.

Each landed page holds one response body of a paginated extraction:
``{"data": [record, ...], "has_more": bool, "next_cursor": text}``.  The pages
of one extraction (``fetch_id``) form a chain in ``page_no`` order.  A chain
ends at the first page whose ``has_more`` is false or missing, or that gives
no cursor to follow; later pages do not belong to it.  A body that is not
valid JSON ends the chain before that page.

Chains are cut with a per-fetch aggregate joined back to the pages, so a
chain of any length is never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from starmart.operators.joins import lookup
from starmart.operators.latest import latest_by_key

ENVELOPE = StructType([
    StructField("data", ArrayType(MapType(StringType(), StringType()))),
    StructField("has_more", BooleanType()),
    StructField("next_cursor", StringType()),
])

ORDER = ["fetch_id", "page_no", "record_pos"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their decoded envelope and whether the body is valid JSON."""
    body = F.col("body")
    # Text after the object would go unnoticed.  As the only element of an array
    # and as the only value of an object it doesn't, whatever brackets it holds.
    whole = (F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1) & F.json_object_keys(
        F.concat(F.lit('{"body":'), body, F.lit("}"))
    ).isNotNull()
    return pages.select(
        "entity", "load_run", "fetch_id", "page_no", "fetched_at",
        (F.json_object_keys(body).isNotNull() & F.coalesce(whole, F.lit(False))).alias("valid"),
        F.from_json(body, ENVELOPE).alias("env"),
    )


def unparsable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose body is not a valid JSON object, for reporting."""
    return parse_pages(pages).where(~F.col("valid")).select(
        "entity", "load_run", "fetch_id", "page_no", "fetched_at"
    )


def chain_pages(pages: DataFrame) -> DataFrame:
    """The pages that belong to their chain, with the decoded envelope."""
    parsed = parse_pages(pages)
    cursor = F.col("env.next_cursor")
    terminal = ~F.coalesce(F.col("env.has_more"), F.lit(False)) | cursor.isNull() | (cursor == "")
    ends = parsed.groupBy(F.col("fetch_id").alias("_fid")).agg(
        F.min(F.when(F.col("valid") & terminal, F.col("page_no"))).alias("_last_kept"),
        F.min(F.when(~F.col("valid"), F.col("page_no"))).alias("_first_bad"),
    )
    joined = lookup(parsed, ends, "fetch_id", "_fid", ["_last_kept", "_first_bad"])
    kept = (
        F.col("valid")
        & (F.col("_last_kept").isNull() | (F.col("page_no") <= F.col("_last_kept")))
        & (F.col("_first_bad").isNull() | (F.col("page_no") < F.col("_first_bad")))
    )
    return joined.where(kept).drop("_last_kept", "_first_bad", "valid")


def chain_report(pages: DataFrame) -> DataFrame:
    """One row per chain: its pages and records, and what ended it first.

    ``ended_by`` is 'bad_page' for a body that isn't valid JSON, 'complete'
    where the API has no more, 'no_cursor' where it promises more without
    saying how to go on, and 'open' while the last page promises another.
    """
    cursor = F.coalesce("env.next_cursor", F.lit(""))
    event = (
        F.when(~F.col("valid"), "bad_page")
        .when(~F.coalesce("env.has_more", F.lit(False)), "complete")
        .when(cursor == "", "no_cursor")
    )
    parsed = parse_pages(pages).select(
        "fetch_id", "entity", "load_run", "page_no", event.alias("event"), F.coalesce(F.size("env.data"), F.lit(0)).alias("n")
    )
    ends = parsed.where(F.col("event").isNotNull()).groupBy(F.col("fetch_id").alias("_fid")).agg(
        F.min(F.struct("page_no", "event")).alias("_end")
    )
    joined = lookup(parsed, ends, "fetch_id", "_fid", ["_end"])
    is_kept = F.col("_end").isNull() | (F.col("page_no") < F.col("_end.page_no")) | (
        (F.col("page_no") == F.col("_end.page_no")) & (F.col("_end.event") != "bad_page")
    )
    return joined.groupBy("fetch_id").agg(
        F.min("entity").alias("entity"), F.min("load_run").alias("load_run"), F.count(F.lit(1)).alias("pages_landed"),
        F.count(F.when(is_kept, 1)).alias("pages_kept"),
        F.coalesce(F.sum(F.when(is_kept, F.greatest("n", F.lit(0)))), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.min("_end.event"), F.lit("open")).alias("ended_by"),
    )


def read_pages(pages: DataFrame) -> DataFrame:
    """One row per record of a kept page, in arrival order, with the record as a map.

    Columns: fetch_id, entity, load_run, page_no, record_pos (1-based),
    record_id (the record's ``id`` as text), record.  A missing ``data`` array
    counts as empty.  Records are not deduplicated.
    """
    kept = chain_pages(pages)
    records = kept.select(
        "fetch_id", "entity", "load_run", "page_no",
        F.posexplode(F.coalesce(F.col("env.data"), F.array().cast(ENVELOPE["data"].dataType))),
    )
    return records.select(
        "fetch_id",
        "entity",
        "load_run",
        "page_no",
        (F.col("pos") + 1).cast("int").alias("record_pos"),
        F.try_element_at(F.col("col"), F.lit("id")).alias("record_id"),
        F.col("col").alias("record"),
    )


def first_record_columns(records: DataFrame) -> DataFrame:
    """Per entity, the field names of its first record (lowest fetch, page, position)."""
    return records.groupBy("entity").agg(
        F.min_by(F.map_keys("record"), F.struct(*ORDER)).alias("columns")
    )


def land_raw(records: DataFrame, columns: DataFrame | None = None) -> DataFrame:
    """Long all-text form of the records: one row per (record, column).

    The columns of an entity are those of ``columns`` (default: its first
    record's field names).  A field missing from a record gives NULL; fields
    not among the columns are dropped.  The per-entity column table is tiny
    and joins as a broadcast.
    """
    if columns is None:
        columns = first_record_columns(records)
    joined = records.join(F.broadcast(columns), "entity", "inner")
    return joined.select(
        "entity", *ORDER, "record", F.explode("columns").alias("column_name")
    ).select(
        "entity", *ORDER, "column_name",
        F.try_element_at(F.col("record"), F.col("column_name")).alias("value"),
    )


def records_as_rows(records: DataFrame, column_names: list[str]) -> DataFrame:
    """Wide all-text rows with the given columns, taken from each record's fields."""
    return records.select(
        *[c for c in records.columns if c != "record"],
        *[F.try_element_at(F.col("record"), F.lit(c)).alias(c) for c in column_names],
    )


def carried_columns(records: DataFrame, names: Collection[str]) -> dict[str, list[str]]:
    """Per entity, those of ``names`` that its page records carry (``id`` left out): one short list each."""
    carried = first_record_columns(records).collect()
    return {row["entity"]: [c for c in row["columns"] if c in names and c != "id"] for row in carried}


def latest_records(records: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """Per id, the last record of ``entity`` in arrival order as a raw row with only the given fields.

    Merged into a keyed table, such rows leave its other columns as they were.
    """
    rows = records_as_rows(records.where(F.col("entity") == entity), ["id", *columns])
    return latest_by_key(rows.withColumn("_arrival", F.struct(*ORDER)), "id", "_arrival").select("id", *columns, "load_run")


# DuckDB statements of the same page reading, used to test the code above.
PAGE_RECORDS_SQL = """
WITH parsed AS (
  SELECT entity, load_run, fetch_id, page_no, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS valid
  FROM api_pages
), marked AS (
  SELECT *,
         valid AND (coalesce(TRY_CAST(json_extract(body, '$.has_more') AS BOOLEAN), false) = false
                    OR coalesce(json_extract_string(body, '$.next_cursor'), '') = '') AS terminal
  FROM parsed
), ends AS (
  SELECT fetch_id, min(page_no) FILTER (WHERE terminal) AS last_kept,
         min(page_no) FILTER (WHERE NOT valid) AS first_bad
  FROM marked GROUP BY fetch_id
), kept AS (
  SELECT m.* FROM marked m JOIN ends e USING (fetch_id)
  WHERE m.valid AND (e.last_kept IS NULL OR m.page_no <= e.last_kept)
    AND (e.first_bad IS NULL OR m.page_no < e.first_bad)
), recs AS (
  SELECT fetch_id, entity, load_run, page_no,
         unnest(coalesce(json_extract(body, '$.data[*]'), [])) AS record,
         unnest(generate_series(1, len(coalesce(json_extract(body, '$.data[*]'), [])))) AS record_pos
  FROM kept
)
SELECT fetch_id, entity, load_run, page_no, CAST(record_pos AS INTEGER) AS record_pos,
       json_extract_string(record, '$.id') AS record_id, record
FROM recs
"""

READ_PAGES_SQL = f"""
SELECT fetch_id, entity, load_run, page_no, record_pos, record_id FROM ({PAGE_RECORDS_SQL})
"""

LAND_RAW_SQL = f"""
WITH r AS ({PAGE_RECORDS_SQL}),
cols AS (
  SELECT entity, arg_min(json_keys(record), (fetch_id, page_no, record_pos)) AS columns FROM r GROUP BY entity
)
SELECT r.entity, r.fetch_id, r.page_no, r.record_pos, c.column_name,
       json_extract_string(r.record, '$."' || c.column_name || '"') AS value
FROM r JOIN (SELECT entity, unnest(columns) AS column_name FROM cols) c ON r.entity = c.entity
"""
