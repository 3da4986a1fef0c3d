"""Property tests: bulk history equals run-by-run replay; publishing is atomic."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.merge import upsert
from starmart.operators.scd2 import scd2_merge
from starmart.sources.tables import latest_version, publish, read_published

BASE = dt.datetime(2024, 1, 1)

# One key's snapshot rows: (run, city index, hours after BASE or None).
runs = st.lists(
    st.tuples(st.integers(1, 30), st.integers(0, 3), st.one_of(st.none(), st.integers(0, 20))),
    min_size=1, max_size=8,
).map(lambda rows: sorted({r[0]: r for r in rows}.values()))


def _batch(spark, rows, key="K"):
    data = [(key, run, f"city{c}", None if h is None else BASE + dt.timedelta(hours=h)) for run, c, h in rows]
    return spark.createDataFrame(data, "id string, run int, city string, updated_at timestamp")


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=runs, split=st.integers(0, 8))
def test_bulk_history_equals_replay(spark, rows, split):
    cols = ["id", "city", "dbt_scd_id", "dbt_valid_from", "dbt_valid_to"]
    bulk = scd2_merge(None, _batch(spark, rows), "id", "updated_at", run="run").select(cols)
    # The same runs applied in two batches at an arbitrary boundary.
    first, second = rows[:split], rows[split:]
    history = scd2_merge(None, _batch(spark, first), "id", "updated_at", run="run") if first else None
    if history is not None:
        history = spark.createDataFrame(history.collect(), history.schema)
    if second:
        history = scd2_merge(history, _batch(spark, second), "id", "updated_at", run="run")
    assert sorted(bulk.collect()) == sorted(history.select(cols).collect())


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(seqs=st.lists(st.tuples(st.sampled_from("ABC"), st.integers(0, 50)), min_size=1, max_size=12),
       split=st.integers(0, 12))
def test_latest_arrival_merge_ignores_batch_boundaries(spark, seqs, split):
    df = spark.createDataFrame([(k, s, f"v{s}") for k, s in seqs], "id string, load_seq bigint, v string")
    whole = upsert(None, df)
    a, b = seqs[:split], seqs[split:]
    parts = [spark.createDataFrame([(k, s, f"v{s}") for k, s in p], df.schema) for p in (b, a) if p]
    merged = None
    for p in parts:
        merged = upsert(merged, p)
    assert sorted(whole.select("id", "load_seq").collect()) == sorted(merged.select("id", "load_seq").collect())


def test_failed_publish_leaves_previous_version(spark, tmp_path):
    table = str(tmp_path / "dim")
    good = spark.createDataFrame([(1, "a")], "k int, v string")
    publish(good, table)
    bad = spark.range(3).select(F.raise_error(F.lit("write failed for the test")).alias("k"))
    with pytest.raises(Exception):
        publish(bad, table)
    assert [tuple(r) for r in read_published(spark, table).collect()] == [(1, "a")]
    publish(spark.createDataFrame([(2, "b")], "k int, v string"), table)
    assert [tuple(r) for r in read_published(spark, table).collect()] == [(2, "b")]
    assert latest_version(spark, table).startswith(table)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40),
       buckets=st.integers(1, 8))
def test_distributed_rank_equals_sql_rank(spark, values, buckets):
    from starmart.operators.ranking import rank_desc

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: r.rank for r in rank_desc(df, "v", "rank", buckets=buckets).collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        assert got[i] == 1 + (len(present) if v is None else sum(1 for w in present if w > v))


def test_reapplying_page_records_changes_nothing(spark):
    target = spark.createDataFrame([("A", "feed", None)], "id string, source string, _arrival struct<f:int>")
    pages = spark.createDataFrame(
        [("A", "page", (2,)), ("A", "page-older", (1,)), ("B", "page", (3,))],
        "id string, source string, _arrival struct<f:int>",
    )
    once = upsert(target, pages, "id", "_arrival", latest_wins=False)
    twice = upsert(once, pages, "id", "_arrival", latest_wins=False)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.id: r.source for r in once.collect()} == {"A": "page", "B": "page"}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(stamps=st.lists(st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2090, 12, 31)),
                       min_size=2, max_size=12))
def test_time_helpers_match_python(spark, stamps):
    from starmart.functions import utc_date_key, utc_text, whole_days

    df = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(zip(stamps, reversed(stamps)))], "i int, a timestamp, b timestamp"
    )
    rows = {r.i: r for r in df.select(
        "i", utc_text("a").alias("text"), utc_date_key("a").alias("day"), whole_days("a", "b").alias("days")
    ).collect()}
    for i, (a, b) in enumerate(zip(stamps, reversed(stamps))):
        frac = f".{a.microsecond:06d}".rstrip("0") if a.microsecond else ""
        assert rows[i].text == a.strftime("%Y-%m-%d %H:%M:%S") + frac + "+00"
        assert rows[i].day == int(a.strftime("%Y%m%d"))
        delta = a - b
        whole = int(delta.total_seconds() // 86400) if delta.total_seconds() >= 0 else -int((-delta).total_seconds() // 86400)
        assert rows[i].days == whole
