"""Alarms, trends and page validation on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import pickle

from pyspark.sql import functions as F
from starmart.sources import pages

MONDAY = dt.date(2024, 1, 1)


def _payments(spark, flagged_per_week, payments_per_week=100):
    rows = [
        (dt.datetime(2024, 1, 3, tzinfo=dt.timezone.utc) + dt.timedelta(weeks=week), "0.00" if n < flagged else "5.00", False)
        for week, flagged in enumerate(flagged_per_week)
        for n in range(payments_per_week)
    ]
    rows.append((None, "0.00", False))
    frame = spark.createDataFrame(rows, "paid_at timestamp, amount_paid string, is_refund boolean")
    return frame.withColumn("amount_paid", F.col("amount_paid").cast("decimal(12,2)"))


def test_any_text_after_the_json_object_makes_a_page_invalid(spark):
    bodies = ['{"has_more": false}', '{"has_more": false} ', '{"has_more": false} x', '{"has_more": false}] x', '{"has_more": false}} x', '{"has_more": false}, {}', "[]", ""]
    rows = [("customers", 1097, n, 1, None, body) for n, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "entity string, load_run int, fetch_id long, page_no int, fetched_at timestamp, body string")
    assert {r["fetch_id"] for r in pages.parse_pages(frame).where("valid").collect()} == {0, 1}
