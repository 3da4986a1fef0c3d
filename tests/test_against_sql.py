"""Each job against an independent DuckDB statement of what it returns."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import facts
from tests.conftest import normalized, sql_rows


def test_flagged_payments_match_sql_apart_from_run_time(spark, small_dir):
    got = jobs.flagged_payments(spark, small_dir).drop("flagged_at")
    assert normalized(got.collect()) == normalized(sql_rows(small_dir, facts.FLAGGED_PAYMENTS_SQL))
