"""Data-quality reports against their SQL statements on the mid-size tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from conftest import assert_same, duck, rows_of
from transitlake.plans import feeds
from transitlake.plans import quality as Q


@pytest.mark.parametrize("job,sql", [
    (Q.late_vehicle_reports_job, Q.LATE_VEHICLE_REPORTS_SQL),
    (Q.feed_fetch_latency_job, Q.FEED_FETCH_LATENCY_SQL),
    (Q.stop_id_spelling_job, Q.STOP_ID_SPELLING_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_quality_reports_match_sql(spark, mid_dir, job, sql):
    got = rows_of(job(spark, mid_dir))
    assert got, "the mid-size tables are expected to show each issue"
    assert_same(got, duck(mid_dir, sql))


def test_repeated_ids_of_fetched_snapshots(spark, small_dir):
    got = Q.feed_rule_violations_job(spark, small_dir).collect()
    rows = feeds.feed_explode_job(spark, small_dir).select("feed_id", "poll_ts", "entity_id").collect()
    again = sum(n for n in Counter(rows).values() if n > 1)
    assert got and sum(r["rule"] == "duplicate_id" for r in got) == again
    assert len({tuple(r)[:4] for r in got}) == len(got)
