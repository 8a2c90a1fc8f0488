"""Decoding raw records and fetched snapshots: unit cases, round trips, brute force."""

from __future__ import annotations

import os

from conftest import assert_same, duck, rows_of
from transitlake.plans import feeds as FD

TRIP = {"trip_id": "052150_A..N", "route_id": "A", "start_time": "08:41:30", "start_date": "20260305"}


def test_feed_fetch_matches_sql(spark, mid_dir):
    assert_same(rows_of(FD.feed_fetch_job(spark, mid_dir)), duck(mid_dir, FD.FEED_FETCH_SQL))
    assert_same(rows_of(FD.feed_fetch_health_job(spark, mid_dir)),
                duck(mid_dir, FD.FEED_FETCH_HEALTH_SQL))
