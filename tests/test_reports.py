"""Stored-table reports against their SQL statements, on the mid-size tables."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck, rows_of
from transitlake.plans import anomaly_report as A
from transitlake.plans import live_report as L

UNORDERED = [
    (L.latest_per_trip_job, L.LATEST_PER_TRIP_SQL),
    (L.arrival_lookup_job, L.ARRIVAL_LOOKUP_SQL),
    (L.trip_summary_job, L.TRIP_SUMMARY_SQL),
    (L.delay_label_job, L.DELAY_LABEL_SQL),
    (L.status_label_job, L.STATUS_LABEL_SQL),
    (L.tracking_match_counts_job, L.TRACKING_MATCH_COUNTS_SQL),
    (A.anomaly_summary_job, A.ANOMALY_SUMMARY_SQL),
    (A.anomaly_rate_all_job, A.ANOMALY_RATE_ALL_SQL),
    (A.residual_label_job, A.RESIDUAL_LABEL_SQL),
    (A.rate_label_job, A.RATE_LABEL_SQL),
    (A.flag_marker_job, A.FLAG_MARKER_SQL),
]
ORDERED = [
    (L.live_trips_job, L.LIVE_TRIPS_SQL),
    (L.route_list_job, L.ROUTE_LIST_SQL),
    (L.route_filter_job, L.ROUTE_FILTER_SQL),
    (L.trips_by_route_job, L.TRIPS_BY_ROUTE_SQL),
    (A.top_residuals_job, A.TOP_RESIDUALS_SQL),
    (A.anomalies_by_route_job, A.ANOMALIES_BY_ROUTE_SQL),
    (A.anomalies_by_route_all_job, A.ANOMALIES_BY_ROUTE_ALL_SQL),
    (A.flagged_anomalies_job, A.FLAGGED_ANOMALIES_SQL),
    (A.scored_events_job, A.SCORED_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_unordered_reports(spark, mid_dir, job, sql):
    assert_same(rows_of(job(spark, mid_dir)), duck(mid_dir, sql))


@pytest.mark.parametrize("job,sql", ORDERED, ids=lambda x: getattr(x, "__name__", "sql"))
def test_ordered_reports(spark, mid_dir, job, sql):
    assert_same(rows_of(job(spark, mid_dir)), duck(mid_dir, sql), ordered=True)


def test_eta_label_with_fixed_clock(spark, mid_dir):
    now = 1773964800
    assert_same(rows_of(L.eta_label_job(spark, mid_dir, now=now)),
                duck(mid_dir, L.ETA_LABEL_SQL_TEMPLATE, {"now": now}))


def test_trip_board_with_fixed_clock(spark, mid_dir):
    now = 1773964800
    assert_same(rows_of(L.trip_board_job(spark, mid_dir, now=now)),
                duck(mid_dir, L.TRIP_BOARD_SQL_TEMPLATE, {"now": now}), ordered=True)


def test_route_filter_keeps_chosen_routes(spark, mid_dir):
    all_rows = rows_of(L.live_trips_job(spark, mid_dir))
    some = rows_of(L.route_filter_job(spark, mid_dir, routes=["7", "L"]))
    assert some == [r for r in all_rows if r[0] in ("7", "L")]
    summary = L.trip_summary_job(spark, mid_dir, routes=["7"]).collect()[0]
    assert summary["active_trips"] == sum(1 for r in all_rows if r[0] == "7")
    assert summary["routes"] == (1 if summary["active_trips"] else 0)


def test_flagged_and_scored_lists_follow_report_order(spark, mid_dir):
    top = rows_of(A.top_residuals_job(spark, mid_dir))
    flagged = rows_of(A.flagged_anomalies_job(spark, mid_dir))
    assert [(r[0], r[1], r[2]) for r in flagged] == [(r[0], r[1], r[2]) for r in top if r[6]]
    scored = rows_of(A.scored_events_job(spark, mid_dir))
    expect = [r for r in top if r[4] is not None and r[4] != "NaN"]
    assert [(r[1], r[2], r[3]) for r in scored] == [(r[0], r[1], r[2]) for r in expect]


def test_trip_board_columns(spark, small_dir):
    board = L.trip_board_job(spark, small_dir, now=1773964800)
    assert board.columns == ["route", "trip_id", "current_stop", "status", "delay", "time_to_stop"]
    assert board.count() == L.live_trips_job(spark, small_dir).count()
