"""Jobs over the landed entity table against their SQL statements."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same, duck, rows_of
from transitlake.plans import landed as LD

PAIRS = [
    (LD.entity_kind_filter_job, LD.ENTITY_KIND_FILTER_SQL, False),
    (LD.vehicle_positions_job, LD.VEHICLE_POSITIONS_SQL, False),
    (LD.stop_updates_job, LD.STOP_UPDATES_SQL, False),
    (LD.tracking_vehicles_job, LD.TRACKING_VEHICLES_SQL, False),
    (LD.tracking_updates_job, LD.TRACKING_UPDATES_SQL, False),
    (LD.delay_observations_job, LD.DELAY_OBSERVATIONS_SQL, False),
    (LD.trip_tracking_job, LD.TRIP_TRACKING_SQL, False),
    (LD.live_trips_from_entities_job, LD.LIVE_TRIPS_FROM_ENTITIES_SQL, True),
    (LD.field_defaults_job, LD.FIELD_DEFAULTS_SQL, False),
    (LD.route_delay_windows_job, LD.ROUTE_DELAY_WINDOWS_SQL, False),
    (LD.landing_merge_job, LD.LANDING_MERGE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", PAIRS, ids=lambda x: getattr(x, "__name__", ""))
def test_landed_jobs_match_sql(spark, mid_dir, job, sql, ordered):
    assert_same(rows_of(job(spark, mid_dir)), duck(mid_dir, sql), ordered=ordered)


def test_vehicle_kind_filter(spark, small_dir):
    got = LD.entity_kind_filter_job(spark, small_dir, kind="vehicle")
    assert got.filter("NOT has_vehicle").count() == 0
    sql = LD._flat_sql("WHERE vehicle IS NOT NULL")
    assert_same(rows_of(got), duck(small_dir, sql))


def test_approx_quantiles_within_rank_error(spark, mid_dir):
    got = {r["route_id"]: r for r in LD.approx_route_delay_quantiles_job(spark, mid_dir).collect()}
    exact = duck(mid_dir, f"SELECT route_id, list(arrival_delay ORDER BY arrival_delay) "
                          f"FROM ({LD.DELAY_OBSERVATIONS_SQL}) o GROUP BY route_id")
    assert set(got) == {r[0] for r in exact}
    for route, values in exact:
        n = len(values)
        row = got[route]
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_approx_active_trips_within_error(spark, mid_dir):
    got = {(r["route_id"], r["start_date"]): r for r in LD.approx_active_trips_job(spark, mid_dir).collect()}
    exact = duck(mid_dir, f"SELECT route_id, start_date, count(DISTINCT trip_id), count(*) "
                          f"FROM ({LD.VEHICLE_POSITIONS_SQL}) v GROUP BY ALL")
    assert len(got) == len(exact)
    for route, date, trips, reports in exact:
        row = got[(route, date)]
        assert row["vehicle_reports"] == reports
        assert abs(row["trips"] - trips) <= (2 if trips < 40 else 0.05 * trips)
