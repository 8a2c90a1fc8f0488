"""What really ran, what boards showed, incidents and corrected predictions: SQL, brute force and small made-up cases."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck, rows_of
from test_timetable import landed_standing, landed_update, save_tables
from transitlake.plans import boards as B
from transitlake.plans import correction as C
from transitlake.plans import incidents as I
from transitlake.plans import running as R
from transitlake.plans.detector import pinned_delay_scores_job
from transitlake.plans.timetable import judged_predictions
from transitlake.sources.tables import read_table

EIGHT = 1772438400  # 2026-03-02 08:00:00 UTC


@pytest.mark.parametrize("tables", [data_dir("sf0.01"), os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")],
                         ids=os.path.basename)
@pytest.mark.parametrize("job,sql", [
    (R.observed_timetable_job, R.OBSERVED_TIMETABLE_SQL),
    (R.leg_running_times_job, R.LEG_RUNNING_TIMES_SQL),
    (B.station_boards_job, B.STATION_BOARDS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, tables, job, sql):
    got = rows_of(job(spark, tables))
    assert got
    assert_same(got, duck(tables, sql))


def test_observed_timetable_prefers_what_was_seen(spark, tmp_path):
    tables = save_tables(spark, tmp_path, [
        landed_standing(1, "t", "s1", 1000), landed_standing(2, "t", "s1", 1040), landed_standing(3, "t", "s9", 2000),
        landed_standing(4, "", "s1", 1000),                                       # no trip
        landed_update(5, "t", [(7, "s1", None, 900), (8, "s2", None, 1500), (9, "s3", 5, None)], "2026-03-02T08:00:00"),
        landed_update(6, "t", [(18, "s2", None, None)], "2026-03-02T08:01:00")])  # later, but without a time
    got = R.observed_timetable_job(spark, tables).orderBy("stop_id").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("s1", "A", 7, True, 1000, 1040), ("s2", "A", 18, False, 1500, None),
        ("s3", "A", 9, False, None, None), ("s9", "A", 1, True, 2000, 2000)]


def test_observed_timetable_replaces_single_dates(spark, tmp_path):
    schema = ("trip_id string, start_date string, stop_id string, route_id string, stop_sequence int, seen boolean, "
              "arrival_time bigint, departure_time bigint")
    path = str(tmp_path / "timetable")

    def store(*rows):
        R.store_observed_timetable(spark.createDataFrame([(t, d, "s", "A", 1, True, 1, 2) for t, d in rows], schema), path)

    store(("a", "20260302"), ("b", "20260302"), ("c", "20260303"), ("d", ""))
    store(("b", "20260302"))
    store(("e", ""))
    assert {(r.trip_id, r.start_date) for r in R.read_observed_timetable(spark, path).collect()} == {
        ("b", "20260302"), ("c", "20260303"), ("e", "")}
    day = R.read_observed_timetable(spark, path, "20260303")
    assert [r.trip_id for r in day.collect()] == ["c"]
    assert "PartitionFilters: [isnotnull(service_date" in day._jdf.queryExecution().executedPlan().toString()


def test_legs_without_all_times_are_left_out(spark, tmp_path):
    planned = [(t, "20260302", "A", n, f"s{n}", at) for t in "tuv" for n, at in ((1, 0), (3, 60), (4, None), (6, 200), (7, 300))]
    seen = {"t": {1: 10, 3: 100, 4: 150, 6: 300, 7: 390}, "u": {1: 1000, 3: 1050, 6: 1200}, "v": {1: 2000, 3: 2030}}
    visits = [(trip, stop, at + 5000) for trip, stops in seen.items() for stop, at in stops.items()]
    tables = save_tables(spark, tmp_path, [landed_standing(i, trip, f"s{stop}", at) for i, (trip, stop, at) in enumerate(visits)],
                         planned + planned[:2])
    got = R.leg_running_times_job(spark, tables).orderBy("from_stop").collect()
    assert [tuple(r) for r in got] == [("A", "s1", "s3", 3, 60.0, pytest.approx(170 / 3), 50, 90, -10),
                                       ("A", "s6", "s7", 1, 100.0, 90.0, 90, 90, -10)]


def test_boards_show_the_last_fresh_update(spark, tmp_path):
    def stops(*times):
        return [(n, "s1", None, at) for n, at in enumerate(times)]

    tables = save_tables(spark, tmp_path, [
        landed_update(1, "old", stops(EIGHT + 700), "2026-03-02T07:55:00"),      # ten minutes old at 08:05: still shown
        landed_update(2, "gone", stops(EIGHT + 30), "2026-03-02T07:57:00"),
        landed_update(3, "gone", [], "2026-03-02T07:58:00"),                     # replaces the one before
        landed_update(4, "b", stops(EIGHT, EIGHT + 59, None), "2026-03-02T08:00:00"),
        landed_update(5, "a", stops(EIGHT + 59), "2026-03-02T07:59:59"),
        landed_update(6, "", stops(EIGHT + 1), "2026-03-02T07:59:59")])
    got = B.station_boards_job(spark, tables).orderBy("board_time", "place").collect()
    assert [(int(r.board_time.timestamp()) - EIGHT, r.place, r.trip_id, r.arrival_time - EIGHT, r.minutes) for r in got] == [
        (-300, 1, "old", 700, 16),
        (0, 1, "b", 0, 0), (0, 2, "a", 59, 0), (0, 3, "b", 59, 0),
        (300, 1, "old", 700, 6)]


def _incidents(events):
    """Incidents one event at a time, as (route, first, last, events, trips, stops, residual)."""
    found = []
    for e in sorted(events, key=lambda e: (e[0], e[4])):
        if not found or found[-1][-1][0] != e[0] or e[4] - found[-1][-1][4] > 600_000_000:
            found.append([])
        found[-1].append(e)
    return sorted((g[0][0], g[0][4], g[-1][4], len(g), len({e[1:3] for e in g}), len({e[3] for e in g}), max(e[5] for e in g))
                  for g in found)


def test_incidents_match_brute_force(spark):
    rng = random.Random(5)
    events = [(rng.choice(["", "A", "B"]), rng.choice("tuv"), rng.choice(["", "20260302"]), rng.choice("xyz"),
               EIGHT * 1_000_000 + rng.randrange(2000) * 60_000_000, float(rng.randrange(900))) for _ in range(700)]
    events += [("C", "t", "", "x", at * 1_000_000, 1.0) for at in (0, 600, 1200)] + [("C", "t", "", "x", 1_800_000_001, 1.0)]
    frame = spark.createDataFrame(events, "route_id string, trip_id string, start_date string, stop_id string, at bigint, residual double")
    got = (I.incidents(frame).withColumns({c: F.unix_micros(c) for c in ("first_seen", "last_seen")})).collect()
    assert sorted(tuple(r) for r in got) == _incidents(events)
    assert sum(r.route_id == "C" for r in got) == 2  # ten minutes exactly still belong together


def test_incidents_hold_every_flagged_score(spark, mid_dir):
    flagged = pinned_delay_scores_job(spark, mid_dir).where("is_anomaly").count()
    assert flagged and I.delay_incidents_job(spark, mid_dir).agg(F.sum("events")).first()[0] == flagged
    with pytest.raises(ValueError):
        I.delay_incidents_job(spark, mid_dir, "other")


def test_corrected_arrivals_are_closer(spark, mid_dir):
    corrected = C.arrival_correction_job(spark, mid_dir)
    assert corrected.where("corrected_time is null").count() == 0
    row = ["src_partition", "ingest_seq", "stop_pos"]
    judged = judged_predictions(read_table(spark, mid_dir, "entity_stream"), []).select(*row, "first_stopped")
    before, after = (corrected.join(judged, row).agg(*[F.median(F.abs(F.col(c) - F.col("first_stopped")))
                                                      for c in ("predicted_time", "corrected_time")]).first())
    assert after <= 0.8 * before


def test_corrections_come_from_the_past_alone(spark, tmp_path):
    arrival = EIGHT + 600
    past = [landed_standing(1, "t", "s1", arrival), landed_update(2, "t", [(1, "s1", 60, arrival + 90)])]
    later = [landed_update(3, "u", [(1, "s1", 60, arrival), (2, "new", 600, arrival), (3, "s3", 5, None)], "2026-03-02T09:00:00"),
             landed_standing(4, "u", "s1", EIGHT + 7200)]
    tables = save_tables(spark, tmp_path, past + later)

    def corrections(cutoff):
        return [r.corrected_time - r.predicted_time for r in
                C.arrival_correction_job(spark, tables, cutoff.replace(tzinfo=dt.timezone.utc)).orderBy("ingest_seq", "stop_pos").collect()]

    assert corrections(dt.datetime(2026, 3, 2, 8, 30)) == [-90, -90]
    assert corrections(dt.datetime(2026, 3, 1)) == [0, 0, 0]  # nothing to learn from
