"""Reports on the service against their SQL statements, and on a few made-up records with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same, duck, rows_of
from transitlake import schemas as S
from transitlake.plans import timetable as TT


@pytest.mark.parametrize("job,sql", [
    (TT.timetable_adherence_job, TT.TIMETABLE_ADHERENCE_SQL),
    (TT.service_report_job, TT.SERVICE_REPORT_SQL),
    (TT.vehicle_dwell_times_job, TT.VEHICLE_DWELL_TIMES_SQL),
    (TT.stop_headways_job, TT.STOP_HEADWAYS_SQL),
    (TT.arrival_prediction_accuracy_job, TT.ARRIVAL_PREDICTION_ACCURACY_SQL),
    (TT.delay_propagation_job, TT.DELAY_PROPAGATION_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_service_reports_match_sql(spark, mid_dir, job, sql):
    got = rows_of(job(spark, mid_dir))
    assert got
    assert_same(got, duck(mid_dir, sql))


def landed_update(seq, trip, stops, at="2026-03-02T08:00:00"):
    """A landed trip update, made up for the test; stops are (sequence, stop, delay, time)."""
    return {"topic": S.UPDATES_TOPIC, "ingest_ts": dt.datetime.fromisoformat(at + "+00:00"), "src_partition": 0, "ingest_seq": seq,
            "id": str(seq), "is_deleted": None, "vehicle": None, "trip_update": {
                "trip": {"trip_id": trip, "route_id": "A", "start_time": None, "start_date": "20260302"},
                "stop_time_update": [{"stop_sequence": n, "stop_id": stop, "departure": None,
                                      "arrival": None if delay is time is None else {"delay": delay, "time": time}}
                                     for n, stop, delay, time in stops]}}


def landed_standing(seq, trip, stop, timestamp):
    """A made-up landed report of a vehicle that stands at a stop."""
    return {"topic": S.VEHICLE_TOPIC, "ingest_ts": dt.datetime.fromtimestamp(timestamp, dt.timezone.utc), "src_partition": 0,
            "ingest_seq": seq, "id": str(seq), "is_deleted": None, "trip_update": None, "vehicle": {
                "trip": {"trip_id": trip, "route_id": "A", "start_time": None, "start_date": "20260302"},
                "stop_id": stop, "current_stop_sequence": 1, "current_status": 1, "timestamp": timestamp}}


def save_tables(spark, folder, entities, planned=()):
    rows = [tuple(e[f] for f in S.LANDED_ENTITY.fieldNames()) for e in entities]
    spark.createDataFrame(rows, S.LANDED_ENTITY).write.parquet(f"{folder}/entity_stream.parquet")
    spark.createDataFrame(list(planned), "trip_id string, start_date string, route_id string, stop_sequence int, "
                          "stop_id string, arrival_time bigint").write.parquet(f"{folder}/planned_stops.parquet")
    return str(folder)


def test_delays_are_carried_to_later_stops(spark, tmp_path):
    planned = [("t", "20260302", "A", n, f"s{n}", 1000 * n if n != 4 else None) for n in range(1, 7)]
    twice = landed_update(1, "t", [(5, "s5", None, None), (2, "s2", 7, 2030), (4, "s4", 50, 9999), (2, "s2", 9, None), (None, "s3", 1, 1)])
    tables = save_tables(spark, tmp_path, [twice, twice, landed_update(2, "t", []), landed_update(3, "unplanned", [(1, "s1", 5, None)])],
                   planned + planned[:1])
    got = TT.delay_propagation_job(spark, tables).orderBy("stop_sequence").collect()
    assert [tuple(r)[2:] for r in got] == [
        (2, "t", "20260302", "s2", True, 9, None, 9),        # the last element for a stop counts
        (3, "t", "20260302", "s3", False, None, 9, 9),
        (4, "t", "20260302", "s4", True, 50, 9, 50),         # no planned time: the stated delay
        (5, "t", "20260302", "s5", True, None, 50, None),    # listed, but unknown
        (6, "t", "20260302", "s6", False, None, None, None)]


def test_prediction_errors_by_minutes_ahead(spark, tmp_path):
    arrival = 1772440200  # 08:30:00
    tables = save_tables(spark, tmp_path, [
        landed_standing(1, "t", "s1", arrival), landed_standing(2, "t", "s1", arrival + 30),
        landed_update(3, "t", [(1, "s1", None, arrival + 60)], "2026-03-02T08:28:00"),
        landed_update(4, "t", [(1, "s1", None, arrival - 20), (2, "s2", None, arrival)], "2026-03-02T08:27:30"),
        landed_update(5, "t", [(1, "s1", None, arrival)], "2026-03-02T08:29:30"),
        landed_update(6, "t", [(1, "s1", None, arrival)], "2026-03-02T08:30:00"),   # not ahead of the arrival
        landed_update(7, "t", [(1, "s1", 5, None)], "2026-03-02T08:10:00")])        # no time
    got = TT.arrival_prediction_accuracy_job(spark, tables).orderBy("lead_minutes").collect()
    assert [tuple(r) for r in got] == [("A", 0, 1, 0.0, 0.0), ("A", 2, 2, 20.0, 40.0)]


def test_standing_time_headway_and_adherence_of_made_up_trips(spark, tmp_path):
    tables = save_tables(spark, tmp_path, [
        landed_standing(1, "t", "s1", 1000), landed_standing(2, "t", "s1", 1040), landed_standing(3, "t", "s2", 1100),
        landed_standing(4, "u", "s1", 1600), landed_update(5, "t", [(1, "s1", None, 1010)]), landed_update(6, "t", [(1, "s1", None, 1500)])],
        [("t", "20260302", "A", 1, "s1", 990), ("v", "20260302", "A", 1, "s1", 2000)])
    dwell = TT.vehicle_dwell_times_job(spark, tables).orderBy("trip_id", "stop_id").collect()
    assert [(r["trip_id"], r["stop_id"], r["stopped_reports"], r["dwell_seconds"]) for r in dwell] == [
        ("t", "s1", 2, 40), ("t", "s2", 1, 0), ("u", "s1", 1, 0)]
    gaps = TT.stop_headways_job(spark, tables).where("previous_trip_id is not null").collect()
    assert [(r["trip_id"], r["previous_trip_id"], r["headway_seconds"]) for r in gaps] == [("u", "t", 600)]
    stops = TT.timetable_adherence_job(spark, tables).orderBy("trip_id").collect()
    assert [(r["trip_id"], r["reported_time"], r["deviation"]) for r in stops] == [("t", 1500, 510), ("v", None, None)]
    report = TT.service_report_job(spark, tables).collect()
    assert [tuple(r) for r in report] == [("20260302", "A", 2, 1, 1, 1, 510.0, 1.0)]
