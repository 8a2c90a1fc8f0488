"""Edge cases on small hand-built rows: labels, join bounds, ties, retry rule, defaults."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlake.functions import labels
from transitlake.operators import flatten as FL
from transitlake.operators import publish as P
from transitlake.operators import tracking as T
from transitlake.plans import anomaly_report as A
from transitlake import schemas as S

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=UTC)


def _labels(spark, expr, values, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_delay_label_examples(spark):
    got = _labels(spark, labels.delay_label, [None, float("nan"), 0.9, 59.0, 60.0, -61.9, 0.0, 3600.0])
    assert got == ["—", "—", "On time", "59s late", "1m 0s late", "1m 1s early", "On time", "60m 0s late"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(-10**6, 10**6).filter(bool), min_size=1, max_size=30))
def test_delay_can_be_read_back_from_its_label(spark, values):
    for value, label in zip(values, _labels(spark, labels.delay_label, values, "int")):
        minutes, seconds, side = re.fullmatch(r"(?:(\d+)m )?(\d+)s (early|late)", label).groups()
        assert int(seconds) < 60 and minutes != "0"
        assert (60 * int(minutes or 0) + int(seconds)) * (1 if side == "late" else -1) == value


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e7, max_value=1e7, allow_nan=False), min_size=1, max_size=30))
def test_residual_label_matches_python(spark, values):
    assert _labels(spark, labels.residual_label, values) == [f"{v:.1f}" for v in values]


def test_residual_label_examples(spark):
    got = _labels(spark, labels.residual_label, [0.25, 0.35, 1234.5, 2.0, None, float("nan")])
    assert got == ["0.2", "0.3", "1234.5", "2.0", "—", "—"]


def test_eta_label_examples(spark):
    now = 1_000_000
    rows = [(now + 29, 0), (now + 30, 0), (now - 30, 0), (now + 100, 25), (None, 5), (now, None)]
    df = spark.createDataFrame(rows, "a bigint, d int")
    got = [r[0] for r in df.select(labels.eta_label("a", "d", F.lit(now))).collect()]
    assert got == ["Now", "in 0m", "0m ago", "in 2m", "—", "Now"]


def test_status_and_flag_labels(spark):
    assert _labels(spark, labels.status_label, [0, 1, 2, 7, None], "int") == [
        "\U0001F7E1 Approaching", "\U0001F534 At Stop", "\U0001F7E2 In Transit", "⚪ Unknown", "⚪ Unknown"]
    assert _labels(spark, labels.flag_marker, [True, False, None], "boolean") == ["\U0001F6A8", "", ""]


def test_rate_label(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (2, 4)], "f bigint, s bigint")
    assert [r[0] for r in df.select(labels.rate_label("f", "s")).collect()] == ["33.3%", "—", "50.0%"]


def _vehicles(spark, rows):
    return spark.createDataFrame(rows, "trip_id string, route_id string, start_date string, stop_id string, "
                                       "current_stop_sequence int, current_status int, event_timestamp bigint, "
                                       "ingest_ts timestamp, src_partition int, ingest_seq bigint")


def _updates(spark, rows):
    return spark.createDataFrame(rows, "trip_id string, start_date string, stop_id string, stop_sequence int, "
                                       "arrival_delay int, departure_delay int, ingest_ts timestamp, "
                                       "src_partition int, ingest_seq bigint, stop_pos int")


def test_interval_join_bounds(spark):
    sec = dt.timedelta(seconds=1)
    v = _vehicles(spark, [("T1", "R", "20260302", "S1", 1, 1, 1, T0, 0, 1),
                          ("T1", "R", "20260302", "S1", 1, 1, 2, T0 + 5 * sec, 0, 2),
                          ("", "", "", "S9", 0, 2, 3, T0, 0, 3)])
    u = _updates(spark, [("T1", "20260301", "S1", 1, 10, 0, T0 + 600 * sec, 1, 10, 0),
                         ("T1", "20260302", "S1", 1, 20, 0, T0 - 600 * sec, 1, 11, 0),
                         ("T1", "20260302", "S1", 1, 30, 0, T0 + 605 * sec, 1, 12, 0),
                         ("T1", "20260302", "S1", 1, 40, 0, T0 + 606 * sec, 1, 13, 0),
                         ("t1", "20260302", "S1", 1, 50, 0, T0, 1, 14, 0),
                         ("", "", "S9", 1, 60, 0, T0 + 601 * sec, 1, 15, 0),
                         ("", "", "S9", 1, 70, 0, T0 + 10 * sec, 1, 16, 0)])
    got = sorted((r["v_ingest_seq"], r["u_ingest_seq"]) for r in T.interval_join(v, u).collect())
    # v1 matches +600 and -600 (other date too); v2 at +5 s also matches +605; +606 is too far
    # for both; the lower-case trip never matches; '' matches '' within the interval only.
    assert got == [(1, 10), (1, 11), (2, 10), (2, 12), (3, 16)]


def test_interval_join_fan_out(spark):
    v = _vehicles(spark, [("T", "R", "d", "S", 1, 1, 1, T0, 0, i) for i in range(2)])
    u = _updates(spark, [("T", "d", "S", 1, i, 0, T0, 1, 10 + i, 0) for i in range(3)])
    assert T.interval_join(v, u).count() == 6


def test_latest_per_trip_ties_and_lookup(spark):
    cols = ("trip_id string, route_id string, start_date string, current_stop_id string, "
            "current_stop_sequence int, current_status int, arrival_delay int, departure_delay int, "
            "event_timestamp bigint")
    tracking = spark.createDataFrame([
        ("A", "1", "d", "S1", 3, 2, 10, 0, 100), ("A", "1", "d", "S2", 4, 2, 5, 0, 100),
        ("A", "1", "d", "S0", 9, 2, 0, 0, 99), ("B", "2", "d", "S7", 1, 0, 0, 0, 50),
        ("B", "2", "d", "S7", 1, 0, 0, 0, 50)], cols)
    latest = {r["trip_id"]: r for r in T.latest_per_trip(tracking).collect()}
    assert latest["A"]["current_stop_id"] == "S2" and latest["B"]["event_timestamp"] == 50
    stops = spark.createDataFrame([("A", "S2", 500), ("A", "S2", 0), ("A", "S2", 700)],
                                  "trip_id string, stop_id string, arrival_time bigint")
    looked = {r["trip_id"]: r["scheduled_arrival"]
              for r in T.arrival_lookup(T.latest_per_trip(tracking), T.first_arrival(stops)).collect()}
    assert looked == {"A": 0, "B": None}


def test_top_residuals_limit_and_empty_rate(spark):
    rows = [(f"t{i}", "R", "d", "S", 1, 10, 5.0, float(i), i % 7 == 0) for i in range(600)]
    scores = spark.createDataFrame(rows, S.DELAY_SCORES)
    top = A.top_residuals(scores)
    assert top.count() == 500 and top.first()["residual"] == 599.0
    unscored = spark.createDataFrame([("t", "R", "d", "S", 1, 10, None, None, False)], S.DELAY_SCORES)
    summary = A.summarize(A.top_residuals(unscored)).first()
    assert (summary["events"], summary["scored"], summary["anomaly_rate"]) == (1, 0, "—")


def test_retry_rule(spark):
    # A made-up fetch log: failed first attempts, a retry, a duplicate row and an empty body.
    def row(rid, feed, attempt, status, error, body, secs):
        return (rid, feed, "u", T0, attempt, T0 + dt.timedelta(seconds=secs), status, error, body)
    responses = spark.createDataFrame([
        row(1, 1, 1, 503, "503 Server Error", b"<html>", 1), row(2, 1, 2, 200, None, b"\x0a\x00", 6),
        row(2, 1, 2, 200, None, b"\x0a\x00", 6),
        row(3, 2, 1, None, "connection refused", None, 1), row(4, 2, 2, 500, "500 Server Error", b"x", 6),
        row(5, 3, 1, 200, None, b"", 1),
    ], S.FEED_RESPONSE)
    sources = spark.createDataFrame([(1, "u1", "a", ["R"], True), (2, "u2", "b", ["R"], True),
                                     (3, "u3", "c", ["R"], True), (4, "u4", "d", ["R"], False)], S.FEED_SOURCE)
    got = {r["feed_id"]: r for r in P.resolve_fetches(responses, sources).collect()}
    assert (got[1]["attempts"], bytes(got[1]["payload"]), got[1]["error"]) == (2, b"\x0a\x00", None)
    assert (got[2]["attempts"], got[2]["payload"], got[2]["error"]) == (2, None, "500 Server Error")
    assert bytes(got[3]["payload"]) == b"" and got[3]["attempts"] == 1
    health = {r["feed_id"]: tuple(r)[2:] for r in P.fetch_health(P.resolve_fetches(responses, sources), sources).collect()}
    assert health == {1: (1, 0, 1, 0), 2: (1, 0, 0, 1), 3: (1, 1, 0, 0), 4: (0, 0, 0, 0)}


def test_vehicle_and_stop_defaults(spark):
    trip = {"trip_id": "T1", "route_id": "R1", "start_time": "25:10:00", "start_date": "20240101"}
    rows = [
        ("vehicle-data", T0, 0, 1, "E1", None, None,
         {"trip": trip, "stop_id": "S1", "current_stop_sequence": 5, "current_status": None, "timestamp": 1}),
        ("vehicle-data", T0, 0, 2, "E2", True, None,
         {"trip": None, "stop_id": None, "current_stop_sequence": None, "current_status": 0, "timestamp": None}),
        ("updates-data", T0, 0, 3, "E3", None, {"trip": trip, "stop_time_update": []}, None),
        ("updates-data", T0, 0, 4, "E4", None, {"trip": trip, "stop_time_update": [
            {"stop_sequence": 3, "stop_id": "S3", "arrival": None, "departure": {"delay": 60, "time": None}}]}, None),
    ]
    landed = spark.createDataFrame(rows + rows[:1], S.LANDED_ENTITY)
    v = {r["id"]: r for r in FL.vehicle_positions(landed).collect()}
    assert len(v) == 2 and v["E1"]["current_status"] == 2 and v["E1"]["is_deleted"] is False
    assert (v["E2"]["trip_id"], v["E2"]["current_status"], v["E2"]["is_deleted"]) == ("", 0, True)
    stops = FL.stop_updates(landed).collect()
    assert [(r["feed_entity_id"], r["arrival_delay"], r["arrival_time"], r["departure_delay"], r["stop_pos"])
            for r in stops] == [("E4", 0, 0, 60, 0)]
    counts = {r["field"]: (r["filled"], r["default"]) for r in FL.field_default_counts(landed).collect()}
    assert counts["current_status"] == (1, "2") and counts["trip_id"] == (1, "") and counts["is_deleted"] == (1, "false")


def test_eta_label_steps(spark):
    now = 1_750_000_000
    cases = [(59, 0, "in 0m"), (60, 0, "in 1m"), (0, 119, "in 1m"), (120, 0, "in 2m"), (-29, 0, "Now"), (-60, 0, "1m ago"),
             (-3600, -59, "60m ago"), (600, -600, "Now"), (7200, None, "in 120m")]
    df = spark.createDataFrame([(i, now + a, d) for i, (a, d, _) in enumerate(cases)], "i int, a bigint, d int")
    got = {r[0]: r[1] for r in df.select("i", labels.eta_label("a", "d", F.lit(now))).collect()}
    assert got == {i: text for i, (_, _, text) in enumerate(cases)}
