"""Plan shapes that keep the jobs scalable, read from explain() output."""

from __future__ import annotations

import contextlib
import io
import re

from transitlake.plans import detector, feeds, landed, live_report


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_topic_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(landed.vehicle_positions_job(spark, small_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(topic,vehicle-data\)", plan)


def test_interval_join_keys_include_time_bucket(spark, small_dir):
    plan = _plan(landed.trip_tracking_job(spark, small_dir))
    keys = re.findall(r"Left keys \[\d+\]: \[([^\]]*)\]", plan)
    assert keys and all("_bucket" in k for k in keys)


def test_history_never_shuffles_by_route_alone(spark, small_dir):
    plan = _plan(detector.delay_history_job(spark, small_dir))
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    by_route_only = [e for e in exchanges if re.fullmatch(r"route_id#\d+, \d+", e)]
    # Only the small per-(route, minute) count table may be ordered per route.
    assert len(by_route_only) <= 1
    assert any("_chunk" in e for e in exchanges)


def test_histories_are_not_collected_anew_for_each_row(spark, small_dir):
    plan = _plan(detector.delay_history_job(spark, small_dir))
    frames = re.findall(r"collect_list\(.*?specifiedwindowframe\(RowFrame, ([^,]*), ([^)]*)\(", plan)
    assert frames and all("unbounded" in start and "unbounded" in end for start, end in frames)


def test_latest_per_trip_aggregates_before_the_shuffle(spark, small_dir):
    plan = _plan(live_report.latest_per_trip_job(spark, small_dir))
    assert "partial_max" in plan


def test_forecasts_shuffle_no_histories(spark, small_dir):
    plan = _plan(detector.pinned_delay_scores_job(spark, small_dir))
    for exchange in re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan):
        assert "history" not in exchange


def test_observations_read_and_shuffle_only_the_fields_used(spark, small_dir):
    plan = _plan(landed.delay_observations_job(spark, small_dir))
    scan = re.search(r"ReadSchema: (.*)", plan)[1]
    assert "arrival:struct<delay:int>" in scan and "departure" not in scan and "vehicle" not in scan
    assert not re.search(r"\) Exchange\nInput \[\d+\]: \[[^\]]*trip_update", plan)


def test_fetched_bodies_are_shuffled_once_or_not_at_all(spark, small_dir):
    def shuffled(df):
        return [e for e in re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", _plan(df)) if "feed_id" in e]
    assert len(shuffled(feeds.feed_fetch_job(spark, small_dir))) == 1
    assert "isnotnull(body" in _plan(feeds.feed_fetch_health_job(spark, small_dir))


def test_flags_carry_only_the_columns_they_return(spark, small_dir):
    plan = _plan(detector.sigma_flag_job(spark, small_dir))
    fitted = re.search(r"\) FlatMapGroupsInPandas\nInput \[\d+\]: \[([^\]]*)\]", plan)[1]
    assert "arrival_delay" in fitted and "trip_id" not in fitted and "stop_id" not in fitted
