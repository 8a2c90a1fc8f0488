"""Continuous jobs: several micro-batches and a restart give the batch result.

Each test splits a table into files by broker time, streams half of them
with one file per micro-batch, stops, adds the rest and resumes from the
same checkpoint.
"""

from __future__ import annotations

import glob
import math
import os
import tempfile
import time

import duckdb
import pytest

from conftest import rows_of
from transitlake import schemas as S
from transitlake.plans import anomaly_report, detector, feeds, landed, live_report, raw
from transitlake.sources.landing import VersionedTable
from transitlake.sources.tables import read_table_stream
from transitlake.streaming import detector as SD
from transitlake.streaming import loaders as SL
from transitlake.streaming import memory
from transitlake.streaming import publish as SP
from transitlake.streaming import runner
from transitlake.streaming import views as SV

PARTS = 4


def _split(src_dir: str, name: str, order: str, dest_dir: str, upto: int, start: int = 0) -> None:
    """Write files ``start..upto-1`` of ``name`` cut into PARTS slices of ``order``."""
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    src = os.path.join(src_dir, f"{name}.parquet")
    for i in range(start, upto):
        con.execute(f"""COPY (SELECT * EXCLUDE (_k) FROM (
                          SELECT *, ntile({PARTS}) OVER (ORDER BY {order}) AS _k FROM '{src}') t
                        WHERE _k = {i + 1}) TO '{folder}/part-{i:03d}.parquet' (FORMAT parquet)""")
        time.sleep(0.05)


def _stored_view(spark, out: str):
    return rows_of(SV.live_view(spark, out))


def _norm(rows):
    def v(x):
        if isinstance(x, float):
            return "NaN" if math.isnan(x) else round(x, 6)
        return tuple(x) if isinstance(x, list) else x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


def _resume(spark, src_dir, name, order, start_query, read_result):
    """Run a stream over the first half of the files, restart over all, return its result."""
    base = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _split(src_dir, name, order, base, PARTS // 2)
    runner.finish([start_query(read_table_stream(spark, base, name, max_files_per_trigger=1), out)])
    _split(src_dir, name, order, base, PARTS, start=PARTS // 2)
    runner.finish([start_query(read_table_stream(spark, base, name, max_files_per_trigger=1), out)])
    return read_result(out)


def test_stop_update_stream_resumes(spark, small_dir):
    got = _resume(spark, small_dir, "entity_records", "ingest_ts, src_partition, ingest_seq",
                  lambda s, out: SL.stop_updates_stream(s, out, runner.ONCE),
                  lambda out: runner.read_output(spark, f"{out}/processed_stop_updates",
                                                 S.STOP_UPDATE_ROW))
    assert _norm(got.collect()) == _norm(raw.stop_updates_load_job(spark, small_dir).collect())


def test_trip_tracking_stream_resumes(spark, small_dir):
    got = _resume(spark, small_dir, "entity_records", "ingest_ts, src_partition, ingest_seq",
                  lambda s, out: SL.trip_tracking_stream(s, out, runner.ONCE),
                  lambda out: runner.read_output(spark, f"{out}/trip_tracking", S.TRACKING_PAIR))
    assert _norm(got.collect()) == _norm(raw.trip_tracking_load_job(spark, small_dir).collect())


def test_delay_history_stream_resumes(spark, small_dir):
    got = _resume(spark, small_dir, "entity_stream", "ingest_ts, src_partition, ingest_seq",
                  lambda s, out: SD.delay_history_stream(s, out, runner.ONCE),
                  lambda out: spark.read.parquet(f"{out}/delay_history").select(*detector.HISTORY_COLUMNS))
    assert _norm(got.collect()) == _norm(detector.delay_history_job(spark, small_dir).collect())


def test_pinned_score_stream_resumes(spark, small_dir):
    got = _resume(spark, small_dir, "entity_stream", "ingest_ts, src_partition, ingest_seq",
                  lambda s, out: SD.pinned_scores_stream(s, out, trigger=runner.ONCE),
                  lambda out: runner.read_output(spark, f"{out}/delay_scores",
                                                 SD._sorted_fields(SD.SCORE_ROW, detector.SCORE_COLUMNS)))
    assert _norm(got.collect()) == _norm(detector.pinned_delay_scores_job(spark, small_dir).collect())


def test_records_delivered_newest_first_are_all_kept(spark, small_dir):
    base, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    path = os.path.join(small_dir, "entity_stream.parquet")
    os.makedirs(f"{base}/entity_stream.parquet")
    for k in range(3):  # file times rise as broker times fall
        duckdb.sql(f"""COPY (SELECT * EXCLUDE part FROM (SELECT *, ntile(3) OVER (ORDER BY ingest_ts DESC) part
                   FROM read_parquet('{path}')) WHERE part = {k + 1})
                   TO '{base}/entity_stream.parquet/part-{k}.parquet' (FORMAT parquet)""")
        os.utime(f"{base}/entity_stream.parquet/part-{k}.parquet", (time.time() - 100 + k, time.time() - 100 + k))
    runner.finish([SD.delay_history_stream(
        read_table_stream(spark, base, "entity_stream", max_files_per_trigger=1), out, runner.ONCE)])
    keys = ["src_partition", "ingest_seq", "stop_pos"]
    got = spark.read.parquet(f"{out}/delay_history").select(*keys).collect()
    assert sorted(got) == sorted(landed.delay_observations_job(spark, small_dir).select(*keys).collect())


def test_live_trip_view_follows_stop_updates_after_the_last_vehicle(spark, small_dir):
    base, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    _split(small_dir, "tracking_log", "event_timestamp, trip_id", base, PARTS)
    for first, last in ((0, 1), (1, PARTS)):  # the second run gets new stop updates only
        _split(small_dir, "stop_update_log", "arrival_time, trip_id", base, last, start=first)
        runner.finish(SV.live_trips_streams(read_table_stream(spark, base, "tracking_log"),
                                            read_table_stream(spark, base, "stop_update_log"), out, runner.ONCE))
    assert _stored_view(spark, out) == rows_of(live_report.live_trips_job(spark, small_dir))


def test_live_trip_view_resumes(spark, small_dir):
    base = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    order = "event_timestamp, trip_id"
    for lo, hi in ((0, PARTS // 2), (PARTS // 2, PARTS)):
        _split(small_dir, "tracking_log", order, base, hi, start=lo)
        _split(small_dir, "stop_update_log", "arrival_time, trip_id", base, hi, start=lo)
        runner.finish(SV.live_trips_streams(
            read_table_stream(spark, base, "tracking_log", max_files_per_trigger=1),
            read_table_stream(spark, base, "stop_update_log", max_files_per_trigger=1),
            out, runner.ONCE))
    assert _stored_view(spark, out) == rows_of(live_report.live_trips_job(spark, small_dir))


def test_a_refresh_rewrites_only_the_parts_of_its_trips(spark, small_dir):
    base, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    for name, order in (("tracking_log", "event_timestamp, trip_id"), ("stop_update_log", "arrival_time, trip_id")):
        _split(small_dir, name, order, base, PARTS)

    def run():
        runner.finish(SV.live_trips_streams(read_table_stream(spark, base, "tracking_log"),
                                            read_table_stream(spark, base, "stop_update_log"), out, runner.ONCE))
        return {name: set(glob.glob(f"{out}/{name}/v*/part=*")) for name in ("latest", "arrivals", "view")}

    before = run()
    duckdb.sql(f"""COPY (SELECT * REPLACE (event_timestamp + 9999999 AS event_timestamp)
                   FROM '{small_dir}/tracking_log.parquet' WHERE trip_id <> '' LIMIT 1)
                   TO '{base}/tracking_log.parquet/part-late.parquet' (FORMAT parquet)""")
    after = run()
    assert len(before["latest"]) > 5
    assert [len(after[name] - before[name]) for name in ("latest", "arrivals", "view")] == [1, 0, 1]
    assert _stored_view(spark, out) == rows_of(live_report.live_trips_job(spark, base))


def test_offsets_are_remembered_as_ranges(spark):
    log = memory.RecordLog(tempfile.mkdtemp(prefix="records-"))
    rows = lambda *seqs: spark.createDataFrame([("t", 0, n) for n in seqs] + [("t", 1, 7)], "topic string, src_partition int, ingest_seq long")
    log.add(rows(*range(99_990, 100_010), 5, 3, 4, 4), 0)
    log.add(rows(6, 9, 99_989), 1)
    assert sorted(tuple(r)[1:] for r in log.table.read(spark).select(*memory.PARTITION, "first", "last").collect()) == [
        (0, 3, 6), (0, 9, 9), (0, 99_989, 100_009), (1, 7, 7)]
    assert [r.ingest_seq for r in log.unseen(rows(2, 3, 8, 9, 100_010), 2).orderBy("ingest_seq").collect()] == [2, 8, 100_010]
    assert log.unseen(rows(6), 1).count() == 1  # batch 1 done again: only what batch 0 had is known


def test_records_landed_again_in_a_later_batch_count_once(spark, small_dir):
    base, out = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    _split(small_dir, "entity_stream", "ingest_ts, src_partition, ingest_seq", base, PARTS)
    files = f"{base}/entity_stream.parquet"
    for i in range(2):
        duckdb.sql(f"COPY (SELECT * FROM '{files}/part-00{i}.parquet') TO '{files}/part-again-{i}.parquet' (FORMAT parquet)")
    runner.finish([SD.delay_history_stream(read_table_stream(spark, base, "entity_stream", max_files_per_trigger=1), out, runner.ONCE)])
    got = runner.read_output(spark, f"{out}/delay_history", SD.HISTORY_ROW)
    assert _norm(got.select(*detector.HISTORY_COLUMNS).collect()) == _norm(detector.delay_history_job(spark, small_dir).collect())


def test_a_stream_continues_a_table_that_a_load_began(spark, small_dir, monkeypatch):
    out = tempfile.mkdtemp(prefix="stored-")
    records = spark.read.parquet(f"{small_dir}/entity_records.parquet")
    loaded = raw.load_stop_updates(spark, records, out).count()
    for _ in range(2):  # the second stream has no checkpoint either and does the same batches again
        monkeypatch.setattr(runner, "checkpoint_dir", lambda out_dir, new=tempfile.mkdtemp(prefix="checkpoint-"): new)
        runner.finish([SL.stop_updates_stream(read_table_stream(spark, small_dir, "entity_records"), out, runner.ONCE)])
    both = spark.read.parquet(f"{out}/processed_stop_updates")
    assert both.count() == 2 * loaded and {"ingest_date", "load"} <= set(both.columns)
    assert both.select("load").distinct().count() == 2


def test_top_residual_stream_resumes(spark, small_dir):
    got = _resume(spark, small_dir, "delay_scores", "trip_id, stop_id, residual",
                  lambda s, out: SV.top_residuals_stream(s, out, limit=50, trigger=runner.ONCE),
                  lambda out: anomaly_report.top_residuals(
                      VersionedTable(f"{out}/top_residuals").read(spark), 50))
    want = anomaly_report.top_residuals_job(spark, small_dir, limit=50)
    assert [tuple(map(str, r)) for r in got.collect()] == [tuple(map(str, r)) for r in want.collect()]


def test_feed_publish_stream_resumes(spark, mid_dir):
    got = _resume(spark, mid_dir, "feed_responses", "fetched_ts, response_id",
                  lambda s, out: SP.feed_publish_stream(s, out, runner.ONCE),
                  lambda out: runner.read_output(spark, f"{out}/records", SP.RECORD_ROW))
    assert _norm(got.collect()) == _norm(feeds.feed_poll_publish_job(spark, mid_dir).collect())


def test_feed_publish_stream_keeps_feeds_that_arrive_late(spark, small_dir):
    # One group of feeds after the other, the latest rows first.
    got = _resume(spark, small_dir, "feed_responses", "feed_id, fetched_ts DESC, response_id",
                  lambda s, out: SP.feed_publish_stream(s, out, runner.ONCE),
                  lambda out: runner.read_output(spark, f"{out}/records", SP.RECORD_ROW))
    assert _norm(got.collect()) == _norm(feeds.feed_poll_publish_job(spark, small_dir).collect())


def test_window_stream_matches_batch(spark, small_dir):
    got = SV.stream_route_delay_windows_job(spark, small_dir)
    assert _norm(got.collect()) == _norm(landed.route_delay_windows_job(spark, small_dir).collect())


@pytest.mark.parametrize("job,batch", [
    (SL.stream_vehicle_positions_job, raw.vehicle_positions_load_job),
    (SD.stream_delay_anomalies_job, detector.delay_anomalies_load_job),
])
def test_run_to_end_matches_batch(spark, small_dir, job, batch):
    got = job(spark, small_dir)
    assert _norm(got.collect()) == _norm(batch(spark, small_dir).select(*got.columns).collect())


def test_feed_publish_resolves_polls_without_first_attempt(spark, small_dir):
    # Made-up gap in the fetch log: the failed first attempts of retried polls are missing,
    # so only a successful second attempt is logged for those polls.
    base = tempfile.mkdtemp(prefix="stream-in-")
    con = duckdb.connect()
    src = os.path.join(small_dir, "feed_responses.parquet")
    con.execute(f"""COPY (SELECT * FROM '{src}' r WHERE NOT (attempt = 1 AND EXISTS (
                      SELECT 1 FROM '{src}' s WHERE s.feed_id = r.feed_id AND s.poll_ts = r.poll_ts
                      AND s.attempt = 2 AND s.error IS NULL AND s.http_status < 400)))
                    TO '{base}/feed_responses.parquet' (FORMAT parquet)""")
    con.execute(f"COPY (SELECT * FROM '{small_dir}/feed_sources.parquet') "
                f"TO '{base}/feed_sources.parquet' (FORMAT parquet)")
    got = SP.stream_feed_publish_job(spark, base)
    want = feeds.feed_poll_publish_job(spark, base)
    assert _norm(got.collect()) == _norm(want.select(*got.columns).collect())
