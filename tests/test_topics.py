"""Topic helpers and the command-line job lookup."""

from __future__ import annotations

import datetime as dt

import pytest

from transitlake.__main__ import _resolve
from transitlake.plans import live_report
from transitlake.sources.topics import from_kafka_columns, with_ingest_time


def test_kafka_columns_map_to_topic_records(spark):
    ts = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
    raw = spark.createDataFrame([("updates-data", b"\x0a\x01x", ts, 3, 42)],
                                "topic string, value binary, timestamp timestamp, partition int, offset bigint")
    rec = from_kafka_columns(raw)
    assert rec.columns == ["topic", "value", "ingest_ts", "src_partition", "ingest_seq"]
    assert tuple(rec.first())[3:] == (3, 42)


def test_ingest_time_fills_missing_broker_time(spark):
    df = spark.createDataFrame([(1, None)], "id int, ingest_ts timestamp")
    assert with_ingest_time(df).first()["ingest_ts"] is not None
    assert "ingest_ts" in with_ingest_time(spark.range(1)).columns


def test_cli_resolves_jobs():
    assert _resolve("live_report.live_trips") is live_report.live_trips_job
    with pytest.raises(SystemExit):
        _resolve("live_report.no_such_job")
