"""Continuous loaders: raw topics to the stored vehicle, stop-update and tracking tables.

The loaders are stateless apart from the join: each micro-batch is decoded
once, and its rows and its quarantine are written into folders by day and
batch, so a batch replayed after a crash overwrites its own partial output and
no row is lost or repeated.  Batch loads write the same layout, so a stream can
continue a table that a load began.  Micro-batch boundaries change no
value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from .. import schemas as S
from ..operators import flatten as FL
from ..operators import tracking as T
from ..plans.raw import STOP_UPDATE_COLUMNS, VEHICLE_COLUMNS
from ..session import scratch_path
from ..sources import records as R
from ..sources.sinks import append_jdbc, store
from . import runner

WATERMARK = "10 minutes"


def _topic_loader(records: DataFrame, topic: str, flatten, columns: list[str], table: str,
                  out_dir: str, trigger: dict, jdbc: dict | None = None,
                  stored_columns: list[str] | None = None) -> StreamingQuery:
    decoded = R.decode_records(records.filter(F.col("topic") == topic))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = flatten(R.good_entities(batch), dedupe=False).select(*columns)
        store(rows, f"{out_dir}/{table}", f"stream-{batch_id}")
        store(R.quarantined(batch), f"{out_dir}/quarantine", f"stream-{batch_id}")
        if jdbc:
            # A relational copy of the stored columns; JDBC appends are at-least-once.
            append_jdbc(rows.select(*stored_columns), **jdbc)
        batch.unpersist()

    return (decoded.writeStream.foreachBatch(write)
            .option("checkpointLocation", runner.checkpoint_dir(out_dir))
            .trigger(**trigger).start())


def stop_updates_stream(records: DataFrame, out_dir: str,
                        trigger: dict = runner.LOADER_TRIGGER, jdbc: dict | None = None) -> StreamingQuery:
    """Updates topic -> ``out_dir/processed_stop_updates`` (one row per listed stop).

    ``jdbc`` (``url``, ``table``, ``properties``) also appends the ten stored
    columns to a relational table.
    """
    return _topic_loader(records, S.UPDATES_TOPIC, FL.stop_updates, STOP_UPDATE_COLUMNS,
                         "processed_stop_updates", out_dir, trigger, jdbc,
                         S.PROCESSED_STOP_UPDATE.fieldNames())


def vehicle_positions_stream(records: DataFrame, out_dir: str,
                             trigger: dict = runner.LOADER_TRIGGER,
                             jdbc: dict | None = None) -> StreamingQuery:
    """Vehicle topic -> ``out_dir/processed_vehicle`` (one row per vehicle message).

    ``jdbc`` also appends the ten stored columns to a relational table.
    """
    return _topic_loader(records, S.VEHICLE_TOPIC, FL.vehicle_positions, VEHICLE_COLUMNS,
                         "processed_vehicle", out_dir, trigger, jdbc,
                         S.PROCESSED_VEHICLE.fieldNames())


def trip_tracking_stream(records: DataFrame, out_dir: str,
                         trigger: dict = runner.LOADER_TRIGGER,
                         interval_seconds: int = T.DEFAULT_INTERVAL_SECONDS) -> StreamingQuery:
    """Both topics -> every vehicle / stop pair within the interval -> ``out_dir/trip_tracking``.

    Both sides carry a watermark on broker time; the range condition lets
    Spark drop each side's join state once the other side's watermark has
    passed it by the interval, so state holds about twenty minutes of
    traffic.  The file sink commits each batch exactly once.
    """
    def decoded(topic: str) -> DataFrame:
        # Each side decodes only its own topic, so every record is decoded once.
        return R.good_entities(R.decode_records(records.filter(F.col("topic") == topic)))

    vehicles = (FL.vehicle_positions(decoded(S.VEHICLE_TOPIC), dedupe=False)
                .withWatermark("ingest_ts", WATERMARK))
    stops = (FL.stop_updates(decoded(S.UPDATES_TOPIC), dedupe=False)
             .withWatermark("ingest_ts", WATERMARK))
    pairs = T.stream_interval_join(vehicles, stops, interval_seconds)
    return (pairs.writeStream.format("parquet").outputMode("append")
            .option("path", f"{out_dir}/trip_tracking")
            .option("checkpointLocation", runner.checkpoint_dir(out_dir))
            .trigger(**trigger).start())


def _run_once(spark: SparkSession, base_dir: str, name: str, start, table: str,
              schema: StructType) -> DataFrame:
    out_dir = scratch_path(spark, name)
    runner.finish([start(runner.replay(spark, base_dir, "entity_records"), out_dir, runner.ONCE)])
    return runner.read_output(spark, f"{out_dir}/{table}", schema)


def stream_stop_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The updates topic read as a stream to the end, flattened per stop."""
    return _run_once(spark, base_dir, "stream-stop-updates", stop_updates_stream,
                     "processed_stop_updates", S.STOP_UPDATE_ROW)


def stream_vehicle_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vehicle topic read as a stream to the end, flattened per message."""
    return _run_once(spark, base_dir, "stream-vehicles", vehicle_positions_stream,
                     "processed_vehicle", S.VEHICLE_ROW)


def stream_trip_tracking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both topics read as streams to the end and joined within ten minutes."""
    return _run_once(spark, base_dir, "stream-tracking", trip_tracking_stream,
                     "trip_tracking", S.TRACKING_PAIR)
