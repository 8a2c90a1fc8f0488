"""Continuously maintained report views: route delay windows, live trips, top residuals.

The live-trip view and the anomaly report are small tables kept current by
``foreachBatch``: each micro-batch is merged into the previous version and a
new version is committed (see ``sources.landing.VersionedTable``).  A
version is named after the batch that produced it, so a batch replayed after
a crash finds its version already committed and changes nothing.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from .. import schemas as S
from ..operators import flatten as FL
from ..operators import stats as ST
from ..operators import tracking as T
from ..plans import anomaly_report as A
from ..session import scratch_path
from ..sources.landing import PartedTable, VersionedTable
from ..sources.tables import read_table
from . import runner

WINDOW_WATERMARK = "10 minutes"

# --- route delay windows -------------------------------------------------------------

def route_delay_windows_stream(entities: DataFrame, out_dir: str,
                               trigger: dict = runner.LOADER_TRIGGER) -> StreamingQuery:
    """Five-minute route windows over landed entities, each emitted once after it closes.

    The watermark on broker time bounds the window state and the keys kept to
    recognise copies; in append mode a window is written when the watermark
    passes its end, and later records for it are left out.
    """
    unique = entities.withWatermark("ingest_ts", WINDOW_WATERMARK).dropDuplicatesWithinWatermark(FL.RECORD_KEY)
    windows = ST.route_delay_windows(FL.delay_observations(unique, dedupe=False))
    return (windows.writeStream.format("parquet").outputMode("append")
            .option("path", f"{out_dir}/route_delay_windows")
            .option("checkpointLocation", runner.checkpoint_dir(out_dir))
            .trigger(**trigger).start())


WINDOW_ROW = StructType.fromJson({"type": "struct", "fields": [
    {"name": "route_id", "type": "string", "nullable": True, "metadata": {}},
    {"name": "window_start", "type": "timestamp", "nullable": True, "metadata": {}},
    {"name": "window_end", "type": "timestamp", "nullable": True, "metadata": {}},
    {"name": "observations", "type": "long", "nullable": True, "metadata": {}},
    {"name": "mean_delay", "type": "double", "nullable": True, "metadata": {}},
    {"name": "min_delay", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "max_delay", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "late_share", "type": "double", "nullable": True, "metadata": {}},
]})


def open_windows(entities: DataFrame, watermark: str | None, width_seconds: int = 300) -> DataFrame:
    """Windows still open at the end of input: those ending after the final watermark.

    At the end of a bounded replay no later row will advance the watermark,
    so these are computed in batch from the same rows and emitted once.
    """
    obs = FL.delay_observations(entities)
    if watermark:
        wm = F.to_timestamp(F.lit(watermark))
        obs = obs.filter(F.col("ingest_ts") > wm - F.expr(f"INTERVAL {width_seconds} SECONDS"))
        return ST.route_delay_windows(obs).filter(F.col("window_end") > wm)
    return ST.route_delay_windows(obs)


def _final_watermark(query: StreamingQuery) -> str | None:
    progress = [p for p in (query.recentProgress or []) if p.get("eventTime", {}).get("watermark")]
    if not progress:
        return None
    return progress[-1]["eventTime"]["watermark"]


def stream_route_delay_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed table read as a stream to the end; every window once.

    Closed windows come from the stream; the windows still open when the
    input ends are flushed from the same table.
    """
    out_dir = scratch_path(spark, "stream-windows")
    query = route_delay_windows_stream(runner.replay(spark, base_dir, "entity_stream"),
                                       out_dir, runner.ONCE)
    runner.finish([query])
    closed = runner.read_output(spark, f"{out_dir}/route_delay_windows", WINDOW_ROW)
    tail = open_windows(read_table(spark, base_dir, "entity_stream"), _final_watermark(query))
    if _final_watermark(query) is None:
        return tail.select(*WINDOW_ROW.fieldNames())
    return closed.unionByName(tail.select(*WINDOW_ROW.fieldNames()))


# Versions of each maintained table kept by a running query (older ones it wrote are removed).
KEEP_VERSIONS = 3
ARRIVALS = "trip_id string, stop_id string, scheduled_arrival bigint"


# --- versioned merges ----------------------------------------------------------------

def _merge_into(table: VersionedTable, batch: DataFrame, batch_id: int, merge) -> None:
    """Commit ``merge(previous, batch)`` as the version of ``batch_id``, once."""
    spark = batch.sparkSession
    if table.has_version(spark, batch_id + 1):
        return
    previous = table.read_at_most(spark, batch_id)
    table.commit_version(merge(previous, batch), batch_id + 1)


# --- live trips ----------------------------------------------------------------------

def _latest_merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select(*T.TRACKING_COLUMNS)
    if previous is not None:
        rows = previous.select(*T.TRACKING_COLUMNS).unionByName(rows)
    return T.latest_per_trip(rows).select(*T.TRACKING_COLUMNS)


def _arrival_merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select("trip_id", "stop_id", F.col("arrival_time").alias("scheduled_arrival"))
    if previous is not None:
        rows = previous.unionByName(rows)
    return rows.groupBy("trip_id", "stop_id").agg(F.min("scheduled_arrival").alias("scheduled_arrival"))


def live_tables(out_dir: str) -> tuple[PartedTable, PartedTable, PartedTable]:
    """The latest row per trip, the first arrival per trip and stop, and the view of both; in parts by trip."""
    return tuple(PartedTable(f"{out_dir}/{name}", "trip_id", keep=KEEP_VERSIONS) for name in ("latest", "arrivals", "view"))


def live_view(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The current live-trip view, in report order; None before the first vehicle."""
    view = live_tables(out_dir)[2].read_parts(spark)
    return None if view is None else T.live_trips(view)


def live_trips_streams(tracking: DataFrame, stops: DataFrame, out_dir: str,
                       trigger: dict = runner.REPORT_TRIGGER) -> list[StreamingQuery]:
    """Keep the latest row per trip and the first arrival per (trip, stop) current.

    Two queries: one upserts tracking rows into ``latest`` (greatest vehicle
    time per trip, same ties as the batch report), the other keeps the
    smallest stored arrival per (trip, stop) in ``arrivals``.  Both merges
    are max/min, so the view never depends on batch boundaries, and a batch
    that is done again changes nothing.  A refresh rewrites only those parts of
    the tables and of ``view`` that hold one of the batch's trips.  Trips never
    expire.
    """
    latest, arrivals, view = live_tables(out_dir)
    turn = threading.Lock()  # one query at a time writes, so no part goes while the other reads it

    def refresh(table: PartedTable, merge):
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            spark, parts = batch.sparkSession, table.touched(batch)
            if not parts:
                return
            with turn:
                table.replace_parts(merge(table.read_parts(spark, parts, batch_id), batch), batch_id + 1)
                trips, times = latest.read_parts(spark, parts), arrivals.read_parts(spark, parts)
                if trips is not None:
                    times = spark.createDataFrame([], ARRIVALS) if times is None else times
                    view.replace_parts(T.arrival_lookup(trips, times).select(*T.LIVE_TRIP_COLUMNS))
        return on_batch

    return [stream.writeStream.foreachBatch(refresh(table, merge))
            .option("checkpointLocation", runner.checkpoint_dir(out_dir, name)).trigger(**trigger).start()
            for name, stream, table, merge in (("tracking", tracking, latest, _latest_merge), ("stops", stops, arrivals, _arrival_merge))]


def stream_live_trips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both stored tables read as streams to the end; the final live-trip view."""
    out_dir = scratch_path(spark, "stream-live")
    runner.finish(live_trips_streams(runner.replay(spark, base_dir, "tracking_log"),
                                     runner.replay(spark, base_dir, "stop_update_log"), out_dir, runner.ONCE))
    view = live_view(spark, out_dir)
    if view is None:
        return spark.createDataFrame([], "route_id string, trip_id string, current_stop_id string, "
                                         "current_status int, arrival_delay int, departure_delay int, "
                                         "event_timestamp bigint, scheduled_arrival bigint")
    return view


# --- anomaly report ------------------------------------------------------------------

def top_residuals_stream(scores: DataFrame, out_dir: str, limit: int = A.DEFAULT_LIMIT,
                         trigger: dict = runner.REPORT_TRIGGER) -> StreamingQuery:
    """Keep the report's top rows, summary and per-route counts current.

    Only the current top rows are state: the next top ``limit`` rows are
    always among the previous top rows plus the new batch, so each refresh
    merges at most ``limit`` + batch rows, however long the table grows.
    """
    top = VersionedTable(f"{out_dir}/top_residuals", keep=KEEP_VERSIONS)
    summary = VersionedTable(f"{out_dir}/summary", keep=KEEP_VERSIONS)
    route_counts = VersionedTable(f"{out_dir}/by_route", keep=KEEP_VERSIONS)

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch.select(*A.REPORT_COLUMNS)
        if previous is not None:
            rows = previous.select(*A.REPORT_COLUMNS).unionByName(rows)
        return A.top_residuals(rows, limit)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_into(top, batch, batch_id, merge)
        current = top.read(batch.sparkSession)
        summary.commit_version(A.summarize(current), batch_id + 1, replace=True)
        by_route = (current.filter(F.col("is_anomaly") & F.col("route_id").isNotNull())
                    .groupBy("route_id").agg(F.count(F.lit(1)).alias("anomalies")))
        route_counts.commit_version(by_route, batch_id + 1, replace=True)

    return (scores.writeStream.foreachBatch(on_batch)
            .option("checkpointLocation", runner.checkpoint_dir(out_dir))
            .trigger(**trigger).start())


def stream_top_residuals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored scores read as a stream to the end; the final report rows in report order."""
    out_dir = scratch_path(spark, "stream-top")
    runner.finish([top_residuals_stream(runner.replay(spark, base_dir, "delay_scores"),
                                        out_dir, trigger=runner.ONCE)])
    table = VersionedTable(f"{out_dir}/top_residuals")
    if table.current_path(spark) is None:
        return spark.createDataFrame([], StructType([f for f in S.DELAY_SCORES.fields
                                                     if f.name in A.REPORT_COLUMNS])).select(*A.REPORT_COLUMNS)
    return A.top_residuals(table.read(spark), A.DEFAULT_LIMIT)
