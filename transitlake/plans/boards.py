"""Arrivals boards of all stations, replayed from the landed trip updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.defaults import default_string
from ..operators import flatten as FL
from ..sources.tables import read_table

BOARD_SECONDS = 300
STALE_SECONDS = 600
PLACES = 3


def _latest(updates: DataFrame, board: str) -> DataFrame:
    """The last update of each run up to each board time; copies of a record change nothing."""
    return (updates.groupBy("trip_id", "start_date", board)
            .agg(F.max(F.struct("at", "src_partition", "ingest_seq", "route_id", "stops")).alias("last"))
            .select("trip_id", "start_date", board, "last.*"))


def station_boards(entities: DataFrame) -> DataFrame:
    """The next three trains of every station every five minutes, as predicted at that moment.

    An update can only be shown at the few board times before it is ten
    minutes old.  Updates are first reduced to the last one before each board
    time, so a run's frequent polls are dropped before the rest is copied to
    the board times it may still serve.  No step gathers all of a run or of a
    station.
    """
    step, stale = BOARD_SECONDS * 1_000_000, STALE_SECONDS * 1_000_000
    trip, listed = "trip_update.trip", "trip_update.stop_time_update"
    updates = (FL.update_messages(entities, dedupe=False)
               .select("src_partition", "ingest_seq", F.unix_micros("ingest_ts").alias("at"), F.col(f"{trip}.trip_id"),
                       *[default_string(F.col(f"{trip}.{c}")).alias(c) for c in ("start_date", "route_id")],
                       F.arrays_zip(F.col(f"{listed}.stop_id").alias("stop_id"),
                                    F.col(f"{listed}.arrival.time").alias("time")).alias("stops"))
               .where("trip_id != ''").withColumn("board", F.expr(f"(at + {step - 1}) div {step} * {step}")))
    served = _latest(updates, "board").withColumn(
        "shown", F.explode(F.expr(f"filter(sequence(board, at + {stale}, {step}L), b -> b - at <= {stale})")))
    board = F.expr("shown div 1000000")
    trains = (_latest(served.drop("board"), "shown")
              .select("trip_id", "start_date", "route_id", board.alias("board"), F.posexplode("stops").alias("listed", "stop"))
              .select("trip_id", "start_date", "route_id", "board", "listed", "stop.stop_id", F.col("stop.time").alias("arrival_time"))
              .where("stop_id != '' and arrival_time >= board"))
    order = Window.partitionBy("board", "stop_id").orderBy("arrival_time", "trip_id", "start_date", "listed")
    return (trains.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PLACES)
            .select(F.timestamp_seconds("board").alias("board_time"), "stop_id", "place", "route_id", "trip_id", "start_date",
                    "arrival_time", F.expr("(arrival_time - board) div 60").alias("minutes")))


def station_boards_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What riders were told at every station, to compare with what happened."""
    return station_boards(read_table(spark, base_dir, "entity_stream"))


STATION_BOARDS_SQL = """
WITH updates AS (
  SELECT ingest_ts, src_partition, ingest_seq, trip_update.trip.trip_id AS trip_id,
         coalesce(trip_update.trip.start_date, '') AS start_date, coalesce(trip_update.trip.route_id, '') AS route_id,
         trip_update.stop_time_update AS stops
  FROM (SELECT DISTINCT * FROM entity_stream) e
  WHERE topic = 'updates-data' AND trip_update IS NOT NULL AND trip_update.trip.trip_id <> ''),
replaced AS (
  SELECT *, epoch_us(ingest_ts) AS since, lead(epoch_us(ingest_ts)) OVER (
    PARTITION BY trip_id, start_date ORDER BY ingest_ts, src_partition, ingest_seq) AS until FROM updates),
boards AS (
  SELECT r.*, b AS board FROM replaced r, unnest(range(since // 300000000 * 300, since // 1000000 + 601, 300)) t(b)
  WHERE b * 1000000 >= since AND b * 1000000 - since <= 600000000 AND (until IS NULL OR b * 1000000 < until)),
trains AS (
  SELECT b.*, i AS listed, stops[i].stop_id AS stop_id, stops[i].arrival."time" AS arrival_time
  FROM boards b, unnest(range(1, len(stops) + 1)) t(i))
SELECT make_timestamp(board * 1000000) AS board_time, stop_id,
       row_number() OVER (PARTITION BY board, stop_id ORDER BY arrival_time, trip_id, start_date, listed) AS place,
       route_id, trip_id, start_date, arrival_time, (arrival_time - board) // 60 AS minutes
FROM trains WHERE stop_id <> '' AND arrival_time >= board QUALIFY place <= 3
"""
