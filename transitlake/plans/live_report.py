"""Live-trip report over the stored tracking and stop-update tables.

Each job takes a session and the folder holding the tables and returns a lazy
DataFrame; the caller collects only the final result.  The ``*_SQL``
constants state the same results in plain SQL over tables registered under
their names, and the tests compare the two.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels
from ..operators import tracking as T
from ..sources.tables import read_table


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.latest_per_trip(read_table(spark, base_dir, "tracking_log"))


def _looked_up(spark: SparkSession, base_dir: str) -> DataFrame:
    arrivals = T.first_arrival(
        read_table(spark, base_dir, "stop_update_log").select("trip_id", "stop_id", "arrival_time"))
    return T.arrival_lookup(_latest(spark, base_dir), arrivals)


def latest_per_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored tracking row per trip: the one with the latest vehicle time."""
    return _latest(spark, base_dir).select(*T.TRACKING_COLUMNS)


LATEST_PER_TRIP_SQL = """
SELECT trip_id, route_id, start_date, current_stop_id, current_stop_sequence,
       current_status, arrival_delay, departure_delay, event_timestamp
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trip_id
    ORDER BY event_timestamp DESC, current_stop_sequence DESC, current_stop_id DESC,
             current_status DESC, arrival_delay DESC, departure_delay DESC,
             route_id DESC, start_date DESC) AS rn
  FROM tracking_log) t
WHERE rn = 1
"""


def arrival_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest trip rows with the smallest stored arrival time of their current stop."""
    return _looked_up(spark, base_dir).select(*T.TRACKING_COLUMNS, "scheduled_arrival")


ARRIVAL_LOOKUP_SQL = f"""
WITH latest AS ({LATEST_PER_TRIP_SQL}),
arr AS (SELECT trip_id, stop_id, min(arrival_time) AS scheduled_arrival
        FROM stop_update_log GROUP BY trip_id, stop_id)
SELECT l.*, a.scheduled_arrival
FROM latest l LEFT JOIN arr a ON l.trip_id = a.trip_id AND l.current_stop_id = a.stop_id
"""


def live_trips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live-trip report, sorted by route then trip."""
    return T.live_trips(_looked_up(spark, base_dir))


LIVE_TRIPS_SQL = f"""
SELECT route_id, trip_id, current_stop_id, current_status, arrival_delay,
       departure_delay, event_timestamp, scheduled_arrival
FROM ({ARRIVAL_LOOKUP_SQL}) x
ORDER BY route_id, trip_id
"""


def route_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routes that have a live trip, sorted, for the route picker."""
    return (_latest(spark, base_dir).select("route_id").dropna().distinct()
            .orderBy("route_id"))


ROUTE_LIST_SQL = f"""
SELECT DISTINCT route_id FROM ({LATEST_PER_TRIP_SQL}) x
WHERE route_id IS NOT NULL ORDER BY route_id
"""


def route_filter_job(spark: SparkSession, base_dir: str,
                     routes: list[str] | None = None) -> DataFrame:
    """Live trips on the chosen routes; no choice keeps every trip."""
    return T.route_filter(live_trips_job(spark, base_dir), routes)


ROUTE_FILTER_SQL = LIVE_TRIPS_SQL


def trip_summary_job(spark: SparkSession, base_dir: str,
                     routes: list[str] | None = None) -> DataFrame:
    """Active trips and distinct routes after the route filter."""
    trips = T.route_filter(_looked_up(spark, base_dir), routes)
    return trips.agg(F.count(F.lit(1)).alias("active_trips"),
                     F.count_distinct("route_id").alias("routes"))


TRIP_SUMMARY_SQL = f"""
SELECT count(*) AS active_trips, count(DISTINCT route_id) AS routes
FROM ({LATEST_PER_TRIP_SQL}) x
"""


def trips_by_route_job(spark: SparkSession, base_dir: str,
                       routes: list[str] | None = None) -> DataFrame:
    """Active trips per route after the route filter, largest first."""
    trips = T.route_filter(_looked_up(spark, base_dir), routes)
    return (trips.filter(F.col("route_id").isNotNull())
            .groupBy(F.col("route_id").alias("route"))
            .agg(F.count(F.lit(1)).alias("active_trips"))
            .orderBy(F.desc("active_trips"), F.asc("route")))


TRIPS_BY_ROUTE_SQL = f"""
SELECT route_id AS route, count(*) AS active_trips
FROM ({LATEST_PER_TRIP_SQL}) x WHERE route_id IS NOT NULL
GROUP BY route_id ORDER BY active_trips DESC, route
"""


def _now_literal(now: int | None):
    """The report clock: fixed once per plan so every row sees the same time."""
    return F.lit(int(time.time()) if now is None else int(now)).cast("long")


def trip_board_job(spark: SparkSession, base_dir: str, routes: list[str] | None = None,
                   now: int | None = None) -> DataFrame:
    """The live-trip table shown to riders, with status, delay and time-to-stop text."""
    trips = route_filter_job(spark, base_dir, routes)
    return trips.select(
        F.col("route_id").alias("route"), "trip_id",
        F.col("current_stop_id").alias("current_stop"),
        labels.status_label("current_status").alias("status"),
        labels.delay_label("arrival_delay").alias("delay"),
        labels.eta_label("scheduled_arrival", "arrival_delay", _now_literal(now)).alias("time_to_stop"),
    )


def delay_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable delay for every stored tracking row."""
    return read_table(spark, base_dir, "tracking_log").select(
        "trip_id", "event_timestamp", "arrival_delay",
        labels.delay_label("arrival_delay").alias("label"))


# Delay text in SQL: truncate toward zero, then minutes and seconds.
DELAY_LABEL_SQL = """
SELECT trip_id, event_timestamp, arrival_delay,
  CASE WHEN arrival_delay IS NULL THEN '—'
       WHEN arrival_delay = 0 THEN 'On time'
       ELSE (CASE WHEN abs(arrival_delay) >= 60
                  THEN CAST(abs(arrival_delay) // 60 AS VARCHAR) || 'm ' ELSE '' END)
            || CAST(abs(arrival_delay) % 60 AS VARCHAR) || 's '
            || CASE WHEN arrival_delay < 0 THEN 'early' ELSE 'late' END
  END AS label
FROM tracking_log
"""


def eta_label_job(spark: SparkSession, base_dir: str, now: int | None = None) -> DataFrame:
    """Time-to-stop text for each live trip against the clock ``now`` (Unix seconds)."""
    return live_trips_job(spark, base_dir).select(
        "trip_id", "scheduled_arrival", "arrival_delay",
        labels.eta_label("scheduled_arrival", "arrival_delay", _now_literal(now)).alias("label"))


# Time-to-stop text in SQL; $now is the report clock in Unix seconds.
ETA_LABEL_SQL_TEMPLATE = f"""
SELECT trip_id, scheduled_arrival, arrival_delay,
  CASE WHEN scheduled_arrival IS NULL THEN '—'
       WHEN abs(d) < 30 THEN 'Now'
       WHEN d > 0 THEN 'in ' || CAST(abs(d) // 60 AS VARCHAR) || 'm'
       ELSE CAST(abs(d) // 60 AS VARCHAR) || 'm ago' END AS label
FROM (SELECT *, scheduled_arrival + coalesce(arrival_delay, 0) - $now AS d
      FROM ({LIVE_TRIPS_SQL}) x) y
"""


def status_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable vehicle status for each trip's latest row."""
    return _latest(spark, base_dir).select(
        "trip_id", "current_status", labels.status_label("current_status").alias("label"))


STATUS_LABEL_SQL = f"""
SELECT trip_id, current_status,
  CASE current_status WHEN 0 THEN '{labels.STATUS_LABELS[0]}'
                      WHEN 1 THEN '{labels.STATUS_LABELS[1]}'
                      WHEN 2 THEN '{labels.STATUS_LABELS[2]}'
                      ELSE '{labels.UNKNOWN_STATUS}' END AS label
FROM ({LATEST_PER_TRIP_SQL}) x
"""


def tracking_match_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches per stored vehicle report, to watch the join's fan-out."""
    return T.match_counts(read_table(spark, base_dir, "tracking_log"))


TRACKING_MATCH_COUNTS_SQL = """
SELECT trip_id, start_date, current_stop_id, event_timestamp, count(*) AS matches,
       min(arrival_delay) AS min_arrival_delay, max(arrival_delay) AS max_arrival_delay
FROM tracking_log GROUP BY trip_id, start_date, current_stop_id, event_timestamp
"""


# The rider table in SQL at a fixed clock $now (Unix seconds), all routes.
TRIP_BOARD_SQL_TEMPLATE = f"""
SELECT route_id AS route, trip_id, current_stop_id AS current_stop,
  CASE current_status WHEN 0 THEN '{labels.STATUS_LABELS[0]}'
                      WHEN 1 THEN '{labels.STATUS_LABELS[1]}'
                      WHEN 2 THEN '{labels.STATUS_LABELS[2]}'
                      ELSE '{labels.UNKNOWN_STATUS}' END AS status,
  CASE WHEN arrival_delay IS NULL THEN '—'
       WHEN arrival_delay = 0 THEN 'On time'
       ELSE (CASE WHEN abs(arrival_delay) >= 60
                  THEN CAST(abs(arrival_delay) // 60 AS VARCHAR) || 'm ' ELSE '' END)
            || CAST(abs(arrival_delay) % 60 AS VARCHAR) || 's '
            || CASE WHEN arrival_delay < 0 THEN 'early' ELSE 'late' END END AS delay,
  CASE WHEN scheduled_arrival IS NULL THEN '—'
       WHEN abs(d) < 30 THEN 'Now'
       WHEN d > 0 THEN 'in ' || CAST(abs(d) // 60 AS VARCHAR) || 'm'
       ELSE CAST(abs(d) // 60 AS VARCHAR) || 'm ago' END AS time_to_stop
FROM (SELECT *, scheduled_arrival + coalesce(arrival_delay, 0) - $now AS d
      FROM ({LIVE_TRIPS_SQL}) x) y
ORDER BY route_id, trip_id
"""
