"""Jobs over the landed entity table (decoded entities, nested layout).

The landed table may hold copies of a broker record (writer restarts); every
job here counts a record once, by (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import flatten as FL
from ..operators import stats as ST
from ..operators import tracking as T
from ..session import scratch_path
from ..sources import landing
from ..sources.tables import read_table


def _entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "entity_stream")


def entity_kind_filter_job(spark: SparkSession, base_dir: str, kind: str = "trip_update") -> DataFrame:
    """Landed entities carrying payload ``kind``, any topic, flattened, each record once."""
    return FL.flat_entities(FL.unique_records(FL.with_kind(_entities(spark, base_dir), kind)))


def vehicle_positions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored vehicle rows from landed vehicle messages."""
    return FL.vehicle_positions(_entities(spark, base_dir))


def stop_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored stop-update rows, one per listed stop of landed trip updates."""
    return FL.stop_updates(_entities(spark, base_dir))


def tracking_vehicles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle side of the trip-tracking join."""
    return FL.tracking_vehicles(vehicle_positions_job(spark, base_dir))


def tracking_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop-update side of the trip-tracking join."""
    return FL.tracking_updates(stop_updates_job(spark, base_dir))


def delay_observations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detector input: arrival delay per listed stop with its arrival order."""
    return FL.delay_observations(_entities(spark, base_dir))


def field_defaults_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each vehicle field took its default."""
    return FL.field_default_counts(_entities(spark, base_dir))


def trip_tracking_job(spark: SparkSession, base_dir: str, interval_seconds: int = 600) -> DataFrame:
    """Every vehicle / stop-update pair of a trip and stop within the interval."""
    entities = _entities(spark, base_dir)
    return T.interval_join(FL.vehicle_positions(entities), FL.stop_updates(entities),
                           interval_seconds)


# Tie order used when the tracking rows come with both sides' broker positions.
PAIR_TIE_ORDER = ["v_src_partition", "v_ingest_seq", "u_src_partition", "u_ingest_seq",
                  "u_stop_pos"]


def live_trips_from_entities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed entities to tracked pairs to the live-trip report, in one plan."""
    entities = _entities(spark, base_dir)
    stops = FL.stop_updates(entities)
    pairs = T.interval_join(FL.vehicle_positions(entities), stops)
    latest = T.latest_per_trip(pairs, tie_order=PAIR_TIE_ORDER)
    arrivals = T.first_arrival(stops, order=["ingest_ts", "src_partition", "ingest_seq", "stop_pos"])
    return T.live_trips(T.arrival_lookup(latest, arrivals))


def route_delay_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute arrival-delay statistics per route."""
    return ST.route_delay_windows(delay_observations_job(spark, base_dir))


def approx_route_delay_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate delay percentiles per route over the whole history."""
    return ST.approx_delay_quantiles(delay_observations_job(spark, base_dir))


def approx_active_trips_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct trips per route and service date."""
    return ST.approx_active_trips(vehicle_positions_job(spark, base_dir))


def landing_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair a copy of the landed table so each broker record appears once.

    The landed table is copied into a versioned table under the checkpoint
    folder, merged (one new version, switched in by one commit), merged again
    to show the re-run leaves it unchanged, and returned flattened.
    """
    table = landing.VersionedTable(scratch_path(spark, "landing"))
    table.commit(_entities(spark, base_dir))
    landing.merge_copies(table)
    landing.merge_copies(table)
    return FL.flat_entities(table.read(spark))


# The statements below give the same results in plain SQL over the tables
# registered under their names; the tests compare the jobs with them.

# Each broker record once: copies are equal in every column.
RECORDS_SQL = "(SELECT DISTINCT * FROM entity_stream)"


def _flat_sql(where: str) -> str:
    def stop(field: str) -> str:
        return (f"CASE WHEN trip_update IS NOT NULL THEN list_transform("
                f"coalesce(trip_update.stop_time_update, []), lambda x: x.{field}) END")
    return f"""
SELECT topic, ingest_ts, src_partition, ingest_seq, id, is_deleted,
       trip_update IS NOT NULL AS has_trip_update,
       trip_update.trip.trip_id AS tu_trip_id, trip_update.trip.route_id AS tu_route_id,
       trip_update.trip.start_time AS tu_start_time, trip_update.trip.start_date AS tu_start_date,
       {stop("stop_sequence")} AS stu_stop_sequence, {stop("stop_id")} AS stu_stop_id,
       {stop("arrival.delay")} AS stu_arrival_delay, {stop('arrival."time"')} AS stu_arrival_time,
       {stop("departure.delay")} AS stu_departure_delay,
       {stop('departure."time"')} AS stu_departure_time,
       vehicle IS NOT NULL AS has_vehicle,
       vehicle.trip.trip_id AS v_trip_id, vehicle.trip.route_id AS v_route_id,
       vehicle.trip.start_time AS v_start_time, vehicle.trip.start_date AS v_start_date,
       vehicle.stop_id AS v_stop_id, vehicle.current_stop_sequence AS v_current_stop_sequence,
       vehicle.current_status AS v_current_status, vehicle."timestamp" AS v_timestamp
FROM {RECORDS_SQL} r {where}
"""


ENTITY_KIND_FILTER_SQL = _flat_sql("WHERE trip_update IS NOT NULL")
LANDING_MERGE_SQL = _flat_sql("")

VEHICLE_POSITIONS_SQL = f"""
SELECT coalesce(id, '') AS id, coalesce(is_deleted, false) AS is_deleted,
       coalesce(vehicle.trip.trip_id, '') AS trip_id, coalesce(vehicle.trip.route_id, '') AS route_id,
       coalesce(vehicle.trip.start_time, '') AS start_time,
       coalesce(vehicle.trip.start_date, '') AS start_date,
       coalesce(vehicle.stop_id, '') AS stop_id,
       coalesce(vehicle.current_stop_sequence, 0) AS current_stop_sequence,
       coalesce(vehicle.current_status, 2) AS current_status,
       coalesce(vehicle."timestamp", 0) AS event_timestamp,
       ingest_ts, src_partition, ingest_seq
FROM {RECORDS_SQL} r WHERE topic = 'vehicle-data' AND vehicle IS NOT NULL
"""

STOP_UPDATES_SQL = f"""
SELECT coalesce(id, '') AS feed_entity_id, coalesce(trip_update.trip.trip_id, '') AS trip_id,
       coalesce(trip_update.trip.route_id, '') AS route_id,
       coalesce(trip_update.trip.start_date, '') AS start_date,
       coalesce(s.stop_sequence, 0) AS stop_sequence, coalesce(s.stop_id, '') AS stop_id,
       coalesce(s.arrival.delay, 0) AS arrival_delay, coalesce(s.arrival."time", 0) AS arrival_time,
       coalesce(s.departure.delay, 0) AS departure_delay,
       coalesce(s.departure."time", 0) AS departure_time,
       ingest_ts, src_partition, ingest_seq, CAST(pos - 1 AS INTEGER) AS stop_pos
FROM (SELECT *, unnest(trip_update.stop_time_update) AS s,
             generate_subscripts(trip_update.stop_time_update, 1) AS pos
      FROM {RECORDS_SQL} r
      WHERE topic = 'updates-data' AND trip_update IS NOT NULL) x
"""

TRACKING_VEHICLES_SQL = f"""
SELECT trip_id, route_id, start_date, stop_id, current_stop_sequence, current_status,
       event_timestamp, ingest_ts, src_partition, ingest_seq
FROM ({VEHICLE_POSITIONS_SQL}) v
"""

TRACKING_UPDATES_SQL = f"""
SELECT trip_id, start_date, stop_id, stop_sequence, arrival_delay, departure_delay,
       ingest_ts, src_partition, ingest_seq, stop_pos
FROM ({STOP_UPDATES_SQL}) u
"""

DELAY_OBSERVATIONS_SQL = f"""
SELECT trip_id, route_id, start_date, stop_sequence, stop_id, arrival_delay,
       ingest_ts, src_partition, ingest_seq, stop_pos
FROM ({STOP_UPDATES_SQL}) u
"""

TRIP_TRACKING_SQL = f"""
SELECT v.trip_id, v.route_id, v.start_date, v.stop_id AS current_stop_id,
       v.current_stop_sequence, v.current_status, u.arrival_delay, u.departure_delay,
       v.event_timestamp, v.src_partition AS v_src_partition, v.ingest_seq AS v_ingest_seq,
       u.src_partition AS u_src_partition, u.ingest_seq AS u_ingest_seq, u.stop_pos AS u_stop_pos
FROM ({VEHICLE_POSITIONS_SQL}) v JOIN ({STOP_UPDATES_SQL}) u
  ON v.trip_id = u.trip_id AND v.stop_id = u.stop_id
 AND abs(epoch_us(v.ingest_ts) - epoch_us(u.ingest_ts)) <= 600000000
"""

LIVE_TRIPS_FROM_ENTITIES_SQL = f"""
WITH pairs AS ({TRIP_TRACKING_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY event_timestamp DESC,
      v_src_partition DESC, v_ingest_seq DESC, u_src_partition DESC, u_ingest_seq DESC,
      u_stop_pos DESC) AS rn FROM pairs) p WHERE rn = 1),
arr AS (
  SELECT trip_id, stop_id, arrival_time AS scheduled_arrival FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, stop_id
      ORDER BY ingest_ts, src_partition, ingest_seq, stop_pos) AS rn
    FROM ({STOP_UPDATES_SQL}) s) a WHERE rn = 1)
SELECT l.route_id, l.trip_id, l.current_stop_id, l.current_status, l.arrival_delay,
       l.departure_delay, l.event_timestamp, a.scheduled_arrival
FROM latest l LEFT JOIN arr a ON l.trip_id = a.trip_id AND l.current_stop_id = a.stop_id
ORDER BY l.route_id, l.trip_id
"""

FIELD_DEFAULTS_SQL = f"""
WITH v AS (SELECT * FROM {RECORDS_SQL} r WHERE topic = 'vehicle-data' AND vehicle IS NOT NULL)
SELECT 'trip_id' AS field, count(*) FILTER (WHERE vehicle.trip.trip_id IS NULL) AS filled, '' AS "default" FROM v
UNION ALL SELECT 'route_id', count(*) FILTER (WHERE vehicle.trip.route_id IS NULL), '' FROM v
UNION ALL SELECT 'start_time', count(*) FILTER (WHERE vehicle.trip.start_time IS NULL), '' FROM v
UNION ALL SELECT 'start_date', count(*) FILTER (WHERE vehicle.trip.start_date IS NULL), '' FROM v
UNION ALL SELECT 'stop_id', count(*) FILTER (WHERE vehicle.stop_id IS NULL), '' FROM v
UNION ALL SELECT 'current_stop_sequence',
  count(*) FILTER (WHERE vehicle.current_stop_sequence IS NULL), '0' FROM v
UNION ALL SELECT 'current_status', count(*) FILTER (WHERE vehicle.current_status IS NULL), '2' FROM v
UNION ALL SELECT 'event_timestamp', count(*) FILTER (WHERE vehicle."timestamp" IS NULL), '0' FROM v
UNION ALL SELECT 'is_deleted', count(*) FILTER (WHERE is_deleted IS NULL), 'false' FROM v
"""

ROUTE_DELAY_WINDOWS_SQL = f"""
SELECT route_id, to_timestamp(b * 300) AS window_start, to_timestamp(b * 300 + 300) AS window_end,
       count(*) AS observations, avg(arrival_delay::DOUBLE) AS mean_delay,
       min(arrival_delay) AS min_delay, max(arrival_delay) AS max_delay,
       avg(CASE WHEN arrival_delay > 300 THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM (SELECT *, epoch_us(ingest_ts) // 300000000 AS b FROM ({STOP_UPDATES_SQL}) s) x
GROUP BY route_id, b
"""
