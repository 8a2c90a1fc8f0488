"""Reports on how the service ran and was predicted: against the timetable, at the stops, and between trains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import flatten as FL
from ..sources.tables import read_table
from .landed import STOP_UPDATES_SQL, VEHICLE_POSITIONS_SQL

LATE_SECONDS = 300
RUN = ["trip_id", "start_date"]
STOPPED = 1


def timetable_adherence(planned: DataFrame, entities: DataFrame) -> DataFrame:
    """Each planned stop with the last arrival time reported for it and the deviation in seconds.

    The last report is an aggregate that repeated records don't change, so
    they need not be removed first.
    """
    stop = [*RUN, "stop_sequence"]
    reported = (FL.stop_updates(entities, False, [*stop, "arrival_time"]).where("arrival_time != 0").groupBy(*stop)
                .agg(F.max_by("arrival_time", F.struct(*FL.POSITION, "stop_pos")).alias("reported_time")))
    return (planned.dropDuplicates(stop).join(reported, stop, "left")
            .select(*stop, "route_id", "stop_id", F.col("arrival_time").alias("planned_time"), "reported_time",
                    (F.col("reported_time") - F.col("arrival_time")).alias("deviation")))


def timetable_adherence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where trips run early or late against the timetable."""
    return timetable_adherence(read_table(spark, base_dir, "planned_stops"), read_table(spark, base_dir, "entity_stream"))


TIMETABLE_ADHERENCE_SQL = f"""
WITH reported AS (
  SELECT trip_id, start_date, stop_sequence,
         last(arrival_time ORDER BY ingest_ts, src_partition, ingest_seq, stop_pos) AS reported_time
  FROM ({STOP_UPDATES_SQL}) u WHERE arrival_time <> 0 GROUP BY ALL)
SELECT trip_id, start_date, stop_sequence, route_id, stop_id, arrival_time AS planned_time, reported_time,
       reported_time - arrival_time AS deviation
FROM (SELECT DISTINCT * FROM planned_stops) p LEFT JOIN reported USING (trip_id, start_date, stop_sequence)
"""


def service_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and route: planned, missed and unplanned trips, and how punctual the planned stops were."""
    planned, entities = read_table(spark, base_dir, "planned_stops"), read_table(spark, base_dir, "entity_stream")
    late = F.col("deviation") > LATE_SECONDS
    trips = (timetable_adherence(planned, entities).groupBy(*RUN)
             .agg(F.min_by("route_id", "stop_sequence").alias("planned_route"), F.count("deviation").alias("timed"),
                  F.sum("deviation").alias("deviations"), F.count_if(late).alias("late")))
    ran = FL.vehicle_positions(entities, dedupe=False).groupBy(*RUN).agg(F.min("route_id").alias("seen_route"))
    both = trips.join(ran, RUN, "full").where("planned_route is not null or (trip_id != '' and start_date != '')")
    timed = F.sum("timed")
    return (both.groupBy("start_date", F.coalesce("planned_route", "seen_route").alias("route_id"))
            .agg(F.count("planned_route").alias("planned_trips"),
                 F.count_if(F.col("seen_route").isNull()).alias("missed_trips"),
                 F.count_if(F.col("planned_route").isNull()).alias("unplanned_trips"),
                 F.coalesce(timed, F.lit(0)).alias("timed_stops"),
                 F.when(timed > 0, F.sum("deviations") / timed).alias("mean_deviation"),
                 F.when(timed > 0, F.sum("late") / timed).alias("late_share")))


SERVICE_REPORT_SQL = f"""
WITH stops AS ({TIMETABLE_ADHERENCE_SQL}),
planned AS (SELECT DISTINCT trip_id, start_date, first_value(route_id) OVER (
              PARTITION BY trip_id, start_date ORDER BY stop_sequence) AS route_id FROM stops),
ran AS (SELECT trip_id, start_date, min(route_id) AS route_id FROM ({VEHICLE_POSITIONS_SQL}) v GROUP BY ALL),
trips AS (
  SELECT p.start_date, p.route_id, p.trip_id, 'planned' AS kind, r.trip_id IS NULL AS missed
  FROM planned p LEFT JOIN ran r ON p.trip_id = r.trip_id AND p.start_date = r.start_date
  UNION ALL
  SELECT start_date, route_id, trip_id, 'unplanned', false FROM ran r
  WHERE trip_id <> '' AND start_date <> ''
    AND NOT EXISTS (SELECT 1 FROM planned p WHERE p.trip_id = r.trip_id AND p.start_date = r.start_date)),
figures AS (
  SELECT p.start_date, p.route_id, count(deviation) AS timed_stops, avg(deviation) AS mean_deviation,
         avg(CAST(deviation > {LATE_SECONDS} AS INT)) AS late_share
  FROM stops s JOIN planned p ON s.trip_id = p.trip_id AND s.start_date = p.start_date GROUP BY ALL)
SELECT start_date, route_id, count(*) FILTER (WHERE kind = 'planned') AS planned_trips,
       count(*) FILTER (WHERE missed) AS missed_trips, count(*) FILTER (WHERE kind = 'unplanned') AS unplanned_trips,
       coalesce(any_value(timed_stops), 0) AS timed_stops, any_value(mean_deviation) AS mean_deviation,
       any_value(late_share) AS late_share
FROM trips LEFT JOIN figures USING (start_date, route_id) GROUP BY start_date, route_id
"""


def vehicle_dwell_times(entities: DataFrame) -> DataFrame:
    """How long each trip's vehicle stood at each stop, from neighbouring reports of standing there.

    Only the fields used are read and shuffled.  A status without a stop
    sequence says nothing, as the feed format has it.
    """
    v = F.col("vehicle")
    text = {"trip_id": v["trip"]["trip_id"], "start_date": v["trip"]["start_date"],
            "route_id": v["trip"]["route_id"], "stop_id": v["stop_id"]}
    reports = (FL.vehicle_messages(entities, dedupe=False)
               .select(*FL.RECORD_KEY, "ingest_ts", v["timestamp"].alias("at"), v["current_stop_sequence"].alias("stop_sequence"),
                       *[F.coalesce(field, F.lit("")).alias(name) for name, field in text.items()],
                       F.coalesce((v["current_status"] == STOPPED) & v["current_stop_sequence"].isNotNull(),
                                  F.lit(False)).alias("stopped"))
               .where("trip_id != '' and at != 0").dropDuplicates(FL.RECORD_KEY))
    order = ["at", *FL.POSITION]
    run = Window.partitionBy(*RUN).orderBy(*order)
    stayed = F.lag("stopped").over(run) & (F.lag("stop_id").over(run) == F.col("stop_id"))
    return (reports.withColumn("stood", F.when(stayed, F.col("at") - F.lag("at").over(run)).otherwise(0))
            .where("stopped").groupBy(*RUN, "stop_id")
            .agg(F.min_by("route_id", F.struct(*order)).alias("route_id"), F.count("*").alias("stopped_reports"),
                 F.min("at").alias("first_stopped"), F.max("at").alias("last_stopped"), F.sum("stood").alias("dwell_seconds"),
                 F.min_by("stop_sequence", F.struct(*order)).alias("stop_sequence")))


def vehicle_dwell_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where delays build up: standing time per trip and stop."""
    return vehicle_dwell_times(read_table(spark, base_dir, "entity_stream")).drop("stop_sequence")


VEHICLE_DWELL_TIMES_SQL = """
WITH reports AS (
  SELECT coalesce(vehicle.trip.trip_id, '') AS trip_id, coalesce(vehicle.trip.start_date, '') AS start_date,
         coalesce(vehicle.trip.route_id, '') AS route_id, coalesce(vehicle.stop_id, '') AS stop_id,
         vehicle."timestamp" AS seen_at,
         coalesce(vehicle.current_status = 1 AND vehicle.current_stop_sequence IS NOT NULL, false) AS stopped,
         ingest_ts, src_partition, ingest_seq
  FROM (SELECT DISTINCT * FROM entity_stream) e WHERE topic = 'vehicle-data' AND vehicle IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id, start_date
                               ORDER BY seen_at, ingest_ts, src_partition, ingest_seq) AS n
  FROM reports WHERE trip_id <> '' AND seen_at <> 0)
SELECT a.trip_id, a.start_date, a.stop_id, arg_min(a.route_id, a.n) AS route_id, count(*) AS stopped_reports,
       min(a.seen_at) AS first_stopped, max(a.seen_at) AS last_stopped,
       CAST(sum(coalesce(a.seen_at - b.seen_at, 0)) AS BIGINT) AS dwell_seconds
FROM numbered a LEFT JOIN numbered b
  ON a.trip_id = b.trip_id AND a.start_date = b.start_date AND b.n = a.n - 1
 AND b.stopped AND b.stop_id = a.stop_id
WHERE a.stopped GROUP BY a.trip_id, a.start_date, a.stop_id
"""


def stop_headways_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gap between successive trains of a route at each stop, to find bunching and long waits."""
    visits = vehicle_dwell_times_job(spark, base_dir)
    order = Window.partitionBy("route_id", "stop_id").orderBy("first_stopped", *RUN)
    return visits.select(*RUN, "stop_id", "route_id", F.col("first_stopped").alias("arrived"),
                         F.lag("trip_id").over(order).alias("previous_trip_id"),
                         (F.col("first_stopped") - F.lag("first_stopped").over(order)).alias("headway_seconds"))


STOP_HEADWAYS_SQL = f"""
SELECT trip_id, start_date, stop_id, route_id, first_stopped AS arrived, lag(trip_id) OVER w AS previous_trip_id,
       first_stopped - lag(first_stopped) OVER w AS headway_seconds
FROM ({VEHICLE_DWELL_TIMES_SQL}) d
WINDOW w AS (PARTITION BY route_id, stop_id ORDER BY first_stopped, trip_id, start_date)
"""


def judged_predictions(entities: DataFrame, fields: list[str]) -> DataFrame:
    """Predicted arrivals made ahead of the real one, with it as ``first_stopped`` and the ``error`` in seconds.

    The real arrival is when the trip's vehicle was first seen standing at the
    stop.  Errors are predicted minus real seconds: positive if the train came
    earlier than predicted.
    """
    visit = [*RUN, "stop_id"]
    predicted = FL.stop_updates(entities, fields=[*visit, "arrival_time", *fields]).where("arrival_time != 0")
    arrived = vehicle_dwell_times(entities).select(*visit, "first_stopped")
    return (predicted.join(arrived, visit).where(F.unix_micros("ingest_ts") < F.col("first_stopped") * 1_000_000)
            .withColumn("error", F.col("arrival_time") - F.col("first_stopped")))


def arrival_prediction_accuracy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far predicted arrivals were off, per route and whole minutes ahead."""
    ahead = F.col("first_stopped") * 1_000_000 - F.unix_micros("ingest_ts")
    return (judged_predictions(read_table(spark, base_dir, "entity_stream"), ["route_id"])
            .groupBy("route_id", F.floor(ahead / 60_000_000).alias("lead_minutes"))
            .agg(F.count("*").alias("predictions"), F.avg("error").alias("mean_error"),
                 F.avg(F.abs("error")).alias("mean_abs_error")))


ARRIVAL_PREDICTION_ACCURACY_SQL = f"""
SELECT u.route_id, (d.first_stopped * 1000000 - epoch_us(u.ingest_ts)) // 60000000 AS lead_minutes, count(*) AS predictions,
       avg(u.arrival_time - d.first_stopped) AS mean_error, avg(abs(u.arrival_time - d.first_stopped)) AS mean_abs_error
FROM ({STOP_UPDATES_SQL}) u JOIN ({VEHICLE_DWELL_TIMES_SQL}) d
  ON u.trip_id = d.trip_id AND u.start_date = d.start_date AND u.stop_id = d.stop_id
WHERE u.arrival_time <> 0 AND epoch_us(u.ingest_ts) < d.first_stopped * 1000000
GROUP BY ALL
"""


def delay_propagation(entities: DataFrame, planned: DataFrame) -> DataFrame:
    """Each trip update's arrival delay at every later planned stop, carried on from the stops it lists.

    A trip's planned stops become one row, which each of its updates is joined
    with once; the delays are then carried on inside the row.  An unknown
    delay at a listed stop is carried on as unknown.
    """
    update, stops = F.col("trip_update"), "trip_update.stop_time_update"
    updates = FL.unique_records(FL.update_messages(entities, dedupe=False).select(
        *FL.RECORD_KEY, *[update["trip"][c].alias(c) for c in RUN],
        F.arrays_zip(*[F.col(f"{stops}.{field}").alias(name) for field, name in (
            ("stop_sequence", "stop_sequence"), ("arrival.time", "time"), ("arrival.delay", "delay"))]).alias("listed")))
    # Of several elements with one stop sequence the last counts, so their place comes second.
    updates = updates.withColumn("listed", F.filter(F.transform("listed", lambda s, at: F.struct(
        s["stop_sequence"].alias("stop_sequence"), at.alias("at"), s["time"].alias("time"), s["delay"].alias("delay"))),
        lambda s: s["stop_sequence"].isNotNull())).where(F.size("listed") > 0)
    runs = planned.groupBy(*RUN).agg(F.collect_set(F.struct("stop_sequence", "stop_id", "arrival_time")).alias("planned"))
    times = F.map_from_entries(F.transform("planned", lambda p: F.struct(p["stop_sequence"], p["arrival_time"])))
    known = F.transform("listed", lambda s: F.struct(
        s["stop_sequence"].alias("stop_sequence"), s["at"].alias("at"),
        F.coalesce(s["time"] - F.try_element_at("times", s["stop_sequence"]), s["delay"].cast("long")).alias("delay")))
    own = F.array_max(F.filter("delays", lambda s: s["stop_sequence"] == F.col("stop.stop_sequence")))
    before = F.array_max(F.filter("delays", lambda s: s["stop_sequence"] < F.col("stop.stop_sequence")))
    return (updates.join(runs, RUN).withColumn("times", times).withColumn("delays", known)
            .select("src_partition", "ingest_seq", *RUN, "delays", F.explode("planned").alias("stop"))
            .where(F.col("stop.stop_sequence") >= F.array_min("delays.stop_sequence"))
            .withColumns({"own": own, "before": before})
            .select("src_partition", "ingest_seq", "stop.stop_sequence", *RUN, "stop.stop_id",
                    F.col("own").isNotNull().alias("listed"), F.col("own.delay").alias("listed_delay"),
                    F.col("before.delay").alias("carried_delay"),
                    F.when(F.col("own").isNotNull(), F.col("own.delay")).otherwise(F.col("before.delay")).alias("arrival_delay")))


def delay_propagation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delay every landed trip update implies for the rest of its trip, beside what it states."""
    return delay_propagation(read_table(spark, base_dir, "entity_stream"), read_table(spark, base_dir, "planned_stops"))


DELAY_PROPAGATION_SQL = """
WITH planned AS (SELECT DISTINCT trip_id, start_date, stop_sequence, stop_id, arrival_time FROM planned_stops),
updates AS (
  SELECT src_partition, ingest_seq, trip_update.trip.trip_id AS trip_id, trip_update.trip.start_date AS start_date,
         trip_update.stop_time_update AS stops
  FROM (SELECT DISTINCT * FROM entity_stream) e WHERE topic = 'updates-data' AND trip_update IS NOT NULL),
elements AS (
  SELECT u.* EXCLUDE stops, i AS place, stops[i].stop_sequence AS stop_sequence, stops[i].arrival AS arrival
  FROM updates u, unnest(range(1, len(stops) + 1)) t(i)),
listed AS (
  SELECT e.src_partition, e.ingest_seq, e.trip_id, e.start_date, e.stop_sequence,
         coalesce(e.arrival."time" - p.arrival_time, e.arrival.delay) AS delay
  FROM elements e LEFT JOIN planned p USING (trip_id, start_date, stop_sequence)
  WHERE e.stop_sequence IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.src_partition, e.ingest_seq, e.stop_sequence ORDER BY place DESC) = 1),
spans AS (SELECT src_partition, ingest_seq, trip_id, start_date, min(stop_sequence) AS first FROM listed GROUP BY ALL),
rest AS (
  SELECT s.src_partition, s.ingest_seq, p.* FROM spans s JOIN planned p USING (trip_id, start_date)
  WHERE p.stop_sequence >= s.first)
SELECT r.src_partition, r.ingest_seq, r.stop_sequence, r.trip_id, r.start_date, r.stop_id,
       own.ingest_seq IS NOT NULL AS listed, own.delay AS listed_delay, prev.delay AS carried_delay,
       CASE WHEN own.ingest_seq IS NOT NULL THEN own.delay ELSE prev.delay END AS arrival_delay
FROM rest r
LEFT JOIN listed own ON own.src_partition = r.src_partition AND own.ingest_seq = r.ingest_seq
                    AND own.stop_sequence = r.stop_sequence
LEFT JOIN listed prev ON prev.src_partition = r.src_partition AND prev.ingest_seq = r.ingest_seq
  AND prev.stop_sequence = (SELECT max(l.stop_sequence) FROM listed l
                            WHERE l.src_partition = r.src_partition AND l.ingest_seq = r.ingest_seq
                              AND l.stop_sequence < r.stop_sequence)
"""
