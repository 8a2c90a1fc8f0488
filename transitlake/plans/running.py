"""How trains really ran: the timetable as observed, and running times between neighbouring stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import flatten as FL
from ..session import scratch_path
from ..sources.tables import read_table
from .landed import STOP_UPDATES_SQL
from .timetable import RUN, VEHICLE_DWELL_TIMES_SQL, vehicle_dwell_times

VISIT = [*RUN, "stop_id"]
DATE_FOLDER = "service_date"


def observed_timetable(entities: DataFrame) -> DataFrame:
    """The best known arrival and departure of every trip at every stop.

    Where the vehicle was seen standing at the stop, its first and last such
    report count.  Elsewhere the last prediction counts: one with an arrival
    time if there is any, else one with a departure time.  Both sides are
    aggregates that copies of a record don't change, so none are removed first.
    """
    position = F.struct(*FL.POSITION, "stop_pos")
    known = F.when(F.col("arrival_time") != 0, 2).when(F.col("departure_time") != 0, 1).otherwise(0)
    predicted = (FL.stop_updates(entities, False, [*VISIT, "route_id", "stop_sequence", "arrival_time", "departure_time"])
                 .where("trip_id != '' and stop_id != ''").groupBy(*VISIT)
                 .agg(F.max_by(F.struct("route_id", "stop_sequence"), position).alias("listed"),
                      F.max_by(F.struct("arrival_time", "departure_time"), F.struct(known, position)).alias("times")))
    visits = (vehicle_dwell_times(entities).where("stop_id != ''")
              .select(*VISIT, "first_stopped", "last_stopped", F.struct("route_id", "stop_sequence").alias("reported")))
    seen = F.col("first_stopped").isNotNull()
    place = F.coalesce("listed", "reported")

    def time(standing: str, field: str):
        return F.when(seen, F.col(standing)).otherwise(F.nullif(F.col("times")[field], F.lit(0)))

    return predicted.join(visits, VISIT, "full").select(
        *VISIT, place["route_id"].alias("route_id"), place["stop_sequence"].alias("stop_sequence"), seen.alias("seen"),
        time("first_stopped", "arrival_time").alias("arrival_time"),
        time("last_stopped", "departure_time").alias("departure_time"))


def _folder(start_date):
    """Folder name of a service date; the prefix keeps an empty date apart from a missing one."""
    return F.concat(F.lit("d"), start_date)


def store_observed_timetable(timetable: DataFrame, path: str) -> None:
    """Write a timetable below ``path``, one folder per service date.

    Dates that ``timetable`` holds replace their stored rows; others stay as
    they are.  A busy date is spread over several files.
    """
    (timetable.withColumn(DATE_FOLDER, _folder(F.col("start_date"))).hint("rebalance", F.col(DATE_FOLDER))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE_FOLDER).parquet(path))


def read_observed_timetable(spark: SparkSession, path: str, start_date: str | None = None) -> DataFrame:
    """The stored timetable, or one service date of it, for which no other date's files are read."""
    stored = spark.read.parquet(path)
    if start_date is not None:
        stored = stored.where(F.col(DATE_FOLDER) == _folder(F.lit(start_date)))
    return stored.drop(DATE_FOLDER)


def observed_timetable_job(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Rebuild the timetable as it was run and store it at ``path`` (by default a new one) by service date."""
    path = path or scratch_path(spark, "observed-timetable")
    store_observed_timetable(observed_timetable(read_table(spark, base_dir, "entity_stream")), path)
    return read_observed_timetable(spark, path)


OBSERVED_TIMETABLE_SQL = f"""
WITH updates AS (
  SELECT *, row(ingest_ts, src_partition, ingest_seq, stop_pos) AS place
  FROM ({STOP_UPDATES_SQL}) u WHERE trip_id <> '' AND stop_id <> ''),
visits AS (SELECT * FROM ({VEHICLE_DWELL_TIMES_SQL}) d WHERE stop_id <> ''),
first_reports AS (
  SELECT vehicle.trip.trip_id AS trip_id, coalesce(vehicle.trip.start_date, '') AS start_date, vehicle.stop_id AS stop_id,
         vehicle.current_stop_sequence AS stop_sequence
  FROM entity_stream
  WHERE topic = 'vehicle-data' AND vehicle.current_status = 1 AND vehicle.current_stop_sequence IS NOT NULL
    AND coalesce(vehicle."timestamp", 0) <> 0
  QUALIFY row_number() OVER (PARTITION BY vehicle.trip.trip_id, coalesce(vehicle.trip.start_date, ''), vehicle.stop_id
                             ORDER BY vehicle."timestamp", ingest_ts, src_partition, ingest_seq) = 1),
stops AS (SELECT trip_id, start_date, stop_id FROM updates UNION SELECT trip_id, start_date, stop_id FROM visits),
latest AS (
  SELECT trip_id, start_date, stop_id, route_id, stop_sequence FROM updates
  QUALIFY row_number() OVER (PARTITION BY trip_id, start_date, stop_id ORDER BY place DESC) = 1),
timed AS (
  SELECT trip_id, start_date, stop_id, nullif(arrival_time, 0) AS arrival_time, nullif(departure_time, 0) AS departure_time
  FROM updates WHERE arrival_time <> 0 OR departure_time <> 0
  QUALIFY row_number() OVER (PARTITION BY trip_id, start_date, stop_id ORDER BY arrival_time <> 0 DESC, place DESC) = 1)
SELECT s.trip_id, s.start_date, s.stop_id,
       CASE WHEN l.trip_id IS NULL THEN v.route_id ELSE l.route_id END AS route_id,
       CASE WHEN l.trip_id IS NULL THEN f.stop_sequence ELSE l.stop_sequence END AS stop_sequence, v.trip_id IS NOT NULL AS seen,
       CASE WHEN v.trip_id IS NULL THEN t.arrival_time ELSE v.first_stopped END AS arrival_time,
       CASE WHEN v.trip_id IS NULL THEN t.departure_time ELSE v.last_stopped END AS departure_time
FROM stops s LEFT JOIN latest l USING (trip_id, start_date, stop_id) LEFT JOIN timed t USING (trip_id, start_date, stop_id)
LEFT JOIN visits v USING (trip_id, start_date, stop_id) LEFT JOIN first_reports f USING (trip_id, start_date, stop_id)
"""


def leg_running_times(entities: DataFrame, planned: DataFrame) -> DataFrame:
    """Real against planned seconds between neighbouring stops, per route and leg.

    A trip's stops and its visits become one row each, as a trip has few of
    them, so both tables are shuffled by trip once.  Legs without all four
    times are left out.  The percentiles are exact; they count distinct whole
    seconds, of which a leg has few however often it is run.
    """
    trips = (planned.groupBy(*RUN)
             .agg(F.array_sort(F.collect_set(F.struct("stop_sequence", "stop_id", "arrival_time", "route_id"))).alias("stops")))
    visits = (vehicle_dwell_times(entities).groupBy(*RUN)
              .agg(F.map_from_entries(F.collect_list(F.struct("stop_id", "first_stopped"))).alias("arrived")))
    count = F.size("stops") - 1
    legs = F.arrays_zip(F.slice("stops", 1, count).alias("a"), F.slice("stops", 2, count).alias("b"))
    times = (trips.join(visits, RUN).select("arrived", F.explode(legs).alias("leg"))
             .select("leg.a.route_id", F.col("leg.a.stop_id").alias("from_stop"), F.col("leg.b.stop_id").alias("to_stop"),
                     (F.col("leg.b.arrival_time") - F.col("leg.a.arrival_time")).alias("planned"),
                     (F.try_element_at("arrived", F.col("leg.b.stop_id"))
                      - F.try_element_at("arrived", F.col("leg.a.stop_id"))).alias("real"))
             .where("planned is not null and real is not null"))
    return (times.groupBy("route_id", "from_stop", "to_stop")
            .agg(F.count("*").alias("legs"), F.avg("planned").alias("mean_planned"), F.avg("real").alias("mean_real"),
                 *[F.expr(f"percentile_disc({share}) within group (order by real)").cast("long").alias(name)
                   for name, share in (("median_real", 0.5), ("p90_real", 0.9))],
                 F.sum(F.col("real") - F.col("planned")).alias("lost_seconds")))


def leg_running_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stretches of line where trains lose time."""
    return leg_running_times(read_table(spark, base_dir, "entity_stream"), read_table(spark, base_dir, "planned_stops"))


LEG_RUNNING_TIMES_SQL = f"""
WITH visits AS ({VEHICLE_DWELL_TIMES_SQL}),
legs AS (
  SELECT trip_id, start_date, route_id, stop_id AS from_stop, arrival_time, lead(stop_id) OVER w AS to_stop,
         lead(arrival_time) OVER w - arrival_time AS planned
  FROM (SELECT DISTINCT * FROM planned_stops) p
  WINDOW w AS (PARTITION BY trip_id, start_date ORDER BY stop_sequence)),
timed AS (
  SELECT l.route_id, l.from_stop, l.to_stop, l.planned, b.first_stopped - a.first_stopped AS real_time
  FROM legs l
  JOIN visits a ON a.trip_id = l.trip_id AND a.start_date = l.start_date AND a.stop_id = l.from_stop
  JOIN visits b ON b.trip_id = l.trip_id AND b.start_date = l.start_date AND b.stop_id = l.to_stop
  WHERE l.planned IS NOT NULL)
SELECT route_id, from_stop, to_stop, count(*) AS legs, avg(planned) AS mean_planned, avg(real_time) AS mean_real,
       quantile_disc(real_time, 0.5) AS median_real, quantile_disc(real_time, 0.9) AS p90_real,
       CAST(sum(real_time - planned) AS BIGINT) AS lost_seconds
FROM timed GROUP BY ALL
"""
