"""Trip tracking: interval join of vehicles and stop updates, latest state per trip.

The join pairs every vehicle report with every stop update of the same trip
and stop whose broker times are at most ten minutes apart.  Trip ids recur on
other service dates and vehicles without trip all share ``""``, so joining on
(trip, stop) alone would compare every report of a key with every update of
that key over the whole history.  The batch form therefore adds a time bucket
as large as the interval to the equi-keys and copies each vehicle row into its
bucket's two neighbours: candidate pairs stay within a 30-minute band, each
true pair is met in exactly one bucket, and skew is bounded by traffic per
ten minutes instead of by the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_INTERVAL_SECONDS = 600

TRACKING_COLUMNS = ["trip_id", "route_id", "start_date", "current_stop_id",
                    "current_stop_sequence", "current_status", "arrival_delay",
                    "departure_delay", "event_timestamp"]
PAIR_ID_COLUMNS = ["v_src_partition", "v_ingest_seq", "u_src_partition", "u_ingest_seq",
                   "u_stop_pos"]


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def _v(c: str) -> Column:
    return F.col(f"v.{c}")


def _u(c: str) -> Column:
    return F.col(f"u.{c}")


def _pair_columns() -> list[Column]:
    v, u = _v, _u
    return [
        v("trip_id"), v("route_id"), v("start_date"), v("stop_id").alias("current_stop_id"),
        v("current_stop_sequence"), v("current_status"), u("arrival_delay"),
        u("departure_delay"), v("event_timestamp"),
        v("src_partition").alias("v_src_partition"), v("ingest_seq").alias("v_ingest_seq"),
        u("src_partition").alias("u_src_partition"), u("ingest_seq").alias("u_ingest_seq"),
        u("stop_pos").alias("u_stop_pos"),
    ]


def interval_join(vehicles: DataFrame, updates: DataFrame,
                  interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """Every (vehicle, stop update) pair on equal trip and stop within the interval.

    Keys compare exactly (case and spaces matter, ``""`` matches ``""``);
    start date, route and stop sequences are not compared.  Delays come from
    the update, everything else from the vehicle.  Both ends of the interval
    are included.
    """
    width = interval_seconds * 1_000_000
    v = (vehicles
         .withColumn("_vt", _micros(F.col("ingest_ts")))
         .withColumn("_bucket", F.explode(F.array(
             *[F.floor(F.col("_vt") / width) + F.lit(k) for k in (-1, 0, 1)]))))
    u = (updates
         .withColumn("_ut", _micros(F.col("ingest_ts")))
         .withColumn("_bucket", F.floor(F.col("_ut") / width)))
    cond = ((F.col("v.trip_id") == F.col("u.trip_id")) & (F.col("v.stop_id") == F.col("u.stop_id"))
            & (F.col("v._bucket") == F.col("u._bucket"))
            & (F.abs(F.col("v._vt") - F.col("u._ut")) <= F.lit(width)))
    return v.alias("v").join(u.alias("u"), cond, "inner").select(*_pair_columns())


def stream_interval_join(vehicles: DataFrame, updates: DataFrame,
                         interval_seconds: int = DEFAULT_INTERVAL_SECONDS) -> DataFrame:
    """The same join for two watermarked streams.

    A range condition on the event-time columns lets Spark bound each side's
    state by the other side's watermark plus the interval, so state stays the
    size of ten minutes of traffic.  The time bucket in the keys spreads trips
    that many vehicles share (``""``) over tasks; a bucket is two intervals
    long, so a vehicle's partners lie in two buckets at most.
    """
    delta = F.expr(f"INTERVAL {int(interval_seconds)} SECONDS")
    width = 2 * int(interval_seconds)

    def bucket(shift: int) -> Column:
        return F.floor((F.unix_micros("ingest_ts") / 1_000_000 + shift) / width)

    v = vehicles.withColumn("bucket", F.explode(F.array_distinct(F.array(bucket(-interval_seconds), bucket(interval_seconds)))))
    u = updates.withColumn("bucket", bucket(0))
    cond = ((F.col("v.trip_id") == F.col("u.trip_id")) & (F.col("v.stop_id") == F.col("u.stop_id"))
            & (F.col("v.bucket") == F.col("u.bucket"))
            & (F.col("v.ingest_ts") >= F.col("u.ingest_ts") - delta)
            & (F.col("v.ingest_ts") <= F.col("u.ingest_ts") + delta))
    return v.alias("v").join(u.alias("u"), cond, "inner").select(*_pair_columns())


# Tie order among a trip's rows with the same vehicle time.
LATEST_TIE_ORDER = ["current_stop_sequence", "current_stop_id", "current_status",
                    "arrival_delay", "departure_delay", "route_id", "start_date"]


def latest_per_trip(tracking: DataFrame, tie_order: list[str] | None = None) -> DataFrame:
    """The row with the greatest ``event_timestamp`` per trip.

    Ties, routine because one vehicle report matches many updates, go to the
    greatest ``tie_order`` tuple.  Written as a ``max`` over a struct whose
    fields are the ordering columns followed by the rest, so it is a hash
    aggregate with map-side partial results (sort-based, as the buffer is a
    struct): a hot trip (all vehicles without trip share ``""``) is reduced on
    each executor before the shuffle, unlike a ``row_number`` window that
    sorts the whole group in one task.
    """
    tie_order = list(tie_order or LATEST_TIE_ORDER)
    order = ["event_timestamp", *tie_order]
    rest = [c for c in tracking.columns if c not in order and c != "trip_id"]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (tracking.groupBy("trip_id").agg(best)
            .select("trip_id", *[F.col("_best")[c].alias(c) for c in order + rest]))


def first_arrival(stops: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One arrival time per (trip, stop): the first by ``order``, else the smallest.

    Partial aggregation keeps the shuffle to one row per (trip, stop) per
    task.  A stored 0 (unknown) is a value like any other.
    """
    if order:
        pick = F.min_by(F.col("arrival_time"), F.struct(*[F.col(c) for c in order]))
    else:
        pick = F.min("arrival_time")
    return stops.groupBy("trip_id", "stop_id").agg(pick.alias("scheduled_arrival"))


def arrival_lookup(latest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Attach at most one arrival time for each trip's current stop (left join).

    Every left row is kept exactly once: ``arrivals`` has one row per
    (trip, stop), so the join cannot fan out.  Start date is ignored.
    """
    a = arrivals.withColumnRenamed("trip_id", "_a_trip").withColumnRenamed("stop_id", "_a_stop")
    cond = (latest["trip_id"] == a["_a_trip"]) & (latest["current_stop_id"] == a["_a_stop"])
    return latest.join(a, cond, "left").drop("_a_trip", "_a_stop")


LIVE_TRIP_COLUMNS = ["route_id", "trip_id", "current_stop_id", "current_status",
                     "arrival_delay", "departure_delay", "event_timestamp", "scheduled_arrival"]


def live_trips(looked_up: DataFrame) -> DataFrame:
    """The live-trip report: projected and sorted by route, then trip.

    There is no recency filter: every trip ever tracked is active.
    """
    return looked_up.select(*LIVE_TRIP_COLUMNS).orderBy("route_id", "trip_id")


def route_filter(trips: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """Trips on the chosen routes; an empty or missing choice keeps all.

    Applied after the latest row per trip is chosen, so a trip that changed
    route is judged by its latest route.
    """
    if not routes:
        return trips
    return trips.filter(F.col("route_id").isin(list(routes)))


def match_counts(tracking: DataFrame) -> DataFrame:
    """Stop updates matched per stored vehicle report (fan-out of the join)."""
    return (tracking.groupBy("trip_id", "start_date", "current_stop_id", "event_timestamp")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.min("arrival_delay").alias("min_arrival_delay"),
                 F.max("arrival_delay").alias("max_arrival_delay")))
