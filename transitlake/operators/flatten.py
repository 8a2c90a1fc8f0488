"""Flatten landed entities into the stored vehicle and stop-update rows.

Input is the landed entity table (nested layout: ``topic``, broker position,
``id``, ``is_deleted``, ``trip_update``, ``vehicle``).  Every function here is
a plain projection, filter or ``posexplode``; Catalyst prunes the nested
columns that are not used and pushes the topic filter into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.defaults import (default_flag, default_int, default_long,
                                  default_status, default_string)
from ..schemas import UPDATES_TOPIC, VEHICLE_TOPIC

RECORD_KEY = ["topic", "src_partition", "ingest_seq"]
POSITION = ["ingest_ts", "src_partition", "ingest_seq"]


def unique_records(df: DataFrame) -> DataFrame:
    """One row per broker record.

    Rows with the same (topic, partition, offset) are copies of one record
    (writer restarts) and equal in every column.  A value re-sent by the
    producer under another offset is a different record and stays.  The
    aggregation is keyed by the record id, which has no hot values, and
    combines copies map-side before the shuffle.
    """
    return df.dropDuplicates(RECORD_KEY)


def with_kind(df: DataFrame, kind: str) -> DataFrame:
    """Entities that carry payload ``kind`` (``trip_update`` or ``vehicle``), any topic."""
    if kind not in ("trip_update", "vehicle"):
        raise ValueError(f"kind must be 'trip_update' or 'vehicle', not {kind!r}")
    return df.filter(F.col(kind).isNotNull())


def flat_entities(df: DataFrame) -> DataFrame:
    """The flattened entity layout: nested fields as columns, stops as parallel arrays.

    Absent fields stay NULL (no defaults).  The ``stu_*`` arrays are NULL
    without a trip update and empty when it lists no stops.
    """
    tu = F.col("trip_update")
    v = F.col("vehicle")
    has_tu = tu.isNotNull()
    stops = F.coalesce(tu["stop_time_update"], F.array())

    def stop_field(extract):
        return F.when(has_tu, F.transform(stops, extract))

    return df.select(
        "topic", "ingest_ts", "src_partition", "ingest_seq", "id", "is_deleted",
        has_tu.alias("has_trip_update"),
        tu["trip"]["trip_id"].alias("tu_trip_id"),
        tu["trip"]["route_id"].alias("tu_route_id"),
        tu["trip"]["start_time"].alias("tu_start_time"),
        tu["trip"]["start_date"].alias("tu_start_date"),
        stop_field(lambda s: s["stop_sequence"]).alias("stu_stop_sequence"),
        stop_field(lambda s: s["stop_id"]).alias("stu_stop_id"),
        stop_field(lambda s: s["arrival"]["delay"]).alias("stu_arrival_delay"),
        stop_field(lambda s: s["arrival"]["time"]).alias("stu_arrival_time"),
        stop_field(lambda s: s["departure"]["delay"]).alias("stu_departure_delay"),
        stop_field(lambda s: s["departure"]["time"]).alias("stu_departure_time"),
        v.isNotNull().alias("has_vehicle"),
        v["trip"]["trip_id"].alias("v_trip_id"),
        v["trip"]["route_id"].alias("v_route_id"),
        v["trip"]["start_time"].alias("v_start_time"),
        v["trip"]["start_date"].alias("v_start_date"),
        v["stop_id"].alias("v_stop_id"),
        v["current_stop_sequence"].alias("v_current_stop_sequence"),
        v["current_status"].alias("v_current_status"),
        v["timestamp"].alias("v_timestamp"),
    )


def vehicle_messages(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Vehicle-topic records that carry a vehicle payload."""
    out = df.filter((F.col("topic") == VEHICLE_TOPIC) & F.col("vehicle").isNotNull())
    return unique_records(out) if dedupe else out


def update_messages(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """Updates-topic records that carry a trip-update payload."""
    out = df.filter((F.col("topic") == UPDATES_TOPIC) & F.col("trip_update").isNotNull())
    return unique_records(out) if dedupe else out


def vehicle_positions(df: DataFrame, dedupe: bool = True) -> DataFrame:
    """One stored vehicle row per vehicle message, with the format's defaults.

    A vehicle without trip gets ``""`` for its four trip fields; an absent
    status is 2 while an explicit 0 stays 0.  Strings are kept as stored.
    ``is_deleted`` is copied and never acted on.
    """
    v = F.col("vehicle")
    trip = v["trip"]
    return vehicle_messages(df, dedupe).select(
        default_string(F.col("id")).alias("id"),
        default_flag(F.col("is_deleted")).alias("is_deleted"),
        default_string(trip["trip_id"]).alias("trip_id"),
        default_string(trip["route_id"]).alias("route_id"),
        default_string(trip["start_time"]).alias("start_time"),
        default_string(trip["start_date"]).alias("start_date"),
        default_string(v["stop_id"]).alias("stop_id"),
        default_int(v["current_stop_sequence"]).alias("current_stop_sequence"),
        default_status(v["current_status"]).alias("current_status"),
        default_long(v["timestamp"]).alias("event_timestamp"),
        *POSITION,
    )


# Stored stop-update columns: the entity and trip fields, and the fields of each listed stop.
_TRIP_FIELDS = {"feed_entity_id": "id", **{c: f"trip_update.trip.{c}" for c in ("trip_id", "route_id", "start_date")}}
_STOP_FIELDS = {"stop_sequence": "stop_sequence", "stop_id": "stop_id",
                "arrival_delay": "arrival.delay", "arrival_time": "arrival.time",
                "departure_delay": "departure.delay", "departure_time": "departure.time"}
_STOP_DEFAULTS = {"stop_id": default_string, "arrival_time": default_long, "departure_time": default_long}


def stop_updates(df: DataFrame, dedupe: bool = True, fields: list[str] | None = None) -> DataFrame:
    """One stored stop-update row per listed stop of each trip update.

    ``posexplode`` (not the outer form): a trip update with no stops gives no
    row.  ``stop_pos`` is the stop's 0-based position in the message.  Any
    absent value, including a whole absent arrival or departure, becomes
    ``""`` or 0.  The format's rule that a delay carries on to later stops is
    deliberately not applied.

    With ``fields`` only those of the stored columns are made (and the
    position); the others are neither read nor shuffled to remove copies.
    """
    trip = [c for c in _TRIP_FIELDS if fields is None or c in fields]
    stop = [c for c in _STOP_FIELDS if fields is None or c in fields]
    listed = F.arrays_zip(*[F.col(f"trip_update.stop_time_update.{_STOP_FIELDS[c]}").alias(c) for c in stop])
    messages = update_messages(df, dedupe=False).select(
        *RECORD_KEY, "ingest_ts", *[default_string(F.col(_TRIP_FIELDS[c])).alias(c) for c in trip],
        listed.alias("listed"))
    if dedupe:
        messages = unique_records(messages)
    return (messages.select(*trip, F.posexplode("listed").alias("stop_pos", "stop"), *POSITION)
            .select(*trip, *[_STOP_DEFAULTS.get(c, default_int)(F.col("stop")[c]).alias(c) for c in stop],
                    *POSITION, F.col("stop_pos").cast("int").alias("stop_pos")))


def tracking_vehicles(vehicles: DataFrame) -> DataFrame:
    """Vehicle side of the trip-tracking join, from ``vehicle_positions`` rows."""
    return vehicles.select("trip_id", "route_id", "start_date", "stop_id",
                           "current_stop_sequence", "current_status", "event_timestamp",
                           *POSITION)


def tracking_updates(stops: DataFrame) -> DataFrame:
    """Update side of the trip-tracking join, from ``stop_updates`` rows."""
    return stops.select("trip_id", "start_date", "stop_id", "stop_sequence",
                        "arrival_delay", "departure_delay", *POSITION, "stop_pos")


OBSERVATION_FIELDS = ["trip_id", "route_id", "start_date", "stop_sequence", "stop_id", "arrival_delay"]


def delay_observations(entities: DataFrame, dedupe: bool = True) -> DataFrame:
    """Detector input: one arrival delay per stop that a trip update lists, with its arrival order."""
    return stop_updates(entities, dedupe, OBSERVATION_FIELDS).select(*OBSERVATION_FIELDS, *POSITION, "stop_pos")


# Vehicle fields that can be absent, and the text of the default each gets.
VEHICLE_FIELD_DEFAULTS = [
    ("trip_id", ""), ("route_id", ""), ("start_time", ""), ("start_date", ""),
    ("stop_id", ""), ("current_stop_sequence", "0"), ("current_status", "2"),
    ("event_timestamp", "0"), ("is_deleted", "false"),
]


def field_default_counts(df: DataFrame) -> DataFrame:
    """How often each vehicle field was absent and got its default.

    One pass with a conditional count per field, then an unpivot of the
    single result row; no per-field scans.
    """
    v = F.col("vehicle")
    trip = v["trip"]
    source = {
        "trip_id": trip["trip_id"], "route_id": trip["route_id"],
        "start_time": trip["start_time"], "start_date": trip["start_date"],
        "stop_id": v["stop_id"], "current_stop_sequence": v["current_stop_sequence"],
        "current_status": v["current_status"], "event_timestamp": v["timestamp"],
        "is_deleted": F.col("is_deleted"),
    }
    counts = vehicle_messages(df).agg(*[
        F.count_if(source[name].isNull()).alias(name) for name, _ in VEHICLE_FIELD_DEFAULTS])
    rows = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(name).alias("filled"),
                 F.lit(default).alias("default"))
        for name, default in VEHICLE_FIELD_DEFAULTS])
    return counts.select(F.inline(rows))
