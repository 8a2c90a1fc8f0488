"""Table schemas, declared once.

Epoch columns (``time``, ``timestamp``, ``event_timestamp``, ``arrival_time``,
``departure_time``) are whole Unix seconds.  Delays are signed seconds,
positive is late.  ``start_date`` is ``yyyyMMdd`` and ``start_time`` is
``HH:mm:ss`` that may exceed 24 h, so neither is ever parsed as a time.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRIP_DESCRIPTOR = _struct(("trip_id", StringType()), ("route_id", StringType()),
                          ("start_time", StringType()), ("start_date", StringType()))

STOP_TIME_EVENT = _struct(("delay", IntegerType()), ("time", LongType()))

STOP_TIME_UPDATE = _struct(("stop_sequence", IntegerType()), ("stop_id", StringType()),
                           ("arrival", STOP_TIME_EVENT), ("departure", STOP_TIME_EVENT))

TRIP_UPDATE = _struct(("trip", TRIP_DESCRIPTOR),
                      ("stop_time_update", ArrayType(STOP_TIME_UPDATE, True)))

VEHICLE_POSITION = _struct(("trip", TRIP_DESCRIPTOR), ("stop_id", StringType()),
                           ("current_stop_sequence", IntegerType()),
                           ("current_status", IntegerType()), ("timestamp", LongType()))

# Broker position of a record: with stop_pos after the stop explode, these
# give every row a total arrival order.
RECORD_POSITION = [("ingest_ts", TimestampType()), ("src_partition", IntegerType()),
                   ("ingest_seq", LongType())]

# Raw topic log: one row per broker record, value is a serialized FeedEntity.
TOPIC_RECORD = _struct(("topic", StringType()), ("value", BinaryType()), *RECORD_POSITION)

# Decoded entities in nested layout (the landed entity table).
LANDED_ENTITY = _struct(("topic", StringType()), *RECORD_POSITION,
                        ("id", StringType()), ("is_deleted", BooleanType()),
                        ("trip_update", TRIP_UPDATE), ("vehicle", VEHICLE_POSITION))

QUARANTINE = _struct(("topic", StringType()), ("src_partition", IntegerType()),
                     ("ingest_seq", LongType()), ("ingest_ts", TimestampType()),
                     ("reason", StringType()), ("size", IntegerType()))

# Stored result tables, in stored column order.
PROCESSED_VEHICLE = _struct(
    ("id", StringType()), ("is_deleted", BooleanType()), ("trip_id", StringType()),
    ("route_id", StringType()), ("start_time", StringType()), ("start_date", StringType()),
    ("stop_id", StringType()), ("current_stop_sequence", IntegerType()),
    ("current_status", IntegerType()), ("event_timestamp", LongType()))

PROCESSED_STOP_UPDATE = _struct(
    ("feed_entity_id", StringType()), ("trip_id", StringType()), ("route_id", StringType()),
    ("start_date", StringType()), ("stop_sequence", IntegerType()), ("stop_id", StringType()),
    ("arrival_delay", IntegerType()), ("arrival_time", LongType()),
    ("departure_delay", IntegerType()), ("departure_time", LongType()))

TRIP_TRACKING = _struct(
    ("trip_id", StringType()), ("route_id", StringType()), ("start_date", StringType()),
    ("current_stop_id", StringType()), ("current_stop_sequence", IntegerType()),
    ("current_status", IntegerType()), ("arrival_delay", IntegerType()),
    ("departure_delay", IntegerType()), ("event_timestamp", LongType()))

DELAY_SCORES = _struct(
    ("trip_id", StringType()), ("route_id", StringType()), ("start_date", StringType()),
    ("stop_id", StringType()), ("stop_sequence", IntegerType()),
    ("arrival_delay", IntegerType()), ("predicted_delay", DoubleType()),
    ("residual", DoubleType()), ("is_anomaly", BooleanType()))

# Fetch log: one row per HTTP attempt of a feed.
FEED_RESPONSE = _struct(
    ("response_id", LongType()), ("feed_id", LongType()), ("url", StringType()),
    ("poll_ts", TimestampType()), ("attempt", IntegerType()), ("fetched_ts", TimestampType()),
    ("http_status", IntegerType()), ("error", StringType()), ("body", BinaryType()))

FEED_SOURCE = _struct(("feed_id", LongType()), ("url", StringType()),
                      ("feed_name", StringType()), ("route_ids", ArrayType(StringType(), True)),
                      ("enabled", BooleanType()))

# Topic names the publisher writes.
UPDATES_TOPIC = "updates-data"
VEHICLE_TOPIC = "vehicle-data"

_POSITION_FIELDS = [StructField(n, t, True) for n, t in RECORD_POSITION]
_STOP_POS = StructField("stop_pos", IntegerType(), True)

# Stored rows with their broker position, as the loaders write them.
STOP_UPDATE_ROW = StructType(list(PROCESSED_STOP_UPDATE.fields) + _POSITION_FIELDS + [_STOP_POS])
VEHICLE_ROW = StructType(list(PROCESSED_VEHICLE.fields) + _POSITION_FIELDS)
TRACKING_PAIR = StructType(list(TRIP_TRACKING.fields) + [
    StructField("v_src_partition", IntegerType(), True), StructField("v_ingest_seq", LongType(), True),
    StructField("u_src_partition", IntegerType(), True), StructField("u_ingest_seq", LongType(), True),
    StructField("u_stop_pos", IntegerType(), True)])
