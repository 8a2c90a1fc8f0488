"""Decode raw topic records into landed entities, keeping bad records apart.

``decode_records`` is one ``mapInArrow`` pass: each Arrow batch of raw
records is decoded in the Python worker and comes back as nested entity
columns plus a quarantine ``reason``.  The broker position columns pass
through as Arrow arrays, untouched.  Decoding is the one expensive step of
every raw-topic job, so the jobs decode once, write the result, and read the
good and the quarantined rows from what was written.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from .. import schemas as S
from . import wire

DECODED = StructType(list(S.LANDED_ENTITY.fields) + [
    StructField("reason", StringType(), True), StructField("size", IntegerType(), True)])


def _arrow_type(dtype) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dtype)


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tu_type = _arrow_type(S.TRIP_UPDATE)
    v_type = _arrow_type(S.VEHICLE_POSITION)
    for batch in batches:
        values = batch.column("value").to_pylist()
        ids, deleted, updates, vehicles, reasons, sizes = [], [], [], [], [], []
        for value in values:
            fields, reason = wire.decode_entity(value)
            fields = fields or {}
            ids.append(fields.get("id"))
            deleted.append(fields.get("is_deleted"))
            updates.append(fields.get("trip_update"))
            vehicles.append(fields.get("vehicle"))
            reasons.append(reason)
            sizes.append(None if value is None else len(value))
        yield pa.RecordBatch.from_arrays(
            [batch.column("topic"), batch.column("ingest_ts"), batch.column("src_partition"),
             batch.column("ingest_seq"), pa.array(ids, pa.string()), pa.array(deleted, pa.bool_()),
             pa.array(updates, tu_type), pa.array(vehicles, v_type),
             pa.array(reasons, pa.string()), pa.array(sizes, pa.int32())],
            names=DECODED.fieldNames())


def decode_records(records: DataFrame) -> DataFrame:
    """Raw topic records -> nested entities with a quarantine reason.

    ``reason`` is NULL for records that decode; otherwise ``null_value``,
    ``invalid_utf8`` (well-formed, but a string is not UTF-8) or
    ``malformed`` (truncated, overlong or invalid wire data).  Unknown and
    extension fields are ignored, missing fields decode as NULL.  Works on
    batch and streaming input.
    """
    raw = records.select("topic", "value", "ingest_ts", "src_partition", "ingest_seq")
    return raw.mapInArrow(_decode_batches, DECODED)


def good_entities(decoded: DataFrame) -> DataFrame:
    """Records that decoded, in the landed entity layout."""
    return decoded.filter(F.col("reason").isNull()).select(*S.LANDED_ENTITY.fieldNames())


def quarantined(decoded: DataFrame) -> DataFrame:
    """Records that did not decode, with the reason and the value's size."""
    return decoded.filter(F.col("reason").isNotNull()).select(*S.QUARANTINE.fieldNames())
