"""From logged feed fetches to topic records.

The poller fetches every enabled feed once per poll cycle and retries a
failed request once, about five seconds later; a feed whose two attempts
fail is skipped for that poll while the others publish.  Each chosen
snapshot is split into its entities, and each entity is routed to the
updates topic (trip update), the vehicle topic (vehicle) or both.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

from ..schemas import UPDATES_TOPIC, VEHICLE_TOPIC
from ..sources import wire


def attempt_ok() -> Column:
    """A fetch attempt succeeded: no error and an HTTP status below 400."""
    return F.col("error").isNull() & (F.col("http_status") < 400)


def without_bodies(responses: DataFrame) -> DataFrame:
    """The fetch log for questions that don't need the snapshots: ``body`` only says whether there was one."""
    return responses.withColumn("body", F.when(F.col("body").isNotNull(), F.lit(True)))


def resolve_fetches(responses: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per (feed, poll): the chosen snapshot under the retry rule.

    Attempt 1 is chosen if it succeeded, else attempt 2 if it succeeded.
    ``attempts`` counts the attempts logged (1, 2 or both); rows logged twice (same
    response id, identical) count once because every aggregate here ignores
    exact copies.  ``error`` and ``ingest_ts`` come from the last attempt when
    none succeeded.  The aggregation is keyed by (feed, poll) — small groups,
    combined map-side — and shuffles each chosen body once.  The feed's configured
    URL is attached from the feed table (a few rows; Spark broadcasts it after
    checking its size).
    """
    ok_attempt = F.when(attempt_ok(), F.col("attempt"))
    chosen = F.min_by(F.struct(F.col("body").alias("payload"), F.col("fetched_ts").alias("ts")),
                      ok_attempt)
    last = F.max_by(F.struct(F.col("error").alias("error"), F.col("fetched_ts").alias("ts")),
                    F.col("attempt"))
    resolved = (responses.groupBy("feed_id", "poll_ts")
                .agg(sum(F.coalesce(F.max(F.when(F.col("attempt") == n, 1)), F.lit(0)) for n in (1, 2)).alias("attempts"),
                     F.min(ok_attempt).alias("_ok"), chosen.alias("_chosen"), last.alias("_last")))
    urls = sources.select("feed_id", F.col("url").alias("_src_url"))
    ok = F.col("_ok").isNotNull()
    return (resolved.join(urls, "feed_id", "left")
            .select("feed_id", F.col("_src_url").alias("url"), "poll_ts", "attempts",
                    F.when(ok, F.col("_chosen.payload")).alias("payload"),
                    F.when(~ok, F.col("_last.error")).alias("error"),
                    F.when(ok, F.col("_chosen.ts")).otherwise(F.col("_last.ts")).alias("ingest_ts")))


def fetch_health(fetches: DataFrame, sources: DataFrame) -> DataFrame:
    """Per configured feed: polls fetched first time, after the retry, or skipped."""
    has = F.col("payload").isNotNull()
    per_feed = (fetches.groupBy("feed_id")
                .agg(F.count(F.lit(1)).alias("polls"),
                     F.count_if(has & (F.col("attempts") == 1)).alias("first_try"),
                     F.count_if(has & (F.col("attempts") == 2)).alias("retried"),
                     F.count_if(~has).alias("skipped")))
    zero = F.lit(0).cast("long")
    return (sources.select("feed_id", "url").join(per_feed, "feed_id", "left")
            .select("feed_id", "url",
                    *[F.coalesce(F.col(c), zero).alias(c)
                      for c in ("polls", "first_try", "retried", "skipped")]))


EXPLODED = StructType([
    StructField("feed_id", LongType(), True), StructField("poll_ts", TimestampType(), True),
    StructField("ingest_ts", TimestampType(), True),
    StructField("entity_pos", IntegerType(), True), StructField("entity_id", StringType(), True),
    StructField("has_trip_update", BooleanType(), True),
    StructField("has_vehicle", BooleanType(), True), StructField("entity", BinaryType(), True),
    StructField("reason", StringType(), True),
])


def _explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        feed_ids = batch.column("feed_id").to_pylist()
        polls = batch.column("poll_ts")
        ingests = batch.column("ingest_ts")
        payloads = batch.column("payload").to_pylist()
        take, pos, eid, has_tu, has_v, body, reason = [], [], [], [], [], [], []
        for i, payload in enumerate(payloads):
            entities, why = wire.split_feed(payload)
            if entities is None:
                take.append(i); pos.append(None); eid.append(None); has_tu.append(None)
                has_v.append(None); body.append(None); reason.append(why)
                continue
            for k, (entity_id, tu, v, raw) in enumerate(entities):
                take.append(i); pos.append(k); eid.append(entity_id); has_tu.append(tu)
                has_v.append(v); body.append(raw); reason.append(None)
        idx = pa.array(take, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(feed_ids, pa.int64()).take(idx), polls.take(idx), ingests.take(idx),
             pa.array(pos, pa.int32()), pa.array(eid, pa.string()), pa.array(has_tu, pa.bool_()),
             pa.array(has_v, pa.bool_()), pa.array(body, pa.binary()),
             pa.array(reason, pa.string())],
            names=EXPLODED.fieldNames())


def explode_snapshots(fetches: DataFrame) -> DataFrame:
    """One row per entity of every fetched snapshot, in message order.

    Snapshots that do not decode yield one row with a ``reason`` and no
    entity, to be quarantined; an empty payload yields no rows.  Rows without
    a payload (failed polls) are dropped before decoding.
    """
    todo = (fetches.filter(F.col("payload").isNotNull())
            .select("feed_id", "poll_ts", "ingest_ts", "payload"))
    return todo.mapInArrow(_explode_batches, EXPLODED)


def exploded_entities(exploded: DataFrame) -> DataFrame:
    return (exploded.filter(F.col("reason").isNull())
            .select("feed_id", "poll_ts", "entity_pos", "entity_id", "has_trip_update",
                    "has_vehicle", "entity", "ingest_ts"))


def bad_snapshots(exploded: DataFrame) -> DataFrame:
    return exploded.filter(F.col("reason").isNotNull()).select("feed_id", "poll_ts", "reason")


def route_entities(entities: DataFrame) -> DataFrame:
    """One row per (entity, topic): updates, vehicles, both or none; never deduplicated."""
    topics = F.array_compact(F.array(
        F.when(F.col("has_trip_update"), F.lit(UPDATES_TOPIC)),
        F.when(F.col("has_vehicle"), F.lit(VEHICLE_TOPIC))))
    return entities.withColumn("topic", F.explode(topics)).withColumnRenamed("entity", "value")
