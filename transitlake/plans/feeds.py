"""Feed publishing jobs over the fetch log and the feed configuration."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import publish as P
from ..session import materialize, scratch_path, staged
from ..sources.fetch import fetch_feeds
from ..sources.sinks import append_parquet
from ..sources.tables import read_table
from ..sources.topics import publish_to_kafka


def _fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.resolve_fetches(read_table(spark, base_dir, "feed_responses"),
                             read_table(spark, base_dir, "feed_sources"))


def feed_fetch_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One snapshot per feed and poll under the one-retry rule; failures are reported."""
    return _fetches(spark, base_dir)


FEED_FETCH_SQL = """
WITH r AS (SELECT DISTINCT * FROM feed_responses),
g AS (
  SELECT feed_id, poll_ts, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
         min(attempt) FILTER (WHERE error IS NULL AND http_status < 400) AS ok_attempt,
         max(attempt) AS last_attempt
  FROM r GROUP BY feed_id, poll_ts)
SELECT g.feed_id, s.url, g.poll_ts, g.attempts,
       c.body AS payload,
       CASE WHEN g.ok_attempt IS NULL THEN l.error END AS error,
       CASE WHEN g.ok_attempt IS NULL THEN l.fetched_ts ELSE c.fetched_ts END AS ingest_ts
FROM g
LEFT JOIN r c ON c.feed_id = g.feed_id AND c.poll_ts = g.poll_ts AND c.attempt = g.ok_attempt
LEFT JOIN r l ON l.feed_id = g.feed_id AND l.poll_ts = g.poll_ts AND l.attempt = g.last_attempt
LEFT JOIN feed_sources s ON s.feed_id = g.feed_id
"""


def feed_fetch_health_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configured feed: polls fetched first time, after a retry, or skipped."""
    sources = read_table(spark, base_dir, "feed_sources")
    attempts = P.without_bodies(read_table(spark, base_dir, "feed_responses"))
    return P.fetch_health(P.resolve_fetches(attempts, sources), sources)


FEED_FETCH_HEALTH_SQL = f"""
WITH f AS ({FEED_FETCH_SQL})
SELECT s.feed_id, s.url, count(f.feed_id) AS polls,
       count(*) FILTER (WHERE f.payload IS NOT NULL AND f.attempts = 1) AS first_try,
       count(*) FILTER (WHERE f.payload IS NOT NULL AND f.attempts = 2) AS retried,
       count(*) FILTER (WHERE f.feed_id IS NOT NULL AND f.payload IS NULL) AS skipped
FROM feed_sources s LEFT JOIN f ON f.feed_id = s.feed_id
GROUP BY s.feed_id, s.url
"""


def _exploded(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> tuple[DataFrame, str]:
    """Explode every chosen snapshot once and write the result (entities and rejects)."""
    out_dir = out_dir or scratch_path(spark, "feed-explode")
    exploded = materialize(P.explode_snapshots(_fetches(spark, base_dir)), f"{out_dir}/exploded")
    append_parquet(P.bad_snapshots(exploded), f"{out_dir}/quarantine")
    return exploded, out_dir


def feed_explode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per entity of each fetched snapshot; undecodable snapshots are quarantined."""
    exploded, _ = _exploded(spark, base_dir)
    return P.exploded_entities(exploded).drop("ingest_ts")


def entity_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exploded entities routed to their topics."""
    exploded, _ = _exploded(spark, base_dir)
    return (P.route_entities(P.exploded_entities(exploded))
            .select("feed_id", "poll_ts", "entity_pos", "topic", "value"))


TOPIC_RECORD_COLUMNS = ["topic", "value", "ingest_ts", "feed_id", "poll_ts", "entity_pos"]


def publish_records(spark: SparkSession, responses: DataFrame, sources: DataFrame,
                    out_dir: str) -> DataFrame:
    """Fetch log -> topic records, written to ``out_dir/records`` partitioned by topic.

    Undecodable snapshots go to ``out_dir/quarantine``; the other feeds of
    the same poll still publish.
    """
    with staged(P.explode_snapshots(P.resolve_fetches(responses, sources)), out_dir) as exploded:
        append_parquet(P.bad_snapshots(exploded), f"{out_dir}/quarantine")
        records = P.route_entities(P.exploded_entities(exploded)).select(*TOPIC_RECORD_COLUMNS)
        append_parquet(records, f"{out_dir}/records", partition_by=["topic"])
    return spark.read.parquet(f"{out_dir}/records").select(*TOPIC_RECORD_COLUMNS)


def feed_poll_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed publisher over the whole fetch log, writing the topic log."""
    return publish_records(spark, read_table(spark, base_dir, "feed_responses"),
                           read_table(spark, base_dir, "feed_sources"),
                           scratch_path(spark, "feed-publish"))


def quarantined_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")


def poll_and_publish(spark: SparkSession, sources_path: str, out_dir: str, fetcher=None,
                     bootstrap_servers: str | None = None) -> DataFrame:
    """One poll cycle: fetch every enabled feed, append the attempts to the fetch log,
    then publish the chosen snapshots as topic records.

    Fetching is not repeatable, so the attempts are written before anything
    reads them; publishing then works from the written log and a lost
    executor never re-fetches.  The poll's records are returned and, with
    ``bootstrap_servers``, also sent to that broker.
    """
    poll_ts = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    sources = spark.read.parquet(sources_path)
    day = F.lit(poll_ts.date())
    append_parquet(fetch_feeds(sources, fetcher, poll_ts).withColumn("poll_date", day), f"{out_dir}/feed_responses",
                   partition_by=["poll_date"])
    this_poll = (spark.read.parquet(f"{out_dir}/feed_responses")
                 .where((F.col("poll_date") == day) & (F.col("poll_ts") == F.lit(poll_ts))))
    records = publish_records(spark, this_poll, sources, f"{out_dir}/poll").where(F.col("poll_ts") == F.lit(poll_ts))
    if bootstrap_servers:
        publish_to_kafka(records, bootstrap_servers)
    return records
