"""Data-quality reports for running the pipeline.

* late vehicle reports: the tracking join pairs rows by broker time, so a
  report that reached the broker long after the vehicle's own time can be
  paired with the wrong updates;
* feed fetch latency: how long each feed takes to answer, to size the poll
  interval against the 30-second cycle;
* stop-id spelling: ids that differ only by case or surrounding spaces never
  match in the exact-key join;
* feed rule violations: entities that break a rule of the feed format, which
  producers are told about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import flatten as FL
from ..operators import publish as P
from ..operators.feed_rules import rule_violations
from ..sources.tables import read_table
from .feeds import FEED_FETCH_SQL, feed_explode_job
from .landed import VEHICLE_POSITIONS_SQL

LATE_AFTER_SECONDS = 600


def late_vehicle_reports_job(spark: SparkSession, base_dir: str,
                             late_after: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per route and broker hour: vehicle reports, how many arrived late, the largest lag.

    Lag is broker time minus the vehicle's own time, in whole seconds; reports
    without a vehicle time (stored as 0) are counted but never late.
    """
    v = FL.vehicle_positions(read_table(spark, base_dir, "entity_stream"))
    lag = F.when(F.col("event_timestamp") > 0,
                 F.unix_seconds("ingest_ts") - F.col("event_timestamp"))
    return (v.withColumn("lag", lag)
            .groupBy("route_id", F.window("ingest_ts", "1 hour").start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_if(F.col("lag") > late_after).alias("late_reports"),
                 F.max("lag").alias("max_lag_seconds")))


LATE_VEHICLE_REPORTS_SQL_TEMPLATE = """
SELECT route_id, to_timestamp((epoch_us(ingest_ts) // 3600000000) * 3600) AS hour_start, count(*) AS reports,
       count(*) FILTER (WHERE lag > 600) AS late_reports, max(lag) AS max_lag_seconds
FROM (SELECT *, CASE WHEN event_timestamp > 0
                     THEN CAST(floor(epoch(ingest_ts)) AS BIGINT) - event_timestamp END AS lag
      FROM ({vehicles}) v) x
GROUP BY ALL
"""
LATE_VEHICLE_REPORTS_SQL = LATE_VEHICLE_REPORTS_SQL_TEMPLATE.format(vehicles=VEHICLE_POSITIONS_SQL)


def feed_fetch_latency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: polls with a snapshot, mean and largest seconds from poll start to snapshot."""
    fetches = P.resolve_fetches(P.without_bodies(read_table(spark, base_dir, "feed_responses")),
                                read_table(spark, base_dir, "feed_sources"))
    secs = (F.unix_micros("ingest_ts") - F.unix_micros("poll_ts")) / F.lit(1e6)
    return (fetches.filter(F.col("payload").isNotNull())
            .groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("fetched_polls"),
                 F.avg(secs).alias("mean_seconds"), F.max(secs).alias("max_seconds")))


FEED_FETCH_LATENCY_SQL_TEMPLATE = """
SELECT feed_id, count(*) AS fetched_polls,
       avg((epoch_us(ingest_ts) - epoch_us(poll_ts)) / 1e6) AS mean_seconds,
       max((epoch_us(ingest_ts) - epoch_us(poll_ts)) / 1e6) AS max_seconds
FROM ({fetches}) f WHERE payload IS NOT NULL GROUP BY feed_id
"""
FEED_FETCH_LATENCY_SQL = FEED_FETCH_LATENCY_SQL_TEMPLATE.format(fetches=FEED_FETCH_SQL)


def stop_id_spelling_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop ids of the stored stop updates that differ only by case or surrounding spaces."""
    stops = read_table(spark, base_dir, "stop_update_log").select("stop_id")
    norm = F.upper(F.trim(F.col("stop_id")))
    return (stops.groupBy(norm.alias("normalized_stop_id"))
            .agg(F.array_sort(F.collect_set("stop_id")).alias("variants"),
                 F.count(F.lit(1)).alias("rows"))
            .filter(F.size("variants") > 1))


STOP_ID_SPELLING_SQL = """
SELECT upper(trim(stop_id)) AS normalized_stop_id, list_sort(list(DISTINCT stop_id)) AS variants,
       count(*) AS rows
FROM stop_update_log GROUP BY 1 HAVING count(DISTINCT stop_id) > 1
"""


def feed_rule_violations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities of all fetched snapshots that break a rule of the feed format, one row per rule."""
    return rule_violations(feed_explode_job(spark, base_dir))
