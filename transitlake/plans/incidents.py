"""Disruptions: the detector's flagged stop events, gathered into incidents per route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import flatten as FL
from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .detector import PINNED_PHI, PINNED_THETA, forecasts, with_sigma_flag

GAP_MICROS = 600 * 1_000_000
DETECTORS = {"pinned": (PINNED_PHI, PINNED_THETA), "fitted": (None, None)}


def flagged_events(entities: DataFrame, detector: str = "pinned") -> DataFrame:
    """Flagged stop events with ``at``, the broker time of their record in microseconds."""
    if detector not in DETECTORS:
        raise ValueError(f"detector must be one of {sorted(DETECTORS)}, not {detector!r}")
    observations = FL.delay_observations(entities).withColumn("at", F.unix_micros("ingest_ts"))
    scores = with_sigma_flag(forecasts(observations, 3 * entities.count(), *DETECTORS[detector]))
    return scores.where("is_anomaly").select("route_id", "trip_id", "start_date", "stop_id", "at", "residual")


def incidents(events: DataFrame) -> DataFrame:
    """One row per incident: events of a route with no more than ten minutes between neighbours.

    Events of one ten-minute slot always belong together, so only the slots'
    first and last times are put in order; no route's events pass through one
    task.  ``events`` is read twice and should be stored.
    """
    events = events.withColumn("slot", F.expr(f"at div {GAP_MICROS}"))
    slots = events.groupBy("route_id", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    route = Window.partitionBy("route_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(route) > GAP_MICROS, F.lit(True))
    labelled = (slots.withColumn("start", F.when(starts, F.col("first")))
                .select("route_id", "slot", F.last("start", ignorenulls=True).over(route).alias("incident")))
    return (events.join(labelled, ["route_id", "slot"]).groupBy("route_id", "incident")
            .agg(F.max("at").alias("last"), F.count("*").alias("events"),
                 F.count_distinct(F.struct("trip_id", "start_date")).alias("trips"),
                 F.count_distinct("stop_id").alias("stops"), F.max("residual").alias("max_residual"))
            .select("route_id", F.timestamp_micros("incident").alias("first_seen"), F.timestamp_micros("last").alias("last_seen"),
                    "events", "trips", "stops", "max_residual"))


def delay_incidents_job(spark: SparkSession, base_dir: str, detector: str = "pinned") -> DataFrame:
    """One alert per disruption, with its length and reach."""
    events = flagged_events(read_table(spark, base_dir, "entity_stream"), detector)
    return incidents(materialize(events, scratch_path(spark, "flagged-events")))
