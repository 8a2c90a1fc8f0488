"""Better arrival predictions: learn how far the feed's are off, keep that, and correct later ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import flatten as FL
from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .timetable import judged_predictions

CUTOFF = dt.datetime(2026, 3, 13, tzinfo=dt.timezone.utc)
#: A route's own correction needs this many past predictions, else that of all routes counts.
MIN_PREDICTIONS = 30
#: Stated delay in whole minutes: late trains catch up, so the feed's error grows with the delay it states.
DELAY_MINUTES = "floor(arrival_delay / 60)"


def learn_corrections(entities: DataFrame) -> DataFrame:
    """The median error of past predictions by stated delay and route, by stated delay, and overall.

    A NULL route or delay stands for all of them.  The result has at most a
    row per route and minute of delay.  Medians are exact: they are merged
    from counts of whole seconds, so a busy route needs no task of its own.
    """
    judged = judged_predictions(entities, ["route_id", "arrival_delay"])
    return (judged.withColumn("delay_minutes", F.expr(DELAY_MINUTES)).rollup("delay_minutes", "route_id")
            .agg(F.count("*").alias("predictions"),
                 F.expr("percentile_disc(0.5) within group (order by error)").cast("long").alias("seconds"))
            .where((F.col("predictions") >= MIN_PREDICTIONS) | F.col("delay_minutes").isNull()))


def correct_arrivals(entities: DataFrame, learned: DataFrame) -> DataFrame:
    """Every predicted arrival of ``entities`` with ``corrected_time``, from ``learn_corrections`` rows.

    The most specific correction counts; with none the prediction stays as it is.
    """
    fields = ["trip_id", "start_date", "route_id", "stop_id", "arrival_delay", "arrival_time"]
    predictions = (FL.stop_updates(entities, fields=fields).where("arrival_time != 0")
                   .withColumn("delay_minutes", F.expr(DELAY_MINUTES)))
    by_route = learned.where("route_id is not null").select("delay_minutes", "route_id", F.col("seconds").alias("by_route"))
    by_delay = (learned.where("route_id is null and delay_minutes is not null")
                .select("delay_minutes", F.col("seconds").alias("by_delay")))
    overall = learned.where("delay_minutes is null").agg(F.max("seconds")).scalar()
    error = F.coalesce("by_route", "by_delay", overall, F.lit(0))
    return (predictions.join(by_route, ["delay_minutes", "route_id"], "left").join(by_delay, "delay_minutes", "left")
            .select("src_partition", "ingest_seq", "stop_pos", "trip_id", "start_date", "route_id", "stop_id",
                    F.col("arrival_time").alias("predicted_time"), (F.col("arrival_time") - error).alias("corrected_time")))


def arrival_correction_job(spark: SparkSession, base_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Learn from the records before ``cutoff``, store what was learned, and correct the predictions from then on."""
    entities, ingested = read_table(spark, base_dir, "entity_stream"), F.col("ingest_ts")
    learned = materialize(learn_corrections(entities.where(ingested < F.lit(cutoff))), scratch_path(spark, "arrival-corrections"))
    return correct_arrivals(entities.where(ingested >= F.lit(cutoff)), learned)
