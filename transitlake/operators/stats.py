"""Model-free delay statistics: time windows and approximate aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_THRESHOLD_SECONDS = 300


def route_delay_windows(observations: DataFrame, width: str = "5 minutes",
                        late_after: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Arrival-delay statistics per route in tumbling broker-time windows.

    Windows are aligned to the epoch.  The aggregate is partial (map-side),
    keyed by (route, window); a hot route is spread over all its windows.
    Works unchanged on a watermarked stream.
    """
    delay = F.col("arrival_delay")
    return (observations
            .groupBy("route_id", F.window("ingest_ts", width).alias("w"))
            .agg(F.count(F.lit(1)).alias("observations"),
                 F.avg(delay.cast("double")).alias("mean_delay"),
                 F.min(delay).alias("min_delay"),
                 F.max(delay).alias("max_delay"),
                 F.avg(F.when(delay > late_after, 1.0).otherwise(0.0)).alias("late_share"))
            .select("route_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "observations", "mean_delay",
                    "min_delay", "max_delay", "late_share"))


def approx_delay_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of arrival delay per route, exact counts.

    ``percentile_approx`` keeps a bounded-size sketch per route and merges the
    per-task sketches, so a hot route costs no more than any other; the rank
    error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("arrival_delay", [0.5, 0.9, 0.99], accuracy)
    return (observations.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("route_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def approx_active_trips(vehicles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trips per (route, service date), exact report counts.

    HyperLogLog++ sketches are merged across tasks; ``rsd`` 1% keeps the
    estimate well inside a 5% error.
    """
    return (vehicles.groupBy("route_id", "start_date")
            .agg(F.approx_count_distinct("trip_id", rsd).alias("trips"),
                 F.count(F.lit(1)).alias("vehicle_reports")))
