"""The delay detector in batch: history, forecast, three-sigma flag, scores table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.labels import sigma_flag
from ..operators import flatten as FL
from ..operators import forecast as FC
from ..operators import history as H
from ..session import materialize, scratch_path
from ..sources.sinks import append_parquet
from ..sources.tables import read_table
from ..sources import records as R
from .landed import DELAY_OBSERVATIONS_SQL
from .raw import decode_stage

HISTORY_COLUMNS = ["route_id", "trip_id", "ingest_ts", "src_partition", "ingest_seq", "stop_pos",
                   "arrival_delay", "history", "ready"]
SCORE_COLUMNS = ["trip_id", "route_id", "start_date", "stop_id", "stop_sequence", "arrival_delay",
                 "predicted_delay", "residual", "is_anomaly", "src_partition", "ingest_seq",
                 "stop_pos"]
PINNED_PHI = 0.5
PINNED_THETA = 0.2


def _observations(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.delay_observations(read_table(spark, base_dir, "entity_stream"))


def delay_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each observation with its route's last 200 delays and whether it is warmed up."""
    return H.with_history(_observations(spark, base_dir)).select(*HISTORY_COLUMNS)


_HISTORY_TEMPLATE = """
SELECT route_id, trip_id, ingest_ts, src_partition, ingest_seq, stop_pos, arrival_delay,
       history, len(history) >= 50 AS ready
FROM (
  SELECT *, list(arrival_delay) OVER (
      PARTITION BY route_id ORDER BY ingest_ts, src_partition, ingest_seq, stop_pos
      ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS history
  FROM ({observations}) o) h
"""
DELAY_HISTORY_SQL = _HISTORY_TEMPLATE.format(observations=DELAY_OBSERVATIONS_SQL)


#: Observations fitted by one call, besides their context.
CHUNK_ROWS = 4096
#: Observations per task of the fits.
TASK_ROWS = 50_000


def forecasts(obs: DataFrame, rows: int, phi: float | None = None, theta: float | None = None) -> DataFrame:
    """Each observation with ``ready``, ``predicted_delay`` and ``sigma``.

    Only single delays are shuffled: a task gets a stretch of one route with
    the 199 delays before it, and cuts the histories out of that.  ``rows``,
    about the number of observations, sets the number of tasks.  Rows with a
    true column ``context`` count as earlier delays only and are left out.
    """
    spark = obs.sparkSession
    obs = obs if "context" in obs.columns else obs.withColumn("context", F.lit(False))
    columns = [c for c in obs.columns if c not in ("ingest_ts", "context")]
    fields = ", ".join(f"{n} {t}" for n, t in obs.dtypes if n in columns)

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("pos", ignore_index=True)
        own = np.flatnonzero((part["_own"] == part["_chunk"]) & ~part["context"])
        lengths = np.minimum(part["pos"].to_numpy()[own], H.HISTORY_LENGTH)
        ready = lengths >= H.WARM_UP
        pred, sigma = FC.forecast_series(part["arrival_delay"].to_numpy(dtype=float), own + 1 - lengths,
                                         np.where(ready, lengths, 0), phi, theta)
        return part.iloc[own][columns].assign(ready=ready, predicted_delay=pred, sigma=sigma)

    tasks = max(4 * spark.sparkContext.defaultParallelism, rows // TASK_ROWS + 1)
    fitted = (H.in_chunks(obs, chunk_rows=CHUNK_ROWS).select(*columns, "context", "pos", "_own", "_chunk")
              .repartition(tasks, "route_id", "_chunk").groupBy("route_id", "_chunk")
              .applyInPandas(fit, f"{fields}, ready boolean, predicted_delay double, sigma double"))
    return fitted.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in ("predicted_delay", "sigma")})


def flagged(forecast: DataFrame) -> DataFrame:
    """The stored score columns: residual and three-sigma flag from forecast and sigma."""
    return with_sigma_flag(forecast).select(*SCORE_COLUMNS)


def _landed_forecasts(spark: SparkSession, base_dir: str, phi: float | None = None,
                      theta: float | None = None, columns: list[str] | None = None) -> DataFrame:
    """Forecasts over the landed entities; with ``columns`` only those of an observation are carried along."""
    rows = read_table(spark, base_dir, "entity_stream").count()
    obs = _observations(spark, base_dir)
    return forecasts(obs.select("ingest_ts", *columns) if columns else obs, 3 * rows, phi, theta)


def rolling_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted one-step forecast and residual spread for every warmed-up observation."""
    columns = ["route_id", "src_partition", "ingest_seq", "stop_pos", "arrival_delay"]
    return _landed_forecasts(spark, base_dir, columns=columns).where("ready").select(*columns, "predicted_delay", "sigma")


def with_sigma_flag(forecast: DataFrame) -> DataFrame:
    """Adds residual and is_anomaly: a residual of more than three sigma, sigma above 0."""
    residual = F.abs(F.col("arrival_delay") - F.col("predicted_delay"))
    return (forecast.withColumn("residual", residual)
            .withColumn("is_anomaly", F.coalesce(sigma_flag("residual", "sigma"), F.lit(False))))


def sigma_flag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which warmed-up observations lie beyond three times their fit's residual spread."""
    return with_sigma_flag(rolling_forecast_job(spark, base_dir))


def delay_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detector over landed entities; the scores table is written and read back."""
    return materialize(flagged(_landed_forecasts(spark, base_dir)), scratch_path(spark, "delay-scores"))


def pinned_delay_scores_job(spark: SparkSession, base_dir: str, phi: float = PINNED_PHI,
                            theta: float = PINNED_THETA) -> DataFrame:
    """The detector with fixed ARIMA(1,1,1) coefficients, so every value is exactly defined."""
    FC.check_coefficients(phi, theta)
    return flagged(_landed_forecasts(spark, base_dir, phi, theta))


def detect_from_records(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Raw updates topic -> decoded stop rows -> scores appended to ``out_dir/delay_scores``."""
    with decode_stage(spark, records.filter(F.col("topic") == S.UPDATES_TOPIC), out_dir) as decoded:
        obs = FL.delay_observations(R.good_entities(decoded), dedupe=False)
        append_parquet(flagged(forecasts(obs, 3 * decoded.count())), f"{out_dir}/delay_scores")
    return spark.read.parquet(f"{out_dir}/delay_scores")


def delay_anomalies_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch job: raw updates topic to the stored scores table."""
    return detect_from_records(spark, read_table(spark, base_dir, "entity_records"),
                               scratch_path(spark, "anomaly-load"))
