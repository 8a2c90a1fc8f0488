"""Anomaly report over the stored delay scores.

The report reads only the top rows by residual (500 by default), so its
headline figures are not table-wide; the ``*_all`` jobs give the table-wide
figures.  Ranking is a ``TakeOrderedAndProject``: each task keeps its own top
rows and only those reach the final merge, so the cost does not depend on
table size beyond one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels
from ..sources.tables import read_table

DEFAULT_LIMIT = 500
REPORT_COLUMNS = ["route_id", "trip_id", "stop_id", "arrival_delay", "predicted_delay",
                  "residual", "is_anomaly"]


def _residual_order() -> list[Column]:
    # Spark orders NaN above every number, so descending puts NaN first and
    # nulls_last puts unscored rows at the end.
    return [F.col("residual").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in
              ("route_id", "trip_id", "stop_id", "arrival_delay", "predicted_delay", "is_anomaly")]]


def top_residuals(scores: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The rows with the largest residuals, NULL residuals last; all rows when ``limit`` is None."""
    ordered = scores.select(*REPORT_COLUMNS).orderBy(*_residual_order())
    return ordered if limit is None else ordered.limit(limit)


def _is_scored(c: str = "predicted_delay") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def summarize(rows: DataFrame) -> DataFrame:
    """Events, scored, flagged and the flagged rate over ``rows``."""
    return (rows.agg(F.count(F.lit(1)).alias("events"),
                     F.count_if(_is_scored()).alias("scored"),
                     F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("anomalies"))
            .withColumn("anomaly_rate", labels.rate_label("anomalies", "scored")))


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "delay_scores")


def top_residuals_job(spark: SparkSession, base_dir: str, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The anomaly report's input rows."""
    return top_residuals(_scores(spark, base_dir), limit)


TOP_RESIDUALS_SQL = """
SELECT route_id, trip_id, stop_id, arrival_delay, predicted_delay, residual, is_anomaly
FROM delay_scores
ORDER BY residual DESC NULLS LAST, route_id NULLS FIRST, trip_id NULLS FIRST,
         stop_id NULLS FIRST, arrival_delay NULLS FIRST, predicted_delay NULLS FIRST,
         is_anomaly NULLS FIRST
LIMIT 500
"""


def anomaly_summary_job(spark: SparkSession, base_dir: str, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Headline figures over the report's top rows."""
    return summarize(top_residuals_job(spark, base_dir, limit))


# Percent text as the report writes it: one decimal, then '%'.
def _rate_sql(f: str, s: str) -> str:
    return (f"CASE WHEN {s} = 0 THEN '—' ELSE "
            f"format('{{:.1f}}', CAST({f} AS DOUBLE) * 100.0 / CAST({s} AS DOUBLE)) || '%' END")


ANOMALY_SUMMARY_SQL = f"""
SELECT count(*) AS events,
       count(*) FILTER (WHERE predicted_delay IS NOT NULL AND NOT isnan(predicted_delay)) AS scored,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       {_rate_sql("count(*) FILTER (WHERE is_anomaly)",
                  "count(*) FILTER (WHERE predicted_delay IS NOT NULL AND NOT isnan(predicted_delay))")}
         AS anomaly_rate
FROM ({TOP_RESIDUALS_SQL}) t
"""


def anomaly_rate_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-wide anomaly figures over every stored score."""
    return summarize(_scores(spark, base_dir))


ANOMALY_RATE_ALL_SQL = ANOMALY_SUMMARY_SQL.replace(f"({TOP_RESIDUALS_SQL}) t", "delay_scores")


def anomalies_by_route_job(spark: SparkSession, base_dir: str,
                           limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Flagged rows per route within the report's top rows, largest first."""
    top = top_residuals_job(spark, base_dir, limit)
    return (top.filter(F.col("is_anomaly") & F.col("route_id").isNotNull())
            .groupBy("route_id").agg(F.count(F.lit(1)).alias("anomalies"))
            .orderBy(F.desc("anomalies"), F.asc("route_id")))


ANOMALIES_BY_ROUTE_SQL = f"""
SELECT route_id, count(*) AS anomalies FROM ({TOP_RESIDUALS_SQL}) t
WHERE is_anomaly AND route_id IS NOT NULL
GROUP BY route_id ORDER BY anomalies DESC, route_id
"""


def anomalies_by_route_all_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, scored, flagged and flag rate per route over every stored score."""
    scores = _scores(spark, base_dir).filter(F.col("route_id").isNotNull())
    return (scores.groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(_is_scored()).alias("scored"),
                 F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("anomalies"))
            .withColumn("anomaly_rate", labels.rate_label("anomalies", "scored"))
            .orderBy(F.desc("anomalies"), F.asc("route_id")))


ANOMALIES_BY_ROUTE_ALL_SQL = f"""
SELECT route_id, count(*) AS events,
       count(*) FILTER (WHERE predicted_delay IS NOT NULL AND NOT isnan(predicted_delay)) AS scored,
       count(*) FILTER (WHERE is_anomaly) AS anomalies,
       {_rate_sql("count(*) FILTER (WHERE is_anomaly)",
                  "count(*) FILTER (WHERE predicted_delay IS NOT NULL AND NOT isnan(predicted_delay))")}
         AS anomaly_rate
FROM delay_scores WHERE route_id IS NOT NULL
GROUP BY route_id ORDER BY anomalies DESC, route_id
"""


def _readable(rows: DataFrame) -> list[Column]:
    return [F.col("route_id").alias("route"), "trip_id", F.col("stop_id").alias("stop"),
            labels.delay_label("arrival_delay").alias("delay"),
            labels.delay_label("predicted_delay").alias("predicted"),
            labels.residual_label("residual").alias("residual_s")]


def flagged_anomalies_job(spark: SparkSession, base_dir: str,
                          limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Flagged rows of the report's top rows, in report order, with readable values."""
    top = top_residuals_job(spark, base_dir, limit)
    return (top.filter(F.coalesce(F.col("is_anomaly"), F.lit(False)))
            .orderBy(*_residual_order()).select(*_readable(top)))


def scored_events_job(spark: SparkSession, base_dir: str,
                      limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """Scored rows of the report's top rows with a flag marker, in report order."""
    top = top_residuals_job(spark, base_dir, limit)
    return (top.filter(_is_scored()).orderBy(*_residual_order())
            .select(labels.flag_marker("is_anomaly").alias("flag"), *_readable(top)))


def residual_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residuals with one decimal place for every stored score."""
    return _scores(spark, base_dir).select("trip_id", "stop_id", "residual",
                                           labels.residual_label("residual").alias("label"))


RESIDUAL_LABEL_SQL = """
SELECT trip_id, stop_id, residual,
  CASE WHEN residual IS NULL OR isnan(residual) THEN '—'
       ELSE format('{:.1f}', residual) END AS label
FROM delay_scores
"""


def rate_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged share of scored rows per route, plus a whole-table row with NULL route.

    One aggregation: ``rollup`` yields the per-route rows and the grand total
    together.  Rows with a NULL route count only in the total.
    """
    scores = _scores(spark, base_dir)
    agg = (scores.rollup("route_id")
           .agg(F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("flagged"),
                F.count_if(_is_scored()).alias("scored"),
                F.grouping("route_id").alias("_total")))
    return (agg.filter(F.col("route_id").isNotNull() | (F.col("_total") == 1))
            .select("route_id", "flagged", "scored",
                    labels.rate_label("flagged", "scored").alias("label")))


RATE_LABEL_SQL = f"""
SELECT route_id, flagged, scored, {_rate_sql("flagged", "scored")} AS label FROM (
  SELECT route_id, count(*) FILTER (WHERE is_anomaly) AS flagged,
         count(*) FILTER (WHERE predicted_delay IS NOT NULL AND NOT isnan(predicted_delay)) AS scored
  FROM delay_scores WHERE route_id IS NOT NULL GROUP BY route_id
  UNION ALL
  SELECT NULL, count(*) FILTER (WHERE is_anomaly),
         count(*) FILTER (WHERE predicted_delay IS NOT NULL AND NOT isnan(predicted_delay))
  FROM delay_scores) t
"""


def flag_marker_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Siren marker for every stored score."""
    return _scores(spark, base_dir).select("trip_id", "stop_id", "is_anomaly",
                                           labels.flag_marker("is_anomaly").alias("marker"))


FLAG_MARKER_SQL = f"""
SELECT trip_id, stop_id, is_anomaly,
       CASE WHEN is_anomaly THEN '{labels.SIREN}' ELSE '' END AS marker
FROM delay_scores
"""


def _delay_label_sql(x: str) -> str:
    """Delay text in SQL for an integer or double column: truncate toward zero first."""
    s = f"CAST(trunc({x}) AS BIGINT)"
    return (f"CASE WHEN {x} IS NULL OR isnan(CAST({x} AS DOUBLE)) THEN '—' "
            f"WHEN {s} = 0 THEN 'On time' "
            f"ELSE (CASE WHEN abs({s}) >= 60 THEN CAST(abs({s}) // 60 AS VARCHAR) || 'm ' ELSE '' END)"
            f" || CAST(abs({s}) % 60 AS VARCHAR) || 's '"
            f" || CASE WHEN {s} < 0 THEN 'early' ELSE 'late' END END")


_READABLE_SQL = f"""route_id AS route, trip_id, stop_id AS stop,
       {_delay_label_sql("arrival_delay")} AS delay,
       {_delay_label_sql("predicted_delay")} AS predicted,
       CASE WHEN residual IS NULL OR isnan(residual) THEN '—'
            ELSE format('{{:.1f}}', residual) END AS residual_s"""

FLAGGED_ANOMALIES_SQL = f"""
SELECT {_READABLE_SQL}
FROM ({TOP_RESIDUALS_SQL}) t WHERE is_anomaly
ORDER BY residual DESC NULLS LAST, route_id NULLS FIRST, trip_id NULLS FIRST,
         stop_id NULLS FIRST, arrival_delay NULLS FIRST, predicted_delay NULLS FIRST,
         is_anomaly NULLS FIRST
"""

SCORED_EVENTS_SQL = f"""
SELECT CASE WHEN is_anomaly THEN '{labels.SIREN}' ELSE '' END AS flag, {_READABLE_SQL}
FROM ({TOP_RESIDUALS_SQL}) t WHERE predicted_delay IS NOT NULL AND NOT isnan(predicted_delay)
ORDER BY residual DESC NULLS LAST, route_id NULLS FIRST, trip_id NULLS FIRST,
         stop_id NULLS FIRST, arrival_delay NULLS FIRST, predicted_delay NULLS FIRST,
         is_anomaly NULLS FIRST
"""
