"""The delay detector as a continuous job.

Each micro-batch is worked on as the batch detector does it: a route's
observations are cut into stretches, and a stretch gets the delays before it as
context.  The context of the first stretch is what earlier micro-batches left:
the last 200 delays of each route, a small table.  So no route has to fit into
one task, only single delays are shuffled, and what is remembered stays small.

Copies of landed records are recognised by ranges of offsets, in whatever order
and however late records arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from .. import schemas as S
from ..operators import flatten as FL
from ..operators import history as H
from ..plans import detector as D
from ..session import scratch_path
from ..sources import records as R
from ..sources.sinks import BATCH_COLUMN, append_jdbc, write_batch
from . import runner
from .memory import RecordLog, RouteTails

HISTORY_ROW = StructType([
    StructField("route_id", StringType(), True), StructField("trip_id", StringType(), True),
    StructField("ingest_ts", TimestampType(), True), StructField("src_partition", IntegerType(), True),
    StructField("ingest_seq", LongType(), True), StructField("stop_pos", IntegerType(), True),
    StructField("arrival_delay", IntegerType(), True),
    StructField("history", ArrayType(IntegerType(), True), True),
    StructField("ready", BooleanType(), True),
])


def _per_batch(entities: DataFrame, out_dir: str, table: str, work: Callable[[DataFrame, int], DataFrame],
               trigger: dict, each_once: bool, after: Callable[[int, SparkSession], None] | None = None) -> StreamingQuery:
    """Write ``work(observations with context, rows)`` of every micro-batch into its folder of ``out_dir/table``.

    With ``each_once`` a record is taken in once, however often it is landed.
    What is remembered is written last, so a batch that failed is done again.
    """
    log, tails = RecordLog(f"{out_dir}/_state/records"), RouteTails(f"{out_dir}/_state/tails")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = log.unseen(batch, batch_id) if each_once else batch
        observed = FL.delay_observations(new, dedupe=each_once).persist()
        rows = tails.with_context(observed, batch_id)
        write_batch(work(rows, observed.count()), f"{out_dir}/{table}", batch_id)
        if after:
            after(batch_id, batch.sparkSession)
        tails.replace(rows, batch_id)
        if each_once:
            log.add(batch, batch_id)
        observed.unpersist()
        batch.unpersist()

    return (entities.writeStream.foreachBatch(write)
            .option("checkpointLocation", runner.checkpoint_dir(out_dir))
            .trigger(**trigger).start())


def _updates(entities: DataFrame) -> DataFrame:
    return entities.where(F.col("topic") == S.UPDATES_TOPIC).select(*FL.RECORD_KEY, "ingest_ts", "id", "trip_update")


def delay_history_stream(entities: DataFrame, out_dir: str,
                         trigger: dict = runner.LOADER_TRIGGER) -> StreamingQuery:
    """Landed entities -> observations with histories -> ``out_dir/delay_history``."""
    def work(rows: DataFrame, count: int) -> DataFrame:
        return H.with_history(rows).where("not context").select(*D.HISTORY_COLUMNS)
    return _per_batch(_updates(entities), out_dir, "delay_history", work, trigger, each_once=True)


def _scores(phi: float | None = None, theta: float | None = None) -> Callable[[DataFrame, int], DataFrame]:
    return lambda rows, count: D.flagged(D.forecasts(rows, count, phi, theta))


def pinned_scores_stream(entities: DataFrame, out_dir: str, phi: float = D.PINNED_PHI,
                         theta: float = D.PINNED_THETA,
                         trigger: dict = runner.LOADER_TRIGGER) -> StreamingQuery:
    """Landed entities -> fixed-coefficient scores appended to ``out_dir/delay_scores``."""
    return _per_batch(_updates(entities), out_dir, "delay_scores", _scores(phi, theta), trigger, each_once=True)


def anomaly_stream(records: DataFrame, out_dir: str,
                   trigger: dict = runner.LOADER_TRIGGER, jdbc: dict | None = None) -> StreamingQuery:
    """Raw updates topic -> decode -> fitted forecast -> ``out_dir/delay_scores``.

    Raw topic records are not deduplicated (a value sent twice is two
    events), as in the batch load.
    """
    def copy(batch_id: int, spark: SparkSession) -> None:
        # A relational copy of the nine stored columns; JDBC appends are at-least-once.
        stored = spark.read.parquet(f"{out_dir}/delay_scores/{BATCH_COLUMN}={int(batch_id)}")
        append_jdbc(stored.select(*S.DELAY_SCORES.fieldNames()), **jdbc)

    good = R.good_entities(R.decode_records(records.filter(F.col("topic") == S.UPDATES_TOPIC)))
    return _per_batch(_updates(good), out_dir, "delay_scores", _scores(), trigger, each_once=False, after=copy if jdbc else None)


SCORE_ROW = StructType([f for f in S.DELAY_SCORES.fields] + [
    StructField("src_partition", IntegerType(), True), StructField("ingest_seq", LongType(), True),
    StructField("stop_pos", IntegerType(), True)])


def _sorted_fields(schema: StructType, names: list[str]) -> StructType:
    by_name = {f.name: f for f in schema.fields}
    return StructType([by_name[n] for n in names])


def stream_delay_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed table read as a stream to the end, with each route's last delays kept between batches."""
    out_dir = scratch_path(spark, "stream-history")
    runner.finish([delay_history_stream(runner.replay(spark, base_dir, "entity_stream"),
                                        out_dir, runner.ONCE)])
    return runner.read_output(spark, f"{out_dir}/delay_history",
                              HISTORY_ROW)


def stream_pinned_delay_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fixed-coefficient detector over the landed table read as a stream."""
    out_dir = scratch_path(spark, "stream-pinned")
    runner.finish([pinned_scores_stream(runner.replay(spark, base_dir, "entity_stream"),
                                        out_dir, trigger=runner.ONCE)])
    return runner.read_output(spark, f"{out_dir}/delay_scores", _sorted_fields(SCORE_ROW, D.SCORE_COLUMNS))


def stream_delay_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted detector over the raw updates topic read as a stream."""
    out_dir = scratch_path(spark, "stream-anomalies")
    runner.finish([anomaly_stream(runner.replay(spark, base_dir, "entity_records"),
                                  out_dir, runner.ONCE)])
    return runner.read_output(spark, f"{out_dir}/delay_scores", _sorted_fields(SCORE_ROW, D.SCORE_COLUMNS))
