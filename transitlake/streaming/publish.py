"""The feed publisher as a continuous job over the fetch log.

A feed is fetched again only after its first attempt failed, so the first
successful attempt that arrives decides its poll.  The decided polls are kept
in a table, and each micro-batch publishes those of its polls that are not
there yet.  So feeds and files may arrive in any order and however late, rows
logged twice are absorbed, and no feed has to fit in one task.  Chosen
snapshots are exploded and routed per micro-batch, written into batch-owned
folders, so a replayed batch never duplicates a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..operators import publish as P
from ..plans.feeds import TOPIC_RECORD_COLUMNS
from ..session import scratch_path
from ..sources.sinks import BATCH_COLUMN, write_batch
from . import runner

CHOSEN_KEY = StructType([StructField("feed_id", LongType(), True), StructField("poll_ts", TimestampType(), True)])


def chosen_snapshots(responses: DataFrame, decided: DataFrame) -> DataFrame:
    """One snapshot per (feed, poll) of ``responses`` that succeeded and is not in ``decided``."""
    snapshot = F.struct(F.col("body").alias("payload"), F.col("fetched_ts").alias("ingest_ts"))
    return (responses.where(P.attempt_ok()).groupBy("feed_id", "poll_ts")
            .agg(F.min_by(snapshot, "attempt").alias("chosen"))
            .join(decided, (F.col("feed_id").eqNullSafe(F.col("decided_feed")))
                  & (F.col("poll_ts").eqNullSafe(F.col("decided_poll"))), "left_anti")
            .select("feed_id", "poll_ts", "chosen.*"))


def decided_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The polls that micro-batches before ``batch_id`` decided."""
    if runner.path_exists(spark, path):
        keys = spark.read.schema(StructType([*CHOSEN_KEY, StructField(BATCH_COLUMN, LongType())])).parquet(path)
        keys = keys.where(F.col(BATCH_COLUMN) < batch_id)
    else:
        keys = spark.createDataFrame([], CHOSEN_KEY)
    return keys.select(F.col("feed_id").alias("decided_feed"), F.col("poll_ts").alias("decided_poll"))


def feed_publish_stream(responses: DataFrame, out_dir: str,
                        trigger: dict = runner.REPORT_TRIGGER) -> StreamingQuery:
    """Fetch log (stream) -> topic records in ``out_dir/records`` partitioned by topic."""

    def write(batch: DataFrame, batch_id: int) -> None:
        chosen = chosen_snapshots(batch, decided_before(batch.sparkSession, f"{out_dir}/chosen", batch_id)).persist()
        write_batch(chosen.select("feed_id", "poll_ts"), f"{out_dir}/chosen", batch_id)
        exploded = P.explode_snapshots(chosen).persist()
        write_batch(P.bad_snapshots(exploded), f"{out_dir}/quarantine", batch_id)
        records = P.route_entities(P.exploded_entities(exploded)).select(*TOPIC_RECORD_COLUMNS)
        write_batch(records, f"{out_dir}/records", batch_id, partition_by=["topic"])
        exploded.unpersist()
        chosen.unpersist()

    return (responses.writeStream.foreachBatch(write)
            .option("checkpointLocation", runner.checkpoint_dir(out_dir))
            .trigger(**trigger).start())


RECORD_ROW = StructType([
    StructField("topic", StringType(), True), StructField("value", BinaryType(), True),
    StructField("ingest_ts", TimestampType(), True), StructField("feed_id", LongType(), True),
    StructField("poll_ts", TimestampType(), True), StructField("entity_pos", IntegerType(), True),
])


def stream_feed_publish_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fetch log read as a stream to the end; every topic record once."""
    out_dir = scratch_path(spark, "stream-publish")
    runner.finish([feed_publish_stream(runner.replay(spark, base_dir, "feed_responses"),
                                       out_dir, runner.ONCE)])
    return runner.read_output(spark, f"{out_dir}/records", RECORD_ROW)
