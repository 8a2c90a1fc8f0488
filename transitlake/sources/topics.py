"""Topic sources and sinks: a Kafka broker in production, Parquet files offline.

Records carry ``topic``, ``value`` (a serialized FeedEntity, no key) and
their broker position: ``ingest_ts`` (record timestamp), ``src_partition``
and ``ingest_seq`` (offset).  Jobs read topics from the earliest offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from .sinks import append_parquet


def read_topics_stream(spark: SparkSession, bootstrap_servers: str,
                       topics: list[str] = (S.UPDATES_TOPIC, S.VEHICLE_TOPIC),
                       max_offsets: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Topic records from a Kafka broker as a stream, from the earliest offset.

    ``max_offsets`` bounds the records of a micro-batch; ``options`` are passed
    on to the source, such as security settings.
    """
    limit = {} if max_offsets is None else {"maxOffsetsPerTrigger": str(max_offsets)}
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", "earliest")
           .options(**limit, **(options or {}))
           .load())
    return from_kafka_columns(raw)


def from_kafka_columns(raw: DataFrame) -> DataFrame:
    """Kafka's (topic, value, timestamp, partition, offset) as topic records."""
    return raw.select("topic", "value", F.col("timestamp").alias("ingest_ts"),
                      F.col("partition").alias("src_partition"), F.col("offset").alias("ingest_seq"))


def with_ingest_time(df: DataFrame) -> DataFrame:
    """Stamp rows that have no broker time with the current time (processing time)."""
    if "ingest_ts" in df.columns:
        return df.withColumn("ingest_ts", F.coalesce(F.col("ingest_ts"), F.current_timestamp()))
    return df.withColumn("ingest_ts", F.current_timestamp())


def publish_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send topic records to the broker, unkeyed, each to its own topic."""
    (records.select("topic", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def publish_to_files(records: DataFrame, path: str) -> None:
    """Offline topic log: records appended as Parquet, one folder per topic."""
    append_parquet(records, path, partition_by=["topic"])
