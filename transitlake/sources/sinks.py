"""Writers for the stored tables.

Parquet appends commit through Spark's output committer, so a failed task
never leaves half a file visible.  ``write_batch`` makes a streaming
``foreachBatch`` sink idempotent: each micro-batch owns one folder that a
replayed batch overwrites, so a restart after a crash never duplicates rows.
``store`` does the same for tables that batch loads and streams both write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
DAY_COLUMN, LOAD_COLUMN = "ingest_date", "load"


def append_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_load() -> str:
    """A name for a batch load."""
    return f"load-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, path: str, load: str) -> None:
    """Add the rows of one ``load`` to a stored table, in folders by UTC day of broker time and load.

    A load that is written again, as a replayed micro-batch is, replaces its
    own rows and no others.  Reads that bound broker time skip whole days.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingest_ts") / F.lit(86400)).cast("int"))
    (df.withColumn(DAY_COLUMN, day).withColumn(LOAD_COLUMN, F.lit(load))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY_COLUMN, LOAD_COLUMN).parquet(path))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                column_types: str | None = None) -> None:
    """Append to a relational table (``createTableColumnTypes`` sets string widths)."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into its own folder, replacing a partial earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}")


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batches written by ``write_batch``, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df
