"""Shared plumbing for the continuous jobs.

Every job takes an output folder holding its sink tables and its
``_checkpoint``; restarting with the same folder resumes where the last run
stopped.  ``trigger`` is a keyword dict for ``DataStreamWriter.trigger``:
continuous jobs run on a processing-time trigger (10 s for the loaders,
30 s for report refreshes), and ``{"availableNow": True}`` processes what is
there and stops, which is how the batch-equivalent entry points run them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..sources.sinks import read_batches
from ..sources.tables import read_table_stream

LOADER_TRIGGER = {"processingTime": "10 seconds"}
REPORT_TRIGGER = {"processingTime": "30 seconds"}
ONCE = {"availableNow": True}
# Files read per micro-batch when a stored table is replayed as a stream: bounds the rows one
# batch (and one key's share of it in a stateful operator) can bring; `availableNow` honours it.
FILES_PER_TRIGGER = 64


def replay(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table read as a stream, at most ``FILES_PER_TRIGGER`` files per micro-batch."""
    return read_table_stream(spark, base_dir, name, FILES_PER_TRIGGER)


def checkpoint_dir(out_dir: str, name: str = "main") -> str:
    return f"{out_dir.rstrip('/')}/_checkpoint/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A sink folder as a batch DataFrame; empty with ``schema`` if nothing was written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_batches(spark, path, schema).select(*schema.fieldNames())


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for run-once queries and surface any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
