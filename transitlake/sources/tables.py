"""Readers for the tables a job works on.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading through Parquet keeps filters and column pruning at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only stream over the files of table ``name``.

    The schema is taken from the batch reader, as file streams need one up
    front.  Files are picked up oldest first, so a table split into files by
    time replays in time order.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.load(path)
    # A table stored as one file: stream its folder, restricted to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, column: str | None = None,
              bounds: tuple[int, int] | None = None, partitions: int = 1) -> DataFrame:
    """Read a stored result table from a relational database.

    With a numeric or time ``column`` and its ``bounds`` (lowest, highest) the
    table is read by ``partitions`` tasks, each with a range of the column.
    Rows outside the bounds are read too, by the first and last task.
    """
    if column is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    low, high = bounds
    return spark.read.jdbc(url, table, column=column, lowerBound=low, upperBound=high, numPartitions=partitions,
                           properties=properties or {})
