"""Session construction and the shared working folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "transitlake",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume.

    AQE re-plans joins and coalesces small shuffles at runtime, the session
    zone is UTC so broker timestamps print as stored, and the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this is set by the deployment and must be a shared file
    system; without it a job fails at once, as executors could not see each
    other's files.  A local session, as in tests, gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="transitlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one job output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def staged(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``df`` written once to a new folder below ``folder``, to be read as often as needed.

    The copy is removed at the end of the block.
    """
    path = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    try:
        yield materialize(df, path)
    finally:
        made = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Used where a result is both stored and consumed further: the plan runs
    once, and the read-back cuts the lineage, so a lost executor re-reads the
    written files instead of recomputing an expensive upstream (decoding or
    model fits).
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
