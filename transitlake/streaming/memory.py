"""What a continuous job remembers between micro-batches, kept as small tables.

* ``RecordLog``: which broker records were taken in, as ranges of offsets per
  partition.  Offsets are handed out in order, so a partition needs one range
  plus one for each gap, however long the job runs.
* ``RouteTails``: each route's last delays.

Both are written per micro-batch under the job's output folder.  A replayed
batch reads what the batches before it left and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators.flatten import RECORD_KEY
from ..sources.landing import VersionedTable

KEEP_VERSIONS = 3
PARTITION = ["topic", "src_partition"]
RANGES = "topic string, src_partition int, first long, last long"
TAILS = "route_id string, back int, arrival_delay int"
#: Offsets merged by one task at first.
BLOCK = 100_000


def merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Unite overlapping and neighbouring ranges (first, last) with equal ``keys``."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("opens", F.coalesce((F.col("first") > reached + 1).cast("int"), F.lit(1)))
            .withColumn("island", F.sum("opens").over(order))
            .groupBy(*keys, "island").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("island"))


class RecordLog:
    """The records that earlier micro-batches took in."""

    def __init__(self, path: str):
        self.table = VersionedTable(path, keep=KEEP_VERSIONS)

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        found = self.table.read_at_most(spark, batch_id)
        return spark.createDataFrame([], RANGES) if found is None else found

    def unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The ``rows`` whose record no batch before this one had."""
        seen = self._before(rows.sparkSession, batch_id).select(*[F.col(c).alias(f"seen_{c}") for c in (*PARTITION, "first", "last")])
        known = ((F.col("topic") == F.col("seen_topic")) & (F.col("src_partition") == F.col("seen_src_partition"))
                 & F.col("ingest_seq").between(F.col("seen_first"), F.col("seen_last")))
        return rows.join(seen, known, "left_anti")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Remember the records of this batch's ``rows``."""
        taken = (rows.select(*RECORD_KEY).distinct()
                 .select(*PARTITION, F.col("ingest_seq").alias("first"), F.col("ingest_seq").alias("last"),
                         F.floor(F.col("ingest_seq") / BLOCK).alias("block")))
        taken = merge_ranges(taken, [*PARTITION, "block"]).drop("block")
        both = self._before(rows.sparkSession, batch_id).unionByName(taken)
        self.table.commit_version(merge_ranges(both, PARTITION).coalesce(1), batch_id + 1, replace=True)


class RouteTails:
    """The last ``length`` delays of every route."""

    def __init__(self, path: str, length: int = H.HISTORY_LENGTH):
        self.table = VersionedTable(path, keep=KEEP_VERSIONS)
        self.length = length

    def with_context(self, observations: DataFrame, batch_id: int) -> DataFrame:
        """The batch's observations, and before them their routes' last delays, marked ``context``."""
        fresh = observations.withColumn("context", F.lit(False))
        tails = self.table.read_at_most(observations.sparkSession, batch_id)
        if tails is None:
            return fresh
        # Times before 1970 put them in front, the oldest first.
        return fresh.unionByName(tails.select("route_id", "arrival_delay", F.timestamp_micros(-F.col("back")).alias("ingest_ts"),
                                              F.lit(True).alias("context")), allowMissingColumns=True)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Keep the last delays of ``rows`` (from ``with_context``).

        Every task first reduces a route to its last ``length`` rows, so no
        task gets a whole route.
        """
        newest = Window.partitionBy("route_id").orderBy(*[F.desc(c) for c in H.ORDER])
        last = (rows.withColumn("back", F.row_number().over(newest)).where(F.col("back") <= self.length)
                .select("route_id", "back", "arrival_delay"))
        self.table.commit_version(last.coalesce(1), batch_id + 1, replace=True)
