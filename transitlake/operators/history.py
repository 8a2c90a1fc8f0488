"""Per-route delay history: each observation with its route's last 200 delays.

The detector keys one time series by route, and a single route can carry a
large share of all rows, so the history is built without ever putting a
route's whole series into one task:

1. Count observations per (route, time bucket) — a small table.
2. A running sum over those counts gives each bucket's offset in its route.
3. ``row_number`` within (route, bucket) plus the offset is the exact
   1-based position of every observation in its route's arrival order.
4. Positions are cut into fixed-size chunks; the last ``length - 1`` rows of
   each chunk are copied into the next chunk as context.
5. The values of a (route, chunk) are collected once, and each row's history
   is a slice of them; context copies are dropped.

Every shuffle is keyed by (route, bucket) or (route, chunk), both bounded in
size, and the result is exact regardless of how the data are partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_LENGTH = 200
WARM_UP = 50
ORDER = ["ingest_ts", "src_partition", "ingest_seq", "stop_pos"]


def route_positions(obs: DataFrame, key: str = "route_id", order: list[str] = ORDER,
                    bucket_seconds: int = 60) -> DataFrame:
    """Adds ``pos``: the 1-based position of each row in its key's arrival order.

    ``order`` must be total and start with the timestamp the buckets are cut
    from, so bucket order agrees with row order.
    """
    width = int(bucket_seconds) * 1_000_000
    tb = F.floor(F.unix_micros(F.col(order[0])) / F.lit(width))
    obs = obs.withColumn("_tb", tb)
    counts = obs.groupBy(key, "_tb").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_tb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(key, "_tb").orderBy(*order)
    ranked = obs.withColumn("_rn", F.row_number().over(within))
    return (ranked.join(offsets, [key, "_tb"])
            .withColumn("pos", (F.col("_off") + F.col("_rn")).cast("long"))
            .drop("_tb", "_off", "_rn"))


def in_chunks(obs: DataFrame, key: str = "route_id", length: int = HISTORY_LENGTH,
              chunk_rows: int = 8192, bucket_seconds: int = 60) -> DataFrame:
    """Cut each key's rows into chunks that can be worked on apart from each other.

    Adds ``pos`` (the row's position in its key) and ``_chunk``.  The last
    ``length - 1`` rows of a chunk also appear in the next one, as context for
    its first rows; there ``_own`` differs from ``_chunk``.
    """
    if chunk_rows < length:
        raise ValueError("chunk_rows must be at least the history length")
    positioned = route_positions(obs, key, ORDER, bucket_seconds)
    chunk = F.floor((F.col("pos") - 1) / F.lit(chunk_rows)).cast("long")
    spill = ((F.col("pos") - 1) % F.lit(chunk_rows)) >= F.lit(chunk_rows - (length - 1))
    return (positioned.withColumn("_own", chunk)
            .withColumn("_chunk", F.explode(F.when(spill, F.array(chunk, chunk + 1))
                                            .otherwise(F.array(chunk)))))


def with_history(obs: DataFrame, value: str = "arrival_delay", key: str = "route_id",
                 length: int = HISTORY_LENGTH, warm_up: int = WARM_UP,
                 chunk_rows: int = 512, bucket_seconds: int = 60) -> DataFrame:
    """Adds ``history`` (up to ``length`` values, oldest first, ending with the row's
    own value) and ``ready`` (at least ``warm_up`` values).

    All rows of a key share one history: trips, stops, repeated polls and
    outliers alike.
    """
    expanded = in_chunks(obs, key, length, chunk_rows, bucket_seconds)
    chunk = Window.partitionBy(key, "_chunk").orderBy("pos")
    counted = {"_values": F.collect_list(value).over(chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
               "_upto": F.count(value).over(chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
               "_before": F.count(value).over(chunk.rowsBetween(Window.unboundedPreceding, -length))}
    return (expanded.withColumns(counted)
            .filter(F.col("_chunk") == F.col("_own"))
            .withColumn("history", F.slice("_values", (F.col("_before") + 1).cast("int"),
                                           (F.col("_upto") - F.col("_before")).cast("int")))
            .withColumn("ready", F.size("history") >= F.lit(warm_up))
            .drop("_chunk", "_own", *counted))
