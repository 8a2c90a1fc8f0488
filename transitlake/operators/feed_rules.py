"""Check fetched feed snapshots against the rules of the feed format.

The only Python step reads from each entity what the rules are about; the
rules themselves are column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import wire

SNAPSHOT = ["feed_id", "poll_ts"]
SCHEDULED = 0
_STOP = pa.struct([("stop_sequence", pa.int64()), ("has_stop_id", pa.bool_()), ("relationship", pa.int32()),
                   ("has_event", pa.bool_())])
_FACTS = "is_deleted boolean, payloads int, stops array<struct<stop_sequence: bigint, has_stop_id: boolean, relationship: int, has_event: boolean>>"


def _read_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        facts = [wire.rule_facts(value) for value in batch.column("entity").to_pylist()]
        deleted, payloads, stops = zip(*facts) if facts else ((), (), ())
        kept = [name for name in batch.schema.names if name != "entity"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in kept), pa.array(deleted, pa.bool_()), pa.array(payloads, pa.int32()),
             pa.array(stops, pa.list_(_STOP))], names=[*kept, "is_deleted", "payloads", "stops"])


def rule_violations(entities: DataFrame) -> DataFrame:
    """One row per entity and rule it breaks: feed_id, poll_ts, entity_pos, rule, entity_id.

    ``entities`` are exploded snapshots.  Rules: an id occurs once in a
    snapshot; an entity that isn't deleted carries exactly one payload; stop
    sequences don't fall along a trip update; each stop is named by sequence or
    id; and a scheduled stop has an arrival or a departure.
    """
    facts = (entities.select(*SNAPSHOT, "entity_pos", "entity_id", "entity")
             .mapInArrow(_read_facts, "feed_id long, poll_ts timestamp, entity_pos int, entity_id string, " + _FACTS))
    sequences = F.filter("stops.stop_sequence", lambda s: s.isNotNull())
    unlinked = F.exists("stops", lambda s: s["stop_sequence"].isNull() & ~s["has_stop_id"])
    missing = F.exists("stops", lambda s: (F.coalesce(s["relationship"], F.lit(SCHEDULED)) == SCHEDULED) & ~s["has_event"])
    own = {"payload_count": ~F.col("is_deleted") & (F.col("payloads") != 1),
           "unsorted_stops": F.array_sort(sequences) != sequences,
           "unlinked_stop": unlinked, "missing_event": missing}
    # Only the names of broken rules are shuffled to find ids that occur twice.
    broken = facts.select(*SNAPSHOT, "entity_pos", "entity_id",
                          F.array_compact(F.array(*[F.when(test, F.lit(rule)) for rule, test in own.items()])).alias("rules"))
    same_id = F.count("*").over(Window.partitionBy(*SNAPSHOT, "entity_id"))
    repeated = F.when(same_id > 1, F.array(F.lit("duplicate_id"))).otherwise(F.array().cast("array<string>"))
    return (broken.withColumn("rules", F.concat("rules", repeated))
            .select(*SNAPSHOT, "entity_pos", F.explode("rules").alias("rule"), "entity_id"))
