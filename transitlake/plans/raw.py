"""Jobs over the raw topic log: decode, quarantine and load the stored tables.

Every job decodes the records it needs exactly once (the only Python step),
writes the decoded rows, and derives both the stored rows and the quarantine
from what was written.  Raw-topic loads do not deduplicate: a value the
producer sent twice is two records.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import flatten as FL
from ..operators import tracking as T
from ..session import scratch_path, staged
from ..sources import records as R
from ..sources.sinks import append_parquet, new_load, store
from ..sources.tables import read_table


@contextmanager
def decode_stage(spark: SparkSession, records: DataFrame, out_dir: str) -> Iterator[DataFrame]:
    """Decode once; inside the block the decoded rows can be read as often as needed.

    Records that don't decode are added to ``out_dir/quarantine``.
    """
    with staged(R.decode_records(records), out_dir) as decoded:
        store(R.quarantined(decoded), f"{out_dir}/quarantine", new_load())
        yield decoded


def _records(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, base_dir, "entity_records")
    return df.filter(F.col("topic") == topic) if topic else df


def entity_decode_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the raw topic log into the landed entity table, quarantining bad records.

    The landed table (nested layout) is written to ``out_dir/landed``; the
    result is that table in the flattened layout.
    """
    out_dir = out_dir or scratch_path(spark, "entity-decode")
    with decode_stage(spark, _records(spark, base_dir), out_dir) as decoded:
        store(R.good_entities(decoded), f"{out_dir}/landed", new_load())
    return FL.flat_entities(spark.read.schema(S.LANDED_ENTITY).parquet(f"{out_dir}/landed"))


def malformed_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic records that do not decode, with the reason and their size."""
    out_dir = scratch_path(spark, "malformed")
    with decode_stage(spark, _records(spark, base_dir), out_dir):
        pass
    return spark.read.schema(S.QUARANTINE).parquet(f"{out_dir}/quarantine").select(
        "topic", "src_partition", "ingest_seq", "ingest_ts", "reason", "size")


STOP_UPDATE_COLUMNS = S.PROCESSED_STOP_UPDATE.fieldNames() + [
    "ingest_ts", "src_partition", "ingest_seq", "stop_pos"]
VEHICLE_COLUMNS = S.PROCESSED_VEHICLE.fieldNames() + ["ingest_ts", "src_partition", "ingest_seq"]


def load_stop_updates(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Updates-topic records -> rows appended to ``out_dir/processed_stop_updates``, which is returned."""
    with decode_stage(spark, records.filter(F.col("topic") == S.UPDATES_TOPIC), out_dir) as decoded:
        rows = FL.stop_updates(R.good_entities(decoded), dedupe=False).select(*STOP_UPDATE_COLUMNS)
        store(rows, f"{out_dir}/processed_stop_updates", new_load())
    return spark.read.schema(S.STOP_UPDATE_ROW).parquet(f"{out_dir}/processed_stop_updates").select(*STOP_UPDATE_COLUMNS)


def load_vehicle_positions(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """Vehicle-topic records -> rows appended to ``out_dir/processed_vehicle``, which is returned."""
    with decode_stage(spark, records.filter(F.col("topic") == S.VEHICLE_TOPIC), out_dir) as decoded:
        rows = FL.vehicle_positions(R.good_entities(decoded), dedupe=False).select(*VEHICLE_COLUMNS)
        store(rows, f"{out_dir}/processed_vehicle", new_load())
    return spark.read.schema(S.VEHICLE_ROW).parquet(f"{out_dir}/processed_vehicle").select(*VEHICLE_COLUMNS)


def stop_updates_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch load of the stored stop-update table from the raw updates topic."""
    return load_stop_updates(spark, _records(spark, base_dir), scratch_path(spark, "stop-load"))


def vehicle_positions_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch load of the stored vehicle table from the raw vehicle topic."""
    return load_vehicle_positions(spark, _records(spark, base_dir),
                                  scratch_path(spark, "vehicle-load"))


def trip_tracking_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode both topics once and write every matching vehicle / stop-update pair."""
    out_dir = scratch_path(spark, "tracking-load")
    with decode_stage(spark, _records(spark, base_dir), out_dir) as decoded:
        good = R.good_entities(decoded)
        pairs = T.interval_join(FL.vehicle_positions(good, dedupe=False), FL.stop_updates(good, dedupe=False))
        append_parquet(pairs, f"{out_dir}/trip_tracking")
    return spark.read.parquet(f"{out_dir}/trip_tracking")
