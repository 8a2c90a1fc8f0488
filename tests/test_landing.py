"""The landing merge: one row per broker record, idempotent, replaced in one commit."""

from __future__ import annotations

import os
import tempfile

from transitlake.sources import landing


def test_merge_is_idempotent_and_versioned(spark, small_dir):
    source = spark.read.parquet(os.path.join(small_dir, "entity_stream.parquet"))
    table = landing.VersionedTable(os.path.join(tempfile.mkdtemp(prefix="landing-"), "entities"))
    table.commit(source.unionByName(source.limit(5)))
    assert landing.merge_copies(table) is True
    merged = table.read(spark)
    keys = ["topic", "src_partition", "ingest_seq"]
    assert merged.count() == merged.select(*keys).distinct().count() == source.select(*keys).distinct().count()
    versions = table.committed_versions(spark)
    assert landing.merge_copies(table) is False
    assert table.committed_versions(spark) == versions
    assert sorted(map(tuple, table.read(spark).select(*keys).collect())) == \
        sorted(map(tuple, merged.select(*keys).collect()))


def test_uncommitted_version_is_invisible(spark):
    table = landing.VersionedTable(os.path.join(tempfile.mkdtemp(prefix="landing-"), "t"))
    table.commit(spark.range(3))
    os.makedirs(os.path.join(table.path, "v000002"))  # a write that never committed
    assert table.committed_versions(spark) == [1]
    assert table.read(spark).count() == 3


def test_retention_removes_only_own_older_versions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="landing-"), "t")
    landing.VersionedTable(path).commit(spark.range(1))          # written by someone else
    table = landing.VersionedTable(path, keep=2)
    for n in (2, 3, 4, 5):
        table.commit_version(spark.range(n), n)
    assert table.committed_versions(spark) == [1, 4, 5]
    assert table.read(spark).count() == 5
