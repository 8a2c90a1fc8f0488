"""A versioned Parquet table with single-commit replacement.

Each version is a folder ``v000001``, ``v000002``, ... written by one Spark
job.  A version becomes visible when the job's commit writes its
``_SUCCESS`` marker; readers always take the newest committed version, so a
replace is one commit and a failed write leaves the previous version in
place.  Paths go through the Hadoop file system API, so the same code works
on a local disk and on a cluster's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import RECORD_KEY

_PREFIX = "v"
PART = "part"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class VersionedTable:
    """A table folder whose contents are replaced atomically, one version at a time."""

    def __init__(self, path: str, keep: int | None = None):
        """``keep``: when set, older versions written by this object are removed
        once ``keep`` newer ones exist (never versions written by anyone else)."""
        self.path = path.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def committed_versions(self, spark: SparkSession) -> list[int]:
        fs, root, jvm = _fs(spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[1:]))
        return sorted(found)

    def _version_path(self, n: int) -> str:
        return f"{self.path}/{_PREFIX}{n:06d}"

    def current_path(self, spark: SparkSession) -> str | None:
        versions = self.committed_versions(spark)
        return self._version_path(versions[-1]) if versions else None

    def read(self, spark: SparkSession) -> DataFrame:
        current = self.current_path(spark)
        if current is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return spark.read.parquet(current)

    def has_version(self, spark: SparkSession, n: int) -> bool:
        return n in self.committed_versions(spark)

    def read_at_most(self, spark: SparkSession, n: int) -> DataFrame | None:
        """The newest committed version numbered ``n`` or lower, or None."""
        older = [v for v in self.committed_versions(spark) if v <= n]
        return spark.read.parquet(self._version_path(older[-1])) if older else None

    def commit_version(self, df: DataFrame, n: int, replace: bool = False) -> str:
        """Write ``df`` as version ``n``; an existing version is kept unless ``replace``."""
        target = self._version_path(n)
        if self.has_version(df.sparkSession, n) and not replace:
            return target
        df.write.mode("overwrite").parquet(target)
        self._written.append(n)
        self._prune(df.sparkSession)
        return target

    def _prune(self, spark: SparkSession) -> None:
        if not self.keep or len(self._written) <= self.keep:
            return
        fs, _, jvm = _fs(spark, self.path)
        for n in sorted(set(self._written))[:-self.keep]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self._version_path(n)), True)
            self._written.remove(n)

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version; it becomes current when the job commits."""
        spark = df.sparkSession
        versions = self.committed_versions(spark)
        target = self._version_path((versions[-1] + 1) if versions else 1)
        df.write.mode("errorifexists").parquet(target)
        self._written.append((versions[-1] + 1) if versions else 1)
        self._prune(spark)
        return target


class PartedTable(VersionedTable):
    """A versioned table in parts by the hash of ``key``; a version holds only the parts that it changes."""

    def __init__(self, path: str, key: str, parts: int = 32, keep: int | None = None):
        super().__init__(path, keep)
        self.part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    def _parts(self, spark: SparkSession, upto: int | None = None) -> dict[int, list[int]]:
        """The committed versions of each part, oldest first."""
        found: dict[int, list[int]] = {}
        for n in self.committed_versions(spark):
            if upto is None or n <= upto:
                fs, folder, _ = _fs(spark, self._version_path(n))
                for status in fs.listStatus(folder):
                    name = status.getPath().getName()
                    if name.startswith(f"{PART}="):
                        found.setdefault(int(name.split("=")[1]), []).append(n)
        return found

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` belong to."""
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def read_parts(self, spark: SparkSession, only: list[int] | None = None, upto: int | None = None) -> DataFrame | None:
        """The newest rows of all parts, or of ``only`` some; None if there are none."""
        paths = [f"{self._version_path(versions[-1])}/{PART}={part}" for part, versions in self._parts(spark, upto).items()
                 if only is None or part in only]
        return spark.read.parquet(*paths) if paths else None

    def replace_parts(self, rows: DataFrame, n: int | None = None) -> None:
        """Write ``rows`` as version ``n`` (else the next) of the parts they belong to."""
        spark = rows.sparkSession
        if n is None:
            n = max(self.committed_versions(spark), default=0) + 1
        (rows.withColumn(PART, self.part).repartition(PART)
         .write.mode("overwrite").partitionBy(PART).parquet(self._version_path(n)))
        self._written.append(n)
        self._prune(spark)

    def _prune(self, spark: SparkSession) -> None:
        """Remove parts written by this object that ``keep`` newer versions have replaced."""
        if not self.keep:
            return
        for part, versions in self._parts(spark).items():
            for n in set(versions[:-self.keep]) & set(self._written):
                fs, folder, jvm = _fs(spark, f"{self._version_path(n)}/{PART}={part}")
                fs.delete(folder, True)


def has_copies(df: DataFrame, key: list[str] = RECORD_KEY) -> bool:
    """Whether any record key occurs more than once (one keyed aggregation)."""
    return df.groupBy(*key).count().filter("count > 1").limit(1).count() > 0


def merge_copies(table: VersionedTable, key: list[str] = RECORD_KEY) -> bool:
    """Replace the table by one row per record key; returns whether it changed.

    Copies of a record are equal in every column, so keeping any one of them
    is exact and the result does not depend on which.  When no key repeats,
    nothing is written and the table stays as it is, which makes the merge
    idempotent.
    """
    spark = SparkSession.getActiveSession()
    current = table.read(spark)
    if not has_copies(current, key):
        return False
    table.commit(current.dropDuplicates(key))
    return True
