"""A keyed table kept as a log of versions in plain Parquet.

Spark writes Parquet without MERGE, so upserts are stored as versions: each
version is one partition (``_version=<n>``) holding the rows that changed in
it, with ``_deleted`` marking removed keys. The current table is, per key,
the row of the highest version, unless that row is a deletion.

* Writing a version uses dynamic partition overwrite, so writing version
  ``n`` again (a retried micro-batch, a re-run after a crash) replaces it
  instead of adding to it: every write is idempotent.
* A version becomes visible only when its job commits, so the committed
  versions are exactly the partitions present.
* ``compact`` folds the log into a single version when it grows long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"
DELETED = "_deleted"


def write_version(changes: DataFrame, path: str, version: int, deleted: str | None = None) -> None:
    """Store ``changes`` as ``version`` of the table at ``path`` (replacing that version).

    ``deleted`` names a boolean column marking deletions; without it every row is an upsert.
    """
    rows = changes.withColumn(DELETED, F.col(deleted) if deleted else F.lit(False))
    if deleted and deleted != DELETED:
        rows = rows.drop(deleted)
    (rows.withColumn(VERSION, F.lit(int(version)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(VERSION).parquet(path))


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored versions, or nothing if no table was begun at ``path``; a damaged table raises."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(folder) or not any(
            status.getPath().getName().startswith(f"{VERSION}=") for status in system.listStatus(folder)):
        return None
    return spark.read.parquet(path)


def committed_versions(spark: SparkSession, path: str) -> DataFrame:
    """The committed version numbers (one row each)."""
    log = _log(spark, path)
    if log is None:
        return spark.createDataFrame([], f"{VERSION} int")
    return log.select(VERSION).distinct()


def current(spark: SparkSession, path: str, key: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The table as of its latest version (or the last one before ``before``): the
    newest row per key, deletions removed.

    A partial ``max_by`` per key, so a key rewritten in many versions costs one
    row per task in the shuffle.
    """
    log = _log(spark, path)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col(VERSION) < before)
    values = [c for c in log.columns if c not in (*key, VERSION)]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col(VERSION)).alias("_row"))
    latest = latest.select(*key, "_row.*")
    return latest.where(~F.col(DELETED)).drop(DELETED)


def compact(spark: SparkSession, path: str, key: Sequence[str], out_path: str) -> None:
    """Write the current table to ``out_path`` as a one-version log."""
    table = current(spark, path, key)
    if table is not None:
        write_version(table, out_path, 0)
