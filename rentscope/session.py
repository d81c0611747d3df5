"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe parsing is written with try_* functions,
# dates are interpreted in UTC, AQE re-plans joins and splits skewed partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE coalesces and splits shuffle partitions towards this size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rentscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    ``master`` and ``shuffle_partitions`` are only set when given, so on a
    cluster the launcher's values win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder is read from ``spark.checkpoint.dir``. Only a local session
    without one (a local run or a test) gets a fresh private folder; on a
    cluster the setting is required, because executors on other machines
    must reach the files.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="rentscope-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder below the checkpoint folder, for what a job writes when it is given no place."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 128 * 1024 * 1024,
                           minimum: int = 8, maximum: int = 100_000) -> int:
    """Shuffle partition count that keeps each partition near ``partition_bytes``.

    Set it as ``spark.sql.shuffle.partitions`` before a large job; AQE then
    coalesces partitions that turn out small and splits skewed ones.
    """
    wanted = -(-int(input_bytes) // int(partition_bytes))
    return max(minimum, min(maximum, wanted))


def table_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` as the Hadoop file system reports them (no data is read)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())
