"""Session helpers: pinned settings and run folders under the checkpoint root."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"
# Bytes of a table's files for each task that reads or shuffles its rows, at most.
BYTES_PER_TASK = 8 << 20
_READERS, _SHUFFLERS = "spark.sql.files.minPartitionNum", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def pin_settings(spark: SparkSession) -> None:
    """Settings that all jobs rely on, whatever the session's defaults were.

    Event-time text is read and written as UTC. An object that repeats a key is still valid
    JSON; its last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def spread_table(spark: SparkSession, path: str) -> None:
    """Let the session use more tasks for a large table, so that one task's memory doesn't grow with it.

    Settings only go up: tables of up to ``BYTES_PER_TASK`` for each task there is change nothing. Spark
    merges small partitions again, so other queries of the session may keep them.
    """
    if not path_exists(spark, path):
        return
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tasks = -(-fs.getContentSummary(hpath).getLength() // BYTES_PER_TASK)
    # Reading starts out with a task for each core, however many partitions a shuffle has.
    readers = int(spark.conf.get(_READERS, None) or spark.sparkContext.defaultParallelism)
    raised = {name: tasks for name, now in ((_READERS, readers), (_SHUFFLERS, shuffle_tasks(spark))) if tasks > now}
    if raised and _MERGED not in spark.conf.getAll:  # or Spark merges partitions until an aggregate holds eight times as much
        raised[_MERGED] = BYTES_PER_TASK
    for name, value in raised.items():
        spark.conf.set(name, str(value))


def shuffle_tasks(spark: SparkSession) -> int:
    """How many tasks a shuffle of this session starts out with."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(spark.conf.get(_SHUFFLERS, None) or 0))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Only a local session without one gets a
    fresh private folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagpulse-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder every executor can reach"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job``; nothing is created here."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
