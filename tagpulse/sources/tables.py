"""The project's tables with their fixed schemas.

Tables live as ``<tables_dir>/<name>.parquet`` (a file or a folder of part
files). Reading with a fixed schema skips footer inference and keeps types
stable across runs; column pruning and filters still reach the Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagpulse.session import is_directory, path_exists

# Files that a micro-batch of a stream takes at most.
FILES_PER_BATCH = 200

SCHEMAS = {
    "search_areas": (
        "area_id BIGINT, area_name STRING, lat STRING, lon STRING, radius_km DOUBLE, "
        "geo_context INT, default_min_taken STRING"
    ),
    "ingest_cursors": "area_id BIGINT, min_taken_date STRING, saved_at TIMESTAMP",
    "search_pages": "page_id BIGINT, area_id BIGINT, fetched_at TIMESTAMP, body STRING",
    "seen_photos": "photo_id STRING, area_id BIGINT, seen_at TIMESTAMP",
    "tag_sentiment": "tag STRING, score INT",
    "photo_messages": (
        "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, msg_key BINARY, payload BINARY"
    ),
    "window_counts": (
        "window STRUCT<start: TIMESTAMP, end: TIMESTAMP>, lat STRING, lon STRING, tag STRING, "
        "tag_count BIGINT, window_start STRING, window_end STRING"
    ),
    # Which folder holds each bucket of a table kept in hash buckets.
    "bucket_folders": "bucket INT, folder STRING",
    # How far each partition of the topic was read.
    "topic_offsets": "msg_partition INT, next_offset BIGINT",
    # Which folder holds the rows of a small file that was merged.
    "merged_files": "file STRING, folder STRING",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the complete versions below ``folder``, oldest first."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(status.getPath().getName() for status in found)
    return [name for name in names if path_exists(spark, f"{folder}/{name}/_SUCCESS")]


def read_version(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The newest complete version of table ``name`` written below ``folder``, or None."""
    versions = _versions(spark, folder)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{versions[-1]}") if versions else None


def write_version(df: DataFrame, folder: str, label: str | None = None) -> None:
    """Add a version; older ones stay, so a crash or a reader of the last one loses nothing."""
    versions = _versions(df.sparkSession, folder)
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    df.write.mode("overwrite").parquet(f"{folder}/{number:08d}-{label or uuid.uuid4().hex[:8]}")


def version_labels(spark: SparkSession, folder: str) -> list[str]:
    """Labels of the complete versions below ``folder``, oldest first."""
    return [name.split("-", 1)[1] for name in _versions(spark, folder)]


def read_if_present(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, or no rows where it doesn't exist yet."""
    if path_exists(spark, table_path(tables_dir, name)):
        return read_table(spark, tables_dir, name)
    return spark.createDataFrame([], SCHEMAS[name])


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one table: every file present and every file added later.

    A single-file table is read through its folder with a file-name filter,
    since Spark's file stream source needs a folder. A micro-batch takes at most
    ``max_files_per_trigger`` files (``FILES_PER_BATCH`` unless given); the rest follow
    in the next ones.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
