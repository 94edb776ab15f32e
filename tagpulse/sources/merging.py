"""Merging the many small files of a growing table into few large ones.

The table's own files stay as they are, so whoever writes or reads them isn't disturbed. Merged
rows go to a folder beside, and a list tells which files they replace. ``read_merged`` follows
the newest complete list and adds all files that it doesn't name: readers switch to merged
files all at once, and see what was added since.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from tagpulse.operators.ordering import sort_into_ranges
from tagpulse.sources.tables import SCHEMAS, read_version, write_version

# Bytes of small files that are merged into one.
FILE_BYTES = 256 << 20


def _split(spark: SparkSession, table: str, schema: str, merged_dir: str) -> tuple[DataFrame | None, list[str]]:
    """The list of merged files (None if there's none), and the table's other files."""
    merged = read_version(spark, f"{merged_dir}/versions", "merged_files")
    known = set() if merged is None else {row["file"] for row in merged.select("file").collect()}
    # Listed after the merged ones: a merge that ends in between is simply not used yet.
    files = spark.read.schema(schema).parquet(table).inputFiles()
    return merged, sorted(set(files) - known)


def _read_files(spark: SparkSession, schema: str, files: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*map(unquote, files))


def merge_files(spark: SparkSession, table: str, schema: str, merged_dir: str, order: list[Column], file_bytes: int = FILE_BYTES) -> int:
    """Merge the files that ``table`` got since the last merge; returns their number.

    Merged files hold ranges of ``order``, which lets readers skip those they don't need. A
    merge that breaks off leaves readers with the list before. Run one at a time.
    """
    merged, files = _split(spark, table, schema, merged_dir)
    if not files:
        return 0
    rows = _read_files(spark, schema, files)
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    folder = f"rows/{uuid.uuid4().hex[:12]}"
    sort_into_ranges(rows, order, -(-size // file_bytes) or 1).write.parquet(f"{merged_dir}/{folder}")
    listed = spark.createDataFrame([(name, folder) for name in files], SCHEMAS["merged_files"])
    write_version(listed if merged is None else merged.unionByName(listed), f"{merged_dir}/versions")
    return len(files)


def read_merged(spark: SparkSession, table: str, schema: str, merged_dir: str) -> DataFrame:
    """All rows of ``table``: merged ones from where they were merged to, the others from its own files."""
    merged, files = _split(spark, table, schema, merged_dir)
    folders = [] if merged is None else [row["folder"] for row in merged.select("folder").distinct().collect()]
    parts = [spark.read.schema(schema).parquet(*[f"{merged_dir}/{name}" for name in folders])] if folders else []
    parts += [_read_files(spark, schema, files)] if files else []
    if not parts:
        return spark.read.schema(schema).parquet(table)
    return parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])
