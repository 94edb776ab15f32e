"""A keyed table in hash buckets, of which an update rewrites only those it touches.

A version is a small list that names the folder of every bucket. An update writes the
touched buckets to a new folder, then a new version; readers follow the newest complete one,
so they see an update whole or not at all. Folders of earlier versions stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.sources.tables import read_version, version_labels, write_version

#: Buckets of a new table. An update writes at least one file per touched bucket; for billions of keys, take hundreds.
BUCKETS = 16
_BUCKET = "_bucket"


class BucketTable:
    """The table below ``folder``: columns of ``schema``, bucketed by ``key``.

    ``buckets`` counts when the table is first written; from then on it keeps its number.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.schema, self.key = spark, folder, schema, key
        self._new_buckets = buckets

    def folders(self) -> dict[int, str] | None:
        """Each bucket's folder below this one; those without rows have none. None before the first version."""
        saved = read_version(self.spark, f"{self.folder}/versions", "bucket_folders")
        return None if saved is None else {row["bucket"]: row["folder"] for row in saved.collect()}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{name}" for name in folders])

    def read(self) -> DataFrame | None:
        """All rows, or None before the first version."""
        folders = self.folders()
        return None if folders is None else self._rows([name for bucket, name in folders.items() if bucket >= 0])

    def labels(self) -> list[str]:
        """What the updates so far were called."""
        return version_labels(self.spark, f"{self.folder}/versions")

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame], label: str | None = None) -> None:
        """Replace the rows of all keys in ``rows`` by what ``combine`` makes of old and new ones.

        ``combine`` gets them in one table and returns one row per key. ``rows`` is read twice.
        """
        folders = self.folders()
        # The list names the number of buckets under -1.
        count = int(folders.pop(-1)) if folders else self._new_buckets
        bucket = F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")
        touched = sorted(row[0] for row in rows.select(bucket).distinct().collect())
        old = [folders[b] for b in touched if b in folders] if folders else []
        merged = combine(self._rows(old).unionByName(rows) if old else rows)
        target = f"rows/{uuid.uuid4().hex[:12]}"
        if touched:
            merged.withColumn(_BUCKET, bucket).repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(f"{self.folder}/{target}")
        named = {-1: str(count)} | (folders or {}) | {b: f"{target}/{_BUCKET}={b}" for b in touched}
        entries = F.array(*[F.struct(F.lit(b).alias("bucket"), F.lit(name).alias("folder")) for b, name in named.items()])
        write_version(self.spark.range(1).select(F.inline(entries)).coalesce(1), f"{self.folder}/versions", label)
