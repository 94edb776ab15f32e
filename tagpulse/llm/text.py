"""Shared helpers: reading corpus tables, running Python over Arrow batches in
bounded blocks, and hashing all words of a block at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagpulse.session import run_dir

#: Text handled at once inside a task; one longer text is a block of its own.
BLOCK_BYTES = 2 << 20
#: Bytes in one Arrow batch between the JVM and Python.
BATCH_BYTES = "8m"

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes, so that long texts don't pile up in a task."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with at most ``BLOCK_BYTES`` of text (or one row), and
    the slice's text column with nulls as empty strings."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        start = 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(start, stop - start), texts.slice(start, stop - start)
            start = stop


def map_blocks(df: DataFrame, column: str, schema: str, make: Callable[[], Callable]) -> DataFrame:
    """Run ``make()(batch, texts) -> RecordBatch`` over every block of ``df``.

    ``make`` is called once per task, for what a task loads only once.
    """

    def run(batches):
        work = make()
        for batch, texts in text_blocks(batches, column):
            yield work(batch, texts)

    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_VALUES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHashes:
    """Hashes of all words of a block of texts, A-Z lower-cased.

    A word is a run of bytes that aren't ``separators``. ``starts`` and ``ends`` are
    byte positions, ``text`` numbers each word's text within the block, and ``first``
    holds the number of each text's first word, with the total at the end.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES):
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        opens[edges] |= inside[1:-1][edges]
        closes[edges - 1] |= inside[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
        self._sums, self._back = sums, powers(_INVERSE, len(data))

    def prefix(self, length: int | None = None) -> np.ndarray:
        """A hash of each word's first ``length`` bytes, or of the whole word."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._back[self.starts] + (ends - self.starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Each text's sorted distinct 64-bit hashes of its runs of ``words_per_shingle``
    words; all words together where there are fewer; none without words."""
    words = WordHashes(texts)
    hashes, k = words.prefix(), words_per_shingle
    factors = mix(np.arange(1, k + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    n = max(0, len(hashes) - k + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(k):
        runs += hashes[i : i + n] * factors[i]
    runs = mix(runs)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= k:
            out.append(np.unique(runs[a : b - k + 1]))
        elif b > a:
            out.append(mix(np.array([(hashes[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new folder below the checkpoint root, which cuts its lineage.

    The shuffle files behind it are removed as soon as it's written.
    """
    spark, setting = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    folder, before = run_dir(spark, name), spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(folder)
