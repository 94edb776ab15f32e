"""A Bloom filter over photo ids, built and probed with Spark's bitmap functions.

The filter is a table of 32768-bit bitmaps (``bucket, bits``) built with
``bitmap_construct_agg``, so building it is a distributed aggregate and probing
it is an equi-join on the bucket. It never misses a member; a non-member is
reported present with probability about ``fpp``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.common import broadcast_if_small

BITS_PER_BUCKET = 32768


@dataclass(frozen=True)
class BloomShape:
    bits: int
    hashes: int

    @staticmethod
    def for_items(n: int, fpp: float) -> "BloomShape":
        n = max(n, 1)
        bits = math.ceil(-n * math.log(fpp) / (math.log(2) ** 2))
        bits = max(BITS_PER_BUCKET, math.ceil(bits / BITS_PER_BUCKET) * BITS_PER_BUCKET)
        hashes = max(1, round(bits / n * math.log(2)))
        return BloomShape(bits, hashes)


def _positions(key: Column, shape: BloomShape) -> Column:
    """The filter's bit positions for a key: double hashing of two 64-bit
    hashes, h1 + i * h2 (mod bits), kept within long range."""
    m = F.lit(shape.bits).cast("long")
    h1 = F.pmod(F.xxhash64(key), m)
    h2 = F.pmod(F.xxhash64(key, F.lit("bloom")), m)
    return F.transform(
        F.sequence(F.lit(0), F.lit(shape.hashes - 1)),
        lambda i: F.pmod(h1 + i.cast("long") * h2, m),
    )


def build_bloom(keys: DataFrame, key_col: str, fpp: float) -> tuple[DataFrame, BloomShape]:
    """Build the filter over ``keys[key_col]``, sized for its row count."""
    shape = BloomShape.for_items(keys.count(), fpp)
    pos = keys.where(F.col(key_col).isNotNull()).select(
        F.explode(_positions(F.col(key_col), shape)).alias("_p")
    )
    table = pos.groupBy(F.floor(F.col("_p") / BITS_PER_BUCKET).alias("bucket")).agg(
        F.bitmap_construct_agg(F.pmod("_p", F.lit(BITS_PER_BUCKET))).alias("bits")
    )
    return table, shape


def might_contain(rows: DataFrame, key_col: str, bloom: DataFrame, shape: BloomShape) -> DataFrame:
    """``rows`` with ``maybe_seen``: true when every bit of its key is set.

    The test runs once per distinct key, so all rows of a key get the same
    verdict. The bitmap table is broadcast when it
    is small, else joined with a shuffle on the bucket.
    """
    keys = rows.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    probes = keys.select(key_col, F.explode(_positions(F.col(key_col), shape)).alias("_p"))
    probes = probes.select(
        key_col,
        F.floor(F.col("_p") / BITS_PER_BUCKET).alias("bucket"),
        F.pmod("_p", F.lit(BITS_PER_BUCKET)).alias("_bit"),
    )
    hit = probes.join(broadcast_if_small(bloom), "bucket", "left")
    byte_at = F.col("bits").substr(F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))
    byte = F.conv(F.hex(byte_at), 16, 10).cast("int")
    weight = F.pow(F.lit(2), F.col("_bit") % 8).cast("int")
    is_set = F.coalesce(F.floor(byte / weight) % 2, F.lit(0))
    verdict = hit.groupBy(key_col).agg((F.min(is_set) == 1).alias("maybe_seen"))
    return rows.join(verdict, key_col, "left").withColumn(
        "maybe_seen", F.coalesce("maybe_seen", F.lit(False))
    )
