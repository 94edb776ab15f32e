"""Global row numbers and time-ordered files without a single-task sort.

``number_rows`` range-partitions by the sort key, sorts inside each range,
tags every row with its range and its index inside it, materialises that
(``checkpoint``) so both passes see the same ranges, then adds to each index
the row count of all earlier ranges. Only the per-range counts (one row per
range) are gathered and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.common import broadcast_if_small

_PART = "_range_id"
_LOCAL = "_range_index"


def sort_into_ranges(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition by ``order`` and sort each range; files written from the
    result are ordered ranges, each sorted inside."""
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return ranged.sortWithinPartitions(*order)


def number_rows(
    df: DataFrame, order: list[Column], seq_col: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``seq``: 1, 2, ... in ``order`` over the whole frame, no gaps.

    The order must be total (ties broken by a unique key) for ``seq`` to be
    deterministic.
    """
    ranged = sort_into_ranges(df, order, partitions)
    part = F.spark_partition_id()
    tagged = ranged.withColumn(_PART, part).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    )
    tagged = tagged.checkpoint(eager=True)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(broadcast_if_small(offsets), _PART)
    out = numbered.withColumn(seq_col, F.col("_start") + F.col(_LOCAL) + 1)
    return out.drop(_PART, _LOCAL, "_start")


def first_rows(df: DataFrame, order: list[Column], n: int, seq_col: str = "seq") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``seq`` 1..n: a distributed
    top-``n`` (each task keeps ``n`` rows), then numbering of those ``n``."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(seq_col, F.row_number().over(Window.orderBy(*order)).cast("long"))
