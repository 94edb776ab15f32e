"""Ranking tags within a window and area, the top-N report and its order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOP_N = 5
GROUP = ("window_start", "lat", "lon")


def rank_order() -> list[Column]:
    """Count descending, then tag ascending by code point (byte order of UTF-8)."""
    return [F.col("tag_count").desc(), F.col("tag").asc()]


def rank_tags(counts: DataFrame, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Number the rows of each group 1, 2, ... with no gaps (ties take
    consecutive ranks)."""
    w = Window.partitionBy(*group).orderBy(*rank_order())
    return counts.withColumn("rank", F.row_number().over(w))


def top_tags(counts: DataFrame, n: int = TOP_N, group: tuple[str, ...] = GROUP) -> DataFrame:
    """Ranks 1 to ``n`` of each group, with the rank kept.

    The rank filter is planned as a ``WindowGroupLimit`` on both sides of the
    shuffle, so each map task sends at most ``n`` rows per group.
    """
    return rank_tags(counts, group).where(F.col("rank") <= n)


def report_order() -> list[Column]:
    """Report order: lat, lon ascending as text (nulls first), newest window
    first, then rank."""
    return [
        F.col("lat").asc_nulls_first(),
        F.col("lon").asc_nulls_first(),
        F.col("window_start").desc(),
        F.col("rank").asc(),
    ]
