"""Event-time windows and tag counts per window and area label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions import time_text
from tagpulse.session import shuffle_tasks

# Window length and slide of the tag counts, and the watermark delay of streams.
WINDOW_DURATION = "60 seconds"
SLIDE_DURATION = "5 seconds"
WATERMARK_DELAY = "5 seconds"
# A key's windows are made in blocks of this many window lengths, so that no task gets all times of a busy key.
BLOCK_LENGTHS = 60


def window_column(time_col: str, duration: str, slide: str | None):
    """Epoch-aligned ``[start, end)`` windows; tumbling when ``slide`` is None."""
    if slide is None or slide == duration:
        return F.window(time_col, duration)
    return F.window(time_col, duration, slide)


def assign_windows(
    df: DataFrame,
    time_col: str = "event_time",
    duration: str = WINDOW_DURATION,
    slide: str | None = SLIDE_DURATION,
) -> DataFrame:
    """One row per input row and window containing its time (12 by default);
    rows without a time get none."""
    return df.withColumn("window", window_column(time_col, duration, slide)).where(
        F.col("window").isNotNull()
    )


def duration_seconds(duration: str) -> int:
    """Whole seconds of a duration such as ``60 seconds`` or ``10 minutes``."""
    amount, unit = duration.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * scale


def count_tags(
    tokens: DataFrame,
    time_col: str = "event_time",
    duration: str = WINDOW_DURATION,
    slide: str | None = SLIDE_DURATION,
    keys: tuple[str, ...] = ("lat", "lon", "tag"),
) -> DataFrame:
    """Token occurrences per window and key (null labels are keys of their own).

    Batch input is counted in panes first: tokens are counted per
    (slide-long pane, key), then each window sums the ``duration / slide``
    panes it spans. The first step combines on the map side, so a hot area or
    tag is reduced before any shuffle, and the second shuffles two rows per
    pane count, not one per window. Streams (and slides that do not divide the
    duration) use Spark's ``window``, which the watermark needs.
    """
    length_s = duration_seconds(duration)
    slide_s = length_s if slide is None else duration_seconds(slide)
    if tokens.isStreaming or length_s % slide_s:
        return tokens.groupBy(window_column(time_col, duration, slide).alias("window"), *keys).agg(
            F.count(F.lit(1)).alias("tag_count")
        )
    return pane_counts_to_windows(pane_counts(tokens, time_col, slide_s, keys), length_s, slide_s, keys)


def pane_of(time_col: str, slide_s: int) -> Column:
    """Number of the pane that holds a time."""
    step = slide_s * 1_000_000
    # Integer floor division, exact for any timestamp Spark can hold.
    return F.expr(f"div(unix_micros(`{time_col}`) - pmod(unix_micros(`{time_col}`), {step}), {step})")


def pane_counts(tokens: DataFrame, time_col: str, slide_s: int, keys: tuple[str, ...]) -> DataFrame:
    """Tokens per (pane, key); pane ``p`` is ``[p * slide, (p + 1) * slide)``
    seconds since the epoch. Rows without a time get a null pane."""
    return tokens.groupBy(pane_of(time_col, slide_s).alias("_pane"), *keys).agg(F.count(F.lit(1)).alias("_n"))


def window_runs(spans: DataFrame, keys: tuple[str, ...], sums: tuple[str, ...], copies: int) -> DataFrame:
    """Sums per window and key, as runs of windows with the same sums.

    A row of ``spans`` adds its ``sums`` to the windows that start at the panes ``_first``
    to ``_last``, at most ``copies`` of them. A run goes from ``_start`` to before ``_end``;
    ``rise`` is what the first of ``sums`` gained over the window one slide earlier. Only the
    ends of spans are shuffled and sorted, and running sums over them give the runs.
    """
    block = BLOCK_LENGTHS * copies
    number = lambda pane: F.floor(pane / F.lit(block)).cast("long")
    leave = F.col("_last") + 1

    def end(at: Column, sign: int, carried: bool = False) -> Column:
        amounts = [(F.col(s) * sign).alias(s) for s in sums]
        return F.struct(at.alias("_start"), *amounts, (F.lit(0).cast("long") if carried else F.col(sums[0]) * sign).alias("rise"))

    enter, out = end(F.col("_first"), 1), end(leave, -1)
    # A span that reaches into the next block counts there from the start, without a rise.
    carry = end(number(leave) * block, 1, carried=True)
    ends = F.when(number(F.col("_first")) == number(leave), F.array(enter, out)).otherwise(F.array(enter, carry, out))
    rows = spans.select(*keys, F.inline(ends)).withColumn("_block", number(F.col("_start")))
    # As many tasks as the session has for a shuffle: the windows to come are many times these rows.
    rows = rows.repartition(shuffle_tasks(spans.sparkSession), "_block", *keys)
    order = Window.partitionBy("_block", *keys).orderBy("_start")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = rows.select(
        *keys,
        "_start",
        F.coalesce(F.lead("_start").over(order), (F.col("_block") + 1) * block).alias("_end"),
        *[F.sum(s).over(so_far).alias(s) for s in sums],
        F.sum("rise").over(order.rangeBetween(0, 0)).alias("rise"),
    )
    return runs.where(F.col("_end") > F.col("_start"))  # of the rows at one pane, the last has their sums


def pane_spans(panes: DataFrame, copies: int) -> DataFrame:
    """``panes`` with the windows that each counts in: the window starting at
    pane ``q`` spans panes ``q .. q + copies - 1``."""
    return panes.withColumns({"_first": F.col("_pane") - (copies - 1), "_last": F.col("_pane")})


def window_of(start: Column, length_s: int, slide_s: int) -> Column:
    """The window that starts at a pane."""
    bounds = [F.timestamp_seconds(start * slide_s + after) for after in (0, length_s)]
    return F.struct(bounds[0].alias("start"), bounds[1].alias("end")).alias("window")


def each_window(runs: DataFrame, count: str) -> DataFrame:
    """One row per window, ``_start``, of the runs whose ``count`` isn't zero."""
    starts = F.explode(F.sequence(F.col("_start"), F.col("_end") - 1)).alias("_start")
    return runs.where(F.col(count) > 0).select(*[c for c in runs.columns if c not in ("_start", "_end")], starts)


def pane_counts_to_windows(panes: DataFrame, length_s: int, slide_s: int, keys: tuple[str, ...]) -> DataFrame:
    """Sum pane counts into every window covering them. Null panes give no window."""
    copies = length_s // slide_s
    if copies == 1:
        summed = panes.select(*keys, "_n", F.explode(F.sequence("_pane", "_pane")).alias("_start"))
    else:
        summed = each_window(window_runs(pane_spans(panes, copies), keys, ("_n",), copies), "_n")
    return summed.select(window_of(F.col("_start"), length_s, slide_s), *keys, F.col("_n").alias("tag_count"))


def with_bound_text(counts: DataFrame) -> DataFrame:
    """Add ``window_start`` and ``window_end`` as ``yyyy-MM-dd HH:mm:ss`` text."""
    return counts.withColumns(
        {
            "window_start": time_text(F.col("window.start")),
            "window_end": time_text(F.col("window.end")),
        }
    )


def rising_counts(
    tokens: DataFrame,
    time_col: str = "event_time",
    duration: str = WINDOW_DURATION,
    slide: str = SLIDE_DURATION,
    keys: tuple[str, ...] = ("lat", "lon", "tag"),
) -> DataFrame:
    """Counts of the windows that hold more of a key than the window one slide
    earlier, with that gain as ``rise``.

    A count only rises where a pane enters, so no other window is ever made. Batch only.
    """
    length_s, slide_s = duration_seconds(duration), duration_seconds(slide)
    if length_s % slide_s:
        raise ValueError("the slide must divide the window length")
    copies = length_s // slide_s
    runs = window_runs(pane_spans(pane_counts(tokens, time_col, slide_s, keys), copies), keys, ("_n",), copies)
    risen = runs.where(F.col("rise") > 0)
    return risen.select(window_of(F.col("_start"), length_s, slide_s), *keys, F.col("_n").alias("tag_count"), "rise")
