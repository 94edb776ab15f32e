"""Moods of photos and areas from rated tags, and spells of bad mood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions import tag_tokens
from tagpulse.operators.common import broadcast_if_small
from tagpulse.operators.ordering import number_rows
from tagpulse.operators.windows import pane_of

# Windows start every SLIDE seconds and span PANES such steps.
SLIDE, PANES = 5, 12
AREA = ("lat", "lon")


def rated_tokens(photos: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per tag token that has a rating, with its ``score``; repeats within a photo count."""
    tokens = photos.withColumn("tag", F.explode(tag_tokens("tags"))).drop("tags")
    return tokens.join(broadcast_if_small(ratings.select("tag", "score")), "tag")


def photo_moods(photos: DataFrame, ratings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each photo's ``mood``, the sum of its tokens' scores; photos without a rated token have none."""
    return rated_tokens(photos.select("photo_id", *keep, "tags"), ratings).groupBy("photo_id", *keep).agg(F.sum("score").alias("mood"))


def area_moods(moods: DataFrame) -> DataFrame:
    """Per window and area: ``photos`` with a mood, how many are ``happy`` (above 0) or
    ``unhappy`` (below 0), and ``sentiment``, the difference as a share of all, from -1 to 1.

    ``start`` numbers the windows by their first pane. Photos are summed up per pane first.
    """
    sums = [F.count(F.lit(1)).alias("photos"), F.count_if(F.col("mood") > 0).alias("happy"), F.count_if(F.col("mood") < 0).alias("unhappy")]
    panes = moods.where(F.col("event_time").isNotNull()).groupBy(pane_of("event_time", SLIDE).alias("pane"), *AREA).agg(*sums)
    spread = panes.withColumn("start", F.explode(F.sequence(F.col("pane") - (PANES - 1), F.col("pane"))))
    windows = spread.groupBy("start", *AREA).agg(*[F.sum(name).alias(name) for name in ("photos", "happy", "unhappy")])
    return windows.withColumn("sentiment", (F.col("happy") - F.col("unhappy")) / F.col("photos"))


def unhappy_spells(windows: DataFrame) -> DataFrame:
    """Longest unbroken runs of an area's windows with a sentiment below 0.

    Unhappy windows are numbered by area and time. Within a run both the number and the
    window advance by one, so their difference tells runs apart: an aggregate finds them, and no
    task has to hold an area. Returns ``first`` and ``last`` window, ``windows`` and ``lowest_sentiment``.
    """
    low = windows.where(F.col("sentiment") < 0).select(*AREA, "start", "sentiment")
    numbered = number_rows(low, [F.col("lat").asc(), F.col("lon").asc(), F.col("start").asc()])
    runs = numbered.groupBy(*AREA, (F.col("start") - F.col("seq")).alias("_run"))
    found = runs.agg(F.min("start").alias("first"), F.max("start").alias("last"), F.count(F.lit(1)).alias("windows"), F.min("sentiment").alias("lowest_sentiment"))
    return found.drop("_run")


def spell_causes(spells: DataFrame, photos: DataFrame, ratings: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` tags that weigh most on each spell: ``rank``, ``tag``, ``uses`` and ``burden``, uses times score.

    Tokens are counted per pane before they meet the panes that a spell covers.
    """
    bad = rated_tokens(photos.select("event_time", *AREA, "tags"), ratings.where("score < 0"))
    counts = bad.groupBy(pane_of("event_time", SLIDE).alias("pane"), *AREA, "tag", "score").agg(F.count(F.lit(1)).alias("n"))
    covered = spells.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon"), "first", F.explode(F.sequence("first", F.col("last") + PANES - 1)).alias("_pane"))
    same = F.col("lat").eqNullSafe(F.col("_lat")) & F.col("lon").eqNullSafe(F.col("_lon")) & (F.col("pane") == F.col("_pane"))
    burdens = counts.join(covered, same).groupBy(*AREA, "first", "tag").agg(F.sum("n").alias("uses"), F.sum(F.col("n") * F.col("score")).alias("burden"))
    order = Window.partitionBy(*AREA, "first").orderBy(F.col("burden").asc(), F.col("tag").asc())
    return burdens.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def estimate_scores(photos: DataFrame, ratings: DataFrame) -> DataFrame:
    """A ``score`` from -5 to 5 for tags without a rating, by the moods of the photos that carry them."""
    moods = photo_moods(photos, ratings)
    carried = photos.select("photo_id", F.explode(F.array_distinct(tag_tokens("tags"))).alias("tag")).where(F.col("tag") != "")
    unrated = carried.join(broadcast_if_small(ratings.select("tag")), "tag", "left_anti").join(moods, "photo_id")
    sums = unrated.groupBy("tag").agg(F.count(F.lit(1)).alias("photos"), F.count_if(F.col("mood") > 0).alias("happy"), F.count_if(F.col("mood") < 0).alias("unhappy"))
    return sums.withColumn("score", 5.0 * (F.col("happy") - F.col("unhappy")) / F.col("photos"))
