"""Ingest decisions over shaped search items: cursor, radius, context, seen ids,
first arrival, next cursor and the seen-id merge."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions import haversine_km, taken_time, trimmed_taken_time
from tagpulse.operators.common import broadcast_if_small
from tagpulse.operators.ordering import number_rows

# Degrees of latitude per kilometre on the sphere used for distances.
_KM_PER_DEGREE = math.pi * 6371.0088 / 180.0


def effective_cursors(areas: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per area: the stored cursor when it reads as a time, else the default.

    Both values are trimmed of white space and must match the event-time
    pattern exactly. ``source`` is ``stored`` or ``default``.
    """
    stored = cursors.select("area_id", trimmed_taken_time("min_taken_date").alias("_stored"))
    joined = areas.select("area_id", "default_min_taken").join(
        broadcast_if_small(stored), "area_id", "left"
    )
    return joined.select(
        "area_id",
        F.coalesce("_stored", trimmed_taken_time("default_min_taken")).alias("cursor_time"),
        F.when(F.col("_stored").isNotNull(), F.lit("stored")).otherwise(F.lit("default")).alias(
            "source"
        ),
    )


def with_cursor(items: DataFrame, cursors: DataFrame) -> DataFrame:
    """Attach each item's area cursor and its own taken time."""
    return items.join(
        broadcast_if_small(cursors.select("area_id", "cursor_time")), "area_id", "left"
    ).withColumn("taken_time", taken_time("date_taken"))


def taken_since(items: DataFrame) -> DataFrame:
    """Items taken at or after their area's cursor (needs ``with_cursor``)."""
    return items.where(F.col("taken_time") >= F.col("cursor_time"))


def with_distance(items: DataFrame) -> DataFrame:
    """Distance in km from the photo position to its own area's centre."""
    return items.withColumn(
        "distance_km",
        haversine_km(F.col("photo_lat"), F.col("photo_lon"), F.col("centre_lat"), F.col("centre_lon")),
    )


def within_radius(items: DataFrame) -> DataFrame:
    """Items whose own position lies within their area's radius (inclusive)."""
    d = with_distance(items)
    return d.where(F.col("distance_km") <= F.col("radius_km"))


def context_matches(items: DataFrame) -> DataFrame:
    """Items whose context equals their area's, or whose area asks for any (0)."""
    return items.where(
        (F.col("area_context") == 0) | (F.col("geo_context") == F.col("area_context"))
    )


def unseen(items: DataFrame, seen: DataFrame) -> DataFrame:
    """Items whose photo id was not published before, by exact text."""
    ids = seen.select("photo_id").where(F.col("photo_id").isNotNull())
    return items.join(ids, "photo_id", "left_anti")


def first_arrival(items: DataFrame, order: tuple[str, ...] = ("page_id", "pos")) -> DataFrame:
    """Per photo id, the item with the lowest ``(page_id, pos)``.

    A ``min_by`` aggregate: partial aggregation collapses repeats before the
    shuffle, and each id is its own small group.
    """
    fields = [c for c in items.columns if c != "photo_id"]
    best = items.groupBy("photo_id").agg(
        F.min_by(F.struct(*fields), F.struct(*order)).alias("_first")
    )
    return best.select("photo_id", *[F.col(f"_first.{c}").alias(c) for c in fields])


def returned_items(items: DataFrame) -> DataFrame:
    """Items the search would return: taken since the cursor, inside the
    radius, matching the context (seen or not)."""
    return context_matches(within_radius(taken_since(items)))


def winning_items(items: DataFrame, seen: DataFrame) -> DataFrame:
    """Qualifying, unseen items; the first arrival of each id wins."""
    return first_arrival(unseen(returned_items(items), seen))


def next_cursors(cursors: DataFrame, returned: DataFrame) -> DataFrame:
    """Per area of ``cursors`` (see ``effective_cursors``): the later of its
    cursor and the newest returned taken time.

    ``advanced`` is true when the cursor moved; it never moves backwards.
    """
    newest = returned.groupBy("area_id").agg(F.max("taken_time").alias("_newest"))
    joined = cursors.join(newest, "area_id", "left")
    nxt = F.greatest(F.col("cursor_time"), F.col("_newest"))
    nxt = F.coalesce(nxt, F.col("cursor_time"))
    return joined.select(
        "area_id",
        nxt.alias("next_time"),
        "cursor_time",
        F.coalesce(nxt > F.col("cursor_time"), F.lit(False)).alias("advanced"),
    )


def merge_seen(seen: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Upsert new ids (``photo_id, area_id, seen_at``) into the seen-id table.

    Per id the earliest record wins, the lowest area on ties; merging the same
    ids again changes nothing.
    """
    return earliest_seen(
        seen.select("photo_id", "area_id", "seen_at").unionByName(new_ids.select("photo_id", "area_id", "seen_at"))
    )


def earliest_seen(ids: DataFrame) -> DataFrame:
    """Per id its earliest record, the lowest area on ties."""
    best = ids.groupBy("photo_id").agg(F.min(F.struct("seen_at", "area_id")).alias("_r"))
    return best.select("photo_id", F.col("_r.area_id").alias("area_id"), F.col("_r.seen_at").alias("seen_at"))


def area_cells(areas: DataFrame, cell_deg: float) -> DataFrame:
    """Grid cells (``cell_y, cell_x``) each area's circle may touch.

    The bounding box of a spherical cap of angular radius d around latitude p
    spans p +- d in latitude and +- asin(sin d / cos p) in longitude (all
    longitudes when the cap reaches a pole). Longitude cells wrap at 180.
    """
    n_x = int(math.ceil(360.0 / cell_deg))
    d_deg = F.col("radius_km") / F.lit(_KM_PER_DEGREE)
    lat = F.col("centre_lat")
    reaches_pole = (F.abs(lat) + d_deg) >= 90.0
    half_lon = F.degrees(
        F.asin(F.least(F.lit(1.0), F.sin(F.radians(d_deg)) / F.cos(F.radians(lat))))
    )
    margin = 1e-9
    lo_y = F.floor((lat - d_deg - margin) / cell_deg)
    hi_y = F.floor((lat + d_deg + margin) / cell_deg)
    lo_x = F.floor((F.col("centre_lon") + 180.0 - half_lon - margin) / cell_deg)
    hi_x = F.floor((F.col("centre_lon") + 180.0 + half_lon + margin) / cell_deg)
    boxed = areas.where(lat.isNotNull() & F.col("centre_lon").isNotNull()).select(
        "area_id",
        "centre_lat",
        "centre_lon",
        "radius_km",
        lo_y.cast("long").alias("lo_y"),
        hi_y.cast("long").alias("hi_y"),
        F.when(reaches_pole | (hi_x - lo_x + 1 >= n_x), F.lit(0)).otherwise(lo_x).cast("long").alias("lo_x"),
        F.when(reaches_pole | (hi_x - lo_x + 1 >= n_x), F.lit(n_x - 1)).otherwise(hi_x).cast("long").alias("hi_x"),
    )
    cells = boxed.withColumn("cell_y", F.explode(F.sequence("lo_y", "hi_y"))).withColumn(
        "_x", F.explode(F.sequence("lo_x", "hi_x"))
    )
    return cells.select(
        "area_id",
        "centre_lat",
        "centre_lon",
        "radius_km",
        "cell_y",
        F.pmod("_x", F.lit(n_x)).alias("cell_x"),
    ).dropDuplicates(["area_id", "cell_y", "cell_x"])


def assign_to_areas(points: DataFrame, areas: DataFrame, cell_deg: float = 0.5) -> DataFrame:
    """Every (photo_id, area_id) whose circle holds some position of the photo,
    with the smallest such distance.

    A grid join instead of comparing every point with every area: areas are
    expanded to the cells their circle touches, points fall in one cell, and
    only points and areas sharing a cell have their distance computed.
    """
    n_x = int(math.ceil(360.0 / cell_deg))
    cells = area_cells(areas, cell_deg)
    located = points.where(F.col("photo_lat").isNotNull() & F.col("photo_lon").isNotNull()).select(
        "photo_id",
        "photo_lat",
        "photo_lon",
        F.floor(F.col("photo_lat") / cell_deg).cast("long").alias("cell_y"),
        F.pmod(F.floor((F.col("photo_lon") + 180.0) / cell_deg).cast("long"), F.lit(n_x)).alias("cell_x"),
    )
    pairs = located.join(broadcast_if_small(cells), ["cell_y", "cell_x"])
    dist = haversine_km(F.col("photo_lat"), F.col("photo_lon"), F.col("centre_lat"), F.col("centre_lon"))
    inside = pairs.withColumn("distance_km", dist).where(F.col("distance_km") <= F.col("radius_km"))
    return inside.groupBy("photo_id", "area_id").agg(F.min("distance_km").alias("distance_km"))


def running_cursor(page_max: DataFrame, start: DataFrame, block_rows: int = 1 << 16) -> DataFrame:
    """Cursor in force for each page of an area, when pages are taken in
    ``page_id`` order and the cursor moves to the later of itself and each
    taken page's newest time.

    ``page_max`` has ``area_id, page_id, page_newest`` (null when the page
    returned nothing); ``start`` has ``area_id, cursor_time``. A two-level
    prefix scan: pages are numbered and cut into blocks of ``block_rows``, block maxima
    and counts are scanned per area (one row per block), then pages are
    scanned inside their (area, block), so no task scans all pages of a hot
    area. ``round`` is the page's 1-based position in its area's order.
    """
    numbered = number_rows(page_max, [F.col("area_id"), F.col("page_id")], "_seq")
    blocked = numbered.withColumn("_block", F.floor(F.col("_seq") / block_rows)).drop("_seq")
    blocks = blocked.groupBy("area_id", "_block").agg(
        F.max("page_newest").alias("_block_max"), F.count(F.lit(1)).alias("_block_pages")
    )
    earlier = Window.partitionBy("area_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "area_id",
        "_block",
        F.max("_block_max").over(earlier).alias("_before_block"),
        F.coalesce(F.sum("_block_pages").over(earlier), F.lit(0)).alias("_pages_before"),
    )
    inside = Window.partitionBy("area_id", "_block").orderBy("page_id")
    scanned = blocked.join(blocks, ["area_id", "_block"]).select(
        "*",
        F.max("page_newest").over(inside.rowsBetween(Window.unboundedPreceding, -1)).alias("_before_page"),
        F.row_number().over(inside).alias("_n"),
    )
    with_start = scanned.join(broadcast_if_small(start), "area_id", "left")
    in_force = F.greatest("cursor_time", "_before_block", "_before_page")
    after = F.greatest("cursor_time", "_before_block", "_before_page", "page_newest")
    return with_start.select(
        "area_id",
        "page_id",
        (F.col("_pages_before") + F.col("_n")).alias("round"),
        in_force.alias("cursor_in_force"),
        after.alias("cursor_after"),
    )
