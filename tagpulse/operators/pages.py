"""Landed search answers: parse, route by status, flatten and shape items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import (
    failure_class,
    item_has,
    item_text,
    page_code,
    page_is_object,
    page_items,
    page_stat,
    parse_body,
)
from tagpulse.operators.common import broadcast_if_small

ITEM_FIELDS = ("id", "owner", "tags", "datetaken", "latitude", "longitude", "context")


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Rows landed twice share their ``page_id`` and are identical; keep one."""
    return pages.dropDuplicates(["page_id"])


def _slim_item(item: Column) -> Column:
    """The fields the jobs use from one item, as text, plus ``has_tags``; the
    whole item is kept only when it lacks an id or an owner (for quarantine),
    so titles and other payload do not travel through shuffles."""
    fields = {f: item_text(item, f) for f in ITEM_FIELDS}
    bad = fields["id"].isNull() | fields["owner"].isNull()
    return F.struct(
        *[v.alias(k) for k, v in fields.items()],
        item_has(item, "tags").alias("has_tags"),
        F.when(bad, item).alias("item"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each body once: ``parsed, stat, code, items, n_items``.

    ``parsed`` is true when the body is a JSON object; ``code`` is the
    top-level integer code; ``items`` holds the slimmed elements of
    ``photos.photo``. Runs row by row, before any shuffle.
    """
    with_doc = pages.withColumn("_doc", parse_body(F.col("body")))
    parsed = page_is_object(F.col("body"), F.col("_doc"))
    doc = F.when(parsed, F.col("_doc"))
    raw_items = page_items(doc)
    out = with_doc.withColumns(
        {
            "parsed": parsed,
            "stat": page_stat(doc),
            "code": page_code(doc),
            "n_items": F.array_size(raw_items),
            "items": F.transform(raw_items, _slim_item),
        }
    )
    return out.drop("_doc", "body")


def page_status(parsed_pages: DataFrame) -> DataFrame:
    """Add ``status``: malformed, ok, or the retry class of a failed answer.

    A missing ``stat`` is a good answer; only ``stat`` exactly ``fail`` fails.
    """
    status = (
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(~F.col("stat").eqNullSafe("fail"), F.lit("ok"))
        .otherwise(failure_class(F.col("code")))
    )
    return parsed_pages.withColumn("status", status)


def route_pages(pages: DataFrame) -> DataFrame:
    """Distinct landed rows with their status and code.

    Bodies are parsed where they are read and only the parsed, slimmed rows
    are shuffled to drop rows landed twice.
    """
    return distinct_pages(page_status(parse_pages(pages)))


def good_pages(pages: DataFrame) -> DataFrame:
    return route_pages(pages).where(F.col("status") == "ok")


def flatten_items(routed: DataFrame) -> DataFrame:
    """One row per element of ``photos.photo`` of good answers, 0-based ``pos``.

    Fields are text (numbers as their text); absent and JSON null both give
    null, and ``has_tags`` tells whether ``tags`` was present. ``item`` keeps
    the element as a variant when it lacks an id or an owner.
    """
    good = routed.where(F.col("status") == "ok")
    exploded = good.select(
        "page_id", "area_id", "fetched_at", F.posexplode("items").alias("pos", "_it")
    )
    fields = [F.col(f"_it.{f}").alias(f) for f in (*ITEM_FIELDS, "has_tags", "item")]
    return exploded.select(
        "page_id", "area_id", "fetched_at", F.col("pos").cast("int").alias("pos"), *fields
    )


def area_labels(areas: DataFrame) -> DataFrame:
    """Per area: its label strings, centre as numbers, radius and context."""
    return areas.select(
        "area_id",
        "lat",
        "lon",
        F.col("lat").cast("double").alias("centre_lat"),
        F.col("lon").cast("double").alias("centre_lon"),
        "radius_km",
        F.col("geo_context").alias("area_context"),
    )


def _degrees(name: str) -> Column:
    """Text as a number; null unless it's a plain decimal (a cast alone takes ``37.7d`` and ``NaN`` too)."""
    return F.when(F.col(name).rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), F.col(name).try_cast("double"))


def normalize_items(items: DataFrame, areas: DataFrame) -> DataFrame:
    """Items with id and owner shaped as photo events of their area.

    ``tags`` is '' when the key was absent and null when JSON null; ``lat`` and
    ``lon`` are the area's labels; the photo's own position is ``photo_lat``
    and ``photo_lon``. Area columns (centre, radius, context) ride along.
    """
    valid = items.where(F.col("id").isNotNull() & F.col("owner").isNotNull())
    shaped = valid.select(
        "page_id",
        "area_id",
        "fetched_at",
        "pos",
        F.col("id").alias("photo_id"),
        "owner",
        F.when(F.col("has_tags"), F.col("tags")).otherwise(F.lit("")).alias("tags"),
        F.col("datetaken").alias("date_taken"),
        _degrees("latitude").alias("photo_lat"),
        _degrees("longitude").alias("photo_lon"),
        F.col("context").try_cast("int").alias("geo_context"),
    )
    return shaped.join(broadcast_if_small(area_labels(areas)), "area_id", "left")


def reject_items(items: DataFrame) -> DataFrame:
    """Items lacking an id or an owner, with the reason and the item's JSON."""
    reason = (
        F.when(F.col("id").isNull() & F.col("owner").isNull(), F.lit("no id, no owner"))
        .when(F.col("id").isNull(), F.lit("no id"))
        .when(F.col("owner").isNull(), F.lit("no owner"))
    )
    flagged = items.select("page_id", "pos", reason.alias("reason"), F.to_json("item").alias("item"))
    return flagged.where(F.col("reason").isNotNull())
