"""Landed search answers ingested as a stream, published ids kept as state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tagpulse.functions import EVENT_FIELDS
from tagpulse.operators import ingest as ing
from tagpulse.operators import pages as pg


def new_events_stream(
    pages: DataFrame, areas: DataFrame, cursors: DataFrame, seen: DataFrame
) -> DataFrame:
    """Events to publish from a stream of landed answers.

    ``cursors`` (from ``effective_cursors``), ``areas`` and ``seen`` are static
    tables fixed when the stream starts. Pages are parsed and routed row by
    row (no page dedup is needed: a copy only repeats ids, which the id dedup
    drops). Qualifying, unseen items are deduplicated by photo id as stream
    state, so each id is published once across batches and restarts.
    """
    parsed = pg.page_status(pg.parse_pages(pages))
    items = pg.normalize_items(pg.flatten_items(parsed), areas)
    judged = ing.returned_items(ing.with_cursor(items, cursors))
    fresh = ing.unseen(judged, seen)
    return fresh.dropDuplicates(["photo_id"]).select(*EVENT_FIELDS)
