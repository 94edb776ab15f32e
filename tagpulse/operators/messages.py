"""Topic messages to photo events, event times and tag tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import (
    EVENT_FIELDS,
    encode_event,
    parse_event,
    payload_text,
    plain_number,
    tag_tokens,
    taken_time,
)

POSITION = ("msg_partition", "msg_offset")


def decode_messages(topic: DataFrame) -> DataFrame:
    """One row per message: its position and the payload as UTF-8 text."""
    return topic.select(*POSITION, payload_text("payload").alias("json_str"))


def parse_events(
    topic: DataFrame, keep: tuple[str, ...] = POSITION, filters_follow: bool = False
) -> DataFrame:
    """Lift the six event fields of each payload to columns; no row is dropped.

    With ``filters_follow`` the payload is parsed inside a generator: Spark
    pushes a later filter on a parsed field below a projection (evaluating
    the parse twice) but never below the generator that produces the field.
    """
    text = payload_text("payload")
    if filters_follow:
        parsed = topic.select(*keep, "payload", F.inline(F.array(parse_event(text))))
        return parsed.select(*keep, *[plain_number(F.col(f), text).alias(f) for f in EVENT_FIELDS])
    parsed = topic.select(*keep, "payload", parse_event(text).alias("event"))
    return parsed.select(*keep, *[plain_number(F.col(f"event.{f}"), text).alias(f) for f in EVENT_FIELDS])


def with_event_time(events: DataFrame, source: str = "date_taken") -> DataFrame:
    """Add ``event_time``: the taken time as a UTC instant, null when invalid."""
    return events.withColumn("event_time", taken_time(source))


def encode_events(events: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """JSON message value of each event, null fields written explicitly."""
    return events.select(*keep, encode_event(*EVENT_FIELDS).alias("value"))


def explode_tags(events: DataFrame, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """One row per raw tag token with its 0-based position; null tags give none."""
    return events.select(*keep, F.posexplode(tag_tokens("tags")).alias("token_pos", "tag"))


def timed_tokens(topic: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tag tokens with their message's event time: ``event_time, lat, lon, tag``.

    Messages without a valid time keep a null ``event_time`` and join no
    window later. They are not filtered here: a filter on the parsed time
    would be pushed below the JSON parse and parse every payload twice.
    """
    events = with_event_time(parse_events(topic, keep=tuple(keep)))
    return events.select(
        *keep, "event_time", "lat", "lon", F.explode(tag_tokens("tags")).alias("tag")
    )


def _has_id() -> F.Column:
    """Aggregate flag for dropping the null-id group after grouping.

    Filtering ``photo_id IS NOT NULL`` before the aggregate would be pushed
    below the JSON parse and parse every payload twice; a filter on an
    aggregate result stays above it. The null group costs one partial row per
    task.
    """
    return F.max(F.col("photo_id").isNotNull()).alias("_has_id")


def first_copy_per_photo(events: DataFrame) -> DataFrame:
    """Of the messages sharing a photo id, the one with the lowest
    ``(msg_time, msg_partition, msg_offset)``; null ids are dropped.

    One aggregate with partial (map-side) reduction: each id is a small group,
    so no task ever holds a hot group whole.
    """
    order = F.struct("msg_time", "msg_partition", "msg_offset")
    fields = [c for c in events.columns if c != "photo_id"]
    best = events.groupBy("photo_id").agg(F.min_by(F.struct(*fields), order).alias("m"), _has_id())
    best = best.where(F.col("_has_id"))
    return best.select("photo_id", *[F.col(f"m.{c}").alias(c) for c in fields])


def quarantine_reasons(topic: DataFrame) -> DataFrame:
    """Messages that cannot become a timed event, with the first failed test:
    ``unparsable`` (null, empty, malformed or not a JSON object), ``no
    photo_id`` (absent or JSON null), ``bad date_taken`` (no valid time).

    The payload is parsed once, as every event is, inside a generator: the
    filter on the reason then stays above the parse instead of being pushed
    below it and parsing every payload a second time.
    """
    text = payload_text("payload")
    parsed = F.struct(text.alias("json_str"), parse_event(text).alias("event"))
    rows = topic.select(*POSITION, F.inline(F.array(parsed)))
    reason = (
        F.when(F.col("event").isNull(), F.lit("unparsable"))
        .when(F.col("event.photo_id").isNull(), F.lit("no photo_id"))
        .when(taken_time(F.col("event.date_taken")).isNull(), F.lit("bad date_taken"))
    )
    flagged = rows.select(*POSITION, reason.alias("reason"), "json_str")
    return flagged.where(F.col("reason").isNotNull())


def seen_ids_from_topic(topic: DataFrame) -> DataFrame:
    """Per distinct photo id in the topic: first message time and copy count."""
    events = parse_events(topic, keep=("msg_time",))
    per_id = events.groupBy("photo_id").agg(
        F.min("msg_time").alias("first_offset_time"), F.count(F.lit(1)).alias("copies"), _has_id()
    )
    return per_id.where(F.col("_has_id")).drop("_has_id")
