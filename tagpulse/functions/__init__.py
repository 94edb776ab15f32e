"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from tagpulse.functions.events import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    TAG_SEPARATOR,
    TAKEN_PATTERN,
    encode_event,
    parse_event,
    payload_text,
    plain_number,
    tag_tokens,
    taken_time,
    time_text,
    trimmed_taken_time,
)
from tagpulse.functions.geo import EARTH_RADIUS_KM, haversine_km
from tagpulse.functions.pages import (
    FATAL_CODES,
    RETRYABLE_CODES,
    failure_class,
    item_has,
    item_text,
    page_code,
    page_is_object,
    page_items,
    page_stat,
    parse_body,
)

__all__ = [
    "EVENT_FIELDS",
    "EVENT_SCHEMA",
    "TAG_SEPARATOR",
    "TAKEN_PATTERN",
    "encode_event",
    "parse_event",
    "payload_text",
    "plain_number",
    "tag_tokens",
    "taken_time",
    "time_text",
    "trimmed_taken_time",
    "EARTH_RADIUS_KM",
    "haversine_km",
    "FATAL_CODES",
    "RETRYABLE_CODES",
    "failure_class",
    "item_has",
    "item_text",
    "page_code",
    "page_is_object",
    "page_items",
    "page_stat",
    "parse_body",
]
