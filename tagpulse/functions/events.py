"""Photo-event codec: message bytes, the six-field JSON event, event time, tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# The photo event as published on the topic: six string fields, in this order.
EVENT_FIELDS = ("photo_id", "owner", "tags", "lat", "lon", "date_taken")
EVENT_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_FIELDS])

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A number format that drops no digit of a double.
_ALL_DIGITS = "0." + "#" * 330

# Event time is text in this pattern, read as UTC; tags are separated by one space.
TAKEN_PATTERN = "yyyy-MM-dd HH:mm:ss"
TAG_SEPARATOR = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(payload: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def parse_event(text: Column | str) -> Column:
    """The event struct parsed from JSON text.

    Keys are case-sensitive and extra keys are ignored; a JSON number reads as
    its shortest text (see ``plain_number``); null, empty, malformed or non-object text gives
    all six fields null.
    """
    # As the first of two array elements, text after the object shows: it breaks the array
    # or adds an element.
    wrapped = F.from_json(F.concat(F.lit("["), _col(text), F.lit(",{}]")), ArrayType(EVENT_SCHEMA), STRICT_JSON)
    return F.get(F.get(F.filter(F.array(wrapped), lambda parsed: F.size(parsed) == 2), 0), 0)


def plain_number(field: Column, json: Column) -> Column:
    """An event field with a number such as ``1.0E-5`` written out; JSON strings stay as they are."""
    # The quoted text in the JSON tells a string from a number.
    is_number = field.contains("E") & field.rlike(r"^-?[0-9]\.[0-9]+E-?[0-9]+$") & ~F.contains(json, F.concat(F.lit('"'), field, F.lit('"')))
    return F.when(is_number, F.call_function("format_number", field.try_cast("double"), F.lit(_ALL_DIGITS))).otherwise(field)


def encode_event(*fields: Column | str) -> Column:
    """JSON text of an event, writing null fields explicitly."""
    cols = fields or EVENT_FIELDS
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})


def taken_time(text: Column | str) -> Column:
    """Event time from ``yyyy-MM-dd HH:mm:ss`` text; null unless it matches exactly
    and names a real calendar time. Needs the session time zone pinned to UTC."""
    # The pattern alone would also take a signed year of more than four digits.
    plain = F.when(F.length(_col(text)) == len("2024-06-15 18:00:00"), _col(text))
    return F.try_to_timestamp(plain, F.lit(TAKEN_PATTERN))


def trimmed_taken_time(text: Column | str) -> Column:
    """As ``taken_time`` after removing leading and trailing white space."""
    stripped = F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")
    return taken_time(stripped)


def time_text(ts: Column | str) -> Column:
    """A timestamp rendered back as ``yyyy-MM-dd HH:mm:ss`` (session time zone)."""
    return F.date_format(_col(ts), TAKEN_PATTERN)


def tag_tokens(tags: Column | str) -> Column:
    """Raw tokens of the tag text: split at every single space, empty pieces kept.

    ``''`` gives ``['']``, ``'a  b'`` gives ``['a', '', 'b']``; null gives null.
    """
    return F.split(_col(tags), TAG_SEPARATOR, -1)
