"""Search-answer expressions over a VARIANT parse of the landed JSON body.

The body is parsed once with ``try_parse_json`` (strict: truncated text gives
null); status, error code and items are then read from the variant. Items stay
variants so an absent key (SQL null) is told apart from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Search API error codes: worth retrying, and not worth retrying. Any other
# failure code is unhandled and not retried.
RETRYABLE_CODES = (10, 105, 106)
FATAL_CODES = (100, 111, 112, 114, 115, 116)


def parse_body(body: Column) -> Column:
    """The body as a variant; null unless it's one JSON value with nothing after it."""
    # As the first of two array elements, text after the value breaks the array or adds one.
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",{}]")))

    def element(doc: Column, at: int) -> Column:
        return F.variant_get(doc, f"$[{at}]", "variant")

    alone = F.filter(F.array(wrapped), lambda doc: element(doc, 1).isNotNull() & element(doc, 2).isNull())
    return element(F.get(alone, 0), 0)


def page_is_object(body: Column, doc: Column) -> Column:
    """True when the body is valid JSON whose top-level value is an object."""
    return doc.isNotNull() & body.rlike(r"^[\t\n\r ]*\{")


def page_stat(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.stat", "string")


def page_code(doc: Column) -> Column:
    """Top-level ``code`` when it is a JSON integer that fits an int, else null."""
    raw = F.variant_get(doc, "$.code", "variant")
    return F.when(F.schema_of_variant(raw) == "BIGINT", F.try_variant_get(doc, "$.code", "int"))


def page_items(doc: Column) -> Column:
    """``photos.photo`` as an array of variants; null when absent or not an array."""
    return F.try_variant_get(doc, "$.photos.photo", "array<variant>")


def item_text(item: Column, key: str) -> Column:
    """An item field as text: strings as they are, numbers as their text;
    absent keys and JSON null give null."""
    return F.try_variant_get(item, f"$.{key}", "string")


def item_has(item: Column, key: str) -> Column:
    """Whether the item carries ``key`` at all (a JSON null counts as present)."""
    return F.variant_get(item, f"$.{key}", "variant").isNotNull()


def failure_class(code: Column) -> Column:
    """Retry class of a failed answer from its error code."""
    return (
        F.when(code.isin(*RETRYABLE_CODES), F.lit("retryable"))
        .when(code.isin(*FATAL_CODES), F.lit("fatal"))
        .otherwise(F.lit("unhandled"))
    )
