"""Parsing raw JSON envelopes against the fixed schema.

A message is *parsed* when its bytes are valid UTF-8 and hold one JSON object
whose ``items`` member, if present and not null, is an array of objects or
nulls.  Field types are strict: a mistyped field becomes null without voiding
the message, but an ``items`` element that is neither an object nor null voids
the whole message.

Well-formed messages take a single typed ``from_json`` pass.  Spark's parser stops at
the end of the first JSON value and ignores what follows, so the text is parsed as the
only element of an array, with a mark behind it: text after the object then breaks the
array, adds an element or hides the mark.

Only messages the typed pass flags take a second, lenient pass that tells a mistyped field
(still parsed) from a broken message, and names the reason.  The second pass is inside a
``CASE`` branch, so clean rows never pay it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import CORRUPT_COLUMN, ENVELOPE_SCHEMA

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
}

# Reasons a raw message yields no envelope, in the order they are tested.
PARSE_FAILURE_REASONS = ("null_value", "bad_utf8", "blank", "not_json", "not_object", "bad_items")

def _null_text() -> Column:
    return F.lit(None).cast("string")


_LENIENT_SCHEMA = f"struct<items:string,{CORRUPT_COLUMN}:string>"


def decode_value(value: Column) -> Column:
    """Message bytes as text; bytes that are not UTF-8 are kept for later checks."""
    return value.cast("string")


def parse_object(text: Column, fields: str) -> Column:
    """Typed parse of one JSON object, with partial results for mistyped fields.

    ``fields`` is the object's type in DDL.  Use ``the_object`` and ``is_whole`` on the result.
    """
    schema = f"struct<value:array<{fields}>,mark:int,{CORRUPT_COLUMN}:string>"
    return F.from_json(F.concat(F.lit('{"value":['), text, F.lit('],"mark":1}')), schema, JSON_OPTIONS)


def the_object(parsed: Column) -> Column:
    """The object that ``parse_object`` read; null when there is none."""
    return F.get(parsed["value"], F.lit(0))


def is_whole(parsed: Column) -> Column:
    """Whether the text was exactly one object without a mistyped field."""
    return F.coalesce(parsed[CORRUPT_COLUMN].isNull() & (parsed["mark"] == 1) & (F.size(parsed["value"]) == 1)
                      & the_object(parsed).isNotNull(), F.lit(False))


def is_one_object(text: Column) -> Column:
    """Whether a text is one JSON object, whatever its fields hold."""
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), "array<string>")
    return F.coalesce((F.size(values) == 2) & F.get(values, F.lit(0)).startswith("{"), F.lit(False))


def _slow_failure_reason(text: Column) -> Column:
    """Reason for a message the typed pass flagged, or null when it still parses."""
    first_char = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    lenient = F.from_json(text, _LENIENT_SCHEMA, JSON_OPTIONS)
    items = F.from_json(lenient["items"], "array<string>")
    bad_element = F.exists(items, lambda e: e.isNotNull() & ~e.startswith("{"))
    object_reason = (
        F.when(~is_one_object(text) | lenient.isNull() | lenient[CORRUPT_COLUMN].isNotNull(), F.lit("not_json"))
        .when(lenient["items"].isNull(), _null_text())
        .when(items.isNull() | bad_element, F.lit("bad_items"))
        .otherwise(_null_text())
    )
    is_other_json = F.from_json(text, "array<string>").isNotNull() | F.try_parse_json(text).isNotNull()
    other_reason = F.when(is_other_json, F.lit("not_object")).otherwise(F.lit("not_json"))
    return F.when(first_char == "{", object_reason).otherwise(other_reason)


def failure_reason(value: Column, text: Column, parsed: Column) -> Column:
    """First reason a message yields no envelope; null when it parses."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("bad_utf8"))
        .when(text.rlike(r"^\s*$"), F.lit("blank"))
        .when(is_whole(parsed), _null_text())
        .otherwise(_slow_failure_reason(text))
    )


def with_envelope(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_text``, ``_env`` (typed envelope), ``parse_reason`` and ``parsed``.

    The typed parse sits in its own projection so that later references to its
    fields do not evaluate ``from_json`` again.
    """
    value = F.col(value_col)
    staged = df.withColumn("_text", decode_value(value))
    staged = staged.withColumn("_parse", parse_object(F.col("_text"), ENVELOPE_SCHEMA.simpleString()))
    staged = staged.withColumn("parse_reason", failure_reason(value, F.col("_text"), F.col("_parse")))
    return staged.withColumn("_env", the_object(F.col("_parse"))).withColumn(
        "parsed", F.col("parse_reason").isNull()).drop("_parse")
