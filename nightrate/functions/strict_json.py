"""Strict JSON validation. Spark's own parser accepts single quotes, raw tabs and trailing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

_JSON_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRICT_TOKENS = rf"\A(?:[ \t\n\r\[\]{{}},:+\-.0-9a-zA-Z]++|{_STRING})*+\z"
# Arrays without single quotes, control characters or inner brackets need no extra validation.
_PLAIN_LIST = r"\A\[[^'\]{}]*\]\z".format(
    "".join(rf"\x{code:02x}" for code in range(32))
)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value."""

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        return json_array_length(concat(lit(prefix), text, lit(suffix))) == 1

    # Only a single value parses both as an array element and as an object member's value.
    is_valid = (
        text.rlike(_STRICT_TOKENS)
        & parses_when_wrapped("[", "]")
        & parses_when_wrapped('[{"value":', "}]")
    )
    return coalesce(is_valid, lit(False))


def is_json_object(text: Column) -> Column:
    return is_json(text) & text.rlike(rf"\A{_JSON_WHITESPACE}\{{")


def json_list_length(text: Column) -> Column:
    """Return the number of top-level elements in a valid JSON array, or 0 for any other input."""
    is_valid = text.rlike(_PLAIN_LIST) | is_json(text)
    return coalesce(when(is_valid, json_array_length(text)), lit(0))


def variant_text(value: Column) -> Column:
    """Extract a string from a variant, returning null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_number(value: Column, sql_type: str) -> Column:
    """Cast a numeric variant to ``sql_type``. Other types, including quoted numbers, return null."""
    is_number = schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast(sql_type))
