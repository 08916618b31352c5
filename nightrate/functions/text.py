"""Expressions for parsing loosely typed text. Invalid input returns null instead of raising."""

from __future__ import annotations

import math
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    replace,
    when,
)
from pyspark.sql.types import StringType

# All Unicode whitespace characters; the highest is the ideographic space, U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_PADDING = r"[\h\v\x1c-\x1f&&[^᠎]]*+"
_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _padded_pattern(pattern: str) -> str:
    return rf"\A{_PADDING}({pattern}){_PADDING}\z"


def trim(text: Column) -> Column:
    """Strip Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def matches_trimmed(text: Column, pattern: str) -> Column:
    """Check whether the trimmed text fully matches the pattern, treating null as empty."""
    return coalesce(text, lit("")).rlike(_padded_pattern(pattern))


def is_blank(text: Column) -> Column:
    return matches_trimmed(text, "")


def extract_digits(text: Column) -> Column:
    """Return the trimmed text if it contains only ASCII digits, otherwise an empty string."""
    return regexp_extract(text, _padded_pattern("[0-9]++"), 1)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII number. Stricter than a cast, which would accept '90d' and 'NaN'."""
    value = regexp_extract(text, _padded_pattern(_NUMBER), 1).try_cast("double")
    return nullif(nullif(value, lit(math.inf)), lit(-math.inf))


def parse_money(text: Column) -> Column:
    """Parse a currency amount such as '$1,250.00'."""
    return parse_number(replace(replace(text, lit("$")), lit(",")))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def normalise_text(text: Column) -> Column:
    """Fold case, accents and ligatures: 'CITTÀ' becomes 'citta' and 'ß' becomes 'ss'.

    Spark has no Unicode normalisation, and its collations cannot match part of a ligature, so
    an Arrow UDF normalises the distinct values in each batch.
    """

    def normalise_value(value: str) -> str:
        decomposed = unicodedata.normalize("NFKD", value)
        combining_marks = {
            ord(char): None for char in set(decomposed) if unicodedata.combining(char)
        }
        return decomposed.translate(combining_marks).casefold()

    @arrow_udf(StringType())
    def normalise_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalised = [
            normalise_value(value) for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalised, pa.string()).take(encoded.indices)

    return normalise_batch(text)
