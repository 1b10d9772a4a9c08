"""Strict parsing and validation of strings as numbers, dates and JSON.

Spark's casts accept padding, partial dates and trailing characters, so a regex guards each cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_KINDS = ("number", "string", "boolean", "array", "object")

_INTEGER = r"-?(?:0|[1-9][0-9]*+)"
_YEAR = r"(?!0000)[0-9]{4}"
_MONTH_DAY_YEAR = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
_ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# JSON tokens as defined by RFC 8259.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_JSON_TOKENS = (
    rf"(?:[ \t\r\n\[\]{{}}:,]|{_JSON_STRING}|{_JSON_NUMBER}|true|false|null)*+"
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_identifier(text: Column) -> Column:
    """Check whether ``text`` is 1 to 18 ASCII digits, which always fit a bigint. False for null."""
    return F.coalesce(matches(text, "[0-9]{1,18}"), F.lit(False))


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a bigint, or return null if it is invalid or has leading zeros."""
    return F.when(matches(text, _INTEGER), text.try_cast("bigint"))


def is_decimal_number(text: Column) -> Column:
    """Check whether ``text`` is a plain integer or decimal number without leading zeros."""
    return matches(text, rf"{_INTEGER}(?:\.[0-9]++)?")


def parse_month_day_year(text: Column) -> Column:
    """Parse ``text`` as an ``M/d/yyyy`` date, or return null if it is invalid."""
    year_month_day = F.regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    return F.when(matches(text, _MONTH_DAY_YEAR), year_month_day.try_cast("date"))


def is_date(text: Column) -> Column:
    """Check whether ``text`` is a valid date in ``M/d/yyyy`` or ``yyyy-MM-dd`` format."""
    is_iso_date = matches(text, _ISO_DATE) & text.try_cast("date").isNotNull()
    return is_iso_date | parse_month_day_year(text).isNotNull()


def is_date_time(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return (
        matches(text, f"{_ISO_DATE} {_TIME_OF_DAY}") & text.try_cast("date").isNotNull()
    )


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one valid JSON value.

    Spark's JSON parser stops after the first value. Requiring the string to parse both as the only
    element of an array and as a field value rules out trailing content.
    """
    as_element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.json_array_length(F.concat(F.lit('[{"v":'), text, F.lit("}]")))
    return (
        matches(text, _JSON_TOKENS) & as_element.eqNullSafe(1) & as_field.eqNullSafe(1)
    )


def json_kind(text: Column) -> Column:
    """Return the JSON type (one of ``JSON_KINDS``), or null for JSON null and invalid JSON."""
    first_char = F.regexp_extract(text, r"[^ \t\r\n]", 0)
    kind = (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char != "n", "number")
    )
    return F.when(is_json(text), kind)
