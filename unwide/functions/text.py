"""Helpers for splitting delimited strings and serializing values as strings."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampType,
    VariantType,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Options that make Spark's JSON and CSV writers preserve microseconds and UTC offsets.
EXACT_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def trim_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_raw_items(text: Column, sep: str = ",") -> Column:
    """Split ``text`` on ``sep`` without trimming the items. Return null for null input."""
    if not sep:
        raise ValueError("the separator must not be empty")
    return F.split(text, re.escape(sep), -1)


def split_trimmed_items(text: Column, sep: str = ",") -> Column:
    """Split into trimmed items, keeping empty and duplicate ones. Return null for null input."""
    return F.transform(split_raw_items(text, sep), trim_space)


def item_count(text: Column, sep: str = ",") -> Column:
    """Count the items in a delimited string without splitting it. Return null for null input."""
    separator_bytes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sep)))
    return (separator_bytes / len(sep.encode())).cast("bigint") + 1


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase ASCII letters and remove spaces, tabs and line breaks."""
    return F.translate(text, string.ascii_uppercase + " \t\r\n", string.ascii_lowercase)


def to_lossless_string(value: Column, data_type: DataType) -> Column:
    """Serialize so that distinct values of ``data_type`` give distinct strings. Null stays null."""
    if isinstance(data_type, TimestampType):
        # Include the UTC offset because local times are ambiguous when daylight saving time ends.
        return F.date_format(value, EXACT_TIME_FORMATS["timestampFormat"])
    if isinstance(data_type, (FloatType, DoubleType)):
        # Add zero to normalize -0.0 to 0.0, since they compare equal.
        return (value + F.lit(0).cast(data_type)).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, MapType):
        return F.to_json(F.sort_array(F.map_entries(value)), EXACT_TIME_FORMATS)
    if isinstance(data_type, (ArrayType, StructType, VariantType)):
        return F.to_json(value, EXACT_TIME_FORMATS)
    return value.cast("string")
