"""Parse single-line CSV records with strict RFC 4180 quoting.

Spark's CSV reader silently repairs stray and unclosed quotes, which would load malformed lines as
valid records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from unwide.functions.values import matches

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def parse_record_fields(line: Column, n_fields: int) -> Column:
    """Split ``line`` into raw fields, or return null unless it is a valid record of ``n_fields``.

    Quotes are preserved. A single trailing carriage return is allowed.
    """
    is_valid_record = matches(line, rf"{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}+\r?")
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
    return F.when(is_valid_record, fields)


def unquote_field(field: Column) -> Column:
    """Strip enclosing quotes, unescape doubled quotes and convert empty fields to null."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
