"""Helpers for referencing, comparing and hashing columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

NESTED_TYPES = (ArrayType, MapType, StructType)

# Products of row counts can overflow a bigint.
COUNT_DECIMAL_TYPE = "decimal(38,0)"

_POSITION_BITS = 40


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Reference multiple columns by their literal names."""
    return [col(name) for name in names]


def require_columns(df: DataFrame, *column_groups: Iterable[str]) -> None:
    """Fail fast on unknown column names and case-insensitive duplicates, before any job starts."""
    available = df.columns
    duplicates = [
        name for name, n in Counter(map(str.lower, available)).items() if n > 1
    ]
    if duplicates:
        raise ValueError(f"column names repeat or differ only by case: {duplicates}")
    missing = sorted(
        {name for group in column_groups for name in group} - set(available)
    )
    if missing:
        raise ValueError(f"unknown columns {missing}; the table has {available}")


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns that match any of the given Spark types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def has_null(names: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(column.isNull() for column in cols(names))


def literal_at(values: Sequence, index: Column | str) -> Column:
    """Return the literal from ``values`` at the zero-based ``index``."""
    return F.get(F.lit(list(values)), index)


def int_array_at(arrays: Sequence[Sequence[int]], index: Column | str) -> Column:
    """Look up an integer array like ``literal_at``, with support for many or empty arrays."""
    return F.get(
        F.from_json(F.lit(str([*map(list, arrays)])), "array<array<int>>"), index
    )


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def max_or_zero(column: Column | str) -> Column:
    """Return the maximum of a count or size column, or 0 instead of null for empty input."""
    return F.coalesce(F.max(column), F.lit(0)).cast("bigint")


def fingerprint(columns: Iterable[Column]) -> Column:
    """Compute a 64-bit hash of multiple columns.

    Spark's hash functions skip nulls, so each column is hashed separately first to distinguish
    ``(null, x)`` from ``(x, null)``.
    """
    return F.xxhash64(*[F.xxhash64(column) for column in columns])


def hash_between(hash_value: Column, low: float, high: float) -> Column:
    """Check whether a hash, normalized to ``[0, 1)``, falls in ``[low, high)``."""
    position = F.shiftrightunsigned(hash_value, 64 - _POSITION_BITS)
    return position.between(
        int(low * 2**_POSITION_BITS), int(high * 2**_POSITION_BITS) - 1
    )
