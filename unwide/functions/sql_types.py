"""Map Spark types to SQL types and storage sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    TimestampNTZType,
    TimestampType,
)

VARCHAR_LENGTH = 255

# SQL type name and width in bytes for each fixed-width Spark type.
_FIXED_WIDTH = {
    BooleanType: ("BOOLEAN", 1),
    ByteType: ("INT", 1),
    ShortType: ("INT", 2),
    IntegerType: ("INT", 4),
    LongType: ("BIGINT", 8),
    FloatType: ("FLOAT", 4),
    DoubleType: ("DOUBLE PRECISION", 8),
    DateType: ("DATE", 4),
    TimestampType: ("DATETIME", 8),
    TimestampNTZType: ("DATETIME", 8),
}


def sql_type(data_type: DataType, max_length: int | None = None) -> str:
    """Return a column's SQL type. Strings use VARCHAR only if ``max_length`` is known and fits."""
    if type(data_type) in _FIXED_WIDTH:
        return _FIXED_WIDTH[type(data_type)][0]
    if isinstance(data_type, DecimalType):
        return data_type.simpleString().upper()
    fits_varchar = max_length is not None and max_length <= VARCHAR_LENGTH
    return f"VARCHAR({VARCHAR_LENGTH})" if fits_varchar else "TEXT"


def byte_size(value: Column, data_type: DataType) -> Column:
    """Return the size in bytes: 0 for null, the type's width if fixed, else the UTF-8 length."""
    if type(data_type) in _FIXED_WIDTH:
        _, width = _FIXED_WIDTH[type(data_type)]
        return F.when(value.isNotNull(), width).otherwise(0).cast("bigint")
    return F.zeroifnull(F.octet_length(value.cast("string"))).cast("bigint")
