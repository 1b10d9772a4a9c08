"""128-bit digests used in place of value combinations when only counts are needed.

Shuffling 16 bytes instead of the values makes counting a wide column set as cheap as a narrow one.
The probability of any collision among a trillion distinct combinations is below 1e-14. The hash is
not cryptographic, so this bound does not hold for adversarial input. Rows that are stored or
returned are always compared by value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from unwide.functions.columns import COUNT_DECIMAL_TYPE, NESTED_TYPES, col, quoted
from unwide.functions.text import to_lossless_string

# A digest is two independently seeded 64-bit hashes.
DIGEST_HALVES = (0, 1)


def cell_hashes(df: DataFrame, columns: Iterable[str], seed: int) -> list[Column]:
    """Return one seeded 64-bit digest half per column. Nulls are hashed like any other value."""

    def hash_column(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, (*NESTED_TYPES, VariantType)):
            # Spark's hash functions reject maps and skip nulls inside other nested types.
            return F.xxhash64(F.lit(seed), to_lossless_string(col(name), data_type))
        return F.expr(f"xxhash64({seed}, {quoted(name)})")

    return [hash_column(name) for name in columns]


def digest(
    df: DataFrame, columns: Iterable[str], prefix: str = "__digest"
) -> list[Column]:
    """Return the two hash columns that identify each value combination of ``columns``."""
    columns = list(columns)
    return [
        F.xxhash64(F.lit(seed), *cell_hashes(df, columns, seed)).alias(
            f"{prefix}{seed}"
        )
        for seed in DIGEST_HALVES
    ]


def table_digest(df: DataFrame) -> str:
    """Hash a table's schema and rows in one scan, independent of row order and file layout."""
    row_hash = F.xxhash64(*cell_hashes(df, df.columns, 0)).cast(COUNT_DECIMAL_TYPE)
    summary = df.schema.simpleString(), *df.agg(F.count("*"), F.sum(row_hash)).first()
    return hashlib.sha256(" ".join(map(str, summary)).encode()).hexdigest()[:32]
