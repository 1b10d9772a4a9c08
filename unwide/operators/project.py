"""Projections: distinct rows, string casts and group-level sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unwide.functions import columns as C
from unwide.model import ColumnNames, names
from unwide.operators.stacking import labeled_union


def project_distinct(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Return the distinct combinations of ``cols``."""
    C.require_columns(df, names(cols))
    return df.select(*C.cols(names(cols))).distinct()


def stringify(
    df: DataFrame, cols: ColumnNames | None = None, null_text: str | None = None
) -> DataFrame:
    """Cast ``cols`` (all columns by default) to string. Nulls become ``null_text`` if given."""
    columns = names(df.columns if cols is None else cols)
    C.require_columns(df, columns)
    return df.withColumns(
        {
            name: F.coalesce(C.col(name).cast("string"), F.lit(null_text))
            for name in columns
        }
    )


def sample_whole_groups(
    df: DataFrame, by: ColumnNames, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample about ``fraction`` of the ``by`` keys and return all their rows, without a shuffle.

    Sampling depends only on the key and ``seed``, so samples from different tables and days can
    still be joined.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    C.require_columns(df, names(by))
    return df.filter(
        C.hash_between(C.fingerprint([F.lit(seed), *C.cols(names(by))]), 0, fraction)
    )


def to_long_form(tables: Mapping[str, DataFrame], schema: StructType) -> DataFrame:
    """Union ``tables`` into one DataFrame with ``table_name``, then the columns of ``schema``."""

    def align_to_schema(table: DataFrame) -> DataFrame:
        missing_fields = [field for field in schema if field.name not in table.columns]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        return table.withColumns(null_columns).select(*C.cols(schema.names))

    return labeled_union(
        "table_name", {name: align_to_schema(table) for name, table in tables.items()}
    )
