"""Primary key validation and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions import columns as C
from unwide.model import ColumnNames, label, names, without
from unwide.operators.skew import lookup_join
from unwide.operators.stacking import RULE, build_rule_report, stack_digests


def check_superkeys(df: DataFrame, column_sets: Sequence[ColumnNames]) -> DataFrame:
    """Check whether each column set uniquely identifies rows. Duplicate rows violate every key."""
    column_sets = [names(columns) for columns in column_sets]
    stacked_df, digest_cols, _ = stack_digests(df, column_sets)
    counts_df = (
        stacked_df.groupBy(RULE, *digest_cols)
        .count()
        .groupBy(RULE)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_groups"),
            F.count_if(F.col("count") > 1).alias("duplicate_groups"),
            F.max("count").alias("max_group_rows"),
        )
    )
    report_df = build_rule_report(
        counts_df, column_list=[label(columns) for columns in column_sets]
    )
    return report_df.withColumn("is_superkey", F.col("duplicate_groups") == 0)


def check_superkey(df: DataFrame, cols: ColumnNames) -> DataFrame:
    """Run ``check_superkeys`` for a single column set."""
    return check_superkeys(df, [cols])


def latest_per_key(df: DataFrame, key: ColumnNames, order_by: ColumnNames) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key, with nulls sorting lowest.

    Ties are broken by the highest values in the remaining columns, so the result is deterministic.
    ``n_rows`` and ``n_versions`` are the key's total and distinct row counts. Unlike a window
    function, ``max`` is partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    key, order_by = names(key), names(order_by)
    C.require_columns(df, key, order_by)
    ordering_cols = without(names([*order_by, *df.columns]), key)
    return (
        df.groupBy(*C.cols(df.columns))
        .agg(F.count("*").alias("__copies"))
        .groupBy(*C.cols(key))
        .agg(
            F.max(F.struct(*C.cols(ordering_cols))).alias("__latest"),
            F.sum("__copies").alias("n_rows"),
            F.count("*").alias("n_versions"),
        )
        .select(*C.cols(key), "__latest.*", "n_rows", "n_versions")
        .select(*C.cols(df.columns), "n_rows", "n_versions")
    )


def superseded_rows(df: DataFrame, latest_df: DataFrame, key: ColumnNames) -> DataFrame:
    """Return the rows of ``df`` that differ from the latest row for their key.

    ``latest_df`` must be the result of ``latest_per_key`` on ``df``.
    """
    row_struct = F.struct(*C.cols(df.columns))
    multi_version_df = latest_df.filter(F.col("n_versions") > 1).select(
        *C.cols(names(key)), row_struct.alias("__winner")
    )
    return (
        lookup_join(df, multi_version_df, key, "inner")
        .filter(row_struct != F.col("__winner"))
        .drop("__winner")
    )
