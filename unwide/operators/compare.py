"""Compare a table with another table, or with the result of decomposing and rejoining it."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import (
    COUNT_DECIMAL_TYPE,
    cols,
    has_null,
    literal_at,
    require_columns,
)
from unwide.functions.digests import digest
from unwide.model import ColumnNames, label, names, without
from unwide.operators.clustering import distinct_counts
from unwide.operators.join_counts import connected_groups, join_size
from unwide.operators.joins import natural_join, shared_columns
from unwide.operators.project import project_distinct
from unwide.operators.skew import lookup_join, null_safe_join
from unwide.operators.stacking import RULE, combine_summaries
from unwide.runtime import ensure_parallelism


def _require_all_columns(df: DataFrame, components: Sequence[Sequence[str]]) -> None:
    require_columns(df, *components)
    missing_cols = without(
        df.columns, [name for component in components for name in component]
    )
    if missing_cols:
        raise ValueError(f"the parts leave out the columns {list(missing_cols)}")


def check_lossless(
    df: DataFrame, parts: Sequence[ColumnNames | DataFrame]
) -> DataFrame:
    """Return a one-row report on whether the natural join of ``parts`` reconstructs ``df``.

    Each part is either a list of columns, representing that projection of ``df``, or a DataFrame.
    Parts not connected by shared columns are never ``lossless``, but their join is still counted.
    """
    tables = [part for part in parts if isinstance(part, DataFrame)]
    projections = [names(part) for part in parts if not isinstance(part, DataFrame)]
    _require_all_columns(df, [*projections, *[table.columns for table in tables]])
    part_dfs = [*[df.select(*cols(columns)) for columns in projections], *tables]

    # A row is in the join if it has a match in every part. Projections always match.
    rows = df.select(
        *cols(shared_columns(df, *tables)), *digest(df, df.columns)
    ).distinct()
    match_flags = [f"__found{i}" for i in range(len(tables))]
    for table, flag in zip(tables, match_flags):
        lookup_df = table.distinct().withColumn(flag, F.lit(True))
        rows = lookup_join(rows, lookup_df, table.columns, keys_from=df)
    n_missing = F.count_if(has_null(match_flags))
    counts = rows.agg(F.count("*").alias("n_rows"), n_missing.alias("missing_rows"))
    n_spurious = (
        F.col("joined_rows") - (F.col("n_rows") - F.col("missing_rows"))
    ).cast(COUNT_DECIMAL_TYPE)
    is_connected = F.lit(len(connected_groups(part_dfs)) == 1)
    return combine_summaries([counts, join_size(part_dfs)]).select(
        "n_rows",
        "joined_rows",
        "missing_rows",
        n_spurious.alias("spurious_rows"),
        (is_connected & (F.col("missing_rows") == 0) & (n_spurious == 0)).alias(
            "lossless"
        ),
    )


def spurious_rows(df: DataFrame, components: Sequence[ColumnNames]) -> DataFrame:
    """Return the extra rows produced by decomposing ``df`` into ``components`` and rejoining them."""
    first, *others = [project_distinct(df, component) for component in components]
    _require_all_columns(df, [part.columns for part in (first, *others)])
    joined_df = natural_join([ensure_parallelism(first), *others])
    return null_safe_join(joined_df, df.distinct(), df.columns, "left_anti").select(
        *cols(df.columns)
    )


def check_independence(
    df: DataFrame, subsets: Sequence[ColumnNames] | None = None
) -> DataFrame:
    """Check whether the table is the Cartesian product of each column subset and its complement.

    The check uses three distinct counts, so no cross join is materialized. By default every two-way
    split of the columns is tested, labeled by the side that contains the first column.
    """
    if subsets is None:
        first, *rest = df.columns
        subsets = [
            (first, *extra_cols)
            for n in range(len(rest))
            for extra_cols in combinations(rest, n)
        ]
    subsets = [names(subset) for subset in subsets]
    counts = distinct_counts(
        df,
        n_left=subsets,
        n_right=[without(df.columns, subset) for subset in subsets],
        n_rows=[df.columns] * len(subsets),
    )
    cross_join_size = F.col("n_left").cast(COUNT_DECIMAL_TYPE) * F.col("n_right")
    return counts.select(
        literal_at([label(subset) for subset in subsets], RULE).alias("column_list"),
        "n_left",
        "n_right",
        "n_rows",
        (cross_join_size == F.col("n_rows")).alias("independent"),
    )


def compare_relations(
    left: DataFrame, right: DataFrame, sides: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the symmetric difference of two tables, with each row's source in ``side``.

    Uses one shuffle and no join. Columns are matched by name. The result is empty if and only if
    the tables are equal as sets.
    """
    if set(left.columns) != set(right.columns):
        raise ValueError(
            f"the tables have different columns: {left.columns} and {right.columns}"
        )
    union_df = left.withColumn("__side", F.lit(1)).unionByName(
        right.withColumn("__side", F.lit(2))
    )
    return (
        union_df.groupBy(*cols(left.columns))
        .agg(F.bit_or("__side").alias("__side"))
        .filter(F.col("__side") != 3)
        .select(
            literal_at(sides, F.col("__side") - 1).alias("side"), *cols(left.columns)
        )
    )
