"""Multi-way natural joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import cols
from unwide.model import Columns, intersect_columns, names, without
from unwide.operators.skew import lookup_join, many_to_many_join
from unwide.operators.stacking import union_all
from unwide.runtime import checkpoint_eagerly, fits_broadcast, stage_to_disk


def shared_columns(df: DataFrame, *others: DataFrame) -> Columns:
    """Return the columns that ``df`` shares with any of ``others``."""
    return intersect_columns(
        df.columns, [name for other in others for name in other.columns]
    )


def natural_join(dfs: Sequence[DataFrame]) -> DataFrame:
    """Join deduplicated tables on all columns with the same name, keeping one copy of each column.

    Starts with the first table, which should be the largest, and greedily joins the table with the
    most shared columns. Disconnected tables raise ``ValueError`` because they would require a cross
    join; ``join_size`` can still compute its row count.
    """
    joined_df, *remaining_dfs = dfs
    # Detect hot keys on this DataFrame to avoid recomputing the joins applied after it.
    key_source_df = joined_df
    while remaining_dfs:
        next_dfs = _choose_next_parts(joined_df, remaining_dfs)
        remaining_dfs = [
            df for df in remaining_dfs if all(df is not other for other in next_dfs)
        ]
        if len(next_dfs) > 1:
            joined_df = _join_cyclic_parts(joined_df, next_dfs)
            continue
        join_key = shared_columns(next_dfs[0], joined_df)
        if without(join_key, key_source_df.columns) and not fits_broadcast(next_dfs[0]):
            key_source_df = joined_df = stage_to_disk(joined_df)
        joined_df = many_to_many_join(
            joined_df, next_dfs[0], join_key, keys_from=key_source_df
        )
    return joined_df.select(*cols(names(name for df in dfs for name in df.columns)))


def _choose_next_parts(
    left_df: DataFrame, remaining_dfs: Sequence[DataFrame]
) -> list[DataFrame]:
    """Select the table that shares the most columns with ``left_df``.

    If other tables add the same new columns through a different join key, include those too.
    """
    joinable_dfs = [df for df in remaining_dfs if shared_columns(df, left_df)]
    if not joinable_dfs:
        raise ValueError(
            f"no column connects {remaining_dfs[0].columns} with {left_df.columns}"
        )
    best_df = max(joinable_dfs, key=lambda df: len(shared_columns(df, left_df)))
    new_cols = set(best_df.columns) - set(left_df.columns)
    candidates = [
        df for df in joinable_dfs if set(df.columns) - set(left_df.columns) == new_cols
    ]
    closes_cycle = new_cols and any(
        without(df.columns, best_df.columns) for df in candidates
    )
    return candidates if closes_cycle else [best_df]


def _join_cyclic_parts(left_df: DataFrame, right_dfs: Sequence[DataFrame]) -> DataFrame:
    """Join ``left_df`` with multiple tables that all add the same new columns.

    Joining one table and filtering by the rest can produce a huge intermediate result on a hot key,
    even when the output is small. Instead, each row is joined to the table where it has the fewest
    matches, then semi-joined with the rest. This is worst-case optimal for a triangle join
    (Ngo, Ré and Rudra, 2013).
    """
    join_keys = [shared_columns(right_df, left_df) for right_df in right_dfs]
    with_counts_df = left_df
    count_cols = [f"__partners{i}" for i in range(len(right_dfs))]
    for right_df, join_key, count_col in zip(right_dfs, join_keys, count_cols):
        counts_df = right_df.groupBy(*cols(join_key)).agg(F.count("*").alias(count_col))
        with_counts_df = lookup_join(
            with_counts_df, counts_df, join_key, "inner", keys_from=left_df
        )
    min_count_index = F.array_position(F.array(*count_cols), F.least(*count_cols)) - 1
    routed_df = checkpoint_eagerly(
        with_counts_df.select(
            *cols(left_df.columns), min_count_index.alias("__narrowest")
        )
    )

    branch_dfs = []
    for i, (right_df, join_key) in enumerate(zip(right_dfs, join_keys)):
        branch_df = routed_df.filter(F.col("__narrowest") == i).drop("__narrowest")
        joined_df = many_to_many_join(branch_df, right_df, join_key)
        others = [*right_dfs[:i], *right_dfs[i + 1 :]]
        if not all(map(fits_broadcast, others)):
            joined_df = stage_to_disk(joined_df)
        filtered_df = joined_df
        for other in others:
            filtered_df = lookup_join(
                filtered_df, other, other.columns, "left_semi", keys_from=joined_df
            )
        branch_dfs.append(filtered_df)
    return union_all(branch_dfs)
