"""Compute the row count of a natural join without materializing it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import permutations
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unwide.functions.columns import COUNT_DECIMAL_TYPE, cols, total
from unwide.functions.digests import digest
from unwide.model import Columns, without
from unwide.operators.joins import natural_join, shared_columns
from unwide.operators.project import project_distinct
from unwide.operators.skew import lookup_join
from unwide.operators.stacking import combine_summaries, union_all
from unwide.runtime import fits_broadcast, stage_to_disk

_WEIGHT = "__weight"

WeightFunction = Callable[[DataFrame, DataFrame, Columns, DataFrame], DataFrame]


def join_size(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return one row with ``joined_rows``, the natural join size of the deduplicated ``dfs``.

    Counts are propagated between tables and multiplied (Yannakakis, 1981), so the cost is linear in
    the input size regardless of the output size. Only tables that form a cycle are actually joined.
    """
    projected_dfs = []
    for i, df in enumerate(dfs):
        join_key = _join_key(df, *dfs[:i], *dfs[i + 1 :])
        value_cols = without(df.columns, join_key)
        dedup_cols = (
            digest(df, value_cols, f"__own{i}_")
            if len(value_cols) > 1
            else cols(value_cols)
        )
        projected_dfs.append(df.select(*cols(join_key), *dedup_cols).distinct())
    return _compute_join_size(projected_dfs, _apply_weights)


def join_size_with_duplicates(dfs: Sequence[DataFrame]) -> DataFrame:
    """Compute ``join_size`` without deduplicating the inputs.

    Best suited to tables related by foreign keys. Only join keys with zero or multiple matches
    change a weight, so the referencing table is not shuffled as long as there are few of them.
    """
    join_keys = [_join_key(df, *dfs[:i], *dfs[i + 1 :]) for i, df in enumerate(dfs)]
    key_dfs = [df.select(*cols(join_key)) for df, join_key in zip(dfs, join_keys)]
    return _compute_join_size(
        [df.withColumn(_WEIGHT, F.lit(1)) for df in key_dfs], _apply_non_unit_weights
    )


def _compute_join_size(
    dfs: Sequence[DataFrame], weight_fn: WeightFunction
) -> DataFrame:
    size_dfs = [
        _reduce_to_weighted_table(group, weight_fn).agg(
            total(_WEIGHT).alias(f"size{i}")
        )
        for i, group in enumerate(connected_groups(dfs))
    ]
    summary_df = size_dfs[0] if len(size_dfs) == 1 else combine_summaries(size_dfs)
    return summary_df.select(
        reduce(mul, cols(summary_df.columns))
        .cast(COUNT_DECIMAL_TYPE)
        .alias("joined_rows")
    )


def connected_groups(dfs: Sequence[DataFrame]) -> list[list[DataFrame]]:
    """Group the tables into connected components based on their shared columns."""
    groups: list[list[DataFrame]] = []
    for df in dfs:
        connected_dfs = [
            member for group in groups if _join_key(df, *group) for member in group
        ]
        groups = [group for group in groups if not _join_key(df, *group)] + [
            [*connected_dfs, df]
        ]
    return groups


def _join_key(part: DataFrame, *others: DataFrame) -> Columns:
    return without(shared_columns(part, *others), [_WEIGHT])


def _weight(part: DataFrame) -> Column:
    """Return the number of joined rows that each row currently represents, defaulting to 1."""
    return F.col(_WEIGHT) if _WEIGHT in part.columns else F.lit(1)


def _sum_weights(part: DataFrame, key: Columns, output_col: str) -> DataFrame:
    return part.groupBy(*cols(key)).agg(
        F.sum(_weight(part)).cast(COUNT_DECIMAL_TYPE).alias(output_col)
    )


def _apply_weights(
    host: DataFrame, part: DataFrame, link: Columns, keys_from: DataFrame | None = None
) -> DataFrame:
    joined_df = lookup_join(
        host, _sum_weights(part, link, "__factor"), link, "inner", keys_from
    )
    return joined_df.withColumn(_WEIGHT, _weight(host) * F.col("__factor")).drop(
        "__factor"
    )


def _apply_non_unit_weights(
    host: DataFrame, part: DataFrame, link: Columns, keys_from: DataFrame
) -> DataFrame:
    """Apply weights like ``_apply_weights``, looking up only join keys whose factor is not 1."""
    if fits_broadcast(part):
        return _apply_weights(host, part, link, keys_from)
    weights_df = part.select(*cols(link), _weight(part).alias(_WEIGHT))
    defaults_df = keys_from.select(*cols(link), F.lit(0).alias(_WEIGHT))
    non_unit_df = stage_to_disk(
        _sum_weights(weights_df.union(defaults_df), link, "__factor").filter(
            "__factor != 1"
        )
    )
    if non_unit_df.isEmpty():
        return host
    weight = _weight(host) * F.coalesce("__factor", F.lit(1))
    joined_df = lookup_join(host, non_unit_df, link, keys_from=keys_from)
    return joined_df.withColumn(_WEIGHT, weight).drop("__factor")


def _reduce_to_weighted_table(
    dfs: list[DataFrame], weight_fn: WeightFunction
) -> DataFrame:
    """Reduce connected tables to a single table whose weights sum to their join size."""
    # Read join keys from the original tables to avoid recomputing the accumulated joins.
    original_dfs = dfs
    while len(dfs) > 1:
        join_keys = [_join_key(df, *dfs[:i], *dfs[i + 1 :]) for i, df in enumerate(dfs)]
        for leaf, parent in permutations(range(len(dfs)), 2):
            if not without(join_keys[leaf], join_keys[parent]):
                break
        else:
            return _join_weighted_cycle(dfs, join_keys)
        if set(join_keys[leaf]) == set(join_keys[parent]):
            merged_df = _product_per_value(dfs[leaf], dfs[parent], join_keys[leaf])
        else:
            merged_df = weight_fn(
                dfs[parent], dfs[leaf], join_keys[leaf], original_dfs[parent]
            )
        remaining_indices = [i for i in range(len(dfs)) if i not in (leaf, parent)]
        dfs = [merged_df, *[dfs[i] for i in remaining_indices]]
        original_dfs = [original_dfs[i] for i in (parent, *remaining_indices)]
    return dfs[0].withColumn(_WEIGHT, _weight(dfs[0]).cast(COUNT_DECIMAL_TYPE))


def _product_per_value(left: DataFrame, right: DataFrame, link: Columns) -> DataFrame:
    union_df = union_all(
        df.select(*cols(link), _weight(df).alias(side))
        for df, side in ((left, "__left"), (right, "__right"))
    )
    product = total("__left").cast(COUNT_DECIMAL_TYPE) * total("__right")
    return union_df.groupBy(*cols(link)).agg(product.alias(_WEIGHT))


def _join_weighted_cycle(
    dfs: Sequence[DataFrame], join_keys: Sequence[Columns]
) -> DataFrame:
    """Join the tables' join key projections, then apply weights from tables with other columns."""
    key_dfs, weight_sources = [], []
    for df, join_key in zip(dfs, join_keys):
        if without(df.columns, join_key):
            weight_sources.append((df, join_key))
            df = project_distinct(df, join_key)
        key_dfs.append(df)
    weighted_df = joined_keys_df = natural_join(key_dfs)
    for df, join_key in weight_sources:
        weighted_df = _apply_weights(
            weighted_df, df, join_key, keys_from=joined_keys_df
        )
    return weighted_df.withColumn(
        _WEIGHT, _weight(weighted_df).cast(COUNT_DECIMAL_TYPE)
    )
