"""Null-safe joins that handle skewed keys.

A side within the session's broadcast threshold is broadcast. Otherwise the hot keys are salted:
their rows are distributed across salt buckets (slices), and the other side's matching rows are
replicated to each bucket. The choice of hot keys affects load balancing, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from unwide.functions.columns import (
    NESTED_TYPES,
    all_of,
    col,
    cols,
    columns_of_type,
    fingerprint,
)
from unwide.model import ColumnNames, Columns, names, without
from unwide.runtime import fits_broadcast, shuffle_partition_count, task_slots

# The hot key list is broadcast, at 12 bytes per key. A key excluded by this limit has at most
# 1 / MAX_HOT_KEYS of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# A lookup join's cost per salt bucket is its row count. In a many-to-many join it is the product
# of two bucket sizes.
LOOKUP_SLICE_ROWS = 20_000
PRODUCT_SLICE_ROWS = 2_000

# A task that joins and deduplicates rows holds three copies of each.
JOINED_ROWS_PER_TASK = 300_000

# Salt buckets are hash-partitioned, so balancing the load takes a few per task. More gain little.
_SLICES_PER_TASK = 4

# Enough sampled rows to estimate a key's row count to within 10%.
_SAMPLED_ROWS_PER_SLICE = 200


def null_safe_join(
    left: DataFrame, right: DataFrame, on: ColumnNames, how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's join keys."""
    aliases = {name: f"__right{i}" for i, name in enumerate(names(on))}
    condition = all_of(
        col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which must have at most one row per key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. When chaining lookups, pass the
    original DataFrame as ``keys_from`` so that scanning the keys doesn't recompute the earlier
    joins. It must contain every key in ``rows``.
    """
    on = names(on)
    key_source = rows if keys_from is None else keys_from
    if fits_broadcast(lookup_df):
        return null_safe_join(rows, lookup_df, on, how)
    if fits_broadcast(key_source):
        # Filter the large lookup table to the small batch's keys to avoid a large shuffle.
        matched_df = null_safe_join(
            lookup_df, key_source.select(*cols(on)).distinct(), on, "left_semi"
        )
        return null_safe_join(rows, matched_df, on, how)
    rows, lookup_df = _salt_join_sides(
        rows, lookup_df, on, key_source, LOOKUP_SLICE_ROWS, "__salt"
    )
    return null_safe_join(rows, lookup_df, [*on, "__salt"], how).drop("__salt")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner join with skew on either side. Keys hot on both sides are salted in two dimensions."""
    on = names(on)
    if fits_broadcast(right):
        return null_safe_join(left, F.broadcast(right), on, "inner")
    left_keys = left if keys_from is None else keys_from
    right_keys = right
    left, right = _salt_join_sides(
        left, right, on, left_keys, PRODUCT_SLICE_ROWS, "__row"
    )
    right, left = _salt_join_sides(
        right, left, on, right_keys, PRODUCT_SLICE_ROWS, "__column"
    )
    salt_columns = ("__row", "__column")
    return null_safe_join(left, right, on + salt_columns, "inner").drop(*salt_columns)


def join_and_union(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    extra_df: DataFrame,
    keys_from: DataFrame,
) -> DataFrame:
    """Return the distinct union of an inner ``lookup_join`` and ``extra_df``.

    ``extra_df`` must have the join's output columns. Its rows pass through the join with their own
    values, so one shuffle serves both the join and the deduplication. ``rows`` should have few
    duplicates of any one row.
    """
    on = names(on)
    non_key_columns = cols(without(rows.columns, on))
    lookup_values = F.struct(*cols(without(lookup_df.columns, on)))
    prejoined = extra_df.distinct().select(
        *cols(rows.columns), lookup_values.alias("__own")
    )
    combined = rows.unionByName(prejoined, allowMissingColumns=True)
    row_hash = F.xxhash64(F.lit(0), *_flat_columns(rows))
    combined, lookup_df = _salt_join_sides(
        combined, lookup_df, on, keys_from, LOOKUP_SLICE_ROWS, "__salt", row_hash
    )
    # Struct equality matches null fields and, unlike a null-safe join, leaves a partitioning that
    # the deduplication can reuse.
    join_key = F.struct(*cols(on), "__salt").alias("__place")
    n_tasks = max(
        task_slots(rows.sparkSession), -(-keys_from.count() // JOINED_ROWS_PER_TASK)
    )
    keyed_lookup = lookup_df.select(
        join_key, lookup_values.alias("__found")
    ).repartition(n_tasks, "__place")
    return (
        combined.select(join_key, *non_key_columns, "__own")
        .repartition(n_tasks, "__place")
        .join(keyed_lookup, "__place", "left")
        .select(
            "__place",
            *non_key_columns,
            F.coalesce("__own", "__found").alias("__brought"),
        )
        .filter(F.col("__brought").isNotNull())
        .distinct()
        .select("__place.*", *non_key_columns, "__brought.*")
        .select(*cols(extra_df.columns))
    )


def estimate_hot_keys(df: DataFrame, key: Column) -> dict[int, float]:
    """Sample ``df`` to find the hot values of a hashed ``key`` and estimate their row counts."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / LOOKUP_SLICE_ROWS)
    hot_keys = _largest_keys(
        df.sample(fraction, 0), key, round(fraction * LOOKUP_SLICE_ROWS)
    )
    return {value: n_rows / fraction for value, n_rows in hot_keys.collect()}


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Columns,
    key_source: DataFrame,
    rows_per_bucket: int,
    salt_column: str,
    row_hash: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt each ``skewed_df`` row and replicate each ``other_df`` row for every salt of its key."""
    # Hashes depend on the data type, so cast both sides' keys to their common type.
    key_schema = skewed_df.select(*cols(on)).union(other_df.select(*cols(on))).schema
    key = fingerprint(col(field.name).cast(field.dataType) for field in key_schema)
    hot_keys = F.broadcast(_find_hot_keys(key_source, key, rows_per_bucket))
    n_buckets = F.coalesce("__slices", F.lit(1))
    row_hash = _salt_hash(skewed_df) if row_hash is None else row_hash

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, key == F.col("__hot"), "left")
        return joined.withColumn(salt_column, salt).drop("__hot", "__slices")

    return (
        with_salt(skewed_df, F.pmod(row_hash, n_buckets).cast("int")),
        with_salt(other_df, F.explode(F.sequence(F.lit(0), n_buckets - 1))),
    )


def _find_hot_keys(df: DataFrame, key: Column, rows_per_bucket: int) -> DataFrame:
    """Return the top keys with more than ``rows_per_bucket`` rows and their salt bucket counts."""
    max_buckets = _SLICES_PER_TASK * shuffle_partition_count(df.sparkSession)
    n_buckets = F.least(F.ceil(F.col("count") / rows_per_bucket), F.lit(max_buckets))
    return _largest_keys(df, key, rows_per_bucket).select(
        "__hot", n_buckets.cast("int").alias("__slices")
    )


def _largest_keys(df: DataFrame, key: Column, row_threshold: int) -> DataFrame:
    return (
        df.select(key.alias("__hot"))
        .groupBy("__hot")
        .count()
        .filter(F.col("count") > row_threshold)
        .orderBy(F.desc("count"), "__hot")
        .limit(MAX_HOT_KEYS)
    )


def _salt_hash(df: DataFrame) -> Column:
    """Return a hash that distributes the rows of ``df`` evenly, regardless of their keys.

    The partition ID separates duplicate rows. The hash is independent of row order, so a task
    retried after an executor failure assigns the same salts.
    """
    return F.xxhash64(F.spark_partition_id(), *_flat_columns(df))


def _flat_columns(df: DataFrame) -> list[Column]:
    return cols(without(df.columns, columns_of_type(df, *NESTED_TYPES, VariantType)))
