"""Approximate statistics for schema design that shuffle much less data than exact counts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unwide.functions import columns as C
from unwide.functions.digests import cell_hashes
from unwide.functions.text import to_lossless_string
from unwide.model import ColumnNames, Columns, label, names
from unwide.operators.stacking import RULE, build_rule_report, union_all
from unwide.runtime import checkpoint_eagerly, ensure_parallelism

# A HyperLogLog (HLL) sketch with 2**14 buckets takes about 16 kB and has a standard error of 0.8%.
SKETCH_BITS = 14

# Partial sketches are first merged into this many buckets, so no single task merges all of them.
_MERGE_BUCKETS = 64

_SAMPLE_GROUP_COLUMNS = ["lhs_column", "lhs"]


def _build_sketches(
    df: DataFrame, column_sets: Sequence[Columns], by: Sequence[Column] = ()
) -> DataFrame:
    """Compute the exact ``n_rows`` and an HLL ``sketch`` per ``by`` group and column set (``RULE``)."""
    C.require_columns(df, *column_sets)
    used_cols = names(name for columns in column_sets for name in columns)
    group_cols = df.select(*by).columns
    hashed_df = df.select(
        *by, *[h.alias(f"__h{i}") for i, h in enumerate(cell_hashes(df, used_cols, 0))]
    )
    sketches = [
        F.hll_sketch_agg(
            F.xxhash64(*[f"__h{used_cols.index(name)}" for name in columns]),
            SKETCH_BITS,
        )
        for columns in column_sets
    ]
    return (
        ensure_parallelism(hashed_df)
        .withColumn("__lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(*group_cols, "__lane")
        .agg(F.count("*").alias("n_rows"), F.array(*sketches).alias("sketches"))
        .select(*group_cols, "n_rows", F.posexplode("sketches").alias(RULE, "sketch"))
        .groupBy(*group_cols, RULE)
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
    )


def screen_keys(df: DataFrame, column_sets: Sequence[ColumnNames]) -> DataFrame:
    """Estimate the cardinality of many column sets in a single scan that shuffles only sketches.

    ``maybe_key`` allows the estimate to be up to 10% below the row count. That is more than ten
    standard errors, so true keys are not ruled out.
    """
    column_sets = [names(columns) for columns in column_sets]
    counts = _build_sketches(df, column_sets).select(
        RULE,
        "n_rows",
        F.least("n_rows", F.hll_sketch_estimate("sketch")).alias("approx_distinct"),
    )
    report = build_rule_report(
        counts, column_list=[label(columns) for columns in column_sets]
    )
    return report.withColumn(
        "maybe_key", 10 * F.col("approx_distinct") >= 9 * F.col("n_rows")
    )


def monthly_sketches(
    df: DataFrame, keys: Sequence[ColumnNames], time_column: str
) -> DataFrame:
    """Build a row count and HLL sketch per key and month, to be stored for ``entity_growth``."""
    keys = [names(key) for key in keys]
    C.require_columns(df, [time_column])
    month = F.trunc(C.col(time_column).cast("date"), "month").alias("month_start")
    sketches = _build_sketches(
        df.filter(C.col(time_column).isNotNull()), keys, by=[month]
    )
    key_list = C.literal_at([label(key) for key in keys], RULE).alias("key_list")
    return sketches.select(key_list, "month_start", "n_rows", "sketch")


def entity_growth(summaries: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts from stored ``monthly_sketches``."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("key_list").orderBy("month_start")
    )
    return (
        summaries.groupBy("key_list", "month_start")
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "key_list",
            "month_start",
            "n_rows",
            F.hll_sketch_estimate("sketch").alias("approx_in_month"),
            F.hll_sketch_estimate(cumulative_sketch).alias("approx_so_far"),
        )
    )


def estimate_join_size(left: DataFrame, right: DataFrame, on: ColumnNames) -> DataFrame:
    """Return one row with both tables' row counts and ``approx_rows``, their estimated join size.

    Each side is aggregated to counts per 64-bit hash of the join key ``on``, and matching counts
    are multiplied. Sampling would be off by orders of magnitude whenever it missed a key that is
    frequent on both sides; here the only source of error is hash collisions.
    """
    on = names(on)
    C.require_columns(left, on)
    C.require_columns(right, on)
    union_df = union_all(
        side.select(*C.cols(on), F.lit(is_left).alias("__left"))
        for side, is_left in ((left, True), (right, False))
    )
    counts = union_df.groupBy(C.fingerprint(C.cols(on))).agg(
        F.count_if("__left").alias("n_left"),
        F.count_if(~F.col("__left")).alias("n_right"),
    )
    return counts.agg(
        C.total("n_left").alias("left_rows"),
        C.total("n_right").alias("right_rows"),
        C.total(F.col("n_left").cast("double") * F.col("n_right")).alias("approx_rows"),
    )


def heavy_values(
    df: DataFrame, cols: ColumnNames, min_share: float = 0.01
) -> DataFrame:
    """Find and count each column's heavy hitters: values in at least ``min_share`` of the rows.

    The first scan keeps a fixed number of counters per column (Misra and Gries, 1982), which cannot
    miss a heavy hitter. The second scan computes the exact ``n_rows`` for those candidates only.
    """
    selected_cols = names(cols)
    C.require_columns(df, selected_cols)
    string_exprs = [
        to_lossless_string(C.col(name), df.schema[name].dataType)
        for name in selected_cols
    ]
    unpivoted_df = df.select(F.posexplode(F.array(*string_exprs)).alias(RULE, "value"))
    unpivoted_df = unpivoted_df.withColumn("hash", F.xxhash64("value"))
    n_counters = math.ceil(8 / min_share)
    merged_counters = F.expr(f"approx_top_k_combine(counters, {n_counters})").alias(
        "counters"
    )
    # Merge the per-task counters in two stages, so no single task receives all of them.
    candidates = (
        unpivoted_df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy(RULE, "lane")
        .agg(F.expr(f"approx_top_k_accumulate(hash, {n_counters})").alias("counters"))
        .groupBy(RULE)
        .agg(merged_counters)
        .select(
            RULE, F.inline(F.expr(f"approx_top_k_estimate(counters, {n_counters})"))
        )
        .select(RULE, F.col("item").alias("hash"), F.lit(True).alias("candidate"))
    )
    return (
        unpivoted_df.join(F.broadcast(candidates), [RULE, "hash"], "left")
        .groupBy(
            RULE, "candidate", F.when(F.col("candidate"), F.col("value")).alias("value")
        )
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(RULE))
        )
        .filter(F.col("candidate") & (F.col("share") >= min_share))
        .select(
            C.literal_at(selected_cols, RULE).alias("column_name"), "value", "n_rows"
        )
    )


def estimate_fd_errors(
    df: DataFrame,
    cols: ColumnNames | None = None,
    sample_size: int = 25_000,
    rows_per_group: int = 5_000,
) -> DataFrame:
    """Estimate, per ordered column pair, the fraction of rows to remove for the dependency to hold.

    Row-level sampling would split groups and undercount conflicts. Instead, about ``sample_size``
    random rows select determinant values, which samples groups in proportion to their size. The
    group errors are then averaged, weighted by how often each group was selected (``votes``). Large
    groups are downsampled to ``rows_per_group`` rows plus one per vote, so the work after the scans
    doesn't grow with the table.

    With the defaults, the standard error is below 0.004 and the bias below 0.008 regardless of data
    skew, and a dependency that holds has an error of exactly 0.
    """
    selected_cols = names(df.columns if cols is None else cols)
    C.require_columns(df, selected_cols)
    n_rows = df.count()
    hash_cols = [f"cell{i}" for i in range(len(selected_cols))]
    hashed_df = df.select(*cell_hashes(df, selected_cols, 0)).toDF(*hash_cols)
    lhs = F.col("lhs_column")
    rhs = F.col("rhs_column")
    pair_index = lhs * (len(selected_cols) - 1) + rhs - (rhs > lhs).cast("int")
    errors = (
        _sample_group_rows(
            hashed_df, min(1.0, sample_size / max(n_rows, 1)), rows_per_group
        )
        # Group sizes are now bounded, so one shuffle of whole rows covers every dependent column.
        .repartition(*_SAMPLE_GROUP_COLUMNS)
        .select(
            *_SAMPLE_GROUP_COLUMNS,
            "votes",
            F.posexplode(F.array(*hash_cols)).alias("rhs_column", "rhs"),
        )
        .filter(lhs != rhs)
        .groupBy(*_SAMPLE_GROUP_COLUMNS, "votes", rhs, "rhs")
        .count()
        .groupBy(*_SAMPLE_GROUP_COLUMNS, "votes", rhs)
        .agg((1 - F.max("count") / F.sum("count")).alias("error"))
        .groupBy(pair_index.alias(RULE))
        .agg(
            (F.sum(F.col("votes") * F.col("error")) / F.sum("votes")).alias(
                "approx_error"
            )
        )
    )
    pairs = list(permutations(selected_cols, 2))
    report = build_rule_report(
        errors, determinant=[a for a, _ in pairs], dependent=[b for _, b in pairs]
    )
    return report.select(
        "determinant",
        "dependent",
        F.lit(n_rows).cast("bigint").alias("n_rows"),
        "approx_error",
    )


def _sample_group_rows(
    hashed_df: DataFrame, fraction: float, rows_per_group: int
) -> DataFrame:
    """Return a bounded row sample for each sampled value of each column, with its ``votes`` weight."""

    def explode_determinants(df: DataFrame) -> DataFrame:
        return df.select(
            "*", F.posexplode(F.array(*hashed_df.columns)).alias(*_SAMPLE_GROUP_COLUMNS)
        )

    # Both broadcast tables have at most one row per sampled row and column.
    sampled_df = explode_determinants(hashed_df.sample(fraction, seed=0))
    group_weights = checkpoint_eagerly(
        sampled_df.groupBy(*_SAMPLE_GROUP_COLUMNS).agg(F.count("*").alias("votes"))
    )
    sampling_rates = (
        explode_determinants(hashed_df)
        .join(F.broadcast(group_weights), _SAMPLE_GROUP_COLUMNS)
        .groupBy(*_SAMPLE_GROUP_COLUMNS, "votes")
        .agg(((rows_per_group + F.col("votes")) / F.count("*")).alias("rate"))
    )
    return (
        explode_determinants(
            ensure_parallelism(hashed_df.withColumn("draw", F.rand(seed=1 << 32)))
        )
        .join(F.broadcast(sampling_rates), _SAMPLE_GROUP_COLUMNS)
        .filter(F.col("draw") < F.col("rate"))
    )
