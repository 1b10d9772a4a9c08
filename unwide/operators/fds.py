"""Functional dependency (FD) validation, violation diagnostics and drift over time.

Counts use a two-stage aggregation: first by determinant and dependent value, then by determinant
value. Both stages aggregate map-side before the shuffle, so the rows of a skewed determinant value
are never sent to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unwide.functions.columns import col, cols, literal_at, require_columns
from unwide.functions.text import normalize_case_and_whitespace
from unwide.model import (
    FD,
    ColumnNames,
    intersect_columns,
    label,
    names,
    to_singleton_fds,
)
from unwide.operators.clustering import stack_by_cluster_key, stack_clustered
from unwide.operators.joins import natural_join
from unwide.operators.project import project_distinct
from unwide.operators.skew import lookup_join
from unwide.operators.stacking import (
    RULE,
    Stacked,
    labeled_union,
    build_rule_report,
    format_side,
    stack_values,
    union_all,
)
from unwide.runtime import (
    collect_and_free_shuffles,
    parallel_map,
    short_splits,
    stage_to_disk,
    compute_summary,
)


def stack_fds(df: DataFrame, fds: Sequence[FD], keep: Sequence[str] = ()) -> Stacked:
    """Apply ``stack_values`` with one rule per FD."""
    return stack_values(df, [fd.lhs for fd in fds], [fd.rhs for fd in fds], keep)


def group_labels(fds: Sequence[FD], lhs: Sequence[str]) -> list[Column]:
    """Return the ``dependency`` and ``determinant_value`` string columns for a stacked group."""
    return [
        literal_at([str(fd) for fd in fds], RULE).alias("dependency"),
        format_side(lhs, [fd.lhs for fd in fds]).alias("determinant_value"),
    ]


def _determinant_groups(stacked: Stacked) -> DataFrame:
    stacked_df, lhs, rhs = stacked
    return (
        stacked_df.groupBy(RULE, *lhs, *rhs)
        .count()
        .groupBy(RULE, *lhs)
        .agg(
            F.count("*").alias("n_values"),
            F.sum("count").alias("n_rows"),
            F.max("count").alias("commonest"),
        )
    )


def fd_counts(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Count groups, violating groups and rows to remove per ``RULE``, without splitting the FDs."""
    stacks = stack_clustered(df, [fd.lhs for fd in fds], [fd.rhs for fd in fds])
    counts_df = (
        union_all(map(_determinant_groups, stacks))
        .groupBy(RULE)
        .agg(
            F.count("*").alias("n_groups"),
            F.count_if(F.col("n_values") > 1).alias("violating_groups"),
            F.sum(F.col("n_rows") - F.col("commonest")).alias("rows_to_remove"),
        )
    )
    return compute_summary(df, counts_df)


def rows_to_remove(
    df: DataFrame, fds: Sequence[FD], key_range: tuple[float, float] = (0.0, 1.0)
) -> dict[FD, int]:
    """Return the minimum number of rows to remove for each FD to hold.

    Optimized for many FDs that share determinants. Each row is shuffled once per distinct leading
    determinant column, so put the highest-cardinality column first. Each value of that column maps
    to a fixed position between 0 and 1, and ``key_range`` selects the range to count. Counts from
    adjacent ranges are additive.
    """
    if not fds:
        return {}
    require_columns(df, *[fd.columns for fd in fds])
    prefixes = [fd.lhs[:1] for fd in fds]
    rules_by_key = {
        key: [i for i, prefix in enumerate(prefixes) if prefix == key]
        for key in prefixes
    }
    sides = [fd.lhs for fd in fds], [fd.rhs for fd in fds]
    stacks = stack_by_cluster_key(df, rules_by_key, *sides, portion=key_range)
    groups_df = union_all(map(_determinant_groups, stacks))
    removal_counts_df = groups_df.groupBy(RULE).agg(
        F.sum(F.col("n_rows") - F.col("commonest"))
    )
    with short_splits(df.sparkSession):
        counts_by_rule = dict(collect_and_free_shuffles(removal_counts_df))
    return {fd: counts_by_rule.get(rule, 0) for rule, fd in enumerate(fds)}


def validate_fds(df: DataFrame, fds: Sequence[FD], detail: bool = False) -> DataFrame:
    """Report violation counts for each FD, with one row per dependent column.

    ``rows_to_remove`` is the minimum number of rows, including duplicates, to remove for the FD to
    hold. If ``detail`` is true, return the violating rows from ``fd_violations`` instead.
    """
    require_columns(df, *[fd.columns for fd in fds])
    fds = to_singleton_fds(fds)
    if detail:
        return fd_violations(df, fds)
    return build_rule_report(
        fd_counts(df, fds),
        determinant=[label(fd.lhs) for fd in fds],
        dependent=[label(fd.rhs) for fd in fds],
    ).withColumn("holds", F.col("violating_groups") == 0)


def fd_violations(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Return the rows whose determinant value has multiple dependent values, per ``dependency``.

    ``group_rows`` counts the rows with the same determinant value, and ``agreeing_rows`` counts
    those that also have the same dependent value. A low ``agreeing_rows`` suggests a data error.
    """
    require_columns(df, *[fd.columns for fd in fds])

    def find_violating_rows(fd: FD) -> DataFrame:
        value_counts_df = df.groupBy(*cols(fd.columns)).agg(
            F.count("*").alias("agreeing_rows")
        )
        violations_df = (
            value_counts_df.groupBy(*cols(fd.lhs))
            .agg(
                F.sum("agreeing_rows").alias("group_rows"),
                F.count("*").alias("__values"),
            )
            .filter(F.col("__values") > 1)
        )
        counts_df = stage_to_disk(
            lookup_join(value_counts_df, violations_df, fd.lhs, "inner")
        )
        joined_df = lookup_join(df, counts_df, fd.columns, "inner")
        return joined_df.select(*cols(df.columns), "group_rows", "agreeing_rows")

    violation_dfs = parallel_map(df.sparkSession, find_violating_rows, fds)
    return labeled_union("dependency", dict(zip(map(str, fds), violation_dfs)))


def explain_violations(df: DataFrame, fds: Sequence[FD]) -> DataFrame:
    """Classify each violating determinant value by ``cause``.

    The cause is ``missing`` if the dependent has one non-null value plus nulls, ``spelling`` if
    its values differ only in ASCII case and whitespace, and ``conflict`` otherwise.
    """
    fds = to_singleton_fds(fds)
    stacked_df, lhs, (rhs_col,) = stack_fds(df, fds)
    cause = (
        F.when(F.col("n_values") == 1, "missing")
        .when(F.col("n_folded") == 1, "spelling")
        .otherwise("conflict")
    )
    return (
        stacked_df.distinct()
        .groupBy(RULE, *lhs)
        .agg(
            F.count(rhs_col).alias("n_values"),
            F.count_distinct(normalize_case_and_whitespace(F.col(rhs_col))).alias(
                "n_folded"
            ),
            F.bool_or(F.col(rhs_col).isNull()).alias("has_null"),
        )
        .filter(F.col("n_values") + F.col("has_null").cast("int") > 1)
        .select(
            *group_labels(fds, lhs),
            "n_values",
            "n_folded",
            "has_null",
            cause.alias("cause"),
        )
    )


def fd_drift(df: DataFrame, fds: Sequence[FD], time_column: str) -> DataFrame:
    """Return monthly and cumulative counts of violating determinant values for each FD.

    Rows with a null ``time_column`` are excluded. Windows run over month-level data, not raw rows.
    """
    require_columns(df, [time_column])
    month = F.trunc(col(time_column).cast("date"), "month")
    dated_df = df.filter(col(time_column).isNotNull()).withColumn("__month", month)
    stacked_df, lhs, rhs = stack_fds(dated_df, fds, keep=["__month"])
    monthly_df = (
        stacked_df.distinct()
        .withColumn(
            "debut", F.min("__month").over(Window.partitionBy(RULE, *lhs, *rhs))
        )
        .groupBy(RULE, *lhs, "__month")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(F.col("debut") == F.col("__month")).alias("n_new"),
        )
        .withColumn("n_so_far", F.sum("n_new").over(_monthly_window(RULE, *lhs)))
    )
    is_first_violation = (F.col("n_so_far") > 1) & (
        F.col("n_so_far") - F.col("n_new") <= 1
    )
    return (
        monthly_df.groupBy(RULE, "__month")
        .agg(
            F.count("*").alias("n_groups"),
            F.count_if(F.col("n_values") > 1).alias("violating_groups"),
            F.count_if(is_first_violation).alias("newly_broken"),
        )
        .select(
            literal_at([str(fd) for fd in fds], RULE).alias("dependency"),
            F.col("__month").alias("month_start"),
            "n_groups",
            "violating_groups",
            "newly_broken",
            F.sum("newly_broken").over(_monthly_window(RULE)).alias("broken_so_far"),
        )
    )


def _monthly_window(*partition_cols: str):
    return Window.partitionBy(*partition_cols).orderBy("__month")


def conditional_fds(
    df: DataFrame, fds: Sequence[FD], conditions: ColumnNames
) -> DataFrame:
    """Find the row subsets in which an FD holds and at least one determinant value is duplicated.

    Each subset contains the rows that share a non-null value in one of the ``conditions`` columns.
    """
    rules = [(fd, condition) for fd in fds for condition in names(conditions)]
    stacked = stack_values(
        df,
        [(condition, *fd.lhs) for fd, condition in rules],
        [fd.rhs for fd, _ in rules],
    )
    condition_value = F.col(stacked.lhs[0])
    return (
        _determinant_groups(
            stacked._replace(rows=stacked.rows.filter(condition_value.isNotNull()))
        )
        .groupBy(RULE, condition_value.alias("condition_value"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_groups"),
            F.max("n_values").alias("most_values"),
        )
        .filter((F.col("most_values") == 1) & (F.col("n_rows") > F.col("n_groups")))
        .select(
            literal_at([str(fd) for fd, _ in rules], RULE).alias("dependency"),
            literal_at([condition for _, condition in rules], RULE).alias(
                "condition_column"
            ),
            "condition_value",
            "n_rows",
            "n_groups",
        )
    )


def cross_table_violations(left: DataFrame, right: DataFrame, fd: FD) -> DataFrame:
    """Find violations of an FD with its determinant in ``left`` and single dependent in ``right``.

    Both tables are projected and deduplicated, then joined on their shared columns. The result has
    one row per violating determinant value, with ``n_links`` (the number of distinct matched join
    keys) and ``value_set`` (the sorted dependent values, nulls first).
    """
    (dependent,) = fd.rhs
    join_key = intersect_columns(left.columns, right.columns)
    joined_df = natural_join(
        [
            project_distinct(left, fd.lhs + join_key),
            project_distinct(right, join_key + fd.rhs),
        ]
    )
    dependent_values = F.collect_set(F.struct(col(dependent).alias("value")))
    return (
        joined_df.groupBy(*cols(fd.lhs))
        .agg(
            F.count_distinct(F.struct(*cols(join_key))).alias("n_links"),
            F.sort_array(dependent_values)["value"].alias("value_set"),
        )
        .filter(F.size("value_set") > 1)
    )
